"""Schema definitions for the stored tables and their source feed."""
