"""Normalizing a feed into the four tables, and loading and exporting those tables."""
