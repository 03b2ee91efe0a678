"""Load messy real-estate feeds into clean tables, validate them and build reports with Spark."""

__version__ = "0.1.0"
