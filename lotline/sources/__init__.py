"""Data sources and sinks: CSV feeds, Parquet tables, the catalog and JDBC databases."""
