"""Data quality checks on the stored tables: keys, lengths, completeness and control totals."""
