"""I/O for CSV exports, Parquet tables, published versions and scratch space."""
