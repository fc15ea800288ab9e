"""I/O for log files, Parquet tables, cell stores, the catalog and scratch space."""
