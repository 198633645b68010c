"""I/O for raw source tables, text files, Parquet tables and the shared workspace."""
