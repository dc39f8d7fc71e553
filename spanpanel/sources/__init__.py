"""I/O for Parquet tables, workbooks, checkpoints and updatable tables."""
