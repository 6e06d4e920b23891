"""Table definitions and Parquet-backed storage."""
