"""The table catalogue and readers for Parquet, CSV, databases and run requests."""
