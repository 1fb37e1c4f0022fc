"""I/O for folders, storage zones, CSV and Parquet datasets, and shared scratch space."""
