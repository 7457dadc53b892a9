"""Readers and writers for landed CSV files, partitioned Parquet zones and their external SQL tables."""
