"""Readers and writers: Parquet tables, harvest files, record CSVs and JSON reports."""
