"""Readers for tables, directories, zip archives, and CSV and Parquet files with schema drift."""
