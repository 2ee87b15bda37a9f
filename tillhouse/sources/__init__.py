"""Readers and writers for workbooks, Parquet tables, the table store and databases."""
