"""Batch jobs that write tables: land, refresh, merge and export."""
