"""Tillhouse: a checked sales warehouse, built from invoice workbooks with Spark."""

__version__ = "0.1.0"
