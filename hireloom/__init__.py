"""Recruiting analytics on PySpark: raw extracts to typed tables, a star schema and reports."""

__version__ = "0.1.0"
