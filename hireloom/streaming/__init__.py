"""Incrementally update tables from incoming extract files with Structured Streaming."""
