"""End-to-end jobs that read tables, write tables and report on their output."""
