"""Pre-load and post-load data quality checks for load failures, data loss and duplicates."""
