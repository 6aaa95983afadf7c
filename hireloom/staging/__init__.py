"""Convert raw, all-string extracts to typed tables with normalized column names."""
