"""Recruiting star schema: five dimensions and four facts built from deduplicated staging tables."""
