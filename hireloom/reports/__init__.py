"""Recruiting reports over the mart's applications, status histories and jobs."""
