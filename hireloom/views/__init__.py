"""Diagnostic views that each run one staging or mart transformation in isolation.

Use them to debug an unexpected value in the mart by applying a single rule to the full input.
"""
