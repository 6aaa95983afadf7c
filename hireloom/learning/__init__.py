"""Spark ML models. Each is saved, reloaded for scoring and evaluated on a held-out test set."""
