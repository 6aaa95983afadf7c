"""Shared classifier utilities: deterministic sampling and logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

HASH_RANGE = 2**52
MAX_NEWTON_STEPS = 100


def sample_training_rows(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample about `max_rows` rows by hashing `key`, or return all rows if within the limit."""
    fraction = min(1.0, max_rows / max(1, df.count()))
    return df.filter(pmod(xxhash64(key), lit(HASH_RANGE)) < int(fraction * HASH_RANGE))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_mean: Sequence[float],
    prior_stddev: Sequence[float] | float,
) -> np.ndarray:
    """Fit MAP coefficients for a weighted logistic regression using damped Newton steps.

    Each coefficient has a Gaussian prior, so empty input returns `prior_mean` and the result stays
    finite even when the classes are perfectly separable.
    """
    prior_mean = np.array(prior_mean, float)
    precision = np.broadcast_to(np.array(prior_stddev, float) ** -2, prior_mean.shape)

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        log_loss = sample_weights @ (np.logaddexp(0.0, log_odds) - labels * log_odds)
        return log_loss + precision @ (coefficients - prior_mean) ** 2 / 2

    estimate = prior_mean
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(features @ estimate)
        gradient = features.T @ (sample_weights * (probs - labels)) + precision * (
            estimate - prior_mean
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + np.diag(precision)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-10:
            break
        while loss(estimate - step) > loss(estimate):
            step /= 2
        estimate = estimate - step
    return estimate
