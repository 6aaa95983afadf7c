"""Shared helpers for train/test splits, feature encoding, and saving models and metrics."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from hireloom.sources.literals import create_inline_table
from hireloom.sources.stores import FolderStore

logger = logging.getLogger(__name__)

TRAIN, TEST, SCORE = "train", "test", "score"
MODEL, QUALITY = "model", "quality"

# Feature hashing bounds the model size and handles null and unseen values without a vocabulary.
NUM_HASH_FEATURES = 2**13


class EvaluationResult(NamedTuple):
    """Test metric for a model and a simple baseline; `None` where the metric is undefined."""

    metric: str
    test_rows: int
    model: float | None
    baseline: float | None


def split_by_date(date_col: str, test_start: date) -> Column:
    """Split chronologically to mirror production use: train before `test_start`, test otherwise."""
    return when(col(date_col) < lit(test_start), TRAIN).otherwise(TEST)


def filter_split(examples: DataFrame, split: str) -> DataFrame:
    """Return the examples in the given split."""
    return examples.filter(col("split") == split)


def build_feature_hasher(columns: Sequence[str]) -> FeatureHasher:
    """Build the pipeline stage that hashes categorical columns into the `features` vector."""
    names = list(columns)
    return FeatureHasher(
        inputCols=names,
        categoricalCols=names,
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )


def fit_and_save(
    pipeline: Pipeline, train: DataFrame, store: FolderStore
) -> PipelineModel:
    """Fit, save and reload a model, so that scoring uses the persisted copy."""
    pipeline.fit(train).write().overwrite().save(store.location(MODEL))
    return load_model(store)


def load_model(store: FolderStore) -> PipelineModel:
    """Load the model saved in `store`."""
    return PipelineModel.load(store.location(MODEL))


def report_evaluation(evaluation: EvaluationResult, store: FolderStore) -> None:
    """Log a model's test metrics and save them alongside the model."""
    logger.info("%s: %s", store.root, evaluation)
    schema = "metric string, test_rows bigint, model double, baseline double"
    store.write(create_inline_table(store.spark, [evaluation], schema), QUALITY)
