"""Scratch directories under the cluster's shared checkpoint directory.

Intermediate results are materialized there as tables. Unlike cached blocks, they survive executor
loss, support column pruning, and give the optimizer accurate size statistics.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hireloom.sources.files import child, hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to `_scratch` in the warehouse."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or child(spark.conf.get(WAREHOUSE_SETTING), "_scratch")


def generate_scratch_path(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Return a unique path under `parent`, which defaults to the scratch root."""
    return child(parent or get_scratch_root(spark), f"{label}-{uuid.uuid4().hex}")


def create_session_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the application exits."""
    folder = generate_scratch_path(spark, label)
    file_system, location = hadoop_path(spark, folder)
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    return folder


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary folder and delete it when the `with` block exits."""
    folder = generate_scratch_path(spark, label, parent)
    file_system, location = hadoop_path(spark, folder)
    file_system.mkdirs(location)
    try:
        yield folder
    finally:
        file_system.delete(location, True)


def materialize(df: DataFrame, label: str, parent: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, truncating its lineage to avoid recomputation.

    The data is written to a new folder that is deleted when the application exits. To clean it up
    earlier, pass a `temporary_folder` as `parent`.
    """
    spark = df.sparkSession
    path = generate_scratch_path(spark, label, parent)
    df.write.parquet(path)
    file_system, location = hadoop_path(spark, path)
    file_system.deleteOnExit(location)
    return spark.read.schema(df.schema).parquet(path)
