"""Compute upper bounds on the size of a DataFrame without executing it.

Spark's own estimate scales the compressed file size by the fraction of columns read and ignores
`explode`, so it can be too low by orders of magnitude. These bounds are based on the row counts in
the Parquet footers, and are valid only for plans that cannot multiply rows.
"""

from functools import lru_cache
from math import inf

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from hireloom.sources.files import hadoop_path, java_class

# Logical operators that output at most max(1, total input rows) rows.
NON_EXPANDING_PLAN_NODES = {
    "Aggregate",
    "Filter",
    "GlobalLimit",
    "LocalLimit",
    "Project",
    "Sort",
    "Union",
}
FIXED_WIDTH_TYPES = (BooleanType, DatetimeType, NumericType)
MAX_FOOTERS = 256
ROW_OVERHEAD_BYTES = 16


def is_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether `df` is known to fit in `max_bytes`; False if its size is unknown."""
    plan = df._jdf.queryExecution().optimizedPlan()
    max_rows, uncompressed_bytes = _estimate_plan_size(df.sparkSession, plan, max_bytes)
    row_bytes = ROW_OVERHEAD_BYTES + 8 * len(df.columns) + plan.schema().defaultSize()
    is_fixed_width = all(
        isinstance(field.dataType, FIXED_WIDTH_TYPES) for field in df.schema
    )
    return (
        max_rows * row_bytes + (0 if is_fixed_width else uncompressed_bytes)
        <= max_bytes
    )


def has_generator(df: DataFrame) -> bool:
    """Return whether the analyzed plan of `df` contains a generator such as `explode`."""
    patterns = java_class(
        df.sparkSession, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return df._jdf.queryExecution().analyzed().containsPattern(patterns.GENERATE())


def _estimate_plan_size(
    spark: SparkSession, plan: JavaObject, max_bytes: int
) -> tuple[float, float]:
    """Return a plan's maximum row count and the uncompressed size of its inputs in bytes."""
    node_name = plan.nodeName()
    if node_name in NON_EXPANDING_PLAN_NODES:
        children = plan.children()
        estimates = [
            _estimate_plan_size(spark, children.apply(index), max_bytes)
            for index in range(children.size())
        ]
        return max(1, sum(rows for rows, _ in estimates)), sum(
            size for _, size in estimates
        )
    if node_name == "Join" and plan.joinType().toString() in ("LeftSemi", "LeftAnti"):
        return _estimate_plan_size(spark, plan.left(), max_bytes)
    if node_name in ("LocalRelation", "Range"):
        return plan.maxRows().get(), 0
    if (
        node_name == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    ):
        return _estimate_parquet_size(spark, plan.relation(), max_bytes)
    return inf, inf


def _estimate_parquet_size(
    spark: SparkSession, relation: JavaObject, max_bytes: int
) -> tuple[float, float]:
    file_bytes = relation.sizeInBytes()
    if file_bytes > max_bytes or len(paths := relation.inputFiles()) > MAX_FOOTERS:
        return inf, inf
    return _read_footer_totals(spark, tuple(paths), file_bytes)


@lru_cache(maxsize=64)
def _read_footer_totals(
    spark: SparkSession, paths: tuple[str, ...], file_bytes: int
) -> tuple[int, int]:
    """Sum the row counts and uncompressed bytes in the files' Parquet footers.

    `file_bytes` is only part of the cache key, to detect rewritten files.
    """
    reader = java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    total_rows = total_bytes = 0
    for path in paths:
        _, file_path = hadoop_path(spark, java_class(spark, "java.net.URI")(path))
        row_groups = reader.readFooter(hadoop_conf, file_path).getBlocks()
        for row_group in map(row_groups.get, range(row_groups.size())):
            total_rows = total_rows + row_group.getRowCount()
            total_bytes = total_bytes + row_group.getTotalByteSize()
    return total_rows, total_bytes
