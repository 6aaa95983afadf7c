"""Assign ordered row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from hireloom.operators.joins import anti_join, semi_join
from hireloom.sources.scratch import materialize

LARGE_GROUP_ROWS = 5000


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str,
    following: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add a bigint column `name` with the 1-based row number within each group, sorted by `order`.

    Group sizes are computed first. Small groups use a window function. Large groups, which a window
    would process in a single task, are range-partitioned and numbered per partition.

    Args:
        following: A column that increases with `order`. Its value in the next row is added as
            `next_<following>`.
        distinct: Whether to drop duplicate rows. Requires no extra shuffle for small groups.
    """
    lead_value = col(following) if following else lit(None)

    def maybe_dedupe(input_df: DataFrame) -> DataFrame:
        return input_df.distinct() if distinct else input_df

    def number_small_groups(input_df: DataFrame) -> DataFrame:
        return _number_by_window(
            maybe_dedupe(input_df.repartition(*keys)), keys, order, lead_value
        )

    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    large_groups = materialize(
        group_sizes.filter(col("_size") > LARGE_GROUP_ROWS), "large-groups"
    )
    if large_groups.isEmpty():
        numbered = number_small_groups(df)
    else:
        skewed_rows = maybe_dedupe(semi_join(df, large_groups, keys, nulls_match=True))
        numbered = number_small_groups(
            anti_join(df, large_groups, keys, nulls_match=True)
        ).unionByName(_number_by_range(skewed_rows, keys, order, lead_value))
    lead_cols = [col("_next").alias(f"next_{following}")] if following else []
    return numbered.select(*df.columns, col("_number").alias(name), *lead_cols)


def _number_by_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    row_number = F.row_number().over(window).cast("bigint")
    return df.withColumns({"_number": row_number, "_next": lead(value).over(window)})


def _number_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column
) -> DataFrame:
    """Range-partition the rows evenly and number each group independently within each partition.

    The row numbers are then offset by the group's row count in earlier partitions.
    """
    # Range boundaries are sampled, so materialize the result to keep them stable across both reads.
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    run_key = struct(*keys, "_range")

    group_window = Window.partitionBy(*keys).orderBy("_range")
    offsets = (
        materialized.groupBy(*keys, "_range")
        .agg(count("*").alias("_size"), F.min(value).alias("_first"))
        .select(
            run_key.alias("_run"),
            (F.sum("_size").over(group_window) - col("_size")).alias("_before"),
            lead("_first").over(group_window).alias("_after"),
        )
    )
    with_offsets = materialized.withColumn("_run", run_key).join(offsets, "_run")
    return _number_by_window(with_offsets, ["_run"], order, value).select(
        *df.columns,
        (col("_before") + col("_number")).alias("_number"),
        coalesce("_next", "_after").alias("_next"),
    )
