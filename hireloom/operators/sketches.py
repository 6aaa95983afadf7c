"""Approximate statistics computed in a single scan, shuffling only mergeable sketches."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    expr,
    inline,
    least,
    lit,
    pmod,
    spark_partition_id,
)

from hireloom.functions.columns import quote_name
from hireloom.operators.reshape import unpivot_cells, aggregate_columns, union_all

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

# A frequent-items sketch with n counters has an error of at most 3.5 / n of the row count. This
# many counters per potentially frequent value keeps the error below a quarter of the threshold.
COUNTERS_PER_FREQUENT_VALUE = 20

# Per-task sketches are first merged into this many buckets, so no single task merges them all.
MERGE_BUCKETS = 256


def estimate_cardinalities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        partial_aggs, metrics = [], {}
        for name in df.columns:
            quoted_name = quote_name(name)
            # Hash each value first, because the sketch would otherwise ignore empty strings.
            sketch_sql = f"hll_sketch_agg(nvl2({quoted_name}, xxhash64({quoted_name}), NULL), {HLL_PRECISION})"
            partial_agg = expr(
                f"struct(count({quoted_name}) AS rows, {sketch_sql} AS sketch)"
            )
            partial_aggs.append(partial_agg.alias(name))
            metrics[name] = {
                "non_null": f"coalesce(sum({quoted_name}.rows), 0)",
                "distinct_values": f"hll_sketch_estimate(hll_union_agg({quoted_name}.sketch))",
            }
        return aggregate_columns(
            _aggregate_per_bucket(df, partial_aggs), table_name, metrics
        )

    estimates_df = union_all(profile_table(name, df) for name, df in tables.items())
    return estimates_df.withColumn(
        "distinct_values", least("distinct_values", "non_null")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each column's non-null values with a relative frequency of at least `min_support`.

    False positives are possible, but none with a frequency below `min_support / 2`.
    """
    max_items = ceil(2 / min_support)
    num_counters = ceil(COUNTERS_PER_FREQUENT_VALUE / min_support)
    partial_aggs = [
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
    ]
    top_k = expr(f"approx_top_k_estimate(sketch, {max_items})")
    top_values_df = (
        _aggregate_per_bucket(
            unpivot_cells(df.select(columns)), partial_aggs, "position"
        )
        .groupBy("position")
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select("position", "rows", inline(top_k))
    )
    is_frequent = col("count") >= 0.75 * min_support * col("rows")
    return top_values_df.filter(is_frequent & col("item").isNotNull()).select(
        element_at(lit(list(columns)), col("position")).alias("column_name"),
        col("item").alias("frequent_value"),
        col("count").alias("estimated_rows"),
    )


def _aggregate_per_bucket(
    df: DataFrame, aggregates: Sequence[Column], *keys: str
) -> DataFrame:
    bucketed_df = df.withColumn(
        "_slice", pmod(spark_partition_id(), lit(MERGE_BUCKETS))
    )
    return bucketed_df.groupBy("_slice", *keys).agg(*aggregates).drop("_slice")
