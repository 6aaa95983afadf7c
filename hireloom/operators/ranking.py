"""Deduplication and top-N operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from hireloom.functions.columns import quote_name
from hireloom.operators.joins import lookup_join
from hireloom.sources.scratch import materialize

TOP_N_SALT_BUCKETS = 256
MAX_UNSALTED_TOP_N = 20


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Keep the greatest row per key by `order`, breaking ties on the other columns left to right.

    Nulls rank lowest and null keys form one group. The ordering is total, so the result does not
    depend on partitioning. Using an aggregate instead of a window means each task shuffles one row
    per key, and streaming input is supported. `extra_aggs` are computed in the same aggregation.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    row_expr = f"struct({', '.join(map(quote_name, sort_cols))}) AS _row"
    deduped = (
        df.selectExpr("*", row_expr)
        .groupBy(*keys)
        .agg(F.max("_row").alias("_row"), *extra_aggs)
    )
    output_cols = [*df.columns, *deduped.columns[len(keys) + 1 :]]
    return deduped.selectExpr(
        *(("_row." if c in sort_cols else "") + quote_name(c) for c in output_cols)
    )


def dedupe_and_select(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate like `dedupe_by_key` and select `keys` and `columns`, without shuffling the rest.

    The remaining columns are only tie-breakers. They are read only for keys whose rows tie on
    `order` and differ in `columns`.
    """
    sort_key = struct(*order)
    digest = xxhash64(*columns, *map(isnull, columns))
    max_digest_row = F.max(
        struct(sort_key, digest.alias("digest"), struct(*columns).alias("row"))
    )
    min_digest_row = F.max(struct(sort_key, bitwise_not(digest).alias("digest")))
    aggregated = df.groupBy(*keys).agg(
        max_digest_row.alias("_highest"), min_digest_row.alias("_lowest")
    )
    digests_match = col("_highest.digest") == bitwise_not("_lowest.digest")

    resolved = aggregated.filter(digests_match).select(*keys, "_highest.row.*")
    # Tied keys are rare. Materializing exposes their size, so full rows are filtered without a shuffle.
    tied_keys = materialize(
        aggregated.filter(~digests_match).select(*keys), "tied-keys"
    )
    if tied_keys.isEmpty():
        return resolved
    unresolved = lookup_join(df, tied_keys, keys, "left_semi", nulls_match=True)
    return resolved.unionByName(
        dedupe_by_key(unresolved, keys, order).select(*keys, *columns)
    )


def dedupe_by_key_sets(
    df: DataFrame, key_sets: Sequence[Sequence[str]], order: Sequence[str]
) -> DataFrame:
    """Apply `dedupe_by_key` for each key set in sequence, passing each result to the next."""
    for keys in key_sets:
        df = dedupe_by_key(df, keys, order)
    return df


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark limits each task to `n` rows per group before the shuffle. For large `n`, the remaining
    rows can still cause skew, so the limit is first applied per salt bucket. The salt comes from
    the partition id rather than the row values, so identical rows are also spread across buckets.
    """

    def limit_per_group(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > MAX_UNSALTED_TOP_N:
        salted = df.withColumn(
            "_salt", pmod(spark_partition_id(), lit(TOP_N_SALT_BUCKETS))
        )
        df = limit_per_group(salted, [*keys, "_salt"]).drop("_salt", rank_col)
    return limit_per_group(df, keys)
