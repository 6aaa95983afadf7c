"""Skew-aware joins of a large table, where one key may hold a third of the rows, to a smaller one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    collect_list,
    date_sub,
    explode,
    floor,
    inline_outer,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
)

from hireloom.functions.columns import all_of, is_true
from hireloom.operators.sizes import is_within_size_limit, has_generator
from hireloom.session import shuffle_partitions

BROADCAST_SETTING = "spark.hireloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024
DAYS_PER_BUCKET = 32

Keys = str | Sequence[str]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast threshold, based on its maximum row count and width."""
    return is_within_size_limit(df, get_broadcast_threshold(df.sparkSession))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Keys,
    how: str = "left",
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` that has few rows per key, adding the lookup's non-key columns.

    A lookup known to be small is broadcast. A larger one is shuffled so that adaptive query
    execution can split a skewed key of `df` across tasks. Spark does this only if both sides read
    directly from a shuffle, which is not the case for a lookup just grouped by the join key.
    Adding the key's hash to the join condition forces that shuffle.
    """
    keys = _as_list(keys)
    lookup_keys = [f"_lookup_{key}" for key in keys]
    lookup = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    conditions = [
        col(left).eqNullSafe(col(right)) if nulls_match else col(left) == col(right)
        for left, right in zip(keys, lookup_keys)
    ]
    if condition is not None:
        conditions.append(condition)
    if is_broadcastable(lookup):
        lookup = broadcast(lookup)
    else:
        cast_keys = [
            col(right).try_cast(df.schema[left].dataType)
            for left, right in zip(keys, lookup_keys)
        ]
        conditions.append(F.hash(*keys) == F.hash(*cast_keys))
        lookup = _prevent_auto_broadcast(lookup)
    return df.join(lookup, all_of(conditions), how).drop(*lookup_keys)


def semi_join(
    df: DataFrame, other: DataFrame, keys: Keys, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `df` whose key exists in `other`."""
    return lookup_join(df, _distinct_keys(other, keys), keys, "left_semi", nulls_match)


def anti_join(
    df: DataFrame, other: DataFrame, keys: Keys, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `df` whose key does not exist in `other`."""
    return lookup_join(df, _distinct_keys(other, keys), keys, "left_anti", nulls_match)


def flag_matching(
    df: DataFrame,
    other: DataFrame,
    keys: Keys,
    flag_col: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a non-null boolean column indicating whether each row's key exists in `other`."""
    flags = _distinct_keys(other, keys).withColumn(flag_col, lit(True))
    return lookup_join(df, flags, keys, nulls_match=nulls_match).withColumn(
        flag_col, is_true(flag_col)
    )


def exclude_flagged(
    df: DataFrame, key: str, predicate: Column, null_aware: bool = False
) -> DataFrame:
    """Drop all rows for a key if any of them satisfies `predicate`.

    Rows with a null key are kept. With `null_aware`, SQL `NOT IN` semantics apply instead: any
    flagged row removes the rows with a null key, and a flagged row with a null key removes all rows.
    """
    flagged = df.filter(predicate)
    filtered = anti_join(df, flagged, key)
    if not null_aware:
        return filtered
    no_null_keys = flagged.agg(bool_and(col(key).isNotNull())).scalar()
    return filtered.filter(
        no_null_keys.isNull() | (no_null_keys & col(key).isNotNull())
    )


def filter_at_or_above_rank(
    df: DataFrame, rank_col: str, predicate: Column
) -> DataFrame:
    """Return the rows whose rank is at least that of the rows satisfying `predicate`.

    The result is empty if those rows have no rank. The query fails if they have multiple distinct
    ranks.
    """
    threshold = df.filter(predicate).select(rank_col).dropna().distinct()
    return df.filter(col(rank_col) >= threshold.scalar())


def left_cross_join(df: DataFrame, other: DataFrame) -> DataFrame:
    """Cross join `df` with `other`, keeping each row of `df` once if `other` is empty.

    A small `other` is collected into an array and exploded without shuffling `df`. Otherwise, `df`
    is salted and `other` is replicated for each salt bucket.
    """
    if is_broadcastable(other):
        other_rows = other.agg(collect_list(struct("*"))).scalar()
        return (
            df.withColumn("_all", other_rows)
            .select("*", inline_outer("_all"))
            .drop("_all")
        )
    num_buckets = shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_slice", pmod(F.hash(*df.columns), lit(num_buckets)))
    replicated = other.withColumn(
        "_slice", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return salted.join(_prevent_auto_broadcast(replicated), "_slice", "left").drop(
        "_slice"
    )


def interval_join(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Left join `df` to `intervals` on `key` and `start_col <= date_col < end_col` (all dates).

    Both sides are bucketed by date, so each row is compared only with nearby intervals rather than
    every interval of a skewed key.
    """

    def to_bucket(date: Column) -> Column:
        return floor(unix_date(date) / DAYS_PER_BUCKET)

    buckets = sequence(to_bucket(col(start_col)), to_bucket(date_sub(end_col, 1)))
    bucketed = intervals.filter(col(start_col) < col(end_col)).withColumn(
        "_bucket", explode(buckets)
    )
    in_interval = (col(start_col) <= col(date_col)) & (col(date_col) < col(end_col))
    points = df.withColumn("_bucket", to_bucket(col(date_col)))
    return lookup_join(points, bucketed, [key, "_bucket"], condition=in_interval).drop(
        "_bucket"
    )


def _prevent_auto_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting an exploded table based on its pre-explode size estimate."""
    return df.hint("merge") if has_generator(df) else df


def _distinct_keys(df: DataFrame, keys: Keys) -> DataFrame:
    return df.select(_as_list(keys)).distinct()


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
