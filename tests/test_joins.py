"""Tests for join operators: broadcast and shuffle equivalence, and skew handling."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from hireloom.operators import joins
from hireloom.session import session_settings
from hireloom.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal
from tests.plans import LARGE_TABLE_SETTINGS, physical_plan
from tests.tables import day


@pytest.fixture(params=[{}, LARGE_TABLE_SETTINGS], ids=["broadcast", "shuffle"])
def rows(request, spark):
    values = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    with session_settings(spark, request.param):
        yield create_inline_table(spark, values, "key bigint, v string")


@pytest.fixture
def lookup(spark):
    return create_inline_table(
        spark, [(1, "x"), (1, "y"), (3, "z"), (None, "n")], "key int, label string"
    )


def test_lookup_join_fans_out_and_is_optionally_null_safe(rows, lookup):
    non_null_key_rows = [(1, value, label) for value in "ab" for label in "xy"] + [
        (2, "c", None)
    ]
    assert_rows_equal(
        joins.lookup_join(rows, lookup, "key"), [*non_null_key_rows, (None, "d", None)]
    )
    null_safe_df = joins.lookup_join(rows, lookup, "key", nulls_match=True)
    assert_rows_equal(null_safe_df, [*non_null_key_rows, (None, "d", "n")])


def test_existence_joins_do_not_duplicate_rows(rows, lookup):
    assert_rows_equal(joins.semi_join(rows, lookup, "key"), [(1, "a"), (1, "b")])
    assert_rows_equal(joins.anti_join(rows, lookup, "key"), [(2, "c"), (None, "d")])
    flagged_df = joins.flag_matching(rows, lookup, "key", "found").drop("key")
    assert_rows_equal(
        flagged_df, [("a", True), ("b", True), ("c", False), ("d", False)]
    )


@pytest.mark.parametrize(
    "flagged, kept, kept_by_not_in",
    [("a", "cd", "c"), ("d", "abcd", ""), ("-", "abcd", "abcd")],
)
def test_exclude_flagged_drops_all_rows_with_a_flagged_key(
    rows, flagged, kept, kept_by_not_in
):
    for null_aware, expected in ((False, kept), (True, kept_by_not_in)):
        result_df = joins.exclude_flagged(rows, "key", col("v") == flagged, null_aware)
        assert_rows_equal(result_df.select("v"), zip(expected))


def test_left_cross_join_returns_all_pairs_or_unmatched_left_rows(rows, lookup):
    values_df = rows.select("v")
    labels_df = lookup.select("label")
    assert_rows_equal(
        joins.left_cross_join(values_df, labels_df),
        [(v, label) for v in "abcd" for label in "xyzn"],
    )
    assert_rows_equal(
        joins.left_cross_join(values_df, labels_df.filter("false")),
        [(v, None) for v in "abcd"],
    )


def test_rank_filter_requires_a_single_threshold(rows):
    def filter_by_rank(*anchor_values):
        return joins.filter_at_or_above_rank(
            rows, "key", col("v").isin(*anchor_values)
        ).select("v")

    assert_rows_equal(filter_by_rank("a", "b", "d"), zip("abc"))
    assert_rows_equal(filter_by_rank("d"), [])
    with pytest.raises(Exception, match="TOO_MANY_ROWS"):
        filter_by_rank("a", "c").collect()


def test_interval_join_matches_brute_force(spark):
    rng = Random(1)
    points = [(key, day(offset)) for key in (1, 2) for offset in range(-5, 205)]
    intervals = [
        (1, day(rng.randrange(200)), day(rng.randrange(200))) for _ in range(12)
    ]
    result_df = joins.interval_join(
        create_inline_table(spark, points, "key int, day date"),
        create_inline_table(spark, intervals, "key int, first date, after date"),
        *("key", "day", "first", "after"),
    )
    expected = [
        (key, point, *interval)
        for key, point in points
        for interval in [
            (start, end)
            for k, start, end in intervals
            if k == key and start <= point < end
        ]
        or [(None, None)]
    ]
    assert_rows_equal(result_df, expected)


def test_only_small_lookups_are_broadcast(spark):
    large_df = spark.range(10**10)
    assert "Broadcast" in physical_plan(
        joins.lookup_join(large_df, spark.range(100), "id")
    )
    assert "Broadcast" not in physical_plan(
        joins.lookup_join(large_df, spark.range(10**9), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_with_aggregated_lookup(spark, how):
    ids_df = spark.range(60000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        counts_df = spark.range(50).toDF("key").groupBy("key").count()
        summary_df = joins.lookup_join(skewed_df, counts_df, "key", how).agg(
            F.max(struct("*"))
        )
        summary_df.collect()
    assert "skew=true" in physical_plan(summary_df)


def test_is_broadcastable_uses_row_count_not_compressed_size(spark, tmp_path):
    for row_count, expected in ((1000, True), (5_000_000, False)):
        path = str(tmp_path / f"{row_count} rows")
        spark.range(row_count).select(lit(7).alias("key")).write.parquet(path)
        assert joins.is_broadcastable(spark.read.parquet(path)) == expected


def test_very_long_intervals_are_not_broadcast(spark):
    points_df = spark.range(10**10).selectExpr("id AS key", "DATE '2024-01-01' AS day")
    bounds = ["DATE '0024-01-01' AS first", "DATE '2025-01-01' AS after"]
    intervals_df = spark.range(20).selectExpr("id AS key", *bounds)
    joined_df = joins.interval_join(
        points_df, intervals_df, "key", "day", "first", "after"
    )
    assert "Broadcast" not in physical_plan(joined_df)
