"""Exact edit-distance joins, using blocking keys that every matching pair must share."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from hireloom.operators.joins import left_cross_join, lookup_join
from hireloom.sources.literals import create_inline_table

MEMBERS_PER_TILE = 1000


def find_pairs_within_one_edit(
    df: DataFrame, blocking_keys: Sequence[str], text_column: str
) -> DataFrame:
    """Find string pairs that share `blocking_keys` and have an edit distance of exactly 1.

    Each pair is returned in `text_column` and `other`. Two such strings become equal after deleting
    at most one character from each. Only distinct strings are compared, so the number that share a
    deletion variant is bounded by the alphabet size and string length.
    """

    def hash_deletion_variant(position: Column) -> Column:
        return xxhash64(*blocking_keys, overlay(text_column, lit(""), position, 1))

    # Deleting one position past the end yields the original string.
    deletion_hashes = array_distinct(
        transform(sequence(lit(1), length(text_column) + 1), hash_deletion_variant)
    )
    left_df = (
        df.select(*blocking_keys, text_column)
        .distinct()
        .withColumn("_deletion", explode(deletion_hashes))
    )
    # Force a sort-merge join: Spark's size estimate ignores `explode`, so a broadcast is unsafe.
    right_df = left_df.withColumnRenamed(text_column, "other").hint("merge")
    return (
        left_df.join(right_df, ["_deletion", *blocking_keys])
        .filter(
            (col(text_column) < col("other"))
            & (levenshtein(text_column, "other", 1) == 1)
        )
        .drop("_deletion")
        .distinct()
    )


def pair_members(members_df: DataFrame, group_pairs_df: DataFrame) -> DataFrame:
    """Expand each (`group`, `other_group`) pair into all (`member`, `other_member`) combinations.

    Large groups produce large cross products, so the work is split into tiles of about a thousand
    members per side and repartitioned across all tasks before the pairs are exploded.
    """
    num_slices = ceil(count("*") / MEMBERS_PER_TILE)
    large_groups_df = (
        members_df.groupBy("group")
        .agg(num_slices.alias("slices"))
        .filter(col("slices") > 1)
    )
    slices_df = (
        lookup_join(members_df, large_groups_df, "group")
        .groupBy("group", pmod(F.hash("member"), "slices").alias("slice"))
        .agg(collect_list("member").alias("members"))
    )
    other_slices_df = slices_df.toDF("other_group", "other_slice", "other_members")
    num_partitions = int(
        members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles_df = (
        group_pairs_df.join(slices_df, "group")
        .join(other_slices_df, "other_group")
        .repartition(num_partitions, "group", "slice", "other_group", "other_slice")
    )
    return (
        tiles_df.withColumn("member", explode("members"))
        .withColumn("other_member", explode("other_members"))
        .select(*group_pairs_df.columns, "member", "other_member")
    )


def edit_distance_join(
    probes_df: DataFrame, entries_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each `probe` and `entry` pair within `max_distance` edits, with its `distance`.

    Both inputs have a single string column. Each entry is split into `max_distance + 1` segments,
    so at least one is unaffected by the edits and a probe only has to check it at a few offsets
    (Li, Deng, Wang and Feng, "Pass-Join", 2011). The number of join keys per probe is independent
    of its length.
    """

    def extract_segment(text_column: str, shift: Column) -> Column:
        start, end = (
            floor(col("length") * boundary / (max_distance + 1))
            for boundary in (col("segment"), col("segment") + 1)
        )
        return when(
            start + shift >= 0, substring(text_column, start + shift + 1, end - start)
        )

    entry_segments_df = (
        entries_df.toDF("entry")
        .distinct()
        .withColumn("length", length("entry"))
        .withColumn("segment", explode(lit(list(range(max_distance + 1)))))
        .withColumn("piece", extract_segment("entry", lit(0)))
    )
    # For a match on segment i, allow i edits before it and the remaining edits after it.
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    alignments = create_inline_table(
        probes_df.sparkSession, alignments, "growth int, segment int, shift int"
    )
    probe_segments_df = (
        left_cross_join(probes_df.toDF("probe").distinct(), alignments)
        .withColumn("length", length("probe") - col("growth"))
        .withColumn("piece", extract_segment("probe", col("shift")))
    )
    return (
        lookup_join(
            probe_segments_df,
            entry_segments_df,
            ["length", "segment", "piece"],
            "inner",
        )
        .select(
            "probe",
            "entry",
            levenshtein("probe", "entry", max_distance).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
