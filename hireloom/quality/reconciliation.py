"""Reconcile the mart with staging, its facts with its dimensions, and one rule set with another."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from hireloom.functions.aggregates import any_flags
from hireloom.functions.columns import alias_columns, all_not_null
from hireloom.mart.facts import with_offer_counts
from hireloom.mart.model import Mart
from hireloom.mart.schemas import FACTS
from hireloom.operators.joins import flag_matching
from hireloom.operators.reshape import union_all
from hireloom.sources.literals import create_inline_table

# Maps each hashed foreign key in the fact tables to the dimension it references.
DIMENSION_BY_KEY = {
    "applicant_key": "dim_applicant",
    "job_req_key": "dim_job_requisition",
    "recruiter_key": "dim_recruiter",
    "application_status_key": "dim_application_status",
    "event_key": "dim_job_event",
}


def classify_drop_reasons(
    entries: DataFrame, jobs: DataFrame, survivors: DataFrame
) -> DataFrame:
    """Label each application as `kept` or with the first rule that drops it from the mart."""
    is_known_job = col("known_job")
    conditions = {
        "anonymized": col("anonymized"),
        "has_job": is_known_job,
        "has_date": is_known_job & col("application_date").isNotNull(),
    }
    applications = (
        flag_matching(
            entries.filter(all_not_null("application_id")),
            jobs,
            "job_req_id",
            "known_job",
        )
        .groupBy("application_id")
        .agg(F.sum("events").alias("history_rows"), *any_flags(conditions))
    )
    outcome = (
        when(col("anonymized"), "anonymized")
        .when(~col("has_job"), "unknown_job")
        .when(~col("has_date"), "no_date")
        .when(col("survives"), "kept")
        .otherwise("duplicate")
    )
    survivor_flags = survivors.select("application_id", lit(True).alias("survives"))
    return applications.join(survivor_flags, "application_id", "left").select(
        "application_id", outcome.alias("outcome"), "history_rows"
    )


def find_seat_shortfalls(jobs: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return jobs with more openings or offers than seats in the seat inventory."""
    shortfalls = {
        "unlisted_openings": greatest("number_of_openings", "seats") - col("seats"),
        "unseated_offers": greatest("offers", "seats") - col("seats"),
    }
    return (
        with_offer_counts(jobs, survivors)
        .select(
            "job_req_id",
            "number_of_openings",
            "seats",
            "offers",
            *alias_columns(shortfalls),
        )
        .filter(greatest(*shortfalls) > 0)
    )


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with null, unmatched or ambiguous foreign keys, per fact table and key column.

    A key is ambiguous if it matches multiple dimension rows. Both sides are pre-aggregated by key
    so that hot keys do not skew the join.
    """
    foreign_keys = {
        fact: [key for key in DIMENSION_BY_KEY if key in tables[fact].columns]
        for fact in FACTS
    }
    fact_keys = union_all(
        tables[fact]
        .unpivot([], keys, "key_column", "key")
        .withColumn("fact_name", lit(fact))
        for fact, keys in foreign_keys.items()
    )
    dim_keys = union_all(
        tables[dimension].unpivot([], [key], "key_column", "key")
        for key, dimension in DIMENSION_BY_KEY.items()
    )
    fact_key_counts = fact_keys.groupBy(fact_keys.columns).agg(count("*").alias("uses"))
    dim_key_counts = dim_keys.groupBy(dim_keys.columns).agg(
        count("*").alias("definitions")
    )

    row_count = col("uses")
    has_key = col("key").isNotNull()
    match_count = col("definitions")
    counts = (
        fact_key_counts.join(dim_key_counts, ["key_column", "key"], "left")
        .groupBy("fact_name", "key_column")
        .agg(
            F.sum(row_count).alias("fact_rows"),
            F.sum(when(~has_key, row_count)).alias("null_keys"),
            F.sum(when(has_key & match_count.isNull(), row_count)).alias("unmatched"),
            F.sum(when(match_count > 1, row_count)).alias("ambiguous"),
        )
    )
    pairs = [(fact, key) for fact, keys in foreign_keys.items() for key in keys]
    expected_pairs = create_inline_table(
        counts.sparkSession, pairs, "fact_name string, key_column string"
    )
    return expected_pairs.join(counts, expected_pairs.columns, "left").fillna(0)


def diff_marts(old: Mart, new: Mart) -> DataFrame:
    """Return the applications and jobs that differ between two marts built from the same tables."""

    def join_versions(
        old_df: DataFrame, new_df: DataFrame, key_column: str, value_column: str
    ) -> DataFrame:
        def project_version(df: DataFrame, version: str) -> DataFrame:
            return df.filter(all_not_null(key_column)).select(
                col(key_column).alias("entity_id"),
                lit(True).alias(f"in_{version}"),
                col(value_column).cast("string").alias(f"{version}_value"),
            )

        return project_version(old_df, "old").join(
            project_version(new_df, "new"), "entity_id", "full"
        )

    in_both = col("in_old") & col("in_new")
    value_changed = ~col("old_value").eqNullSafe(col("new_value"))
    application_change_type = (
        when(col("in_new").isNull(), "application_removed")
        .when(col("in_old").isNull(), "application_added")
        .when(value_changed, "screen_pending_date")
    )
    applications = join_versions(
        old.milestones(),
        new.milestones(),
        "application_id",
        "date_application_screen_pending",
    )
    jobs = join_versions(
        old.jobs_with_status, new.jobs_with_status, "job_req_id", "job_req_status"
    )
    return (
        applications.withColumn("difference", application_change_type)
        .union(jobs.withColumn("difference", when(value_changed, "job_status")))
        .filter(all_not_null("difference"))
        .select(
            "difference",
            "entity_id",
            when(in_both, col("old_value")).alias("old_value"),
            when(in_both, col("new_value")).alias("new_value"),
        )
    )
