"""Incrementally merge a new extract into the stored jobs and status history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from hireloom.functions.columns import all_not_null
from hireloom.mart.jobs import get_latest_versions
from hireloom.operators.joins import semi_join
from hireloom.operators.sieve import distinct_rows
from hireloom.settings import NEW_EXTRACT, Settings
from hireloom.sources.keyed import KeyedTable
from hireloom.sources.scratch import materialize, temporary_folder
from hireloom.sources.stores import open_store, open_output_store
from hireloom.staging.loading import TENANT_COLUMN, stage_extract


def merge_jobs(table: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    """Upsert staged job versions into the latest-jobs table and return the action per job ID.

    A version approved before the stored one is stale and is ignored. Jobs are never deleted.
    """
    comparison_struct = struct(
        *(name for name in incoming_df.columns if name != TENANT_COLUMN)
    )
    matched_df = semi_join(table.read(), incoming_df, "job_req_id")
    stored_df = matched_df.select("job_req_id", comparison_struct.alias("stored"))
    # Compare as structs so that a null date sorts first instead of making the result null.
    is_stale = struct("approved_date") < struct("stored.approved_date")
    merge_action = (
        when(col("stored").isNull(), "inserted")
        .when(is_stale, "stale")
        .when(comparison_struct == col("stored"), "unchanged")
        .otherwise("updated")
    )
    classified_df = materialize(
        get_latest_versions(incoming_df.filter(all_not_null("job_req_id")))
        .join(stored_df, "job_req_id", "left")
        .select(*incoming_df.columns, merge_action.alias("merge_action")),
        "job-changes",
    )
    table.merge(
        classified_df.filter("merge_action IN ('inserted', 'updated')").drop(
            "merge_action"
        )
    )
    return classified_df.select("job_req_id", "merge_action")


def store_history(table: KeyedTable, events_df: DataFrame) -> None:
    """Initialize a history table, keyed by application, with deduplicated status events."""
    table.replace(distinct_rows(events_df))


def merge_history(table: KeyedTable, incoming_df: DataFrame) -> None:
    """Replace the stored events of every application present in `incoming_df`.

    Events with a null application ID belong to no history, so they accumulate across merges.
    """
    null_key_df = table.read().filter(col("application_id").isNull())
    with temporary_folder(table.spark, "merge") as temp_dir:
        events_df = materialize(
            incoming_df.unionByName(null_key_df), "events", temp_dir
        )
        table.merge(distinct_rows(events_df))


def compare_histories(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Diff each incoming application's status and events against the stored history."""
    event_keys = ["application_id", "application_status", "created_date"]
    columns = [*event_keys, col("application_current_status").alias("status")]
    new_df = incoming_df.select(*columns, lit(True).alias("is_new")).filter(
        all_not_null("application_id")
    )
    old_df = stored_df.select(*columns, lit(False).alias("is_new"))

    is_new = col("is_new")
    in_old = col("in_old")
    in_new = col("in_new")
    applications_df = (
        semi_join(old_df, new_df, "application_id")
        .unionByName(new_df)
        .groupBy(event_keys)
        .agg(
            bool_or(~is_new).alias("in_old"),
            bool_or(is_new).alias("in_new"),
            F.max(when(~is_new, col("status"))).alias("old_status"),
            F.max(when(is_new, col("status"))).alias("new_status"),
        )
        .groupBy("application_id")
        .agg(
            bool_or(in_old).alias("was_stored"),
            F.max("old_status").alias("old_status"),
            F.max("new_status").alias("new_status"),
            count_if(~in_old).alias("added_events"),
            count_if(~in_new).alias("removed_events"),
        )
    )
    change_kind = (
        when(~col("was_stored"), "new")
        .when(~col("old_status").eqNullSafe(col("new_status")), "status_changed")
        .when(col("added_events") + col("removed_events") > 0, "history_changed")
        .otherwise("unchanged")
    )
    diff_columns = ["old_status", "new_status", "added_events", "removed_events"]
    return applications_df.select(
        "application_id", change_kind.alias("change_kind"), *diff_columns
    )


def upsert_jobs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = NEW_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the raw jobs extract and return the latest-jobs table with each job's merge action.

    The first run in `output_dir` initializes the table from the typed jobs.
    """
    source = open_store(spark, data_dir)
    target = open_output_store(spark, output_dir, "merge")
    table = KeyedTable(spark, target.location("latest_jobs"), ["job_req_id"])
    if not table.exists():
        table.replace(
            get_latest_versions(
                source.read("jobs_typed").filter(all_not_null("job_req_id"))
            )
        )
    actions_df = merge_jobs(
        table, stage_extract(source, "jobs_untyped", settings.tenant)
    )
    merged_df = table.read()
    return merged_df.join(actions_df, "job_req_id", "left").select(
        *merged_df.columns,
        coalesce("merge_action", lit("untouched")).alias("merge_action")
    )


def merge_application_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = NEW_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the raw applicants extract into the stored status history and return the result.

    The first run in `output_dir` initializes the history from the typed applicants.
    """
    source = open_store(spark, data_dir)
    target = open_output_store(spark, output_dir, "merge")
    table = KeyedTable(
        spark, target.location("application_history"), ["application_id"]
    )
    if not table.exists():
        store_history(table, source.read("applicants_typed"))
    merge_history(table, stage_extract(source, "applicants_untyped", settings.tenant))
    return table.read()


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes a merge would make for each application in the raw applicants extract."""
    source = open_store(spark, data_dir)
    incoming_df = stage_extract(source, "applicants_untyped", NEW_EXTRACT.tenant)
    return compare_histories(source.read("applicants_typed"), incoming_df)
