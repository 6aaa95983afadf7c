"""Diagnostic views that apply individual rules to the status history in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull

from hireloom.functions.aggregates import any_flags, max_per_column, pivot_milestones
from hireloom.functions.columns import any_of, is_true, all_not_null
from hireloom.functions.dates import date_key, days_between
from hireloom.functions.keys import hashed_id, tenant_key
from hireloom.functions.labels import bucket_days
from hireloom.mart import vocabulary as words
from hireloom.mart.applications import CURRENT_STATUS, RANKER, get_status_rankings
from hireloom.mart.entries import is_anonymized
from hireloom.mart.histories import filter_to_deduped_applications
from hireloom.mart.jobs import get_accepted_statuses
from hireloom.mart.model import open_mart
from hireloom.operators.joins import exclude_flagged, semi_join, lookup_join
from hireloom.operators.numbering import number_within
from hireloom.operators.ranking import dedupe_by_key, dedupe_by_key_sets
from hireloom.reports.statuses import EVENT, STATUS
from hireloom.settings import STORED_EXTRACT, Settings
from hireloom.sources.scratch import materialize

APPLICATION_KEY = ["application_id", "candidate_id", "job_req_id", "application_date"]


def status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the application ID, status and event date from the status history."""
    return _load_status_history(spark, data_dir).select(EVENT)


def dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a non-null application date."""
    return (
        _load_status_history(spark, data_dir)
        .filter(all_not_null("application_date"))
        .select(EVENT)
    )


def events_with_known_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose job exists in the jobs extract."""
    staged = open_mart(spark, data_dir).staged
    return semi_join(staged.applicants, staged.jobs, "job_req_id").select(EVENT)


def events_not_anonymized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for applications that have no anonymized rows."""
    filtered_events = exclude_flagged(
        _load_status_history(spark, data_dir), "application_id", is_anonymized()
    )
    return filtered_events.select(EVENT)


def retained_application_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for the deduplicated applications that feed the application facts."""
    mart = open_mart(spark, data_dir)
    return filter_to_deduped_applications(
        mart.staged.applicants, mart.survivors
    ).select(EVENT)


def events_past_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events ranked at or above offer acceptance that do not end the application."""
    staged = open_mart(spark, data_dir).staged
    accepted_statuses = get_accepted_statuses(staged.alignment)
    return semi_join(staged.applicants, accepted_statuses, STATUS).select(EVENT)


def offers_without_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer events whose hire date is null or stale (earlier than the application date)."""
    not_hired = isnull("hired_on") | (col("hired_on") < col("application_date"))
    is_offer = col(STATUS).isin(*words.OFFER_STATUSES)
    return (
        _load_status_history(spark, data_dir).filter(is_offer & not_hired).select(EVENT)
    )


def erasure_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a PII erasure marker (case-insensitive); flag those the mart detects."""
    has_marker = any_of(
        col(name).ilike(f"%{words.ANONYMIZED}%") for name in words.PERSONAL_COLUMNS
    )
    anonymized_flag = is_true(is_anonymized()).alias("is_anonymized")
    return (
        _load_status_history(spark, data_dir)
        .filter(has_marker)
        .select(*EVENT, anonymized_flag)
    )


def event_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its deduplication rank, which is blank once the application ends."""
    staged = open_mart(spark, data_dir).staged
    ranked_events = lookup_join(
        staged.applicants, get_status_rankings(staged.alignment), CURRENT_STATUS
    )
    return ranked_events.select(*EVENT, RANKER)


def events_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its step and source category. Duplicate lookup keys fan out rows."""
    staged = open_mart(spark, data_dir).staged
    steps = staged.alignment.withColumnRenamed("ats_application_status", STATUS)
    sources = staged.source_segments.withColumnRenamed(
        "ats_source_details", "source_details"
    )
    events = lookup_join(
        lookup_join(staged.applicants, steps, STATUS), sources, "source_details"
    )
    return events.select(
        *EVENT, "application_step_name", "std_map_broad_source_category"
    )


def event_keys(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return each event with the mart's surrogate keys for its application and candidate."""
    return _load_status_history(spark, data_dir).select(
        *EVENT,
        tenant_key("application_id", settings.tenant).alias("application_key"),
        tenant_key("candidate_id", settings.tenant).alias("applicant_key"),
    )


def hashed_application_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each application ID to the hashed ID used in the seat inventory."""
    application_ids = (
        _load_status_history(spark, data_dir).select("application_id").distinct()
    )
    return application_ids.withColumn("hashed_id", hashed_id("application_id"))


def event_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the number of calendar days since the application date."""
    elapsed_days = days_between("application_date", "created_date")
    return _load_status_history(spark, data_dir).select(
        *EVENT, elapsed_days.alias("days_since_applying")
    )


def event_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by status and bucketed days since the application date."""
    band = bucket_days("days_since_applying", words.AGE_BAND_BOUNDS).alias("band")
    return (
        event_delays(spark, data_dir)
        .groupBy(STATUS, band)
        .agg(count("*").alias("events"))
    )


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day, using the same date key as the fact tables."""
    event_date_key = date_key("created_date").alias("date_key")
    return (
        _load_status_history(spark, data_dir)
        .groupBy(event_date_key)
        .agg(count("*").alias("events"))
    )


def last_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each application."""
    return dedupe_by_key(
        status_events(spark, data_dir), ["application_id"], ["created_date"]
    )


def unfiltered_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return milestone dates for all applications, including those the mart filters out."""
    milestones = pivot_milestones(STATUS, "created_date", words.MILESTONES)
    return (
        _load_status_history(spark, data_dir).groupBy("application_id").agg(*milestones)
    )


def application_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each application has any internal, offer or anonymized rows."""
    conditions = {
        "is_internal": col("is_internal") == "Yes",
        "had_offer": col(STATUS).isin(*words.OFFER_STATUSES),
        "is_anonymized": is_anonymized(),
    }
    return (
        _load_status_history(spark, data_dir)
        .groupBy("application_id")
        .agg(*any_flags(conditions))
    )


def candidate_last_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's latest application, event and hire dates, computed independently."""
    date_columns = {
        "last_applied": "application_date",
        "last_event": "created_date",
        "hired": "hired_on",
    }
    return (
        _load_status_history(spark, data_dir)
        .groupBy("candidate_id")
        .agg(*max_per_column(date_columns))
    )


def candidate_job_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct candidate-job pairs. Deduplication keeps at most one application per pair."""
    return (
        _load_status_history(spark, data_dir)
        .select("candidate_id", "job_req_id")
        .distinct()
    )


def latest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate applications per candidate and job, ranking by recency alone."""
    key_sets = [["application_id"], ["candidate_id", "job_req_id"]]
    applications = _load_status_history(spark, data_dir).select(APPLICATION_KEY)
    return dedupe_by_key_sets(applications, key_sets, ["application_date"])


def ranked_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each job's deduplicated applications in seat assignment order, newest first."""
    deduped_applications = materialize(
        open_mart(spark, data_dir).survivors.select(APPLICATION_KEY), "survivors"
    )
    order_by = [desc("application_date"), desc("application_id")]
    return number_within(deduped_applications, ["job_req_id"], order_by, "place")


def retained_application_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's count and share of deduplicated applications, to show data skew."""
    grouped_by_job = open_mart(spark, data_dir).survivors.groupBy("job_req_id")
    counts = materialize(
        grouped_by_job.agg(count("*").alias("survivors")), "survivors-per-job"
    )
    return counts.withColumn(
        "share", col("survivors") / counts.agg(F.sum("survivors")).scalar()
    )


def _load_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_mart(spark, data_dir).staged.applicants
