"""Diagnostic views that apply individual rules to the jobs in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide
from pyspark.sql.types import StructType

from hireloom.functions.columns import alias_columns
from hireloom.functions.dates import days_between, days_open
from hireloom.functions.keys import seat_label, tenant_key
from hireloom.functions.labels import recode
from hireloom.functions.text import full_name
from hireloom.mart import facts
from hireloom.mart.dimensions import REQUISITION_SOURCES, dim_job_event
from hireloom.mart.jobs import MANUAL_STATUS, get_latest_versions, with_ageing
from hireloom.mart.model import open_mart
from hireloom.mart.schemas import MAX_TEXT_LENGTH
from hireloom.mart.tenants import with_customer_key
from hireloom.mart.vocabulary import POSITION_TYPES
from hireloom.operators.conform import conform, keys_as_hex
from hireloom.operators.joins import flag_matching
from hireloom.operators.seats import SEAT_NUMBER, expand_seats
from hireloom.settings import STORED_EXTRACT, Settings
from hireloom.sources.literals import generate_number_series
from hireloom.sources.scratch import materialize
from hireloom.sources.stores import open_output_store

JOB_ID_COLUMN = "job_req_id"
JOB_ID_SCHEMA = (
    "job_req_key binary, job_req_id string, crm_job_req_id string, job_title string"
)


def latest_job_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the output table with the latest version of each job and return it."""
    output_store = open_output_store(spark, output_dir, "jobs")
    output_store.write(
        get_latest_versions(open_mart(spark, data_dir).staged.jobs),
        "latest_job_versions",
    )
    return output_store.read("latest_job_versions")


def job_id_map(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return each job's surrogate key, IDs and title, conformed to the mart's declared types."""
    jobs = open_mart(spark, data_dir, settings).job_columns("job_title")
    keyed_jobs = jobs.withColumn(
        "job_req_key", tenant_key(JOB_ID_COLUMN, settings.tenant)
    )
    schema = StructType.fromDDL(JOB_ID_SCHEMA)
    return keys_as_hex(conform(keyed_jobs, schema, "job_id_map", MAX_TEXT_LENGTH))


def job_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's division, business unit and department, using the mart's column names."""
    target_columns = [
        "organizational_division_name",
        "business_unit_name",
        "department_name",
    ]
    column_mapping = {name: REQUISITION_SOURCES[name] for name in target_columns}
    return _load_jobs(spark, data_dir, *column_mapping.values()).select(
        JOB_ID_COLUMN, *alias_columns(column_mapping)
    )


def job_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's manually maintained status and its reported status."""
    return open_mart(spark, data_dir).jobs_with_status.select(
        JOB_ID_COLUMN, MANUAL_STATUS, "job_req_status"
    )


def job_versions_with_application_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each job version by whether the job has applications, which can cause it to close."""
    staged = open_mart(spark, data_dir).staged
    versions = staged.jobs.select(JOB_ID_COLUMN, "approved_date")
    return flag_matching(versions, staged.applicants, JOB_ID_COLUMN, "has_applications")


def job_position_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's requisition type and its reported position type."""
    position_type = recode("requisition_type", POSITION_TYPES, keep_others=True)
    return _load_jobs(spark, data_dir, "requisition_type").withColumn(
        "position_type", position_type
    )


def opening_justifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's free-text hiring reason and its reported justification."""
    return _load_jobs(spark, data_dir, "headcount_type", "job_opening_justification")


def job_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per job family, coalescing the two source columns that may contain it."""
    family_columns = ["job_function_type", "job_function_type_1"]
    family = coalesce(*family_columns).alias("job_family_group_name")
    return (
        _load_jobs(spark, data_dir, *family_columns)
        .groupBy(family)
        .agg(count("*").alias("jobs"))
    )


def job_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full names of each job's recruiter and hiring manager."""
    manager_columns = ["hiring_manager_first_name", "hiring_manager_last_name"]
    contact_columns = [
        "recruiter_name",
        full_name(*manager_columns).alias("hiring_manager_name"),
    ]
    return _load_jobs(spark, data_dir, "recruiter_name", *manager_columns).select(
        JOB_ID_COLUMN, *contact_columns
    )


def job_customers(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Join each job to the tenant's customer key. Duplicate tenant records fan out rows."""
    mart = open_mart(spark, data_dir, settings)
    return keys_as_hex(
        with_customer_key(
            mart.jobs.select(JOB_ID_COLUMN), mart.staged.customers, settings.tenant
        )
    )


def job_open_days(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return the number of days each open job has been open as of the reporting date."""
    elapsed_days = days_open("is_open", "date_job_opened", settings.as_of)
    jobs = open_mart(spark, data_dir, settings).job_columns(
        "is_open", "date_job_opened"
    )
    return jobs.select(JOB_ID_COLUMN, elapsed_days.alias("elapsed_days_job_open"))


def job_net_days(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return the number of days each open job has been open, excluding time on hold.

    The value is null for jobs without a completed hold, unless `missing_hold_as_zero` is enabled.
    """
    jobs = open_mart(spark, data_dir, settings).jobs
    jobs_with_ageing = with_ageing(
        jobs, settings.as_of, settings.rules.missing_hold_as_zero
    )
    return jobs_with_ageing.select(
        JOB_ID_COLUMN, col("elapsed_days_job_open_less_hold").alias("net_days")
    )


def job_revision_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's approval count, days from first to last approval, and average interval."""
    return (
        open_mart(spark, data_dir)
        .staged.jobs.groupBy(JOB_ID_COLUMN)
        .agg(
            count("approved_date").alias("approvals"),
            days_between(F.min("approved_date"), F.max("approved_date")).alias(
                "days_revised"
            ),
        )
        .withColumn(
            "days_per_revision", try_divide("days_revised", col("approvals") - 1)
        )
    )


def open_job_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return open jobs and their seat counts, with the reporting date as the snapshot date."""
    snapshot_date = lit(settings.as_of).alias("snapshot")
    jobs = open_mart(spark, data_dir, settings).job_columns("is_open", "seats")
    return jobs.filter("is_open").select(snapshot_date, JOB_ID_COLUMN, "seats")


def job_lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each job's non-null lifecycle dates into one row per event."""
    return facts.unpivot_job_events(
        _load_jobs(spark, data_dir, *facts.EVENT_JOB_COLUMNS)
    )


def job_event_counts(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return the job event dimension with the number of jobs that had each event."""
    counts = (
        job_lifecycle_events(spark, data_dir)
        .groupBy("event_name")
        .agg(count("*").alias("jobs"))
    )
    return (
        dim_job_event(spark, settings.tenant)
        .join(counts, "event_name", "left")
        .fillna(0)
    )


def job_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each job into one row per seat."""
    return expand_seats(_load_jobs(spark, data_dir, "seats"), "seats").select(
        JOB_ID_COLUMN, SEAT_NUMBER
    )


def opening_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seat with the job opening ID used in the seat inventory."""
    return job_seats(spark, data_dir).withColumn(
        "job_opening_id", seat_label(JOB_ID_COLUMN, SEAT_NUMBER)
    )


def seat_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seat's application and candidate IDs before the seat inventory hashes them."""
    mart = open_mart(spark, data_dir)
    rules = replace(mart.settings.rules, max_seats=None)
    seats = facts.assign_offers_to_seats(
        mart.entries, mart.survivors, mart.job_columns("seats"), rules
    )
    return seats.select(JOB_ID_COLUMN, SEAT_NUMBER, "application_id", "candidate_id")


def jobs_by_seat_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of jobs by seat count up to the maximum, filling gaps with zero."""
    counts = (
        _load_jobs(spark, data_dir, "seats")
        .groupBy("seats")
        .agg(count("*").alias("jobs"))
    )
    counts = materialize(counts, "seat-counts")
    seat_range = generate_number_series(
        spark, counts.agg(F.max("seats")).first()[0] or 0, "seats"
    )
    return seat_range.join(counts, "seats", "left").fillna(0)


def _load_jobs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return open_mart(spark, data_dir).job_columns(*columns)
