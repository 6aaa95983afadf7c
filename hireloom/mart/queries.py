"""Named queries that build mart tables and intermediate results from the staged tables.

A query named after a dimension or fact overwrites that table in `output_dir` (by default a new
directory in the shared scratch space) and returns the written rows with keys as hex strings.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hireloom.functions.columns import all_not_null
from hireloom.mart import jobs
from hireloom.mart.facts import assign_offers_to_seats
from hireloom.mart.histories import MILESTONE_COLUMNS, OUTCOME_COLUMNS
from hireloom.mart.model import Mart, open_mart
from hireloom.mart.versions import join_job_version_as_of, build_version_history
from hireloom.operators.conform import keys_as_hex
from hireloom.settings import STORED_EXTRACT, JobStatusRule, Settings
from hireloom.sources.stores import open_output_store

JOB_DATES = [
    "date_job_created",
    "date_job_opened",
    "date_job_hold",
    "date_job_removed_hold",
    "date_job_closed",
]


def dedupe_applications(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Keep one application per candidate and job, excluding orphaned, anonymized or undated ones.

    Candidates can apply to the same job twice, and counting both would inflate funnel metrics. The
    active application with the highest status rank is kept; ties go to the most recent.
    """
    return open_mart(spark, data_dir, settings).survivors


def application_milestones(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return each deduplicated application's milestone dates and days elapsed from job opening.

    A status reached more than once uses its latest date. Durations are in calendar days, and are
    negative if the job was re-approved after the milestone.
    """
    return open_mart(spark, data_dir, settings).milestones().select(MILESTONE_COLUMNS)


def application_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return the source, current status and disposition of each deduplicated application.

    The flags are derived from the current step and are never null. The disposition reason is the
    alphabetically last status in the history, not the most recent.
    """
    return open_mart(spark, data_dir, settings).applications().select(OUTCOME_COLUMNS)


def dedupe_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return each job's most recently approved version, with its status and derived attributes."""
    return open_mart(spark, data_dir, settings).jobs_with_status


def job_ageing(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return each job's days open and days on hold as of the reporting date.

    Only open jobs have an age. The net age subtracts a hold that has both a start and an end date.
    """
    mart = open_mart(spark, data_dir, settings)
    latest_jobs = mart.job_columns("is_open", *JOB_DATES, with_status=True)
    job_dates = latest_jobs.select(
        "job_req_id", "job_req_status", "is_open", *JOB_DATES
    )
    job_ages = jobs.with_ageing(
        job_dates, settings.as_of, settings.rules.missing_hold_as_zero
    )
    return job_ages.drop("is_open")


def job_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's standard category, location and types from the manual lookup tables."""
    mart = open_mart(spark, data_dir)
    lookups = mart.staged.job_segments, mart.staged.states, mart.staged.countries
    return jobs.with_classification(mart.jobs, *lookups).select(
        "job_req_id",
        "job_posting_title",
        "segmentation_job_category_major",
        "segmentation_job_category_minor",
        "segmentation_job_category_specific",
        "segmentation_job_level",
        "job_state_province_name",
        "job_country_name",
        "job_position_type",
        "job_overtime_compensation_type",
        "job_family_group_name",
    )


def job_offer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest offer acceptance and whether any application was dispositioned."""
    staged = open_mart(spark, data_dir).staged
    return jobs.summarize_offers(staged.applicants, staged.alignment)


def offer_accepts_per_job(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Count the deduplicated applications per job that are at or beyond an accepted offer.

    The rank threshold comes from the status alignment table, so the query fails if that table has
    conflicting ranks for an accepted offer.
    """
    mart = open_mart(spark, data_dir, settings)
    return jobs.count_offer_accepts(mart.survivors, mart.staged.alignment)


def job_status_by_accepted_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's default status with a strict one that needs an accepted offer to close."""
    mart = open_mart(spark, data_dir)
    application_summary = mart.staged.applicants.groupBy("job_req_id").agg(
        lit(True).alias("has_applications"),
        *jobs.latest_acceptance_aggs("date_offer_accepted")
    )
    default_status = jobs.job_status(
        col("has_applications"), JobStatusRule.ANY_APPLICATION
    )
    strict_status = jobs.job_status(
        col("date_offer_accepted").isNotNull(), JobStatusRule.ACCEPTED_OFFER
    )
    return (
        mart.jobs.filter(all_not_null("job_req_id"))
        .join(application_summary, "job_req_id", "left")
        .select(
            "job_req_id",
            default_status.alias("job_req_status"),
            strict_status.alias("strict_status"),
            "date_offer_accepted",
            (~default_status.eqNullSafe(strict_status)).alias("differs"),
        )
    )


def job_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every approved version of each job with its validity interval."""
    return build_version_history(open_mart(spark, data_dir).staged.jobs)


def applications_as_of_job_version(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Join deduplicated applications to the job version and recruiter as of application date."""
    mart = open_mart(spark, data_dir, settings)
    return join_job_version_as_of(mart.survivors, mart.staged.jobs)


def seat_fill_per_application(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return every seat of every job, assigning exactly one to each application with an offer."""
    mart = open_mart(spark, data_dir, settings)
    rules = replace(settings.rules, one_seat_per_application=True)
    jobs_with_id = mart.job_columns("seats").filter(all_not_null("job_req_id"))
    return assign_offers_to_seats(
        mart.entries, mart.survivors, jobs_with_id, rules
    ).select(
        "job_req_id",
        col("seat_number").cast("int"),
        "application_id",
        "candidate_id",
        col("application_date").alias("fill_date"),
    )


def dim_applicant(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STORED_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the applicant dimension: one row per candidate."""
    return _rebuild_table(
        "dim_applicant", open_mart(spark, data_dir, settings), output_dir
    )


def dim_application_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STORED_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the status dimension: one row per row of the status alignment table."""
    return _rebuild_table(
        "dim_application_status", open_mart(spark, data_dir, settings), output_dir
    )


def dim_job_requisition(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STORED_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the requisition dimension: each job with its location, organisation and age."""
    return _rebuild_table(
        "dim_job_requisition", open_mart(spark, data_dir, settings), output_dir
    )


def dim_recruiter(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STORED_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the recruiter dimension: each recruiter of a current job, with their team."""
    return _rebuild_table(
        "dim_recruiter", open_mart(spark, data_dir, settings), output_dir
    )


def fact_applications(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STORED_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the application fact: source, outcome and milestones per deduplicated application."""
    return _rebuild_table(
        "fact_applications", open_mart(spark, data_dir, settings), output_dir
    )


def fact_job_requisition_transactions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STORED_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the requisition event fact: one row per job and dated lifecycle event."""
    mart = open_mart(spark, data_dir, settings)
    return _rebuild_table("fact_job_requisition_transactions", mart, output_dir)


def fact_recruitment_transactions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STORED_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the recruitment fact: each deduplicated application with its current status."""
    mart = open_mart(spark, data_dir, settings)
    return _rebuild_table("fact_recruitment_transactions", mart, output_dir)


def fact_job_opening(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STORED_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the seat inventory: each opening of each job, with the offer that fills it."""
    return _rebuild_table(
        "fact_job_opening", open_mart(spark, data_dir, settings), output_dir
    )


def _rebuild_table(name: str, mart: Mart, output_dir: str | None) -> DataFrame:
    output_store = open_output_store(mart.spark, output_dir, "mart")
    output_store.write(mart.table(name), name)
    return keys_as_hex(output_store.read(name))
