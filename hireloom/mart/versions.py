"""Build the job version history (SCD Type 2) and look up the version effective on a given date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, isnull, lit, struct, when

from hireloom.functions.columns import is_true, all_not_null
from hireloom.functions.dates import calendar_date
from hireloom.mart.jobs import (
    MANUAL_STATUS,
    VERSION_ORDER,
    get_latest_versions,
    recruiter_name,
)
from hireloom.operators.joins import interval_join, lookup_join
from hireloom.operators.numbering import number_within
from hireloom.operators.ranking import dedupe_by_key
from hireloom.sources.scratch import materialize


def build_version_history(jobs: DataFrame) -> DataFrame:
    """Return every approved version of each job with its validity interval."""
    keys = ["job_req_id", "approved_date"]
    versions = dedupe_by_key(
        jobs.filter(all_not_null(*keys)), keys, VERSION_ORDER[1:]
    ).select(
        "job_req_id",
        col("approved_date").alias("valid_from"),
        MANUAL_STATUS,
        "number_of_openings",
        recruiter_name().alias("recruiter_name"),
    )
    numbered_versions = number_within(
        versions,
        ["job_req_id"],
        [asc("valid_from")],
        "version_number",
        following="valid_from",
    )
    return numbered_versions.select(
        "job_req_id",
        col("version_number").cast("int"),
        "valid_from",
        col("next_valid_from").alias("valid_to"),
        col("next_valid_from").isNull().alias("is_current"),
        MANUAL_STATUS,
        "number_of_openings",
        "recruiter_name",
    )


def join_job_version_as_of(deduped_apps: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join each application to its job's version and recruiter as of the application date.

    A version is effective from the start of its approval date. Historical versions are matched by
    an interval join; the current version is open-ended and is joined on the job id alone.
    `handed_over` flags that the job has since been reassigned to another recruiter.
    """
    versions = materialize(build_version_history(jobs), "job-versions").select(
        "job_req_id",
        calendar_date("valid_from").alias("first_day"),
        calendar_date("valid_to").alias("replaced_on"),
        struct("version_number", "recruiter_name").alias("version"),
    )
    applications = deduped_apps.filter(all_not_null("application_id"))
    applications = interval_join(
        applications,
        versions,
        "job_req_id",
        "application_date",
        "first_day",
        "replaced_on",
    )
    applications = lookup_join(
        applications, _get_current_versions(versions, jobs), "job_req_id"
    )

    in_current_version = col("current_since") <= col("application_date")
    as_of_version = when(in_current_version, col("current")).otherwise(col("version"))
    as_of_recruiter = as_of_version["recruiter_name"]
    current_recruiter = col("current.recruiter_name")
    return applications.select(
        "application_id",
        "job_req_id",
        "application_date",
        as_of_version["version_number"].alias("version_number"),
        as_of_recruiter.alias("recruiter_name"),
        current_recruiter.alias("current_recruiter_name"),
        is_true(as_of_recruiter != current_recruiter).alias("handed_over"),
    )


def _get_current_versions(versions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each job's current version.

    A job that was never approved falls back to its latest draft, with a null effective date.
    """
    draft = struct(
        lit(None).alias("version_number"), recruiter_name().alias("recruiter_name")
    )
    latest_drafts = get_latest_versions(jobs.filter(isnull("approved_date")))
    current_and_drafts = versions.filter(isnull("replaced_on")).unionByName(
        latest_drafts.select("job_req_id", draft.alias("version")),
        allowMissingColumns=True,
    )
    return dedupe_by_key(current_and_drafts, ["job_req_id"], ["first_day"]).select(
        "job_req_id",
        col("first_day").alias("current_since"),
        col("version").alias("current"),
    )
