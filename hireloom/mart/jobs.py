"""Deduplicate job requisitions and derive their status, age and classification."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, least, lit, when

from hireloom.functions.aggregates import any_flags, pivot_milestones
from hireloom.functions.columns import any_of, is_true, alias_columns, all_not_null
from hireloom.functions.dates import (
    calendar_date,
    days_between,
    days_excluding_hold,
    days_open,
)
from hireloom.functions.labels import bucket_days, mask_when, recode, recode_pattern
from hireloom.functions.text import full_name
from hireloom.mart import vocabulary as words
from hireloom.operators.joins import (
    filter_at_or_above_rank,
    flag_matching,
    is_broadcastable,
    lookup_join,
)
from hireloom.operators.ranking import dedupe_by_key, dedupe_and_select
from hireloom.operators.seats import seat_count
from hireloom.settings import CURRENT_RULES, JobStatusRule, MartRules

# Sort columns that determine a job's latest version; the remaining columns break ties.
VERSION_ORDER = ("approved_date", "date_created")
MANUAL_STATUS = "job_req_status_manual_update"


def recruiter_name() -> Column:
    """Return the recruiter's full name in the format used by the team lookup table."""
    return full_name("recruiter_first_name", "recruiter_last_name")


def get_latest_versions(jobs: DataFrame) -> DataFrame:
    """Return the most recently approved version of each job, treating null ids as one job."""
    return dedupe_by_key(jobs, ["job_req_id"], VERSION_ORDER)


def dedupe_jobs(
    jobs: DataFrame, rules: MartRules = CURRENT_RULES, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each job, with the derived attributes that need no join.

    If `columns` is set, return only the id and those columns. The rest are pruned before the
    shuffle, unless the table is too small to justify the second pass this requires.
    """
    if columns and not is_broadcastable(jobs):
        versions = _with_attributes(jobs, rules)
        return dedupe_and_select(versions, ["job_req_id"], VERSION_ORDER, columns)
    latest = _with_attributes(get_latest_versions(jobs), rules)
    return latest.select("job_req_id", *columns) if columns else latest


def with_capped_seats(jobs: DataFrame, rules: MartRules) -> DataFrame:
    """Cap `seats` on deduplicated jobs at the seat inventory limit, `rules.max_seats`."""
    return jobs.withColumn("seats", least("seats", lit(rules.max_seats)))


def _with_attributes(jobs: DataFrame, rules: MartRules) -> DataFrame:
    is_evergreen = is_true(col("requisition_type").isin(*words.EVERGREEN_TYPES))
    justification_patterns = dict(words.JUSTIFICATION_PATTERNS)
    if rules.redeployment_is_replacement:
        justification_patterns |= words.REDEPLOYMENT_PATTERNS
    return jobs.withColumns(
        {
            "is_open": is_true(job_status(lit(False), rules.job_status) == words.OPEN),
            "seats": seat_count("number_of_openings"),
            "date_job_created": col("date_created"),
            "date_job_opened": calendar_date("approved_date"),
            "date_job_hold": col("requisition_put_on_hold_date"),
            "date_job_removed_hold": col("requisition_taken_off_hold_date"),
            "date_job_closed": col("closed_date"),
            "recruiter_name": recruiter_name(),
            "is_job_opening_evergreen": is_evergreen,
            "job_opening_justification": recode_pattern(
                "headcount_type", justification_patterns
            ),
            "job_opening_type": when(is_evergreen, "Evergreen").otherwise("Parent"),
        }
    )


def job_status(is_closed: Column, rule: JobStatusRule) -> Column:
    """Derive a job's reported status from its manual status.

    Active statuses are recoded and take precedence. Other jobs are closed if `is_closed`, and keep
    their manual status otherwise. The `MANUAL` rule always returns the manual status.
    """
    status = col(MANUAL_STATUS)
    if rule is JobStatusRule.MANUAL:
        return status
    return coalesce(
        recode(status, words.LIVE_JOB_STATUSES), when(is_closed, words.CLOSED), status
    )


def with_job_status(
    jobs: DataFrame, applicants: DataFrame, rule: JobStatusRule
) -> DataFrame:
    """Add `job_req_status` to deduplicated jobs."""
    if rule is JobStatusRule.ACCEPTED_OFFER:
        is_accepted = col("application_status") == words.OFFER_ACCEPTED
        applicants = applicants.filter(is_accepted & all_not_null("created_date"))
    closed_ids = applicants.select(col("job_req_id").alias("closed_id")).distinct()
    return (
        jobs.join(closed_ids, col("job_req_id") == col("closed_id"), "left")
        .withColumn("job_req_status", job_status(isnotnull("closed_id"), rule))
        .drop("closed_id")
    )


def with_ageing(
    jobs: DataFrame, as_of: date, missing_hold_as_zero: bool = False
) -> DataFrame:
    """Add days open, days on hold and ageing buckets to deduplicated jobs."""
    hold_days_col = "elapsed_days_job_in_hold_status"
    open_days_col = "elapsed_days_job_open"
    net_days_col = "elapsed_days_job_open_less_hold"
    # Lateral column aliases let later columns reuse earlier ones, so each is computed only once.
    columns = {
        hold_days_col: days_between("date_job_hold", "date_job_removed_hold"),
        open_days_col: days_open("is_open", "date_job_opened", as_of),
        f"{open_days_col}_group": bucket_days(open_days_col, words.AGE_BAND_BOUNDS),
        net_days_col: days_excluding_hold(
            open_days_col, hold_days_col, missing_hold_as_zero
        ),
        f"{net_days_col}_group": bucket_days(net_days_col, words.AGE_BAND_BOUNDS),
    }
    return jobs.select("*", *alias_columns(columns))


def with_classification(
    jobs: DataFrame, job_segments: DataFrame, states: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add standardized category, location and type columns to each job.

    Duplicate keys in a lookup table produce duplicate jobs; `lookup_duplicate_keys` reports them.
    """
    segments = job_segments.select(
        "job_title",
        *(
            col(f"std_map_job_{suffix}").alias(f"segmentation_job_{suffix}")
            for suffix in (
                "category_major",
                "category_minor",
                "category_specific",
                "level",
            )
        ),
    )
    for lookup in (
        segments,
        states.select("state_province_other", "job_state_name"),
        countries.select(
            "job_location_country", col("job_country").alias("job_country_name")
        ),
    ):
        jobs = lookup_join(jobs, lookup, lookup.columns[0])
    has_states = any_of(
        map(col("state_province_other").startswith, words.STATE_COUNTRIES)
    )
    return jobs.withColumns(
        {
            "job_posting_title": col("job_title"),
            "job_state_province_name": mask_when("job_state_name", ~has_states),
            "job_position_type": recode(
                "requisition_type", words.POSITION_TYPES, keep_others=True
            ),
            "job_overtime_compensation_type": recode(
                "flsa_status_us_only", words.OVERTIME_TYPES, keep_others=True
            ),
            "job_family_group_name": coalesce(
                "job_function_type", "job_function_type_1"
            ),
        }
    )


def latest_acceptance_aggs(output_col: str) -> list[Column]:
    """Return the aggregate expression for a group's latest offer acceptance date."""
    return pivot_milestones(
        "application_status", "created_date", {output_col: words.OFFER_ACCEPTED}
    )


def summarize_offers(applicants: DataFrame, alignment: DataFrame) -> DataFrame:
    """Summarize the status history by job id.

    Returns the latest offer acceptance date and whether any application was dispositioned.
    """
    dispositions = alignment.filter(
        col("application_step_name").isin(*words.DISPOSITION_STEPS)
    ).select(col("ats_application_status").alias("application_current_status"))
    return (
        flag_matching(applicants, dispositions, "application_current_status", "ended")
        .groupBy("job_req_id")
        .agg(
            *latest_acceptance_aggs("date_verbal_offer_accept"),
            *any_flags({"is_application_dispositioned": col("ended")}),
        )
    )


def get_accepted_statuses(alignment: DataFrame) -> DataFrame:
    """Return the statuses ranked at or above an accepted offer, excluding dispositions."""
    is_accepted = col("ats_application_status") == words.OFFER_ACCEPTED
    return (
        filter_at_or_above_rank(alignment, "application_status_rank", is_accepted)
        .filter(col("application_disposition_type").isNull())
        .select(col("ats_application_status").alias("application_status"))
    )


def count_offer_accepts(deduped_apps: DataFrame, alignment: DataFrame) -> DataFrame:
    """Count deduplicated applications per job whose last event is an accepted offer or beyond."""
    accepted = lookup_join(
        deduped_apps, get_accepted_statuses(alignment), "application_status", "inner"
    )
    return accepted.groupBy("job_req_id").agg(count("*").alias("total_offer_accepts"))
