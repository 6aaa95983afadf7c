"""Record-level checks on staged data for orphaned IDs, value conflicts and out-of-order dates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from hireloom.functions.aggregates import any_flags, latest_value
from hireloom.functions.columns import all_not_null
from hireloom.functions.dates import days_between
from hireloom.mart.vocabulary import OFFER_STATUSES
from hireloom.operators.joins import anti_join, flag_matching, semi_join, lookup_join
from hireloom.operators.reshape import unpivot_events
from hireloom.sources.scratch import materialize

CANDIDATE_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email_address",
    "mobile_phone",
    "city",
    "state",
    "candidate_country_region",
    "ethnicity",
    "race",
    "gender",
    "are_you_a_veteran",
)

# A rule is violated when its first date is earlier than its second.
APPLICATION_DATE_RULES = {
    "event_before_application": ("created_date", "application_date"),
    "hire_before_application": ("hired_on", "application_date"),
    "start_before_hire": ("app_job_start_date", "hired_on"),
}
JOB_DATE_RULES = {
    "approved_before_created": ("approved_date", "date_created"),
    "closed_before_approved": ("closed_date", "approved_date"),
    "resumed_before_hold": (
        "requisition_taken_off_hold_date",
        "requisition_put_on_hold_date",
    ),
}


def find_orphaned_history(applicants: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count the orphaned history rows and applications for each job ID missing from `jobs`.

    The anti join is null-safe: as in a set difference, null is treated like any other ID.
    """
    applications = applicants.groupBy("job_req_id", "application_id").count()
    return (
        anti_join(applications, jobs, "job_req_id", nulls_match=True)
        .groupBy("job_req_id")
        .agg(
            F.sum("count").alias("history_rows"),
            count("application_id").alias("applications"),
        )
    )


def find_attribute_conflicts(applicants: DataFrame) -> DataFrame:
    """Return each candidate's conflicting attributes, with their maximum and latest values."""
    # Most candidates have a single distinct profile, so only unpivot those with more than one.
    profiles = materialize(
        applicants.filter(all_not_null("candidate_id"))
        .groupBy("candidate_id", *CANDIDATE_ATTRIBUTES)
        .agg(F.max("created_date").alias("last_seen")),
        "candidate-profiles",
    )
    multi_profile_candidates = (
        profiles.groupBy("candidate_id").count().filter(col("count") > 1)
    )
    profiles = semi_join(profiles, multi_profile_candidates, "candidate_id")
    attributes = {name: name for name in CANDIDATE_ATTRIBUTES}
    return (
        unpivot_events(
            profiles, ["candidate_id", "last_seen"], attributes, "attribute", "value"
        )
        .groupBy("candidate_id", "attribute", "value")
        .agg(F.max("last_seen").alias("last_seen"))
        .groupBy("candidate_id", "attribute")
        .agg(
            count("*").alias("distinct_values"),
            F.max("value").alias("greatest_value"),
            latest_value("value", "last_seen").alias("latest_value"),
        )
        .filter(col("distinct_values") > 1)
    )


def find_date_order_violations(
    df: DataFrame, entity: str, id_column: str, rules: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return the violating row count and the largest gap in days, per entity and violated rule."""
    gaps = {rule: days_between(*date_columns) for rule, date_columns in rules.items()}
    return (
        unpivot_events(df, [id_column], gaps, "rule_name", "days")
        .filter(col("days") > 0)
        .groupBy(
            lit(entity).alias("entity"), col(id_column).alias("entity_id"), "rule_name"
        )
        .agg(count("*").alias("bad_rows"), F.max("days").alias("worst_days"))
    )


def find_stale_current_statuses(applicants: DataFrame) -> DataFrame:
    """Return recorded current statuses that match none of the application's latest events.

    Deduplication uses the recorded status to choose survivors. `status_date` is the last date on
    which the application actually had that status, or null if it never did.
    """
    matches_current = col("application_status") == col("application_current_status")
    current_statuses = (
        applicants.filter(all_not_null("application_id"))
        .groupBy("application_id", "application_current_status")
        .agg(
            F.max(when(matches_current, col("created_date"))).alias("status_date"),
            F.max("created_date").alias("last_event_date"),
            *any_flags({"had_it": matches_current}),
        )
    )
    last_event_date = F.max("last_event_date").over(
        Window.partitionBy("application_id")
    )
    is_latest = col("had_it") & col("status_date").eqNullSafe(col("last_event_date"))
    return (
        current_statuses.withColumn("last_event_date", last_event_date)
        .filter(col("application_current_status").isNotNull() & ~is_latest)
        .drop("had_it")
    )


def find_offer_mismatches(offers: DataFrame, applicants: DataFrame) -> DataFrame:
    """Return offers that do not match the status history, with the reason in `problem`."""
    offer_keys = ["offer_id", "application_id", col("req_number").alias("job_req_id")]
    distinct_offers = offers.groupBy(offer_keys).agg(count("*").alias("revisions"))
    events = semi_join(applicants, offers, "application_id")
    applications = events.groupBy("application_id").agg(
        *any_flags({"had_offer": col("application_status").isin(*OFFER_STATUSES)})
    )
    flagged_offers = flag_matching(
        distinct_offers, events, ["application_id", "job_req_id"], "same_job"
    )
    mismatch_reason = (
        when(isnull("had_offer"), "unknown_application")
        .when(~col("same_job"), "other_job")
        .when(~col("had_offer"), "no_offer_event")
    )
    return (
        lookup_join(flagged_offers, applications, "application_id")
        .select(*distinct_offers.columns, mismatch_reason.alias("problem"))
        .filter(all_not_null("problem"))
    )
