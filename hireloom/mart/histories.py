"""Aggregate the status history of each deduplicated application into one row.

An application's history is the aggregated events that share its id and application date. They are
grouped before the join to the deduplicated applications, so the join key is unique on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hireloom.functions.aggregates import max_per_column
from hireloom.functions.columns import is_true
from hireloom.functions.dates import calendar_date, days_between
from hireloom.mart import vocabulary as words
from hireloom.operators.joins import lookup_join
from hireloom.settings import CURRENT_RULES, MartRules

HISTORY_KEY = ["application_id", "application_date"]

# Maps each duration column to its end milestone. All durations start at the job's open date.
DURATIONS = {
    "elapsed_days_to_hire": "date_hire",
    "elapsed_days_to_hm_interview": "date_hm_interview",
    "elapsed_days_to_offer_accept": "date_verbal_offer_accept",
}

MILESTONE_COLUMNS = [
    "application_id",
    "candidate_id",
    "job_req_id",
    "date_application_created",
    *words.MILESTONES,
    "date_hire",
    "date_start",
    *DURATIONS,
]
OUTCOME_COLUMNS = [
    "application_id",
    "application_source_name",
    "application_source_type",
    "application_source_referral_name",
    "segmentation_application_source_category",
    "segmentation_application_source_specific_name",
    "application_current_step",
    "application_current_status",
    "application_disposition_reason",
    "is_application_dispositioned",
    "is_application_rejected",
    "is_application_rescinded",
    "is_application_withdrawn",
    "date_application_current_status",
    "date_application_dispositioned",
    "date_application_rejected",
    "date_application_withdrawn",
]


def filter_to_deduped_applications(
    history: DataFrame, deduped_apps: DataFrame
) -> DataFrame:
    """Filter raw or aggregated events to those that belong to `deduped_apps`."""
    return lookup_join(
        history, deduped_apps.select(HISTORY_KEY), HISTORY_KEY, "left_semi"
    )


def get_job_open_dates(jobs: DataFrame) -> DataFrame:
    """Return each job's open date, defined as its latest approval date."""
    open_date = calendar_date(F.max("approved_date"))
    return jobs.groupBy("job_req_id").agg(open_date.alias("date_job_opened"))


def aggregate_history(
    agg_events: DataFrame, deduped_apps: DataFrame, aggs: Sequence[Column]
) -> DataFrame:
    """Compute `aggs` and the last event date over each deduplicated application's history.

    The non-key columns of `deduped_apps` are appended with the prefix `survivor_`.
    """
    renames = {
        name: f"survivor_{name}"
        for name in deduped_apps.columns
        if name not in HISTORY_KEY
    }
    return (
        agg_events.groupBy(HISTORY_KEY)
        .agg(F.max("date_last_event").alias("date_last_event"), *aggs)
        .join(deduped_apps.withColumnsRenamed(renames), HISTORY_KEY)
    )


def milestones(
    agg_events: DataFrame,
    deduped_apps: DataFrame,
    jobs: DataFrame,
    rules: MartRules = CURRENT_RULES,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each deduplicated application's milestone dates and days elapsed from job opening.

    `extra_aggs` are additional aggregates over `agg_events`, computed in the same pass.
    """
    columns = [
        "candidate_id",
        "job_req_id",
        "date_job_opened",
        "date_hire",
        "date_start",
    ]
    max_columns = {name: name for name in (*columns, *words.MILESTONES)}
    if rules.screen_pending_repeats_screen:
        max_columns["date_application_screen_pending"] = "date_application_screen"
    enriched = lookup_join(agg_events, get_job_open_dates(jobs), "job_req_id")
    summary = aggregate_history(
        enriched, deduped_apps, [*max_per_column(max_columns), *extra_aggs]
    )
    durations = {
        name: days_between("date_job_opened", end) for name, end in DURATIONS.items()
    }
    return summary.withColumns(
        {"date_application_created": col("application_date"), **durations}
    )


def build_milestones_and_outcomes(
    agg_events: DataFrame,
    deduped_apps: DataFrame,
    jobs: DataFrame,
    source_segments: DataFrame,
    rules: MartRules = CURRENT_RULES,
) -> DataFrame:
    """Build the milestones, source and outcome of each deduplicated application."""
    segment_columns = {
        "segmentation_application_source_category": "std_map_broad_source_category",
        "segmentation_application_source_specific_name": "std_map_specific_source",
    }
    segments = source_segments.groupBy(
        col("ats_source_details").alias("source_details")
    ).agg(*max_per_column(segment_columns))
    columns = [
        "application_source_type",
        "application_source_referral_name",
        *segment_columns,
        "application_current_status",
        "greatest_status",
        "date_application_current_status",
    ]
    max_columns = {
        "application_source_name": "source_details",
        **{name: name for name in columns},
    }
    segmented = lookup_join(agg_events, segments, "source_details")
    summary = milestones(
        segmented, deduped_apps, jobs, rules, max_per_column(max_columns)
    )

    step = col("survivor_application_step_name")
    last_event_date = col("date_last_event")
    is_dispositioned = is_true(step.isin(*words.DISPOSITION_STEPS))
    is_rejected = step.eqNullSafe(words.REJECTED)
    is_withdrawn = step.eqNullSafe(words.WITHDRAWN)
    return summary.withColumns(
        {
            "application_current_step": step,
            "application_disposition_reason": when(
                is_dispositioned, col("greatest_status")
            ),
            "is_application_dispositioned": is_dispositioned,
            "is_application_rejected": is_rejected,
            "is_application_rescinded": step.eqNullSafe(words.RESCINDED),
            "is_application_withdrawn": is_withdrawn,
            "date_application_dispositioned": when(is_dispositioned, last_event_date),
            "date_application_rejected": when(is_rejected, last_event_date),
            "date_application_withdrawn": when(is_withdrawn, last_event_date),
        }
    )
