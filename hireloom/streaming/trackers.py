"""Stateful aggregations for the streaming jobs.

Events can arrive months late and must still be counted, so no watermark is used. Instead, state is
bounded per key, and each task pre-aggregates to one row per key before the state is updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    explode,
    floor,
    lit,
    trunc,
    unix_date,
    when,
)

from hireloom.functions.aggregates import any_flags, max_per_column, pivot_milestones
from hireloom.functions.columns import all_not_null
from hireloom.functions.dates import days_between
from hireloom.mart.entries import is_anonymized
from hireloom.mart.jobs import VERSION_ORDER
from hireloom.mart.vocabulary import MILESTONES, OFFER_ACCEPTED, VERBAL_OFFER
from hireloom.operators.ranking import dedupe_by_key
from hireloom.reports.statuses import EVENT, EVENT_ORDER, STATUS, with_status_rank

RESPONSE_DAYS = 14
WEEK_KEY = ["week_start", STATUS]
WEEK_SCHEMA = (
    "week_start date, application_status string, event_count bigint, last_batch bigint"
)


def latest_jobs(versions: DataFrame) -> DataFrame:
    """Return the latest version of each job and the number of rows seen for it."""
    rows_seen = count("*").alias("rows_seen")
    return dedupe_by_key(
        versions.filter(all_not_null("job_req_id")),
        ["job_req_id"],
        VERSION_ORDER,
        [rows_seen],
    )


def track_application_milestones(events: DataFrame) -> DataFrame:
    """Return each application's milestone dates and whether it was ever `anonymized`."""
    return (
        events.filter(all_not_null("application_id"))
        .groupBy("application_id")
        .agg(
            *pivot_milestones(STATUS, "created_date", MILESTONES),
            *max_per_column({"date_hire": "hired_on", "last_activity": "created_date"}),
            *any_flags({"anonymized": is_anonymized()}),
        )
    )


def current_status(events: DataFrame, alignment: DataFrame) -> DataFrame:
    """Return each application's latest status by event date, along with its first event date."""
    ranked_events = with_status_rank(
        events.select(EVENT).filter(all_not_null(*EVENT)), alignment
    )
    first_event_date = F.min("created_date").alias("first_event_date")
    return dedupe_by_key(
        ranked_events, ["application_id"], EVENT_ORDER, [first_event_date]
    ).select(
        "application_id",
        STATUS,
        "application_step",
        col("created_date").alias("status_date"),
        "first_event_date",
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit each distinct event once, in the first micro-batch that contains it.

    `dropDuplicates` would shuffle all duplicates of an event to one task. Instead, each row is
    tagged with its batch timestamp, and an event is new if its min and max timestamps are equal.
    """
    return (
        events.select(*EVENT, current_timestamp().alias("arrived"))
        .filter(all_not_null(*EVENT))
        .groupBy(EVENT)
        .agg((F.min("arrived") == F.max("arrived")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def update_weekly_counts(
    weekly_counts: DataFrame, events: DataFrame, batch_id: int
) -> DataFrame:
    """Return the weekly counts updated by a batch, skipping rows it was already applied to."""
    batch_counts = events.groupBy(
        trunc("created_date", "week").alias("week_start"), STATUS
    ).count()
    return (
        batch_counts.join(weekly_counts, WEEK_KEY, "left")
        .filter(~col("last_batch").eqNullSafe(batch_id))
        .select(
            *WEEK_KEY,
            (col("count") + coalesce("event_count", lit(0))).alias("event_count"),
            lit(batch_id).cast("bigint").alias("last_batch"),
        )
    )


def offer_responses(events: DataFrame, response_days: int = RESPONSE_DAYS) -> DataFrame:
    """Match each verbal offer to its application's first acceptance within `response_days`.

    A stream-stream join would not emit an unmatched offer until the watermark passed. Instead,
    events are grouped into buckets of `response_days + 1` days. Each bucket stores its own offer
    dates plus acceptance dates from itself and the next bucket: a few dozen dates at most.
    """
    is_offer = col(STATUS) == VERBAL_OFFER
    bucket = floor(unix_date("created_date") / (response_days + 1))
    buckets = when(is_offer, array(bucket)).otherwise(array(bucket - 1, bucket))
    bucketed_dates = (
        events.select(EVENT)
        .filter(all_not_null(*EVENT))
        .filter(col(STATUS).isin(VERBAL_OFFER, OFFER_ACCEPTED))
        .withColumn("span", explode(buckets))
        .groupBy("application_id", "span")
        .agg(
            collect_set(when(is_offer, col("created_date"))).alias("offers"),
            collect_set(when(~is_offer, col("created_date"))).alias("acceptances"),
        )
    )
    acceptances_in_window = F.filter(
        "acceptances",
        lambda accept_date: days_between("offer_date", accept_date).between(
            0, response_days
        ),
    )
    return (
        bucketed_dates.withColumn("offer_date", explode("offers"))
        .select(
            "application_id",
            "offer_date",
            array_min(acceptances_in_window).alias("accept_date"),
        )
        .withColumn("days_to_accept", days_between("offer_date", "accept_date"))
    )
