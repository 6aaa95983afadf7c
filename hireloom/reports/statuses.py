"""Reports on application status history and transitions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    isnull,
    least,
    lit,
    months_between,
    percentile_approx,
    sequence,
    struct,
    trunc,
    when,
)

from hireloom.functions.columns import all_not_null
from hireloom.functions.dates import days_between
from hireloom.mart.vocabulary import HIRED
from hireloom.operators.joins import anti_join, lookup_join
from hireloom.operators.markov import hitting_probabilities
from hireloom.operators.numbering import number_within
from hireloom.sources.scratch import materialize

STATUS = "application_status"
EVENT = ["application_id", STATUS, "created_date"]

# Sort order for an application's events. Within a day, unranked statuses sort last.
EVENT_ORDER = ["created_date", "is_unranked", "status_rank", STATUS]

DURATION_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
QUANTILE_RANK_ERROR = 0.001


def with_status_rank(events: DataFrame, alignment: DataFrame) -> DataFrame:
    """Add the `EVENT_ORDER` sort columns and the application step to batch or streaming events."""
    statuses = alignment.groupBy(col("ats_application_status").alias(STATUS)).agg(
        F.max("application_status_rank").alias("status_rank"),
        F.max("application_step_name").alias("application_step"),
    )
    return lookup_join(events, statuses, STATUS).withColumn(
        "is_unranked", isnull("status_rank")
    )


def build_status_intervals(applicants: DataFrame, alignment: DataFrame) -> DataFrame:
    """Build each application's status intervals, with the next status and the duration in days.

    Events are deduplicated, and each application's last interval is open-ended.
    """
    ranked = with_status_rank(
        applicants.select(EVENT).filter(all_not_null(*EVENT)), alignment
    )
    events = ranked.select("application_id", struct(EVENT_ORDER).alias("event"))
    numbered_events = number_within(
        events,
        ["application_id"],
        [asc("event")],
        "step",
        following="event",
        distinct=True,
    )
    return numbered_events.select(
        "application_id",
        col("step").cast("int").alias("step_number"),
        "event.application_status",
        "event.created_date",
        col("next_event.application_status").alias("next_status"),
        col("next_event.created_date").alias("left_date"),
    ).withColumn("days_in_status", days_between("created_date", "left_date"))


def filter_active_statuses(df: DataFrame, alignment: DataFrame) -> DataFrame:
    """Drop rows with a terminal status: hired, or any status with a disposition type."""
    terminal_statuses = alignment.filter(all_not_null("application_disposition_type"))
    terminal_statuses = terminal_statuses.select(
        col("ats_application_status").alias(STATUS)
    )
    return anti_join(df.filter(col(STATUS) != HIRED), terminal_statuses, STATUS)


def count_transitions(intervals: DataFrame) -> DataFrame:
    """Count intervals by status and next status, which is null for open-ended intervals."""
    return intervals.groupBy(STATUS, "next_status").agg(
        count("*").alias("transitions"), avg("days_in_status").alias("mean_days")
    )


def build_transition_matrix(transitions: DataFrame) -> DataFrame:
    """Return each transition's count and its share of all transitions from the same status."""
    share = col("transitions") / F.sum("transitions").over(Window.partitionBy(STATUS))
    return transitions.filter(all_not_null("next_status")).select(
        STATUS, "next_status", "transitions", share.alias("share"), "mean_days"
    )


def estimate_hire_probabilities(
    intervals: DataFrame, alignment: DataFrame
) -> DataFrame:
    """Estimate each status's hire probability and expected hires from its current applications."""
    transitions = materialize(count_transitions(intervals), "status-moves")
    chain = filter_active_statuses(
        build_transition_matrix(transitions), alignment
    ).withColumnsRenamed({STATUS: "state", "next_status": "next_state"})
    probabilities = hitting_probabilities(chain, HIRED).toDF(STATUS, "hire_probability")
    current_count = when(isnull("next_status"), col("transitions")).otherwise(0)
    expected_hires = col("applications") * col("hire_probability")
    return (
        transitions.groupBy(STATUS)
        .agg(F.sum(current_count).alias("applications"))
        .join(probabilities, STATUS, "left")
        .fillna(0.0, ["hire_probability"])
        .select(
            STATUS,
            "hire_probability",
            "applications",
            expected_hires.alias("expected_hires"),
        )
    )


def compute_month_end_backlog(
    intervals: DataFrame, alignment: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the applications in each active status at each month end of a period."""
    start = F.last_day(greatest("created_date", lit(first_day)))
    end = least(date_sub("left_date", 1), lit(last_day))
    # Add a day before truncating, so the last month counts only when `end` is a month end.
    month_count = months_between(
        trunc(date_add(end, 1), "month"), trunc(start, "month")
    )
    offsets = sequence(lit(0), month_count.cast("int") - 1)
    return (
        filter_active_statuses(intervals, alignment)
        .filter(start <= end)
        .withColumn("offset", explode(offsets))
        .withColumn("month_end", F.last_day(add_months(start, "offset")))
        .groupBy("month_end", STATUS)
        .agg(
            count("*").alias("applications"),
            avg(days_between("created_date", "month_end")).alias("mean_wait_days"),
        )
    )


def estimate_duration_quantiles(intervals: DataFrame) -> DataFrame:
    """Estimate duration quantiles of completed intervals per status, with a bounded-size sketch."""
    accuracy = int(1 / QUANTILE_RANK_ERROR)
    quantiles = percentile_approx(
        "days_in_status", list(DURATION_QUANTILES.values()), accuracy
    )
    return (
        intervals.filter(all_not_null("days_in_status"))
        .groupBy(STATUS)
        .agg(
            count("*").alias("intervals"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DURATION_QUANTILES)
            ),
        )
    )
