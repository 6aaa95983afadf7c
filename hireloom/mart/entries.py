"""Pre-aggregate the status history, so downstream steps never join or shuffle individual events.

An application's events repeat its ids, date, source and current status. Grouping by those columns
produces an *application summary*, which nearly always covers the whole application. Map-side
partial aggregation keeps this step safe from skew by job or application. Each query computes only
the aggregates that it uses.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    shiftleft,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from hireloom.functions.aggregates import any_flags, max_per_column, pivot_milestones
from hireloom.functions.columns import ColumnOrName, all_of, alias_columns
from hireloom.functions.labels import recode
from hireloom.mart import vocabulary as words

APPLICATION_SUMMARY_KEY = [
    "application_id",
    "application_date",
    "candidate_id",
    "job_req_id",
    "application_current_status",
    "source_details",
]

# Bit width of a status code. Codes start at 1; 0 represents null.
STATUS_BITS = 10
MAX_NUMBERED_STATUSES = 2**STATUS_BITS - 1
# Sorts before any valid date.
NULL_DAY_SENTINEL = -(2**32)


def is_anonymized() -> Column:
    """Check whether a history row has the anonymization marker in all four PII columns."""
    return all_of(
        col(name).contains(words.ANONYMIZED) for name in words.PERSONAL_COLUMNS
    )


def aggregate_events(
    applicants: DataFrame, extras: Mapping[str, ColumnOrName] | None = None
) -> DataFrame:
    """Return one row per summary key with its `events` count, `last_event`, milestones and dates.

    `extras` maps output column names to additional event values, each aggregated with max.
    """
    max_columns = {
        "last_event": struct("created_date", "application_status"),
        **_date_columns(),
        "greatest_status": "application_status",
        **_source_columns(),
        **{
            name: value
            for name, value in (extras or {}).items()
            if name not in APPLICATION_SUMMARY_KEY
        },
    }
    return _aggregate_by_key(applicants, APPLICATION_SUMMARY_KEY, max_columns)


def aggregate_events_without_sort(applicants: DataFrame) -> DataFrame:
    """Return the same columns as `aggregate_events`, trading its sort for an extra status scan.

    Spark uses sort aggregation for the max of a string, but hash aggregation for the max of a
    number. Statuses are therefore encoded as order-preserving integers, and source type and
    referral are added to the grouping key. Falls back to `aggregate_events` if there are too many
    statuses to encode or `created_date` is not a date column.
    """
    status = col("application_status")
    event_date = col("created_date")
    distinct_statuses = (
        applicants.select(status).dropna().distinct().select(status.cast("binary"))
    )
    rows = distinct_statuses.orderBy(*distinct_statuses.columns).take(
        MAX_NUMBERED_STATUSES + 1
    )
    is_date_type = applicants.schema["created_date"].dataType == DateType()
    if len(rows) > MAX_NUMBERED_STATUSES or not is_date_type:
        return aggregate_events(applicants)
    statuses = array(lit(None), *(lit(value) for [value] in rows)).cast("array<string>")
    status_codes = applicants.sparkSession.range(1, numPartitions=1).select(
        posexplode(statuses).alias("_number", "application_status")
    )

    epoch_day = coalesce(unix_date(event_date), lit(NULL_DAY_SENTINEL))
    max_columns = {
        "last_event": shiftleft(epoch_day, STATUS_BITS) + coalesce("_number", lit(0)),
        **_date_columns(),
        "greatest_status": "_number",
    }
    encoded = applicants.join(broadcast(status_codes), "application_status", "left")
    summaries = _aggregate_by_key(
        encoded,
        [*APPLICATION_SUMMARY_KEY, *alias_columns(_source_columns())],
        max_columns,
    )
    last_status = statuses[pmod("last_event", lit(2**STATUS_BITS))]
    last_event = {"created_date": "date_last_event", "application_status": last_status}
    return summaries.withColumns(
        {
            "last_event": struct(*alias_columns(last_event)),
            "greatest_status": statuses[col("greatest_status")],
        }
    )


def _date_columns() -> dict[str, ColumnOrName]:
    is_current_status = col("application_status") == col("application_current_status")
    return {
        "date_last_event": "created_date",
        "date_application_current_status": when(is_current_status, col("created_date")),
        "date_hire": "hired_on",
        "date_start": "app_job_start_date",
    }


def _source_columns() -> dict[str, ColumnOrName]:
    return {
        "application_source_type": recode("is_internal", words.SOURCE_TYPES),
        "application_source_referral_name": "if_employee_referral_provide_name",
    }


def _aggregate_by_key(
    events: DataFrame,
    key: Sequence[ColumnOrName],
    max_columns: Mapping[str, ColumnOrName],
) -> DataFrame:
    return events.groupBy(*key).agg(
        count("*").alias("events"),
        *any_flags({"anonymized": is_anonymized()}),
        *pivot_milestones("application_status", "created_date", words.MILESTONES),
        *max_per_column(max_columns),
    )
