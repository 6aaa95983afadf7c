"""Reports on job and seat inventory. Each expects the latest version of every job."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    product,
    sequence,
    try_divide,
)

from hireloom.functions.columns import is_true, alias_columns, all_not_null
from hireloom.functions.dates import days_between
from hireloom.functions.labels import day_band_labels
from hireloom.mart.facts import with_offer_counts
from hireloom.mart.jobs import with_ageing
from hireloom.mart.vocabulary import AGE_BAND_BOUNDS
from hireloom.operators.ranking import top_n_per_group
from hireloom.operators.reshape import stack_rows, with_subtotals

AGE_BAND_COLUMNS = (
    "days_0_30",
    "days_31_60",
    "days_61_90",
    "days_91_120",
    "days_121_plus",
)
ORGANISATION = ("division", "business_unit", "department")


def compute_daily_inventory(
    jobs: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count open jobs, on-hold jobs and open seats per region for each day of a period.

    Each job emits five delta rows, regardless of how long it stays open. Only the running totals
    are exploded into daily rows.
    """
    start = lit(first_day)
    end_exclusive = lit(last_day + timedelta(days=1))

    def clamp(column: str, lower_bound: Column, upper_bound: Column) -> Column:
        return greatest(lower_bound, least(column, upper_bound))

    # Clamp each date to its enclosing interval so out-of-order dates cannot cause negative counts.
    opened = clamp("date_job_opened", start, end_exclusive)
    closed = clamp("date_job_closed", opened, end_exclusive)
    hold_start = clamp("date_job_hold", opened, closed)
    hold_end = clamp("date_job_removed_hold", hold_start, closed)
    events = [
        (start, 0, 0),
        (opened, 1, 0),
        (hold_start, -1, 1),
        (hold_end, 1, -1),
        (closed, -1, 0),
    ]
    deltas = stack_rows(
        {"day": day, "open_jobs": lit(open_delta), "held_jobs": lit(held_delta)}
        for day, open_delta, held_delta in events
    )

    count_columns = ["open_jobs", "held_jobs", "open_seats"]
    daily_deltas = (
        jobs.filter(all_not_null("job_req_id"))
        .select("region", "seats", deltas)
        .filter(col("day") < end_exclusive)
        .withColumn("open_seats", col("open_jobs") * col("seats"))
        .groupBy("region", "day")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    region_window = Window.partitionBy("region").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "until": date_sub(
                coalesce(lead("day").over(region_window), end_exclusive), 1
            ),
            **{name: F.sum(name).over(region_window) for name in count_columns},
        }
    )
    calendar_date = explode(sequence("day", "until")).alias("calendar_date")
    return running_totals.select(calendar_date, "region", *count_columns)


def count_jobs_by_age_band(jobs: DataFrame, as_of: date) -> DataFrame:
    """Count open jobs by business unit and net age band, treating a missing hold as zero days."""
    net_days = "elapsed_days_job_open_less_hold"
    bands = zip(AGE_BAND_COLUMNS, day_band_labels(AGE_BAND_BOUNDS), strict=True)
    return (
        with_ageing(jobs, as_of, missing_hold_as_zero=True)
        .filter(all_not_null("job_req_id", net_days))
        .groupBy("business_unit")
        .agg(
            count("*").alias("open_jobs"),
            *(
                count_if(col(f"{net_days}_group") == label).alias(name)
                for name, label in bands
            ),
            avg(net_days).alias("mean_net_days"),
        )
    )


def compute_seat_fill_rates(jobs: DataFrame, survivors: DataFrame) -> DataFrame:
    """Compute seat counts and fill rates at each level of the organisation.

    Each offer fills one seat, so a job's filled seats are `min(seats, offers)`. This avoids
    exploding jobs into one row per seat.
    """
    metrics = {
        "jobs": count("*"),
        "seats": F.sum("seats"),
        "filled_seats": F.sum(least("seats", "offers")),
    }
    departments = (
        with_offer_counts(jobs, survivors)
        .groupBy(*ORGANISATION)
        .agg(*alias_columns(metrics))
    )
    totals = with_subtotals(
        departments, {level: level for level in ORGANISATION}, metrics
    )
    return totals.withColumn("fill_rate", try_divide("filled_seats", "seats"))


def rank_jobs_by_applications_per_seat(
    jobs: DataFrame, survivors: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` jobs in each region by surviving applications per seat."""
    application_counts = survivors.groupBy("job_req_id").agg(
        count("*").alias("applications")
    )
    job_metrics = jobs.join(application_counts, "job_req_id").withColumn(
        "applications_per_seat", col("applications") / col("seats")
    )
    order_by = [desc("applications_per_seat"), desc("applications"), asc("job_req_id")]
    columns = [
        "job_req_id",
        "job_title",
        "applications",
        "seats",
        "applications_per_seat",
    ]
    top_jobs = top_n_per_group(job_metrics, ["region"], order_by, top_n, "place")
    return top_jobs.select("region", "place", *columns)


def compute_survival_curve(jobs: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier time-to-close curve for each job tier.

    Jobs still open at `as_of` are censored. The windows run over one row per duration, not per job.
    """
    end_date = least("date_job_closed", lit(as_of))
    durations = (
        jobs.filter(all_not_null("job_req_id"))
        .select(
            "tier",
            days_between("date_job_opened", end_date).alias("days_open"),
            is_true(col("date_job_closed") <= lit(as_of)).alias("has_closed"),
        )
        .filter(col("days_open") >= 0)
        .groupBy("tier", "days_open")
        .agg(count("*").alias("jobs"), count_if("has_closed").alias("closed_jobs"))
    )
    tier_window = Window.partitionBy("tier")
    at_risk = F.sum("jobs").over(tier_window.orderBy(desc("days_open")))
    survival_factor = 1 - col("closed_jobs") / col("at_risk")
    return (
        durations.select("tier", "days_open", at_risk.alias("at_risk"), "closed_jobs")
        .filter(col("closed_jobs") > 0)
        .withColumn(
            "survival", product(survival_factor).over(tier_window.orderBy("days_open"))
        )
    )
