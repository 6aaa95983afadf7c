"""Distinct candidate counts and application volume forecasts by source."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
)

from hireloom.functions.columns import all_not_null
from hireloom.operators.reshape import grain
from hireloom.operators.sketches import HLL_PRECISION


def build_candidate_sketches(applicants: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the distinct candidates per source and application month.

    Sketches merge without double counting, so they can be rolled up to any coarser grain, and
    sketches from a new extract can simply be appended.
    """
    month = trunc("application_date", "month").alias("application_month")
    return (
        applicants.filter(all_not_null("candidate_id", "application_date"))
        .groupBy("source", month)
        .agg(hll_sketch_agg("candidate_id", HLL_PRECISION).alias("sketch"))
    )


def estimate_distinct_candidates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct candidates per source and month, per source and overall."""
    levels = {"source": "source", "month": "application_month"}
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    counts = sketches.rollup(*levels.values()).agg(
        grain(levels), estimate.alias("candidates")
    )
    return counts.select("grain", *levels.values(), "candidates")


def forecast_weekly_volume(
    applicants: DataFrame, as_of: date, training_weeks: int, forecast_weeks: int
) -> DataFrame:
    """Extrapolate each source's least-squares trend, fitted on the full weeks before `as_of`.

    All sources share the same training weeks, so each fit needs only two aggregates: the count of
    applications and the sum of their week indices. Empty weeks do not need zero-filling.
    """
    first_monday = lit(as_of - timedelta(days=as_of.weekday(), weeks=training_weeks))
    week_index = floor(datediff(F.min("application_date"), first_monday) / 7)
    source_totals = (
        applicants.filter(all_not_null("application_id"))
        .groupBy("application_id")
        .agg(week_index.alias("week"), F.max("source").alias("source"))
        .filter(col("week").between(0, training_weeks - 1))
        .groupBy("source")
        .agg(
            count("*").alias("training_applications"), F.sum("week").alias("week_total")
        )
    )
    mean_week = (training_weeks - 1) / 2
    week_sum_of_squares = training_weeks * (training_weeks**2 - 1) / 12
    application_count = col("training_applications")
    slope = (col("week_total") - mean_week * application_count) / week_sum_of_squares
    prediction = application_count / training_weeks + slope * (col("week") - mean_week)
    future_weeks = lit(list(range(training_weeks, training_weeks + forecast_weeks)))
    return source_totals.withColumn("week", explode(future_weeks)).select(
        "source",
        date_add(first_monday, col("week") * 7).alias("week_start"),
        greatest(prediction, lit(0.0)).alias("forecast"),
        application_count,
    )
