"""Hiring funnel conversion and timing reports. Each takes one row per deduplicated application."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    percentile,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from hireloom.functions.aggregates import any_flags
from hireloom.functions.columns import alias_columns
from hireloom.functions.dates import days_between
from hireloom.operators.joins import lookup_join
from hireloom.operators.reshape import stack_rows, with_subtotals
from hireloom.sources.scratch import materialize

# Hiring stages in funnel order, each mapped to the milestone date that marks it as reached.
STAGES = {
    "applied": "date_application_created",
    "reviewed": "date_application_review",
    "screened": "date_application_screen",
    "submitted": "date_submit_to_hm",
    "interviewed": "date_hm_interview",
    "accepted": "date_verbal_offer_accept",
    "hired": "date_hire",
}

# For each stage transition, the status alignment flag that marks an application as eligible.
TRANSITION_FLAGS = (
    "include_for_application_complete_to_application_review",
    "include_for_application_review_to_application_screen",
    "include_for_application_screen_to_application_submit_to_hm",
    "include_for_submit_to_hm_to_include_for_hm_interview",
    "include_for_hm_interview_to_application_verbal_offer_accept",
    "include_for_verbal_offer_accept_to_application_hire",
)

TRAILING_MONTHS = 3
DEMOGRAPHICS = ("gender", "ethnicity", "race")
MIN_COMPARABLE_APPLICATIONS = 30


def build_cohort_funnel(milestones: DataFrame) -> DataFrame:
    """Count applications reaching each stage by month applied. Skipped stages count as reached."""
    stage_names = list(STAGES)
    date_columns = list(STAGES.values())
    cohorts = milestones.groupBy(
        trunc(date_columns[0], "month").alias("cohort_month")
    ).agg(
        *(
            count(coalesce(*date_columns[index:])).alias(name)
            for index, name in enumerate(stage_names)
        )
    )
    stage_rows = stack_rows(
        {
            "stage_number": lit(number),
            "stage": lit(name),
            "applications": name,
            "share_of_previous": try_divide(name, previous),
            "share_of_applied": try_divide(name, stage_names[0]),
        }
        for number, (name, previous) in enumerate(
            zip(stage_names, [lit(None), *stage_names]), start=1
        )
    )
    return cohorts.select("cohort_month", stage_rows)


def compute_stage_conversions(milestones: DataFrame, alignment: DataFrame) -> DataFrame:
    """Compute the conversion rate and mean days per stage transition for eligible applications."""
    status_column = "survivor_application_current_status"
    eligibility_flags = alignment.groupBy(
        col("ats_application_status").alias(status_column)
    ).agg(*any_flags({flag: col(flag) == "Yes" for flag in TRANSITION_FLAGS}))
    date_columns = list(STAGES.values())
    transition_aggs = []
    for flag, start, end in zip(TRANSITION_FLAGS, date_columns, date_columns[1:]):
        days = when(col(flag) & (col(end) >= col(start)), days_between(start, end))
        transition_aggs.append(
            struct(
                lit(flag).alias("measure"),
                count(when(col(flag), col(start))).alias("eligible"),
                count(days).alias("converted"),
                avg(days).alias("mean_days"),
            )
        )
    metrics = lookup_join(milestones, eligibility_flags, status_column).agg(
        array(*transition_aggs).alias("moves")
    )
    conversion_rate = try_divide("converted", "eligible").alias("conversion_rate")
    return metrics.select(inline("moves")).select(
        "measure", "eligible", "converted", conversion_rate, "mean_days"
    )


def compute_time_to_hire(milestones: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days from job opening to hire, by region and quarter.

    Percentiles come from a histogram whose size is bounded by the date range, not the hire count.
    """
    days = col("elapsed_days_to_hire")
    hire_count = col("count")
    hires = milestones.filter(days.isNotNull())
    histogram = (
        lookup_join(hires, jobs.select("job_req_id", "region"), "job_req_id")
        .groupBy("region", trunc("date_hire", "quarter").alias("hire_quarter"), days)
        .count()
    )
    return histogram.groupBy("region", "hire_quarter").agg(
        F.sum(hire_count).alias("hires"),
        (F.sum(days * hire_count) / F.sum(hire_count)).alias("mean_days"),
        percentile(days, 0.5, hire_count).alias("median_days"),
        percentile(days, 0.9, hire_count).alias("p90_days"),
    )


def summarize_source_outcomes(applications: DataFrame) -> DataFrame:
    """Count interviews, hires and withdrawals by source, by source category and overall."""
    count_exprs = {
        "applications": count("*"),
        "interviewed": count("date_hm_interview"),
        "hires": count("date_hire"),
        "withdrawn": count_if("is_application_withdrawn"),
    }
    source_counts = applications.groupBy(
        col("segmentation_application_source_category").alias("category"),
        col("segmentation_application_source_specific_name").alias("specific_source"),
    ).agg(*alias_columns(count_exprs))
    totals = with_subtotals(
        source_counts,
        {"category": "category", "source": "specific_source"},
        count_exprs,
    )
    return totals.withColumn("hire_rate", try_divide("hires", "applications"))


def compute_acceptance_trend(milestones: DataFrame) -> DataFrame:
    """Compute offer counts and acceptance rates for each month from the first offer to the last."""
    extended_date = least("date_verbal_offer_extend", "date_written_offer_extend")
    accepted_date = coalesce("date_verbal_offer_accept", "date_written_offer_accept")
    monthly_offers = materialize(
        milestones.filter(extended_date.isNotNull())
        .groupBy(trunc(extended_date, "month").alias("month"))
        .agg(count("*").alias("offers"), count(accepted_date).alias("accepted")),
        "monthly-offers",
    )
    months = sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    month_spine = monthly_offers.agg(months.alias("months")).select(
        explode("months").alias("offer_month")
    )
    # Each month also counts towards the trailing rate of the months that follow it.
    exploded = monthly_offers.withColumn(
        "age", explode(lit(list(range(TRAILING_MONTHS))))
    )
    is_same_month = (col("age") == 0).cast("int")
    counts = exploded.groupBy(add_months("month", "age").alias("offer_month")).agg(
        F.sum(is_same_month * col("offers")).alias("offers"),
        F.sum(is_same_month * col("accepted")).alias("accepted"),
        (F.sum("accepted") / F.sum("offers")).alias("trailing_rate"),
    )
    acceptance_rate = try_divide("accepted", "offers").alias("acceptance_rate")
    return (
        month_spine.join(counts, "offer_month", "left")
        .fillna(0, ["offers", "accepted"])
        .select("offer_month", "offers", "accepted", acceptance_rate, "trailing_rate")
    )


def compute_selection_rates(milestones: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute hire rates by job function and demographic group, relative to the highest rate.

    `milestones` must include the `DEMOGRAPHICS` columns. The impact ratio is null for undisclosed
    groups and for groups smaller than `MIN_COMPARABLE_APPLICATIONS`.
    """
    job_functions = jobs.select(
        "job_req_id", col("job_posting_function").alias("job_function")
    )
    group_rates = (
        lookup_join(milestones, job_functions, "job_req_id")
        .unpivot(
            ["job_function", "date_hire"],
            list(DEMOGRAPHICS),
            "attribute",
            "group_value",
        )
        .groupBy("job_function", "attribute", "group_value")
        .agg(count("*").alias("applications"), count("date_hire").alias("hires"))
        .withColumn("selection_rate", col("hires") / col("applications"))
    )
    meets_min_size = col("applications") >= MIN_COMPARABLE_APPLICATIONS
    comparable_rate = when(
        col("group_value").isNotNull() & meets_min_size, col("selection_rate")
    )
    max_rate = F.max(comparable_rate).over(
        Window.partitionBy("job_function", "attribute")
    )
    return group_rates.withColumn("impact_ratio", try_divide(comparable_rate, max_rate))
