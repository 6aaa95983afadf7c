"""Build referral chains among hired candidates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, struct

from hireloom.functions.aggregates import max_per_column
from hireloom.functions.columns import all_not_null
from hireloom.functions.text import full_name
from hireloom.operators.graph import traverse_forest
from hireloom.operators.joins import lookup_join
from hireloom.operators.reshape import stack_rows
from hireloom.sources.scratch import materialize


def get_first_hires(applicants: DataFrame) -> DataFrame:
    """Return each hired candidate's earliest `hire_date`, with that date's `name` and `referral`."""
    details = {
        "name": full_name("first_name", "last_name"),
        "referral": "if_employee_referral_provide_name",
    }
    return (
        applicants.filter(all_not_null("candidate_id", "hired_on"))
        .groupBy("candidate_id", col("hired_on").alias("hire_date"))
        .agg(*max_per_column(details))
        .groupBy("candidate_id")
        .agg(F.min(struct("hire_date", *details)).alias("first"))
        .select("candidate_id", "first.*")
    )


def with_referrers(hires: DataFrame) -> DataFrame:
    """Add `referrer_id`: the most recent earlier hire whose name matches the referral.

    Hire names and referral names are aggregated to one row per name and day, so even a very common
    name has a window partition bounded by the number of days.
    """
    name_occurrences = stack_rows(
        [
            {"referral": "name", "bearer": "candidate_id"},
            {"referral": "referral", "bearer": lit(None)},
        ]
    )
    name_window = Window.partitionBy("referral").orderBy("hire_date")
    prior_days_window = name_window.rowsBetween(Window.unboundedPreceding, -1)
    referrers = (
        hires.select("hire_date", name_occurrences)
        .filter(all_not_null("referral"))
        .groupBy("referral", "hire_date")
        .agg(F.max("bearer").alias("bearer"))
        .withColumn(
            "referrer_id", last("bearer", ignorenulls=True).over(prior_days_window)
        )
        .drop("bearer")
    )
    return lookup_join(hires, referrers, ["referral", "hire_date"])


def build_referral_chains(applicants: DataFrame) -> DataFrame:
    """Return each hire with their referrer, chain root, depth and number of downstream hires."""
    hires = materialize(get_first_hires(applicants), "hires")
    referrals = with_referrers(hires).select("candidate_id", "hire_date", "referrer_id")
    chains = traverse_forest(referrals.drop("hire_date").toDF("node", "parent"))
    chains = chains.withColumnsRenamed({"node": "candidate_id", "root": "root_id"})
    return referrals.join(chains, "candidate_id")
