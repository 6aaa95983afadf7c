"""Suggest mappings for job titles that are missing from the segmentation sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, struct

from hireloom.functions.columns import all_not_null
from hireloom.functions.text import fold
from hireloom.operators.similarity import edit_distance_join


def find_nearest_titles(
    jobs: DataFrame, job_segments: DataFrame, max_edits: int
) -> DataFrame:
    """Return each unmapped title with its job count and nearest mapped title within `max_edits`."""
    mapped = job_segments.select("job_title").dropna()
    unmapped = (
        jobs.filter(all_not_null("job_title"))
        .groupBy("job_title")
        .agg(count_distinct("job_req_id").alias("jobs"))
        .join(mapped, "job_title", "left_anti")
        .withColumn("probe", fold("job_title"))
    )
    title_lookup = mapped.groupBy(fold("job_title").alias("entry")).agg(
        F.min("job_title").alias("suggested_title")
    )
    nearest = (
        edit_distance_join(
            unmapped.select("probe"), title_lookup.select("entry"), max_edits
        )
        .join(title_lookup, "entry")
        .groupBy("probe")
        .agg(F.min(struct("distance", "suggested_title")).alias("nearest"))
    )
    return unmapped.join(nearest, "probe", "left").select(
        "job_title", "jobs", "nearest.suggested_title", "nearest.distance"
    )
