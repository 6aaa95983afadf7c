"""Validate the manually maintained lookup sheets against the source values they should map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, replace, struct, to_json

from hireloom.functions.columns import all_not_null
from hireloom.functions.text import ascii_lower
from hireloom.mart.inputs import StagedTables
from hireloom.mart.jobs import recruiter_name
from hireloom.operators.joins import lookup_join
from hireloom.operators.reshape import union_all, unpivot_events
from hireloom.sources.stores import TableStore
from hireloom.staging.extracts import MART_EXTRACTS
from hireloom.staging.loading import with_declared_names

# Maps each lookup name to its raw table and key column.
LOOKUP_SHEETS = {
    "status": ("application_status_alignment_untyped", "ats_application_status"),
    "source": ("source_segmentation_untyped", "ats_source_details"),
    "title": ("job_segmentation_untyped", "job_title"),
    "state": ("state_untyped", "state_province_other"),
    "country": ("country_untyped", "job_location_country"),
    "recruiter": ("recruiters_untyped", "recruiter_name"),
}
LOOKUP_KEY = ["lookup", "lookup_key"]


def read_lookup_rows(store: TableStore) -> DataFrame:
    """Return the lookup name, key and JSON content of each raw lookup row with a non-null key."""
    raw_tables = store.read_all(table_name for table_name, _ in LOOKUP_SHEETS.values())
    lookup_rows = union_all(
        with_declared_names(raw_tables[table_name], MART_EXTRACTS[table_name]).select(
            lit(lookup).alias("lookup"),
            col(key).alias("lookup_key"),
            to_json(struct("*")).alias("content"),
        )
        for lookup, (table_name, key) in LOOKUP_SHEETS.items()
    )
    return lookup_rows.filter(all_not_null("lookup_key"))


def count_lookup_key_usage(staged: StagedTables) -> DataFrame:
    """Count the staged rows that reference each lookup key."""
    applicant_lookups = {
        "status": "application_current_status",
        "source": "source_details",
    }
    job_lookups = {
        "title": "job_title",
        "state": "state_province_other",
        "country": "job_location_country",
        "recruiter": recruiter_name(),
    }
    source_keys = unpivot_events(
        staged.applicants, [], applicant_lookups, *LOOKUP_KEY
    ).union(unpivot_events(staged.jobs, [], job_lookups, *LOOKUP_KEY))
    return source_keys.groupBy(LOOKUP_KEY).agg(count("*").alias("source_rows"))


def find_unmapped_values(key_usage: DataFrame, lookup_rows: DataFrame) -> DataFrame:
    """Return values missing from their lookup, with any key that differs only in case or spaces."""
    normalized_key = ascii_lower(replace("lookup_key", lit(" "))).alias("loose_key")
    near_matches = lookup_rows.groupBy("lookup", normalized_key).agg(
        F.min("lookup_key").alias("near_match")
    )
    unmapped = key_usage.join(lookup_rows, LOOKUP_KEY, "left_anti").select(
        "*", normalized_key
    )
    return lookup_join(unmapped, near_matches, ["lookup", "loose_key"]).select(
        "lookup", col("lookup_key").alias("source_value"), "source_rows", "near_match"
    )


def find_duplicate_keys(key_usage: DataFrame, lookup_rows: DataFrame) -> DataFrame:
    """Return duplicate lookup keys and the number of rows each would add through join fan-out."""
    duplicates = (
        lookup_rows.groupBy(LOOKUP_KEY)
        .agg(
            count("*").alias("lookup_rows"),
            (F.min("content") != F.max("content")).alias("conflicting"),
        )
        .filter(col("lookup_rows") > 1)
    )
    return (
        duplicates.join(key_usage, LOOKUP_KEY, "left")
        .fillna(0, ["source_rows"])
        .withColumn("extra_rows", col("source_rows") * (col("lookup_rows") - 1))
    )
