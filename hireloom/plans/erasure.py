"""Propagate a candidate's erasure request to all of their stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hireloom.functions.columns import is_true
from hireloom.functions.labels import mask_when
from hireloom.mart.entries import is_anonymized
from hireloom.mart.vocabulary import ANONYMIZED, PERSONAL_COLUMNS
from hireloom.operators.joins import flag_matching
from hireloom.sources.scratch import materialize
from hireloom.sources.stores import open_store, open_output_store, validate_no_overlap

HISTORY_TABLE = "applicants_typed"
ID_COLUMNS = ["candidate_id", "application_id"]


def find_ids_to_erase(applicants_df: DataFrame) -> DataFrame:
    """Return the distinct ID pairs whose candidate or application has an anonymized row.

    Using only the ID columns here means the full history rows need just one join.
    """
    anonymized_ids_df = (
        applicants_df.filter(is_anonymized()).select(ID_COLUMNS).distinct()
    )
    anonymized_ids_df = materialize(anonymized_ids_df, "erasure-requests")
    id_pairs_df = flag_matching(
        applicants_df.select(ID_COLUMNS),
        anonymized_ids_df,
        "candidate_id",
        "same_candidate",
    )
    id_pairs_df = flag_matching(
        id_pairs_df, anonymized_ids_df, "application_id", "same_application"
    )
    return (
        id_pairs_df.filter(col("same_candidate") | col("same_application"))
        .select(ID_COLUMNS)
        .distinct()
    )


def redact_pii(applicants_df: DataFrame) -> DataFrame:
    """Mask the PII columns of anonymized rows and of any row that shares an ID with one.

    All rows are kept, and the `erased` column flags those that were masked.
    """
    # Materialize the IDs so their size is known; a small set avoids shuffling the history.
    erasure_ids_df = materialize(find_ids_to_erase(applicants_df), "erased-ids")
    flagged_df = flag_matching(
        applicants_df, erasure_ids_df, ID_COLUMNS, "listed", nulls_match=True
    )
    should_erase = col("listed") | is_true(is_anonymized())
    masked_columns = {
        name: mask_when(name, col("erased"), ANONYMIZED) for name in PERSONAL_COLUMNS
    }
    return (
        flagged_df.withColumn("erased", should_erase)
        .withColumns(masked_columns)
        .drop("listed")
    )


def erase_anonymized_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a copy of the status history with anonymized candidates' PII redacted."""
    source = open_store(spark, data_dir)
    target = open_output_store(spark, output_dir, "erasure")
    validate_no_overlap(source, [HISTORY_TABLE], target, [HISTORY_TABLE])
    target.write(redact_pii(source.read(HISTORY_TABLE)), HISTORY_TABLE)
    return target.read(HISTORY_TABLE)
