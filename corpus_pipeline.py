"""Transform raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns. See each stage's underlying operator for how it
handles nulls, empty text and duplicate rows. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from hireloom.llm.decontamination import drop_contaminated
from hireloom.llm.near_duplicates import drop_near_duplicates
from hireloom.llm.quality_rules import drop_low_quality
from hireloom.llm.queries import pack_for_training
from hireloom.llm.secret_scan import PLACEHOLDER, redact_secrets
from hireloom.session import build_session
from hireloom.sources.stores import open_store, open_output_store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, open_store(spark, sf_dir).read("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update those rows' `n_chars`. No rows are dropped."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    redacted_length = when(col("text").contains(PLACEHOLDER), length("text"))
    return redacted.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row (null text as empty) and return its chunks with their ids and positions."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage's output is written to a Parquet table named after it and read by the next stage.
    Without an `output_dir`, the tables are temporary and last until the application ends.
    """
    store = open_output_store(spark, output_dir, "corpus")
    docs = open_store(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        store.write(stage(spark, docs, sf_dir), name)
        docs = store.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder with the tables `documents` and `benchmark`"
    )
    parser.add_argument("output", help="the folder for each stage's table")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input, args.output)
