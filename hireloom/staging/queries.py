"""Named queries for inspecting the raw tables in a data folder before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hireloom.functions.parsing import parse_default_time
from hireloom.sources.stores import open_store
from hireloom.staging.loading import read_raw_tables
from hireloom.staging.profiling import infer_types, profile_columns
from hireloom.staging.types import ColumnType, try_convert


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pattern match counts used to infer the type of each raw column."""
    tables = read_raw_tables(open_store(spark, data_dir))
    return profile_columns(tables).drop("header", "is_profiled", "boolean_words")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in every raw table from all of its values.

    Yes/No stays VARCHAR and 0/1 is NUMBER. FLOAT requires at least two values with a decimal point,
    and TIMESTAMP at least two with a time component.
    """
    tables = read_raw_tables(open_store(spark, data_dir))
    return infer_types(tables).drop("is_empty")


def parse_timestamps_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer's manually entered reply time and report which format matched, if any."""
    raw_value = col("raw_value")
    outcome = (
        when(raw_value.isNull(), "missing")
        .when(col("reply_time").isNull(), "unparsed")
        .when(parse_default_time(raw_value).isNull(), "fallback")
        .otherwise("default")
    )
    return (
        open_store(spark, data_dir)
        .read("offers_untyped")
        .select("offer_id", col("candidates_reply_time").alias("raw_value"))
        .withColumn("reply_time", try_convert(raw_value, ColumnType.TIMESTAMP))
        .withColumn("outcome", outcome)
    )
