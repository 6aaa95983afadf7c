"""Diagnostic views that apply individual staging steps to the raw tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hireloom.plans.summaries import describe_tables
from hireloom.settings import NEW_EXTRACT, Settings
from hireloom.sources.stores import open_store
from hireloom.staging.loading import (
    read_raw_tables,
    stage_extract,
    stage_table,
    tag_tenant,
)
from hireloom.staging.profiling import profile_columns, build_type_predicates
from hireloom.staging.types import ColumnType, try_convert

OFFERS = "offers_untyped"


def raw_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column, row and populated cell counts for each raw table that staging would read."""
    return describe_tables(read_raw_tables(open_store(spark, data_dir))).drop(
        "distinct_keys"
    )


def empty_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw columns that are entirely null and therefore remain strings."""
    return _build_type_profile(spark, data_dir, ["row_count"], col("non_null") == 0)


def boolean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count boolean tokens per raw column and flag boolean columns."""
    return _build_type_profile(
        spark, data_dir, ["boolean_tokens"], build_type_predicates()[ColumnType.BOOLEAN]
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numbers and values containing a dot per raw column, and flag numeric columns."""
    return _build_type_profile(
        spark,
        data_dir,
        ["numbers", "with_dot"],
        build_type_predicates()[ColumnType.NUMBER],
    )


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dates and 24-hour timestamps per raw column, and flag columns with no other values."""
    metric_columns = ["default_times", "with_colon"]
    return _build_type_profile(
        spark, data_dir, metric_columns, build_type_predicates()[ColumnType.DATE]
    )


def twelve_hour_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 12-hour timestamps per raw column and flag columns with no other values."""
    return _build_type_profile(
        spark,
        data_dir,
        ["ampm_times"],
        build_type_predicates()[ColumnType.TIMESTAMP_TYPE2],
    )


def approval_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the approval timestamp of each raw job version. Unparseable values fail the query."""
    jobs = stage_extract(
        open_store(spark, data_dir), "jobs_untyped", NEW_EXTRACT.tenant
    )
    return jobs.select("job_req_id", "approved_date")


def offer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the main terms of each raw offer to their target types. Invalid values become null."""
    column_types = {
        "offer_id": ColumnType.NUMBER,
        "base_salary_annual": ColumnType.FLOAT,
        "relocation_and_visa": ColumnType.BOOLEAN,
        "proposed_start_date": ColumnType.DATE,
    }
    typed_columns = [
        try_convert(col(name), column_type).alias(name)
        for name, column_type in column_types.items()
    ]
    return open_store(spark, data_dir).read(OFFERS).select(typed_columns)


def tagged_offers(
    spark: SparkSession, data_dir: str, settings: Settings = NEW_EXTRACT
) -> DataFrame:
    """Return the raw offers with the tenant name added to each row."""
    return tag_tenant(open_store(spark, data_dir).read(OFFERS), settings.tenant)


def offers_with_inferred_types(
    spark: SparkSession, data_dir: str, settings: Settings = NEW_EXTRACT
) -> DataFrame:
    """Stage the offers using schema inference instead of a declared schema."""
    return stage_table(
        open_store(spark, data_dir).read(OFFERS), OFFERS, settings.tenant
    )


def _build_type_profile(
    spark: SparkSession, data_dir: str, metric_columns: list[str], predicate: Column
) -> DataFrame:
    profile = profile_columns(read_raw_tables(open_store(spark, data_dir)))
    return profile.select(
        "table_name", "header", "non_null", *metric_columns, predicate.alias("fits")
    )
