"""Infer the type of each raw column from all of its values, without shuffling the raw data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, octet_length

from hireloom.functions import parsing
from hireloom.functions.columns import any_of, alias_columns
from hireloom.functions.labels import first_match
from hireloom.operators.reshape import unpivot_cells, union_all
from hireloom.session import run_concurrently
from hireloom.sources.literals import create_inline_table
from hireloom.staging.types import ColumnType

# A column is boolean only if it contains one of these, so Yes/No stays VARCHAR and 0/1 is NUMBER.
BOOLEAN_LITERALS = ("true", "True", "TRUE", "false", "False", "FALSE")

# Minimum rows with a dot to infer FLOAT over NUMBER, or with a colon to infer TIMESTAMP over DATE.
MIN_EVIDENCE = 2

# Maximum number of text-only values sampled per table to identify VARCHAR columns early.
TEXT_SAMPLE_SIZE = 10_000

COLUMN_KEY = ["table_name", "position"]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values matching each type pattern for every column of `tables`.

    Each task partially aggregates its rows to one set of counts per column, so the shuffle is small.
    Counts that the caller does not select are never computed.
    """
    return _profile(
        tables, {name: range(1, len(df.columns) + 1) for name, df in tables.items()}
    )


def build_type_predicates(min_evidence: int = MIN_EVIDENCE) -> dict[ColumnType, Column]:
    """Build a predicate over `profile_columns` rows for each type, in order of precedence."""

    def all_match(count_column: str) -> Column:
        return (col("non_null") > 0) & (col(count_column) == col("non_null"))

    return {
        ColumnType.BOOLEAN: all_match("boolean_tokens") & (col("boolean_words") > 0),
        ColumnType.FLOAT: all_match("numbers") & (col("with_dot") >= min_evidence),
        ColumnType.NUMBER: all_match("numbers"),
        ColumnType.TIMESTAMP: all_match("default_times")
        & (col("with_colon") >= min_evidence),
        ColumnType.DATE: all_match("default_times"),
        ColumnType.TIMESTAMP_TYPE2: all_match("ampm_times"),
    }


def infer_types(
    tables: Mapping[str, DataFrame], min_evidence: int = MIN_EVIDENCE
) -> DataFrame:
    """Return one row per column of `tables` with its `inferred_type` and an `is_empty` flag.

    A type must match every non-null value, so one text-only value makes a column VARCHAR. Most
    columns have such a value in their first rows. Only the remaining columns are fully profiled,
    so most of an extract is never read.
    """
    matched_type = first_match(
        (predicate, column_type.name)
        for column_type, predicate in build_type_predicates(min_evidence).items()
    )
    return _profile(tables, _find_candidate_positions(tables)).select(
        *COLUMN_KEY,
        "header",
        matched_type.otherwise(ColumnType.VARCHAR.name).alias("inferred_type"),
        (col("is_profiled") & (col("non_null") == 0)).alias("is_empty"),
    )


def infer_schemas(
    tables: Mapping[str, DataFrame], min_evidence: int = MIN_EVIDENCE
) -> dict[str, list[ColumnType]]:
    """Return each table's inferred types in column order, collecting one row per column."""
    inferred_df = infer_types(tables, min_evidence).select(
        "table_name", "position", "inferred_type"
    )
    schemas = {name: [] for name in tables}
    for table_name, _, type_name in sorted(inferred_df.collect()):
        schemas[table_name].append(ColumnType[type_name])
    return schemas


def _build_pattern_checks(value: Column) -> dict[str, Column]:
    """Build a predicate on `value` for each type pattern, keyed by the name of its count column."""
    # Byte comparisons rule out most text before any pattern is evaluated. ":" follows "9" in ASCII.
    is_short = octet_length(value) <= len("false")
    may_be_numeric = value < ":"
    return {
        "boolean_tokens": is_short & parsing.is_boolean(value),
        "numbers": may_be_numeric & parsing.is_number(value),
        "default_times": may_be_numeric & parsing.parse_default_time(value).isNotNull(),
        "ampm_times": may_be_numeric
        & parsing.parse_twelve_hour_time(value).isNotNull(),
    }


def _find_candidate_positions(tables: Mapping[str, DataFrame]) -> dict[str, list[int]]:
    """Return, per table, the positions of columns in which sampling finds no text-only value."""
    value = col("value")
    is_text_only = value.isNotNull() & ~any_of(_build_pattern_checks(value).values())

    def find_candidates(df: DataFrame) -> list[int]:
        sample_rows = (
            unpivot_cells(df)
            .filter(is_text_only)
            .select("position")
            .take(TEXT_SAMPLE_SIZE)
        )
        text_positions = {row.position for row in sample_rows}
        return [
            position
            for position in range(1, len(df.columns) + 1)
            if position not in text_positions
        ]

    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, find_candidates, tables.values())))


def _profile(
    tables: Mapping[str, DataFrame], positions: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return one profile row per column, with zero counts for columns not in `positions`."""
    value = col("value")
    aggregations = alias_columns(
        {
            "row_count": count("*"),
            "non_null": count(value),
            **{
                name: count_if(predicate)
                for name, predicate in _build_pattern_checks(value).items()
            },
            "with_dot": count_if(value.contains(".")),
            "with_colon": count_if(value.contains(":")),
            "boolean_words": count_if(value.isin(*BOOLEAN_LITERALS)),
        }
    )
    counts_df = union_all(
        unpivot_cells(df, positions[name])
        .groupBy("position")
        .agg(lit(name).alias("table_name"), *aggregations)
        for name, df in tables.items()
    )
    columns = [
        (name, position, header, position in positions[name])
        for name, df in tables.items()
        for position, header in enumerate(df.columns, start=1)
    ]
    schema = "table_name string, position int, header string, is_profiled boolean"
    columns_df = create_inline_table(counts_df.sparkSession, columns, schema)
    return columns_df.join(counts_df, COLUMN_KEY, "left").fillna(0)
