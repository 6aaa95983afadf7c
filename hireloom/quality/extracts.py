"""Column-level checks for cast failures, precision loss, schema drift and length limits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from hireloom.functions.columns import all_not_null, quote_name
from hireloom.functions.labels import first_match, recode
from hireloom.functions.parsing import is_number, parse_date, parse_default_time
from hireloom.operators.reshape import unpivot_cells, aggregate_columns, union_all
from hireloom.sources.literals import create_inline_table
from hireloom.staging.extracts import ExtractSchema
from hireloom.staging.loading import select_declared_columns, with_declared_names
from hireloom.staging.profiling import infer_types
from hireloom.staging.types import STORED_TYPES, ColumnType, try_convert

COLUMN_KEY = ["table_name", "column_name"]


def find_cast_failures(
    tables: Mapping[str, DataFrame], schemas: Mapping[str, ExtractSchema]
) -> DataFrame:
    """Count cast failures per declared non-text column, with the most frequent invalid value."""
    value = col("value")
    cast_fails = first_match(
        (_is_type(col_type), try_convert(value, col_type).isNull())
        for col_type in ColumnType
    )
    # A column's valid values collapse into one group, so only failures are shuffled individually.
    failed_value = when(cast_fails, value).alias("failure")
    value_counts = (
        _get_values_to_cast(tables, schemas).groupBy(*COLUMN_KEY, failed_value).count()
    )
    is_failure = col("failure").isNotNull()
    row_count = col("count")
    column_stats = value_counts.groupBy(COLUMN_KEY).agg(
        F.sum(row_count).alias("non_null"),
        F.sum(when(is_failure, row_count)).alias("failures"),
        F.min(when(is_failure, struct(-row_count, "failure")))["failure"].alias(
            "commonest_failure"
        ),
    )
    columns = [
        (name, column.name)
        for name in tables
        for column in _non_text_columns(schemas[name])
    ]
    declared_columns = create_inline_table(
        column_stats.sparkSession, columns, "table_name string, column_name string"
    )
    return declared_columns.join(column_stats, COLUMN_KEY, "left").fillna(0)


def find_precision_losses(
    tables: Mapping[str, DataFrame], schemas: Mapping[str, ExtractSchema]
) -> DataFrame:
    """Count lossy casts per declared column and loss type, with the minimum value as an example."""
    value = col("value")
    casts_to_integer = _is_type(ColumnType.NUMBER) & is_number(value)
    date_has_time = _is_type(ColumnType.DATE) & value.contains(":")
    loss_type = (
        when(casts_to_integer & value.rlike(r"\.\d*[1-9]"), "fraction")
        .when(casts_to_integer & value.rlike(r"\A[+-]?0\d"), "leading_zeros")
        .when(
            date_has_time & (parse_default_time(value) > parse_date(value)),
            "clock_time",
        )
    )
    return (
        _get_values_to_cast(tables, schemas)
        .groupBy(*COLUMN_KEY, loss_type.alias("loss"))
        .agg(count("*").alias("affected_rows"), F.min(value).alias("example"))
        .filter(all_not_null("loss"))
    )


def detect_schema_drift(
    tables: Mapping[str, DataFrame], schemas: Mapping[str, ExtractSchema]
) -> DataFrame:
    """Compare each column's inferred type with its declared type.

    The verdict is `same`, `drifted`, `empty`, `missing` (declared but not in the table) or `new`
    (in the table but not declared).
    """
    renamed_tables = {
        name: with_declared_names(df, schemas[name]) for name, df in tables.items()
    }
    stored_type = recode(
        "inferred_type",
        {col_type.name: name for col_type, name in STORED_TYPES.items()},
    )
    inferred_types = infer_types(renamed_tables).select(
        "table_name",
        col("header").alias("column_name"),
        stored_type.alias("inferred_type"),
        "is_empty",
    )
    columns = [
        (table_name, column.name, STORED_TYPES[column.type])
        for table_name in tables
        for column in schemas[table_name]
    ]
    schema_ddl = "table_name string, column_name string, declared_type string"
    declared_types = create_inline_table(
        inferred_types.sparkSession, columns, schema_ddl
    )
    verdict = (
        when(col("inferred_type").isNull(), "missing")
        .when(col("declared_type").isNull(), "new")
        .when(col("is_empty"), "empty")
        .when(col("declared_type") == col("inferred_type"), "same")
        .otherwise("drifted")
    )
    return (
        declared_types.join(inferred_types, COLUMN_KEY, "full")
        .withColumn("verdict", verdict)
        .drop("is_empty")
    )


def profile_text_lengths(tables: Mapping[str, DataFrame], limit: int) -> DataFrame:
    """Return each string column's max length and the number of rows over `limit` code points."""

    def build_agg_exprs(df: DataFrame) -> dict[str, dict[str, str]]:
        return {
            name: {
                "max_length": f"max(char_length({quote_name(name)}))",
                "over_limit": f"count_if(char_length({quote_name(name)}) > {limit})",
            }
            for name, data_type in df.dtypes
            if data_type == "string"
        }

    length_stats = union_all(
        aggregate_columns(df, name, build_agg_exprs(df)) for name, df in tables.items()
    )
    return length_stats.drop("position").withColumn("fits", col("over_limit") == 0)


def _non_text_columns(schema: ExtractSchema) -> ExtractSchema:
    return tuple(column for column in schema if column.type is not ColumnType.VARCHAR)


def _get_values_to_cast(
    tables: Mapping[str, DataFrame], schemas: Mapping[str, ExtractSchema]
) -> DataFrame:
    """Return each raw value that staging would cast, with its table, column and `type_name`."""

    def unpivot_table(table_name: str, columns: ExtractSchema) -> DataFrame:
        index = col("position") - 1
        return unpivot_cells(
            select_declared_columns(tables[table_name], table_name, columns)
        ).select(
            lit(table_name).alias("table_name"),
            lit([column.name for column in columns])[index].alias("column_name"),
            lit([column.type.name for column in columns])[index].alias("type_name"),
            "value",
        )

    unpivoted = union_all(
        unpivot_table(name, _non_text_columns(schemas[name])) for name in tables
    )
    return unpivoted.filter(all_not_null("value"))


def _is_type(column_type: ColumnType) -> Column:
    return col("type_name") == column_type.name
