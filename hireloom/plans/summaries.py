"""Summary statistics for stored tables, used to verify job output without inspecting every row."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.types import StructField

from hireloom.functions.columns import quote_name, quote_sql_string
from hireloom.operators.reshape import aggregate_columns, union_all
from hireloom.sources.literals import create_inline_table
from hireloom.sources.stores import TableStore

# SQL templates that convert each type to a number. Dates and timestamps become epoch seconds.
_NUMERIC_EXPR_BY_TYPE = {
    "boolean": "{0}",
    "bigint": "{0}",
    "decimal(38,0)": "{0}",
    "double": "{0}",
    "date": "unix_date({0}) * 86400L",
    "timestamp_ntz": "unix_date(CAST({0} AS date)) * 86400L"
    " + hour({0}) * 3600 + minute({0}) * 60 + second({0})",
}


def find_first_key_column(df: DataFrame) -> str | None:
    """Return the first column name ending in `_key`, which is the row key of a mart table."""
    return next((name for name in df.columns if name.endswith("_key")), None)


def count_table_rows(store: TableStore, names: Iterable[str]) -> DataFrame:
    """Count the rows in each table. Parquet metadata provides the counts without a data scan."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in store.read_all(names).items()
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's columns, rows, non-null cells and distinct keys (if it has a key)."""

    def build_row_stats(name: str, df: DataFrame) -> DataFrame:
        non_null_expr = " + ".join(
            f"int({quote_name(column)} IS NOT NULL)" for column in df.columns
        )
        key_expr = (
            f"CAST({quote_name(find_first_key_column(df))} AS string)"
            if find_first_key_column(df)
            else "NULL"
        )
        return df.selectExpr(
            f"{quote_sql_string(name)} AS table_name",
            f"{key_expr} AS row_key",
            f"{non_null_expr} AS filled",
        )

    row_stats = union_all(build_row_stats(name, df) for name, df in tables.items())
    counts = row_stats.groupBy("table_name").agg(
        count("*").alias("row_count"),
        F.sum("filled").alias("filled_cells"),
        count_distinct("row_key").alias("distinct_keys"),
    )
    table_metadata = create_inline_table(
        row_stats.sparkSession,
        [
            (name, len(df.columns), find_first_key_column(df))
            for name, df in tables.items()
        ],
        "table_name string, column_count int, key_column string",
    )
    has_key = col("key_column").isNotNull()
    return (
        table_metadata.join(counts, "table_name", "left")
        .fillna(0)
        .withColumn("distinct_keys", when(has_key, col("distinct_keys")))
        .drop("key_column")
    )


def describe_columns(
    tables: Mapping[str, DataFrame], exact_high: bool = False
) -> DataFrame:
    """Return each column's data type, row and non-null counts, and min and max as doubles.

    `exact_high` adds the max of integer columns as a string, since a double only preserves
    15 significant digits.
    """

    def build_agg_exprs(field: StructField) -> dict[str, str]:
        column = quote_name(field.name)
        data_type = field.dataType.simpleString()
        cast_template = (
            "CAST(" + _NUMERIC_EXPR_BY_TYPE.get(data_type, "NULL") + " AS double)"
        )
        integer_max = (
            f"max({column})" if data_type in ("bigint", "decimal(38,0)") else "NULL"
        )
        return {
            "data_type": quote_sql_string(data_type),
            "row_count": "count(*)",
            "non_null": f"count({column})",
            "low": cast_template.format(f"min({column})"),
            "high": cast_template.format(f"max({column})"),
            **({"exact_high": f"CAST({integer_max} AS string)"} if exact_high else {}),
        }

    return union_all(
        aggregate_columns(
            df, name, {field.name: build_agg_exprs(field) for field in df.schema}
        )
        for name, df in tables.items()
    )
