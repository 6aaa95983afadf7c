"""Reshaping operators: unions, row replication, unpivots and rollups."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    grouping_id,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from hireloom.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    quote_name,
    quote_sql_string,
)

COPIES_AT_ONCE = 65536


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates.

    With `allow_missing_columns`, columns missing from an input are filled with nulls.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)


def repeat_rows(df: DataFrame, times: ColumnOrName, name: str) -> DataFrame:
    """Repeat each row `times` times, adding a 1-based index column called `name`.

    `times` must be positive. Indexes are generated in batches so that a large count cannot exhaust
    a task's memory.
    """
    max_index = as_column(times).cast("bigint")
    batch_starts_df = df.withColumn(
        name, explode(sequence(lit(1), max_index, lit(COPIES_AT_ONCE)))
    )
    batch_indexes = sequence(name, least(col(name) + COPIES_AT_ONCE - 1, max_index))
    return batch_starts_df.withColumn(name, explode(batch_indexes))


def stack_rows(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Build a generator column for `select` that emits one row per `{column: expression}`."""
    return inline(array(*(struct(*alias_columns(row)) for row in rows)))


def unpivot_events(
    df: DataFrame,
    ids: Sequence[str],
    events: Mapping[str, ColumnOrName],
    label: str,
    value: str,
) -> DataFrame:
    """Unpivot `events`, a `{label: column}` mapping, to long format, dropping null values."""
    value_columns = [as_column(column).alias(name) for name, column in events.items()]
    return df.unpivot(list(ids), value_columns, label, value).filter(
        col(value).isNotNull()
    )


def unpivot_cells(df: DataFrame, positions: Sequence[int] | None = None) -> DataFrame:
    """Unpivot all or selected columns into rows of 1-based `position` and string `value`.

    This lets a check use a single expression for all columns. One expression per column would
    exceed codegen size limits on a wide table.
    """
    column_names = df.columns
    positions = range(1, len(column_names) + 1) if positions is None else positions
    values_sql = ", ".join(
        f"string({quote_name(column_names[position - 1])})" for position in positions
    )
    positions_sql = ", ".join(map(str, positions))
    return (
        df.filter(lit(len(positions) > 0))
        .selectExpr(f"posexplode(array({values_sql})) AS (index, value)")
        .selectExpr(
            f"int(array({positions_sql})[index]) AS position", "string(value) AS value"
        )
    )


def aggregate_columns(
    df: DataFrame, table_name: str, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Aggregate many columns in one pass, returning one row per column even for an empty table.

    `metrics` maps each column to `{metric: SQL aggregate}`. The result contains `table_name`,
    `position`, `column_name` and the metrics.
    """

    def build_struct_sql(name: str, aggregates: Mapping[str, str]) -> str:
        fields = {
            "table_name": quote_sql_string(table_name),
            "position": str(df.columns.index(name) + 1),
            "column_name": quote_sql_string(name),
            **aggregates,
        }
        return (
            "struct("
            + ", ".join(f"{sql} AS {field}" for field, sql in fields.items())
            + ")"
        )

    structs_sql = ", ".join(
        build_struct_sql(name, aggregates) for name, aggregates in metrics.items()
    )
    return df.selectExpr(f"array({structs_sql}) AS measured").select(inline("measured"))


def grain(levels: Iterable[str]) -> Column:
    """Build a rollup's `grain` column: the name of the row's finest grouping level, or `total`.

    This distinguishes a subtotal row from a group whose key is null.
    """
    level_names = lit([*reversed(list(levels)), "total"])
    return level_names[bit_count(grouping_id())].alias("grain")


def with_subtotals(
    df: DataFrame, levels: Mapping[str, str], sum_columns: Collection[str]
) -> DataFrame:
    """Roll up `sum_columns` into a subtotal at each level and a grand total.

    `levels` maps grain names to columns, from coarsest to finest.
    """
    totals = [F.sum(name).alias(name) for name in sum_columns]
    rollup_df = df.rollup(*levels.values()).agg(grain(levels), *totals)
    return rollup_df.select("grain", *levels.values(), *sum_columns)
