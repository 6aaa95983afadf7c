"""Helpers for aliasing, quoting and combining columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Convert `{name: expression}` to aliased columns for `select` or `agg`."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return all_of(isnotnull(name) for name in names)


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def quote_name(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
