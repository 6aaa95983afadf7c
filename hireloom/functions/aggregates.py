"""Aggregate expressions. Related ones are returned as lists to combine in a single `agg` pass."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, struct, when

from hireloom.functions.columns import ColumnOrName, as_column, is_true


def max_per_column(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Return the maximum non-null value of each column; values may come from different rows."""
    return [F.max(value).alias(name) for name, value in columns.items()]


def pivot_milestones(
    status: ColumnOrName, day: ColumnOrName, milestones: Mapping[str, str]
) -> list[Column]:
    """For each `{column: status}` entry, return the latest date the group had that status."""
    status, day = as_column(status), as_column(day)
    return max_per_column(
        {name: when(status == text, day) for name, text in milestones.items()}
    )


def any_flags(conditions: Mapping[str, Column]) -> list[Column]:
    """Return a non-null flag per condition that is true if any row in the group satisfies it."""
    return [
        bool_or(is_true(condition)).alias(name)
        for name, condition in conditions.items()
    ]


def latest_value(value: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Return the latest non-null value. Null timestamps sort first; ties use the largest value."""
    value = as_column(value)
    return F.max(when(value.isNotNull(), struct(timestamp, value.alias("value"))))[
        "value"
    ]
