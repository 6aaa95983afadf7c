"""Staging column types and their conversions from raw strings."""

from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from hireloom.functions import parsing


class ColumnType(Enum):
    """A storage type and the input formats it accepts.

    All timestamp types accept the default formats. In addition, `TIMESTAMP` accepts times without
    seconds, `TIMESTAMP_TYPE2` accepts 12-hour times, and `TIMESTAMP_ANY` accepts both. `DECIMAL` is
    for integers that overflow `NUMBER`; it is never inferred.
    """

    VARCHAR = auto()
    BOOLEAN = auto()
    NUMBER = auto()
    DECIMAL = auto()
    FLOAT = auto()
    DATE = auto()
    TIMESTAMP = auto()
    TIMESTAMP_TYPE2 = auto()
    TIMESTAMP_ANY = auto()


STORED_TYPES = {
    ColumnType.VARCHAR: "string",
    ColumnType.BOOLEAN: "boolean",
    ColumnType.NUMBER: "bigint",
    ColumnType.DECIMAL: "decimal(38,0)",
    ColumnType.FLOAT: "double",
    ColumnType.DATE: "date",
    ColumnType.TIMESTAMP: "timestamp_ntz",
    ColumnType.TIMESTAMP_TYPE2: "timestamp_ntz",
    ColumnType.TIMESTAMP_ANY: "timestamp_ntz",
}

_PARSERS = {
    ColumnType.BOOLEAN: [parsing.parse_boolean],
    ColumnType.NUMBER: [parsing.parse_integer],
    ColumnType.DECIMAL: [parsing.parse_wide_integer],
    ColumnType.FLOAT: [parsing.parse_double],
    ColumnType.DATE: [parsing.parse_date],
    ColumnType.TIMESTAMP: [parsing.parse_default_time, parsing.parse_minute_time],
    ColumnType.TIMESTAMP_TYPE2: [
        parsing.parse_default_time,
        parsing.parse_twelve_hour_time,
    ],
    ColumnType.TIMESTAMP_ANY: [
        parsing.parse_default_time,
        parsing.parse_twelve_hour_time,
        parsing.parse_minute_time,
    ],
}


def try_convert(raw_value: Column, column_type: ColumnType) -> Column:
    """Convert a string column to `column_type`, returning null for unparseable values."""
    if column_type is ColumnType.VARCHAR:
        return raw_value
    return coalesce(*(parse(raw_value) for parse in _PARSERS[column_type]))


def convert(raw_value: Column, column_type: ColumnType, label: str) -> Column:
    """Convert a string column to `column_type`, failing the query on an unparseable value.

    The error includes `label` and the value. `TIMESTAMP` is the only lenient type: these columns are
    entered manually, so invalid values become null.
    """
    parsed_value = try_convert(raw_value, column_type)
    if column_type in (ColumnType.VARCHAR, ColumnType.TIMESTAMP):
        return parsed_value
    message = concat(
        lit(f"{label}: cannot convert '"),
        raw_value,
        lit(f"' to {STORED_TYPES[column_type]}"),
    )
    return coalesce(parsed_value, when(raw_value.isNotNull(), raise_error(message)))
