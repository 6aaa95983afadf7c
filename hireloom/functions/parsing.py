"""Parse raw strings as booleans, numbers and timestamps, returning null for invalid input.

Spark's casts are too lenient: `2024`, `2024-03-05 late`, `NaN` and padded values are all accepted.
A regex therefore validates the whole value's format first, and the cast rejects invalid dates.
Timestamps never pass through a time-zone-aware type, so daylight-saving gaps cannot shift them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_dt_interval,
    regexp_replace,
    replace,
    substring_index,
    when,
)

# Accepted boolean strings (case-insensitive).
TRUE_TOKENS = ("true", "t", "yes", "y", "on", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "off", "0")

# Regex patterns for the accepted formats. Eighteen digits always fit in a bigint.
NUMBER = r"[+-]?\d{1,18}(\.\d+)?"
WIDE_NUMBER = r"[+-]?\d{1,38}(\.\d+)?"
YEAR = r"(?!0000)\d{4}"
YEAR_FIRST_TIME = YEAR + r"-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?"
MONTH_FIRST_DATE = r"\d\d?/\d\d?/" + YEAR
MONTH_FIRST_TIME = MONTH_FIRST_DATE + r"( \d\d?:\d\d:\d\d)?"
MINUTE_TIME = MONTH_FIRST_DATE + r" \d\d?:\d\d"
TWELVE_HOUR_TIME = MONTH_FIRST_DATE + r" (0?[1-9]|1[0-2]):\d\d:\d\d [AaPp][Mm]"


def is_boolean(text: Column) -> Column:
    """Check whether text is one of true/false, t/f, yes/no, y/n, on/off or 1/0."""
    return _is_token(text, TRUE_TOKENS + FALSE_TOKENS)


def parse_boolean(text: Column) -> Column:
    """Parse text as a boolean."""
    return when(is_boolean(text), _is_token(text, TRUE_TOKENS))


def is_number(text: Column) -> Column:
    """Check whether text is an optional sign, up to 18 digits and an optional fractional part."""
    return _matches_pattern(text, NUMBER)


def parse_integer(text: Column) -> Column:
    """Parse a number as a bigint, rounding half away from zero."""
    return when(is_number(text), text.try_cast("decimal(19,0)").try_cast("bigint"))


def parse_wide_integer(text: Column) -> Column:
    """Parse a number of up to 38 digits as `decimal(38,0)`, rounding half away from zero."""
    return when(_matches_pattern(text, WIDE_NUMBER), text.try_cast("decimal(38,0)"))


def parse_double(text: Column) -> Column:
    """Parse a number as a double."""
    return when(is_number(text), text.try_cast("double"))


def parse_default_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd` or `M/d/yyyy`, optionally followed by a 24-hour time with seconds."""
    return coalesce(
        when(
            _matches_pattern(text, YEAR_FIRST_TIME, telltale="-"),
            text.try_cast("timestamp_ntz"),
        ),
        when(
            _matches_pattern(text, MONTH_FIRST_TIME, telltale="/"),
            _parse_month_first(text),
        ),
    )


def parse_date(text: Column) -> Column:
    """Parse a timestamp in one of the default formats and cast it to a date."""
    return parse_default_time(text).cast("date")


def parse_minute_time(text: Column) -> Column:
    """Parse `M/d/yyyy H:mm`, a 24-hour time without seconds."""
    return when(
        _matches_pattern(text, MINUTE_TIME, telltale=":"), _parse_month_first(text)
    )


def parse_twelve_hour_time(text: Column) -> Column:
    """Parse `M/d/yyyy h:mm:ss AM` or `PM`; 12 AM is midnight and 12 PM is noon."""
    am_text = replace(substring_index(text, " ", 2), lit(" 12:"), lit(" 0:"))
    pm_offset_hours = when(text.rlike("[Pp]"), 12).otherwise(0)
    timestamp = _parse_month_first(am_text) + make_dt_interval(hours=pm_offset_hours)
    return when(_matches_pattern(text, TWELVE_HOUR_TIME, telltale=":"), timestamp)


def _matches_pattern(text: Column, pattern: str, telltale: str | None = None) -> Column:
    """Match the entire string. `telltale` is a required substring used as a cheap prefilter."""
    matches = text.rlike(rf"\A(?:{pattern})\z")
    return text.contains(telltale) & matches if telltale else matches


def _is_token(text: Column, tokens: Sequence[str]) -> Column:
    return _matches_pattern(text, f"(?i:{'|'.join(tokens)})")


def _parse_month_first(text: Column) -> Column:
    return regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2").try_cast(
        "timestamp_ntz"
    )
