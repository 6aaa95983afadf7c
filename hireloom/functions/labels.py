"""Expressions that map raw values to reporting labels."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from hireloom.functions.columns import ColumnOrName, as_column


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression; null if no case matches, unless `.otherwise` is chained."""
    first_case, *other_cases = cases
    case_expr = when(*first_case)
    for condition, value in other_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def recode(
    value: ColumnOrName, labels: Mapping[str, str], keep_others: bool = False
) -> Column:
    """Map exact values to labels; unmatched values become null unless `keep_others` is set."""
    value = as_column(value)
    label = first_match((value == raw, text) for raw, text in labels.items())
    return label.otherwise(value) if keep_others else label


def recode_pattern(value: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Label a value by the first `LIKE` pattern it matches; unmatched values are unchanged."""
    value = as_column(value)
    cases = ((value.like(pattern), text) for pattern, text in labels.items())
    return first_match(cases).otherwise(value)


def mask_when(
    value: ColumnOrName, condition: Column, replacement: object = None
) -> Column:
    """Replace a value where `condition` is true; a null condition leaves it unchanged."""
    return when(condition, replacement).otherwise(as_column(value))


def day_band_labels(bounds: Sequence[int]) -> list[str]:
    """Build bucket labels from upper bounds, such as `0 - 30 Days`, `31 - 60 Days`, `61+ Days`."""
    starts = [0, *(bound + 1 for bound in bounds)]
    return [f"{start} - {end} Days" for start, end in zip(starts, bounds)] + [
        f"{starts[-1]}+ Days"
    ]


def bucket_days(days: ColumnOrName, bounds: Sequence[int]) -> Column:
    """Bucket days by inclusive upper bounds. Negatives go in the first bucket; null stays null."""
    days = as_column(days)
    conditions = [days <= bound for bound in bounds] + [days > bounds[-1]]
    return first_match(zip(conditions, day_band_labels(bounds)))
