"""Expand opening counts into one row per seat and allocate the seats by rank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit

from hireloom.functions.columns import ColumnOrName
from hireloom.operators.numbering import number_within
from hireloom.operators.ranking import top_n_per_group
from hireloom.operators.reshape import repeat_rows

SEAT_NUMBER = "seat_number"


def seat_count(openings: ColumnOrName) -> Column:
    """Return the number of seats: `openings` if positive, otherwise 1."""
    return greatest(openings, lit(1)).cast("bigint")


def expand_seats(df: DataFrame, count_column: str) -> DataFrame:
    """Return one row per seat, numbered from 1 to the positive count in `count_column`."""
    return repeat_rows(df, count_column, SEAT_NUMBER)


def allocate_seats(
    seats_df: DataFrame,
    requests_df: DataFrame,
    key: str,
    order: Sequence[Column],
    most: int | None = None,
) -> DataFrame:
    """Rank requests by `order` within each key and assign the k-th request to the k-th seat.

    Unfilled seats are kept with nulls and surplus requests are dropped. `most` is an optional upper
    bound on seats per key, so that only the top `most` requests per key need to be ranked.
    """
    if most is None:
        ranked_df = number_within(requests_df, [key], order, SEAT_NUMBER)
    else:
        ranked_df = top_n_per_group(requests_df, [key], order, most, SEAT_NUMBER)
    return seats_df.join(ranked_df, [key, SEAT_NUMBER], "left")
