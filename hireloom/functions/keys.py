"""Hashed surrogate keys. Fact tables recompute dimension keys from raw ids to avoid a join."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5

from hireloom.functions.columns import ColumnOrName, as_column

KEY_SEPARATOR = "|"
SEAT_SEPARATOR = "|Seat-"


def surrogate_key(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Return the hex MD5 of the columns cast to strings and joined by `|`; null if any is null.

    `concat_ws` is avoided because it skips nulls, giving every row without an id the same key.
    """
    key_parts = [as_column(first).cast("string")]
    for column in others:
        key_parts += [lit(KEY_SEPARATOR), as_column(column).cast("string")]
    return md5(concat(*key_parts))


def tenant_key(value: ColumnOrName, tenant: str) -> Column:
    """Build a tenant-scoped surrogate key, so raw ids do not collide across tenants."""
    return surrogate_key(value, lit(tenant))


def hashed_id(value: ColumnOrName) -> Column:
    """Return the hex MD5 of a value, independent of the tenant."""
    return surrogate_key(value)


def seat_label(job_id: ColumnOrName, seat_number: ColumnOrName) -> Column:
    """Build the label for one job opening, such as `42|Seat-3`; null if the job id is null."""
    return concat(
        as_column(job_id).cast("string"),
        lit(SEAT_SEPARATOR),
        as_column(seat_number).cast("string"),
    )
