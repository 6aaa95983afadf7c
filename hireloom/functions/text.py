"""Text expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, translate, trim

from hireloom.functions.columns import ColumnOrName


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Join first and last name with a space; null if either is, as partial names are ambiguous."""
    return concat(first, lit(" "), last)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def fold(text: ColumnOrName) -> Column:
    """Normalize free text for comparison by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(trim(text))
