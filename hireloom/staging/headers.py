"""Normalize free-text headers to unique snake_case column names."""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from hireloom.sources.literals import create_inline_table

# Symbols replaced with words, and word separators. Other special characters are dropped.
SYMBOL_WORDS = {"%": "pc", "&": "and", "@": "at"}
WORD_SEPARATORS = " /-(["

_PUNCTUATION = str.maketrans(
    {symbol: f"_{word}_" for symbol, word in SYMBOL_WORDS.items()}
    | dict.fromkeys(WORD_SEPARATORS, "_")
)


def to_snake_case(header: str) -> str:
    """Convert a header to a snake_case column name, such as `job_req_id`.

    An uppercase letter starts a new word, and consecutive uppercase letters form a separate word.
    Returns an empty string if the header has no ASCII letters.
    """

    def replace_uppercase(match: re.Match) -> str:
        return "_" + match[0].lower() + ("_" if len(match[0]) > 1 else "")

    text = re.sub(r"[A-Z]+", replace_uppercase, re.sub(r"\A[^A-Za-z]+", "", header))
    token, replacement = ("# of", "number_of_") if "# of" in text else ("#", "number")
    text = re.sub(
        r"[^a-z0-9_]", "", text.replace(token, replacement).translate(_PUNCTUATION)
    )
    return "_".join(filter(None, text.split("_")))


def generate_column_names(
    headers: Sequence[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Generate a unique column name for each header.

    A header without letters is named by position. A name that is `reserved` or already in use
    gets the first available suffix: `_2`, `_3` and so on.
    """
    names, used_names = [], set(reserved)
    for position, header in enumerate(headers, start=1):
        base = to_snake_case(header) or f"col_{position}"
        candidates = chain([base], (f"{base}_{suffix}" for suffix in count(2)))
        names.append(
            next(candidate for candidate in candidates if candidate not in used_names)
        )
        used_names.add(names[-1])
    return names


def normalize_columns(df: DataFrame, reserved: Iterable[str] = ()) -> DataFrame:
    """Normalize the column names of `df`, renaming by position to handle arbitrary headers."""
    return df.toDF(*generate_column_names(df.columns, reserved))


def build_header_mapping(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per column of `tables` with its position, header and normalized name."""
    rows = [
        (table_name, position, header, name)
        for table_name, df in tables.items()
        for position, (header, name) in enumerate(
            zip(df.columns, generate_column_names(df.columns)), 1
        )
    ]
    schema = "table_name string, position int, header string, column_name string"
    return create_inline_table(spark, rows, schema)
