"""Find and replace stretches of a text with built-in functions, within the row.

Spans count code points from 0 and exclude their end. The work grows about in proportion to the
text, however many spans it has.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return transform(array(value), lambda bound: use(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each of a non-empty array's values combined with all before it, in doubling steps."""

    def widen(partial: Column, step: Column) -> Column:
        reach = F.pow(lit(2), step).cast("int")
        return transform(
            partial,
            lambda own, at: when(at < reach, own).otherwise(
                combine(partial[at - reach], own)
            ),
        )

    steps = sequence(lit(0), log2(size(values)).cast("int"))
    return aggregate(steps, values, widen)


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """The `start`, `end` and `value` of a `group`, which must end the pattern, in every match.

    Matches are the leftmost ones that do not overlap, and each begins at its `match_start`. A text
    without any gives an empty array.
    """

    def span(match: Column, end: Column) -> Column:
        value = regexp_extract(match, pattern, group) if group else match
        start = end - length(value)
        match_start = (end - length(match)).alias("match_start")
        return struct(
            start.alias("start"), end.alias("end"), value.alias("value"), match_start
        )

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = let(
            strides, lambda known: prefix_scan(known, lambda before, own: before + own)
        )
        return when(size(matches) > 0, zip_with(matches, ends, span)).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """The text with each of `spans`, sorted by start, replaced. Overlapping ones count as one."""

    def rebuild(spans: Column, reached: Column, fixed_width: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = substring(fixed_width, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BYTE_ORDER_MARK), part), "UTF-32")

        def up_to(span: Column, at: Column) -> Column:
            done = coalesce(get(reached, at - 1), lit(0))
            replaced = concat(between(done, span["start"]), lit(replacement))
            return when(span["start"] >= done, replaced)

        rest = between(element_at(reached, -1), length(text))
        return concat(array_join(transform(spans, up_to), ""), rest)

    def replace(spans: Column) -> Column:
        # In UTF-32 a position is found at once, whereas UTF-8 is walked from the start each time.
        rebuilt = let(
            prefix_scan(spans["end"], greatest),
            lambda ends: let(
                encode(text, "UTF-32"), lambda wide: rebuild(spans, ends, wide)
            ),
        )
        return when(size(spans) > 0, rebuilt).otherwise(text)

    return let(spans, replace)
