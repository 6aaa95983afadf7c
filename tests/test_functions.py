"""Tests for column expressions: parsing, keys, dates and labels."""

from datetime import date, datetime
from hashlib import md5

import pytest
from pyspark.sql.functions import col, lit

from hireloom.functions import parsing
from hireloom.functions.dates import date_key, days_between, days_excluding_hold
from hireloom.functions.keys import hashed_id, seat_label, tenant_key
from hireloom.functions.labels import bucket_days, mask_when, recode, recode_pattern
from hireloom.functions.text import fold, full_name
from hireloom.session import session_settings
from hireloom.sources.literals import create_inline_table


def evaluate(spark, expression, values, data_type="string"):
    """Apply `expression` to each value and return a mapping from input to result."""
    df = create_inline_table(spark, [[value] for value in values], f"value {data_type}")
    return dict(df.select("value", expression(col("value"))).collect())


def make_invalid_cases(*texts):
    return dict.fromkeys([*texts, "", None])


PARSER_CASES = {
    parsing.parse_boolean: {
        **dict.fromkeys(["true", "T", "yEs", "y", "ON", "1"], True),
        **dict.fromkeys(["FALSE", "f", "No", "N", "off", "0"], False),
        **make_invalid_cases(" true", "yeſ", "10", "no\n"),
    },
    parsing.parse_integer: {
        **{
            "007": 7,
            "+2.0": 2,
            "1.5": 2,
            "-2.5": -3,
            "0.4" + "9" * 60: 0,
            "9" * 18 + ".5": 10**18,
        },
        **make_invalid_cases(
            "1.", ".5", "1e3", "1,500", "NaN", "9" * 19, " 1", "1\n", "٣"
        ),
    },
    parsing.parse_double: {
        "1.25": 1.25,
        "-3": -3.0,
        **make_invalid_cases("NaN", "1d", "Infinity"),
    },
    parsing.parse_date: {
        "2/29/2024 23:59:59": date(2024, 2, 29),
        **make_invalid_cases("2/29/2023"),
    },
    parsing.parse_default_time: {
        "2024-03-07": datetime(2024, 3, 7),
        "03/7/2024": datetime(2024, 3, 7),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "3/10/2024 2:30:00": datetime(2024, 3, 10, 2, 30),
        **make_invalid_cases(
            "2024", "2024-3-7", "2024-03-05 late", "2024-03-07 24:00:00", "0000-01-01"
        ),
        **make_invalid_cases(
            "13/1/2024", "3/7/24", "3/7/2024 9:05", "2024-03-07 10:00:00Z", "3/7/2024 "
        ),
    },
    parsing.parse_minute_time: {
        "3/7/2024 9:05": datetime(2024, 3, 7, 9, 5),
        **make_invalid_cases(
            "3/7/2024 25:10", "3/7/2024 9:60", "3/7/2024 9:5", "3/7/2024 9:05 AM"
        ),
    },
    parsing.parse_twelve_hour_time: {
        "12/12/2024 12:12:12 AM": datetime(2024, 12, 12, 0, 12, 12),
        "3/7/2024 12:00:00 pm": datetime(2024, 3, 7, 12),
        "3/10/2024 01:05:09 Pm": datetime(2024, 3, 10, 13, 5, 9),
        **make_invalid_cases(
            "3/7/2024 0:05:09 AM", "3/7/2024 13:05:09 PM", "2/30/2024 1:05:09 PM"
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parsers_accept_only_fully_valid_values(spark, parse, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse, PARSER_CASES[parse]) == PARSER_CASES[parse]


def test_keys_hash_concatenated_parts_and_propagate_null_ids(spark):
    keys = evaluate(spark, lambda value: tenant_key(value, "Acmé"), [7, None], "bigint")
    assert keys == {7: md5("7|Acmé".encode()).hexdigest(), None: None}
    assert evaluate(spark, hashed_id, [7], "bigint") == {7: md5(b"7").hexdigest()}


def test_full_name_and_seat_label_propagate_nulls(spark):
    names = evaluate(
        spark, lambda last_name: full_name(lit("Ana"), last_name), ["Lund", None]
    )
    assert names == {"Lund": "Ana Lund", None: None}
    labels = evaluate(
        spark, lambda job_id: seat_label(job_id, lit(3)), [42, None], "bigint"
    )
    assert labels == {42: "42|Seat-3", None: None}


def test_fold_only_trims_spaces_and_lowercases_ascii(spark):
    assert evaluate(spark, fold, [" ÉA b\t "]) == {" ÉA b\t ": "Éa b\t"}


def test_date_functions_use_calendar_days(spark):
    end_of_day = datetime(2024, 3, 9, 23, 59)
    days = evaluate(
        spark,
        lambda start: days_between(start, lit(date(2024, 3, 10))),
        [end_of_day],
        "timestamp_ntz",
    )
    assert days == {end_of_day: 1}
    assert evaluate(spark, date_key, [end_of_day.date()], "date") == {
        end_of_day.date(): 20240309
    }


@pytest.mark.parametrize("as_zero, never_held", [(False, None), (True, 10)])
def test_days_excluding_hold_handles_null_hold_days(spark, as_zero, never_held):
    net_days = evaluate(
        spark,
        lambda hold_days: days_excluding_hold(lit(10), hold_days, as_zero),
        [3, None],
        "int",
    )
    assert net_days == {3: 7, None: never_held}


def test_bucket_upper_bounds_are_inclusive(spark):
    expected = {
        -1: "0 - 30 Days",
        30: "0 - 30 Days",
        31: "31 - 60 Days",
        61: "61+ Days",
        None: None,
    }
    assert (
        evaluate(spark, lambda days: bucket_days(days, [30, 60]), expected, "int")
        == expected
    )


def test_recoding_and_masking(spark):
    values = ["ab", "b", "c", None]

    def get_results(expression):
        return list(evaluate(spark, expression, values).values())

    assert get_results(lambda v: recode(v, {"b": "B"})) == [None, "B", None, None]
    assert get_results(lambda v: recode(v, {"b": "B"}, keep_others=True)) == [
        "ab",
        "B",
        "c",
        None,
    ]
    assert get_results(lambda v: recode_pattern(v, {"a%": "A", "%b": "B"})) == [
        "A",
        "B",
        "c",
        None,
    ]
    assert get_results(lambda v: mask_when(v, v > "ab", "-")) == ["ab", "-", "-", None]
