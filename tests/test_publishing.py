"""Test that publishing steps return exact results without sorting events or blocking each other."""

from datetime import date
from threading import Event

import pytest

from hireloom.mart import entries
from hireloom.mart.model import open_mart
from hireloom.plans.refresh import build_tables
from hireloom.plans.tenants import count_keys
from hireloom.sources.literals import create_inline_table
from hireloom.sources.stores import FolderStore
from tests.comparison import assert_rows_equal
from tests.plans import physical_plan
from tests.tables import day, event, write_tables


def test_events_are_aggregated_without_sort(spark, tmp_path, monkeypatch):
    days = [None, date(1960, 1, 1), day(1)]
    statuses = [None, "", "Hired", "hired", "é"]
    variants = [
        {"created_date": d, "application_status": s} for d in days for s in statuses
    ]
    pairs = [(first, second) for first in variants for second in variants]
    events = [
        event(index, **variant) for index, pair in enumerate(pairs) for variant in pair
    ]
    applicants = open_mart(
        spark, write_tables(tmp_path, applicants_typed=events)
    ).staged.applicants
    expected = entries.aggregate_events(applicants)
    actual = entries.aggregate_events_without_sort(applicants)
    assert "Sort" in physical_plan(expected) and "Sort" not in physical_plan(actual)
    assert_rows_equal(actual.select(expected.columns), expected.collect())

    monkeypatch.setattr(entries, "MAX_NUMBERED_STATUSES", 2)
    assert_rows_equal(
        entries.aggregate_events_without_sort(applicants), expected.collect()
    )


def test_fact_is_staged_but_not_published_when_dimension_fails(
    spark, dirty_dir, tmp_path
):
    store = FolderStore(spark, tmp_path)
    fact_name = "fact_applications"
    fact_written = Event()

    def write(df, name, wait):
        if name != fact_name:
            raise InterruptedError(f"fact written: {fact_written.wait(120)}")
        store.write_partition(
            df, name, "tenant", "Acme", lambda: (fact_written.set(), wait())
        )

    with pytest.raises(InterruptedError, match="fact written: True"):
        build_tables(
            open_mart(spark, dirty_dir), ["dim_job_event", fact_name], write, ahead=True
        )
    assert not list(tmp_path.iterdir())


def test_counts_cross_tenant_duplicate_and_null_keys(spark):
    keys_by_tenant = {
        "a": [1, 1, 2, 3, 3, None],
        "b": [4, None, None],
        "c": [1, 2, 2, 5],
        "unlisted": [5, 6],
    }
    rows = [
        (tenant, "one", key) for tenant, keys in keys_by_tenant.items() for key in keys
    ]
    schema = "tenant string, table_name string, row_key int"
    keys = create_inline_table(spark, [*rows, ("b", "two", 1)], schema)
    assert_rows_equal(
        count_keys(keys, ["a", "b", "c"]),
        [
            ("a", "one", 6, 3, 2),
            ("b", "one", 3, 1, 0),
            ("c", "one", 4, 3, 3),
            ("b", "two", 1, 1, 0),
        ],
    )
    assert count_keys(keys, []).isEmpty()
