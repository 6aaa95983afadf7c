"""Test exact removal of duplicate and superseded rows without shuffling unaffected rows."""

from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit

from hireloom.operators.joins import BROADCAST_SETTING
from hireloom.operators.sieve import BLOCK_BYTES, distinct_rows, drop_replaced
from hireloom.plans.merges import merge_history, store_history
from hireloom.session import session_settings
from hireloom.sources.keyed import KeyedTable
from hireloom.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal
from tests.plans import count_shuffled_rows


@pytest.mark.parametrize("blocks", [1, 64])
def test_results_are_exact_regardless_of_filter_saturation(spark, blocks):
    rng, values = Random(1), [None, "", "a", "a "]
    keys = [None, *range(300)]
    rows = [(rng.choice(keys), *rng.choices(values, k=2)) for _ in range(2000)]
    changed_keys = [None, *range(200, 600)]
    df = create_inline_table(spark, rows, "key bigint, one string, other string")
    changes = create_inline_table(spark, zip(changed_keys * 2), "key int")
    with session_settings(spark, {BROADCAST_SETTING: str(blocks * BLOCK_BYTES)}):
        assert_rows_equal(distinct_rows(df), set(rows))
        assert_rows_equal(
            drop_replaced(df, changes, ["key"]),
            [r for r in rows if r[0] not in changed_keys],
        )


def test_merge_shuffles_only_duplicate_and_redelivered_events(spark, tmp_path):
    shuffle_counts = []

    class InstrumentedTable(KeyedTable):
        def _commit(self, df, marker):
            shuffle_counts.append(count_shuffled_rows(df, "note"))
            super()._commit(df, marker)

    def make_events(start, end, label):
        note = concat(lit(label), "id").alias("note")
        return spark.range(start, end).select(col("id").alias("application_id"), note)

    table = InstrumentedTable(spark, str(tmp_path), ["application_id"])
    settings = {BROADCAST_SETTING: "8192", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings):
        store_history(
            table, make_events(0, 3000, "old").union(make_events(0, 10, "old"))
        )
        merge_history(
            table, make_events(2980, 5000, "new").union(make_events(2980, 2990, "new"))
        )
        shuffle_counts.append(count_shuffled_rows(table.read(), "note"))
        assert_rows_equal(
            table.read(),
            [(n, f"{'old' if n < 2980 else 'new'}{n}") for n in range(5000)],
        )
    assert len(shuffle_counts) == 3 and all(
        0 < count <= 40 for count in shuffle_counts
    ), shuffle_counts
