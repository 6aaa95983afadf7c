"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, run
from hireloom.sources.literals import create_inline_table
from hireloom.sources.stores import FolderStore
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("vocabulary")

BENCHMARK_ITEM = generate_text(99, 30)


def run_corpus_pipeline(spark, base_dir, rows):
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_store = FolderStore(spark, base_dir / "input")
    input_store.write(docs, "documents")
    input_store.write(
        create_inline_table(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
        "benchmark",
    )
    chunks = run(spark, input_store.root, str(base_dir / "output"))
    tables = FolderStore(spark, base_dir / "output").read_all(
        name for name, _ in STAGES[:-1]
    )
    assert all(table.dtypes == docs.dtypes for table in tables.values())
    return tables, chunks


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    dirty_rows = [
        (20, generate_text(20).replace(" ", "$$$ ")),
        (21, replace_random_words(generate_text(100), 1, 1)),
        (22, f"{generate_text(22)} {BENCHMARK_ITEM}"),
        # Dummy password, used only for testing.
        (23, f"{generate_text(23)} password = hunter2222"),
    ]
    clean_rows = [(n, generate_text(n)) for n in range(100, 130)]
    tables, chunks = run_corpus_pipeline(
        spark, tmp_path, [*dirty_rows, *clean_rows, *EDGE_CASE_ROWS]
    )

    final_ids = [21, 23, *range(101, 130), 6, 7, 7, None, -(2**62)]
    for table, expected_ids in zip(
        tables.values(),
        ([*final_ids, 22, 100, 7], [*final_ids, 22], final_ids, final_ids),
    ):
        assert_rows_equal(table.select("doc_id"), zip(expected_ids))
    redacted_text = f"{generate_text(23)} password = [SECRET]"
    changed_docs = tables["secret_scan"].subtract(tables["decontamination"])
    assert_rows_equal(
        changed_docs.select("doc_id", "text", "n_chars"),
        [(23, redacted_text, len(redacted_text))],
    )
    assert_rows_equal(chunks.filter("start = 0").select("doc_id"), zip(final_ids))


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    tables, chunks = run_corpus_pipeline(spark, tmp_path, [])
    assert all(table.isEmpty() for table in [*tables.values(), chunks])
