"""Test quality signals against brute-force counts and the label model on votes of known accuracy."""

from random import Random

import numpy as np
import pytest

from hireloom.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    assess_quality,
    fit_label_model,
    drop_low_quality,
)
from hireloom.llm.queries import quality_verdicts
from hireloom.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal
from tests.llm.brute_force import basic_counts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_are_exact(spark):
    rng, fragments = Random(1), [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "b\n",
        "\n",
        " \r\n",
        "é#|\t",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(70))))
        for n in range(10, 400)
    ]
    rows += [*EDGE_CASE_ROWS, *((n, "x " * (n - 400)) for n in range(400, 420))]
    assessed_df = assess_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    counts = [(n, *basic_counts(text)) for n, text in rows]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in counts]
    assert_rows_equal(
        assessed_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.5]
    is_good = rng.random((20_000, 1)) < 0.75
    votes = np.where(is_good == (rng.random((20_000, 5)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(
        create_inline_table(spark, zip(votes.tolist()), "votes array<int>"), 5
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


@pytest.mark.parametrize("junk_of_each_kind", [0, 8])
def test_rejects_document_only_when_multiple_rules_fail(spark, junk_of_each_kind):
    # Build low-quality documents by deliberately corrupting synthetic prose.
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    rows = [(n, generate_text(n) + "\nMenu" * 6 * (n % 10 == 0)) for n in range(100)]
    rows += [
        (-1, corrupt(generate_text(n)))
        for corrupt in corruptions
        for n in range(junk_of_each_kind)
    ]
    assessed_rows = assess_quality(make_documents_df(spark, rows)).collect()
    assert all(row.kept == (row.doc_id >= 0) for row in assessed_rows)
    assert sum(row.kept and BAD in row.votes for row in assessed_rows) == 10


def test_kept_rows_are_unchanged(odd_docs, no_docs):
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert_rows_equal(
        filtered_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in EDGE_CASE_ROWS
            if len(row[1] or "") > 100
        ],
    )
    assert drop_low_quality(no_docs).isEmpty()


def test_predictions_match_sample_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labels_df = labels_df.selectExpr("doc_id", "quality = 1 AS good")
    predictions_df = (
        quality_verdicts(spark, medium_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(kept = good))").first()[0] > 0.99
