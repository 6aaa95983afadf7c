"""Test class-conditional language models and the resulting toxicity scores, using fake insults."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hireloom.llm.fitting import fit_logistic, sigmoid
from hireloom.llm.kneser_ney import fit_class_models, tokenize
from hireloom.llm.queries import toxicity_scores
from hireloom.llm.toxicity import fit_toxicity_model, score_toxicity
from hireloom.llm.words import hash_strings
from hireloom.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELS = "doc_id bigint, toxic int"
INSULTS = ["grobnik", "Snarfle!", "quux", "utter blorp"]


def generate_toxic_text(seed):
    rng = Random(seed)
    words = generate_text(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


EXAMPLES = [
    (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n))
    for n in range(100, 500)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n, _ in EXAMPLES]
    labels += [(None, 1), (101, None), (100, 0), (1, 0), (7, 0), (7, 0), (9999, 1)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EXAMPLES + EDGE_CASE_ROWS)
    )
    return fit_toxicity_model(
        docs_df,
        with_conflicting_columns(create_inline_table(spark, labels, LABELS)),
        200,
    )


def test_long_word_tokenizes_to_stem_and_full_word():
    tokens = tokenize(pa.array(["Él,WORTHLESS... x", "", "?!", "worth"]))
    expected = hash_strings(pa.array(["él", "worth", "worthless", "x", "worth"]))
    assert tokens.hashes[tokens.codes].tolist() == expected.view(np.int64).tolist()
    assert tokens.counts.tolist() == [4, 0, 0, 1]


@pytest.mark.parametrize("max_entries", [10**6, 50])
def test_class_models_give_valid_distributions_in_every_context(spark, max_entries):
    rows = [(n % 5 == 0, text) for n, text in EXAMPLES]
    examples_df = create_inline_table(
        spark, rows, "positive boolean, text string"
    ).coalesce(2)
    models = fit_class_models(examples_df, max_entries)
    # Hash 0 is the start token and is never predicted, so it represents all out-of-vocabulary tokens.
    hashes = np.append(0, models.unigram.keys)
    token_codes = np.arange(len(hashes))
    for context in [*range(30), len(hashes) - 1]:
        probabilities = models.probabilities(
            hashes, np.full(len(hashes), context), token_codes
        )
        assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_classifies_unseen_texts_regardless_of_insult_position(spark, model):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n))
        for n in range(1000, 1100)
    ]
    rows += [(3, LONG_TEXT + " grobnik" * 2000)]
    scored_df = score_toxicity(make_documents_df(spark, rows), model)
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "score >= 0.5"),
        [(n, n % 2 == 1) for n, _ in rows],
    )


def test_unseen_insult_variants_give_positive_log_ratio(model):
    texts = pa.array(
        [generate_text(1), generate_text(1) + " grobniks, grobnikish grobniker"]
    )
    (clean_log_ratio, toxic_log_ratio), _ = model.classes.log_ratios(texts)
    assert clean_log_ratio < 0 < toxic_log_ratio


def test_edge_case_rows_get_low_scores(odd_docs, no_docs, model):
    scored_df = score_toxicity(odd_docs, model)
    low_score_flags_df = scored_df.selectExpr("doc_id", "score BETWEEN 0 AND 0.5")
    assert_rows_equal(low_score_flags_df, [(n, True) for n, _ in EDGE_CASE_ROWS])
    assert_rows_equal(
        scored_df.filter("doc_id IN (1, 2, 3)").select("log_ratio"), [(0.0,)] * 3
    )
    assert score_toxicity(no_docs, model).isEmpty()


def test_scores_are_constant_without_training_labels(spark, odd_docs, no_docs):
    untrained_model = fit_toxicity_model(
        no_docs, create_inline_table(spark, [], LABELS)
    )
    assert_rows_equal(
        score_toxicity(odd_docs, untrained_model).select("score"),
        [(1 / 3,)] * len(EDGE_CASE_ROWS),
    )


def test_logistic_regression_recovers_known_coefficients():
    features = np.column_stack((np.ones(200), np.linspace(-3, 3, 200)))
    coefficients = fit_logistic(
        features, sigmoid(features @ [0.5, -2]), np.ones(200), [9, 9], 1e4
    )
    assert coefficients == pytest.approx([0.5, -2], abs=1e-4)


def test_high_recall_and_low_false_positive_rate_on_held_out_sample(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
