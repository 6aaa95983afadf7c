"""Test similarity sketch properties, and near-duplicate groups against an all-pairs comparison."""

from random import Random

import numpy as np
import pytest

from hireloom.llm.arrays import mix64
from hireloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from hireloom.llm.queries import near_duplicate_groups
from hireloom.llm.similarity_sketch import EMPTY, sketch_sets
from hireloom.session import session_settings
from tests.comparison import assert_rows_equal
from tests.llm.brute_force import shingles, cluster_similar_texts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.plans import LARGE_TABLE_SETTINGS


def sketch(*sets, size=128):
    hashes = mix64(
        np.array([member for members in sets for member in members], np.uint64)
    )
    return sketch_sets(hashes, np.array(list(map(len, sets))), size)


@pytest.mark.parametrize("members", [1, 2, 30, 5000])
def test_sketch_fills_all_bins_and_is_unaffected_by_early_stopping(members):
    left_set = range(members)
    right_set = range(members, members + 400)
    left, right, union, empty = sketch(left_set, right_set, [*left_set, *right_set], [])
    assert EMPTY not in left and set(empty) == {EMPTY}
    assert np.array_equal(np.minimum(left, right), union)


@pytest.mark.parametrize("third", [1, 20, 1000])
def test_jaccard_estimate_is_unbiased_and_at_least_as_precise_as_minhash(third):
    starts = range(0, 200 * 10**4, 10**4)
    left_sketches = sketch(*(range(start, start + 2 * third) for start in starts))
    right_sketches = sketch(
        *(range(start + third, start + 3 * third) for start in starts)
    )
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() < 1.15 * (2 / 9 / 128) ** 0.5


def generate_edge_case_texts():
    """Generate near-duplicates, an edit chain, texts sharing a prefix, and pairs at the threshold."""
    rng = Random(1)
    original = generate_text(1, 100)
    chain = [generate_text(2, 100)]
    variants = [
        replace_random_words(original, seed, rng.randrange(7)) for seed in range(120)
    ]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 2))
    shared_prefix_texts = [
        f"{generate_text(3, 80)} {generate_text(seed, 12)}" for seed in range(100, 160)
    ]
    shared_prefix_texts += [text + " again" for text in shared_prefix_texts[:5]]
    at_threshold = [
        generate_text(4, 102),
        generate_text(4, 87),
        generate_text(5, 102),
        generate_text(5, 86),
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *at_threshold,
        "a B",
        "A\tb",
        "a",
        "É",
        "é",
        "",
        None,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "block_shingles, settings",
    [(2**17, {}), (2**12, LARGE_TABLE_SETTINGS)],
    ids=["roomy", "crowded"],
)
def test_groups_match_all_pairs_comparison(spark, block_shingles, settings):
    texts = generate_edge_case_texts()
    config = SimilarityConfig(3, 0.85, block_shingles=block_shingles)
    shingle_counts = [len(shingles(text, 3)) for text in texts]
    with session_settings(spark, settings):
        groups_df = group_near_duplicates(
            make_documents_df(spark, enumerate(texts)), config
        )
        assert_rows_equal(
            groups_df,
            zip(range(len(texts)), shingle_counts, cluster_similar_texts(texts, 3, 85)),
        )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    shared_prefix_row = (
        20,
        f"{LONG_TEXT[: len(LONG_TEXT) // 2]} {generate_text(20, 30_000)}",
    )
    duplicates = [
        (21, replace_random_words(LONG_TEXT, 1, 300)),
        (22, generate_text(7).upper()),
        (None, generate_text(10) + " x"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*duplicates, *EDGE_CASE_ROWS, shared_prefix_row])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df,
        [(*row, *CONFLICTING_COLUMNS) for row in {*EDGE_CASE_ROWS, shared_prefix_row}],
    )


def test_empty_input_produces_no_groups(no_docs):
    assert group_near_duplicates(no_docs).isEmpty()


def test_sample_groups_match_all_pairs_comparison(spark, sample_dir):
    docs = sorted(spark.read.parquet(f"{sample_dir}/documents.parquet").collect())
    canonical_ids = [
        docs[idx].doc_id
        for idx in cluster_similar_texts([row.text for row in docs], 3, 85)
    ]
    expected = [
        (
            row.doc_id,
            len(shingles(row.text, 3)),
            canonical_id,
            row.doc_id == canonical_id,
        )
        for row, canonical_id in zip(docs, canonical_ids)
    ]
    assert_rows_equal(near_duplicate_groups(spark, sample_dir), expected)
