"""Test the q-gram filter against brute-force alignment, using a synthetic benchmark."""

from random import Random

import pyarrow as pa
import pytest

from hireloom.llm import qgram_search
from hireloom.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from hireloom.llm.qgram_search import PassageIndex, normalize_texts
from hireloom.llm.queries import benchmark_leaks
from hireloom.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal
from tests.llm.brute_force import min_passage_distance, substring_edit_distance
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

QUESTION = "Which of the 7 moons of Émilia rises first, and why does it never set"
ESSAY = generate_text(50, 90)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, ESSAY),
    (None, generate_text(51, 20)),
]
BENCHMARK_ITEMS += [(3, None), (4, ""), (5, "One")]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_inline_table(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize("letters, at_once", [("abcdefgh", 2**18), ("ab", 50)])
def test_search_returns_exactly_the_matches_within_edit_budget(
    monkeypatch, letters, at_once
):
    monkeypatch.setattr(qgram_search, "HITS_AT_ONCE", 20 * at_once)
    monkeypatch.setattr(qgram_search, "SEEDS_AT_ONCE", at_once)
    rng = Random(1)

    def random_text(length):
        return "".join(rng.choices(letters, k=length))

    def apply_random_edits(text):
        for _ in range(rng.randrange(12)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + random_text(rng.randrange(2))
                + text[pos + rng.randrange(2) :]
            )
        return (
            random_text(rng.choice([0, 20])) + text + random_text(rng.choice([0, 20]))
        )

    passages = [random_text(length) for length in (12, 30, 45, 60)] + ["a" * 40]
    texts = [apply_random_edits(rng.choice(passages)) for _ in range(120)]
    texts += ["", "a", passages[3][:30], passages[3][30:], "a" * 300]
    index = PassageIndex(
        [normalize_texts(pa.array([text])).codes[:-1] for text in passages], 5, 0.12
    )
    expected = [
        (text_idx, passage_idx, edits)
        for text_idx in range(len(texts))
        for passage_idx, budget in enumerate(index.budgets)
        if (edits := substring_edit_distance(passages[passage_idx], texts[text_idx]))
        <= budget
    ]
    assert (
        30 < len(expected) and list(zip(*index.search(pa.array(texts))[:3])) == expected
    )


@pytest.mark.parametrize(
    "letters, at_once", [("abcdefgh", 2**18), ("abcdefgh", 3), ("ab", 50)]
)
def test_finds_edited_passages_of_any_length_at_any_offset(
    monkeypatch, letters, at_once
):
    monkeypatch.setattr(qgram_search, "HITS_AT_ONCE", at_once)
    rng = Random(2)

    def random_text(length):
        return "".join(rng.choices(letters, k=length))

    # Generate synthetic benchmark items and deliberately corrupted excerpts.
    items = [random_text(70), random_text(20)]
    texts = []
    for start in [*range(45)] * 2:
        text = items[0][start : start + rng.randrange(26, 50)]
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + random_text(rng.randrange(2))
                + text[pos + rng.randrange(2) :]
            )
        texts.append(
            random_text(rng.choice([0, 6]))
            + text
            + rng.choice(["", random_text(6), items[1]])
        )
    index = PassageIndex(
        [normalize_texts(pa.array([item])).codes[:-1] for item in items], 5, 0.12, 30
    )
    actual = {}
    for text_idx, item_idx, edits, start, end in zip(*index.search(pa.array(texts))):
        assert (
            min_passage_distance(items[item_idx], texts[text_idx][start:end], 30, 5, 12)
            == edits
        )
        actual[text_idx, item_idx] = min(edits, actual.get((text_idx, item_idx), edits))
    expected = {
        (text_idx, item_idx): edits
        for text_idx in range(len(texts))
        for item_idx in range(len(items))
        if (edits := min_passage_distance(items[item_idx], texts[text_idx], 30, 5, 12))
        is not None
    }
    assert 40 < len(expected) < 140 and actual == expected


def test_finds_verbatim_excerpt_from_any_item_offset(spark):
    item = "".join(filter(str.isalpha, ESSAY))
    starts = range(len(item) - 79)
    # A 71-character excerpt is nine edits from a full passage, one over the edit budget.
    rows = [
        (start, f"000{item[start : start + size]}000")
        for start in starts
        for size in (71, 80)
    ]
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, item)])
    ).collect()
    assert sorted((start, [*map(tuple, matches)]) for start, matches in actual) == [
        (start, matches) for start in starts for matches in ([], [(1, 3, 83, 0)])
    ]


def test_edit_budget_scales_with_length_and_all_disjoint_matches_are_returned():
    item = "".join(filter(str.isalpha, ESSAY))
    # Corrupt the first two texts so that every 80-character window contains all their edits.
    texts = [item[:45] + "0" * edits + item[45 + edits : 100] for edits in (10, 11)]
    texts += [f"{item[200:290]}000{item[5:105]}", item]
    index = PassageIndex([normalize_texts(pa.array([item])).codes[:-1]], 8, 0.1, 80)
    expected = [
        (0, 0, 10, 0, 100),
        (2, 0, 0, 93, 193),
        (2, 0, 0, 0, 90),
        (3, 0, 0, 0, len(item)),
    ]
    assert list(zip(*index.search(pa.array(texts)))) == expected


def test_match_offsets_refer_to_original_text(spark):
    quoted = QUESTION.upper().replace(" ", " \n ").replace("MOONS", "MONS")
    docs_df = make_documents_df(spark, [(1, f"😀 Quiz:: {quoted}?! The end")])
    [[_, [match]]] = find_contamination(docs_df, make_benchmark_df(spark)).collect()
    assert tuple(match) == (1, 9, 9 + len(quoted), 1)


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_drops_only_documents_with_full_or_partial_overlap(spark, block_chars):
    contaminated_rows = [
        (7, f"{LONG_TEXT} {QUESTION}"),
        (None, ESSAY[100:350]),
        (30, generate_text(51, 20)),
    ] * 2
    docs_df = with_conflicting_columns(
        make_documents_df(spark, contaminated_rows + EDGE_CASE_ROWS)
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark), OverlapConfig(block_chars=block_chars)
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df, [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS]
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert_rows_equal(
        find_contamination(odd_docs, make_benchmark_df(spark, [])),
        [(n, []) for n, _ in EDGE_CASE_ROWS],
    )
    assert find_contamination(no_docs, make_benchmark_df(spark)).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    items, docs = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet").collect()
        for name in ("benchmark", "documents")
    )
    expected = [
        (d.doc_id, any(i.text.lower() in d.text.lower() for i in items)) for d in docs
    ]
    assert_rows_equal(
        benchmark_leaks(spark, medium_dir).select("doc_id", "contaminated"), expected
    )
