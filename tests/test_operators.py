"""Test ranking, graph, similarity and Markov operators against brute force."""

from collections import Counter
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql.functions import asc

from hireloom.operators import markov, numbering, reshape, similarity
from hireloom.operators.graph import connected_components, traverse_forest
from hireloom.operators.markov import hitting_probabilities
from hireloom.operators.numbering import number_within
from hireloom.operators.ranking import dedupe_by_key, dedupe_and_select, top_n_per_group
from hireloom.session import session_settings
from hireloom.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal, edit_distance
from tests.plans import LARGE_TABLE_SETTINGS, physical_plan


@pytest.fixture
def scores():
    """Return distinct scores in three groups, including a hot key and a null key."""
    rng = Random(2)
    return [
        (rng.choice([1, 1, 1, 2, None]), score)
        for score in rng.sample(range(9999), 500)
    ]


def rank_scores(scores):
    """Yield (key, score, rank, next score), ranking by ascending score within each group."""
    sorted_rows = sorted(scores, key=lambda row: (str(row[0]), row[1]))
    for key, rows in groupby(sorted_rows, key=lambda row: row[0]):
        values = [score for _, score in rows]
        for rank, (score, next_score) in enumerate(
            zip(values, [*values[1:], None]), start=1
        ):
            yield key, score, rank, next_score


def random_words(seed, count, longest):
    rng = Random(seed)
    return [
        "".join(rng.choices("abé😀", k=rng.randint(0, longest))) for _ in range(count)
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedupe_by_key_ranks_nulls_lowest_and_breaks_ties_deterministically(
    spark, partitions
):
    rows = [
        (1, "a", 5),
        (1, "b", 5),
        (1, None, 5),
        (1, "z", None),
        (None, "c", 1),
        (None, "d", 0),
    ]
    df = create_inline_table(spark, rows, "key int, text string, rank int").repartition(
        partitions
    )
    assert_rows_equal(
        dedupe_by_key(df, ["key"], ["rank"]), [(1, "b", 5), (None, "c", 1)]
    )


@pytest.mark.parametrize("count", [3, 120])
def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, scores, count):
    df = create_inline_table(spark, scores, "key int, score int")
    top_df = top_n_per_group(df, ["key"], [asc("score")], count, "place")
    assert_rows_equal(
        top_df, [row[:3] for row in rank_scores(scores) if row[2] <= count]
    )
    assert f"row_number(), {count}, Partial" in physical_plan(top_df)


@pytest.mark.parametrize("large_group_rows", [0, 400], ids=["all large", "one large"])
def test_row_numbering_continues_across_range_partitions(
    spark, scores, monkeypatch, large_group_rows
):
    monkeypatch.setattr(numbering, "LARGE_GROUP_ROWS", large_group_rows)
    df = create_inline_table(spark, scores * 2, "key int, score int")
    order_by = [asc("score")]
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        numbered = number_within(
            df, ["key"], order_by, "place", following="score", distinct=True
        )
        assert sum("/ranges-" in path for path in numbered.inputFiles()) > 4
        assert_rows_equal(numbered, rank_scores(scores))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(600)] + [
        (-1, -node) for node in range(2, 300)
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes), len(nodes))
        for node, nodes in components.items()
        if len(nodes) > 1
    ]
    degenerate_edges = [(5000, 5000), (5001, None), (None, None), edges[0]]
    df = create_inline_table(spark, edges + degenerate_edges, "a bigint, b bigint")
    assert_rows_equal(connected_components(df), expected)


def test_forest_roots_depths_and_descendants(spark):
    rng = Random(4)
    parents = {0: None} | {node: node - 1 for node in range(1, 65)}
    parents |= {
        node: rng.choice([None, 3, rng.randrange(node)]) for node in range(65, 300)
    }
    paths = {}
    for node, parent in parents.items():
        paths[node] = [*paths.get(parent, []), node]
    descendant_counts = Counter(
        ancestor for path in paths.values() for ancestor in path[:-1]
    )
    assert_rows_equal(
        traverse_forest(
            create_inline_table(spark, parents.items(), "node bigint, parent bigint")
        ),
        [
            (node, path[0], len(path) - 1, descendant_counts[node])
            for node, path in paths.items()
        ],
    )


def test_finds_all_pairs_one_edit_apart(spark):
    rows = [
        (index % 2, word) for index, word in enumerate(random_words(5, 400, longest=4))
    ]
    expected = [
        (block, word, other_word)
        for (block, word), (other_block, other_word) in combinations(
            sorted(set(rows)), 2
        )
        if block == other_block and edit_distance(word, other_word) == 1
    ]
    df = create_inline_table(spark, [*rows, (0, None)], "block int, word string")
    assert_rows_equal(
        similarity.find_pairs_within_one_edit(df, ["block"], "word"), expected
    )


@pytest.mark.parametrize("limit", [1, 3])
def test_edit_distance_join_finds_all_matches_within_limit(spark, limit):
    probes = random_words(6, 120, longest=11)
    entries = random_words(7, 120, longest=11)
    pairs = [(a, b, edit_distance(a, b)) for a in set(probes) for b in set(entries)]
    dfs = [
        create_inline_table(spark, zip([*words, None]), "word string")
        for words in (probes, entries)
    ]
    assert_rows_equal(
        similarity.edit_distance_join(*dfs, limit), [p for p in pairs if p[2] <= limit]
    )


def test_tiled_join_emits_each_member_pair_once(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MEMBERS_PER_TILE", 4)
    members = [("a", member) for member in range(30)] + [("b", 30), ("c", 31)]
    pairs = similarity.pair_members(
        create_inline_table(spark, members, "group string, member int"),
        create_inline_table(
            spark, [("a", "a"), ("a", "b")], "group string, other_group string"
        ),
    )
    expected = [(left, right) for left in range(30) for right in range(31)]
    assert_rows_equal(pairs.select("member", "other_member"), expected)


def test_hitting_probabilities_with_cycles_and_absorbing_states(spark):
    transitions = [
        *[("new", "offer", 0.5), ("new", "trap", 0.49), ("new", "new", 0.01)],
        *[("offer", "hired", 0.8), ("offer", "lost", 0.19), ("offer", "new", 0.01)],
        *[("trap", "trap", 1.0), ("hired", "lost", 1.0)],
    ]
    df = create_inline_table(
        spark, transitions, "state string, next_state string, share double"
    )
    prob_from_new = 0.4 / 0.985
    assert_rows_equal(
        hitting_probabilities(df, "hired"),
        [("hired", 1.0), ("new", prob_from_new), ("offer", 0.8 + 0.01 * prob_from_new)],
    )


def test_large_slowly_absorbing_chain_converges_in_few_iterations_and_stays_sparse(
    spark, monkeypatch
):
    rare_states = [f"stray {index}" for index in range(3000)]
    transitions = [("new", "new", 0.9), ("new", "hired", 0.004), ("new", "lost", 0.006)]
    transitions += [("new", state, 0.09 / 3000) for state in rare_states]
    transitions += [(state, "new", 1.0) for state in rare_states]
    original_square, row_counts = markov._square, []

    def square_spy(df, *args):
        row_counts.append(df.count())
        return original_square(df, *args)

    monkeypatch.setattr(markov, "_square", square_spy)
    df = create_inline_table(
        spark, transitions, "state string, next_state string, share double"
    )
    expected = [("hired", 1.0), *((state, 0.4) for state in ["new", *rare_states])]
    assert_rows_equal(hitting_probabilities(df, "hired"), expected)
    assert len(row_counts) <= 20 and max(row_counts) <= 2 * len(transitions)


@pytest.mark.parametrize("wanted", [["a"], ["c", "b"], ["rank"]])
def test_dedupe_and_select_breaks_ties_like_dedupe_by_key(spark, wanted):
    rng, keys = Random(3), [*range(60), None]
    rows = [(rng.choice(keys), *rng.choices([1, 2, None], k=4)) for _ in range(300)]
    df = create_inline_table(spark, rows, "key int, a int, rank int, b int, c int")
    expected = dedupe_by_key(df, ["key"], ["rank"]).select("key", *wanted).collect()
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        assert_rows_equal(dedupe_and_select(df, ["key"], ["rank"], wanted), expected)


def test_repeat_rows_numbers_copies_consecutively_across_batches(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COPIES_AT_ONCE", 3)
    expected = [
        (num_copies, index + 1)
        for num_copies in range(1, 9)
        for index in range(num_copies)
    ]
    assert_rows_equal(reshape.repeat_rows(spark.range(1, 9), "id", "copy"), expected)
