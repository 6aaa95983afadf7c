"""Test name and title matching against brute force, and record linkage against ground truth."""

from collections import Counter, defaultdict
from itertools import combinations
from math import log
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pytest

from hireloom.matching import identity, linkage, queries
from hireloom.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal, edit_distance, sql_rows
from tests.tables import ANONYMIZED_VALUES, day, event, make_input_df


@pytest.fixture(params=["sample_dir", "dirty_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fold(text):
    return (
        (text or "")
        .strip(" ")
        .translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def test_similar_names(spark, data_dir):
    profiles_sql = "SELECT DISTINCT candidate_id, first_name, last_name, city FROM applicants_typed"
    blocks, distances = defaultdict(set), {}
    for candidate_id, *fields in sql_rows(
        data_dir, profiles_sql + " WHERE candidate_id IS NOT NULL"
    ):
        first, last, city = map(fold, fields)
        if first and last and city and "anonymized" not in f"{first} {last}":
            blocks[first, city].add((candidate_id, last))
    for block in blocks.values():
        for (left_id, left_name), (right_id, right_name) in combinations(
            sorted(block), 2
        ):
            if (
                left_id != right_id
                and (distance := edit_distance(left_name, right_name)) <= 1
            ):
                distances[left_id, right_id] = min(
                    distance, distances.get((left_id, right_id), 1)
                )
    expected = [(*pair, distance) for pair, distance in distances.items()]
    assert_rows_equal(queries.similar_candidate_names(spark, data_dir), expected)


def test_candidates_with_multiple_spellings_are_paired_once_at_min_distance(spark):
    names = [
        (1, "Lund"),
        (1, "Lunde"),
        (2, "Lund"),
        (2, "LUND "),
        (3, "lund"),
        (4, "Lunder"),
    ]
    applicants = create_inline_table(
        spark,
        [(candidate_id, "Ada", last_name, "Oslo") for candidate_id, last_name in names],
        "candidate_id bigint, first_name string, last_name string, city string",
    )
    assert_rows_equal(
        identity.find_similar_names(applicants),
        [(1, 2, 0), (1, 3, 0), (2, 3, 0), (1, 4, 1)],
    )


def test_title_suggestions(spark, data_dir):
    mapped_sql = "SELECT DISTINCT job_title FROM job_segmentation_untyped WHERE job_title IS NOT NULL"
    unmapped_sql = f"""
        SELECT job_title, count(DISTINCT job_req_id) FROM jobs_typed
        WHERE job_title IS NOT NULL AND job_title NOT IN ({mapped_sql}) GROUP BY ALL
    """
    mapped_titles = sql_rows(data_dir, mapped_sql)
    expected = []
    for title, job_count in sql_rows(data_dir, unmapped_sql):
        scored_titles = [
            (edit_distance(fold(title), fold(entry)), entry)
            for [entry] in mapped_titles
        ]
        distance, entry = min(
            (pair for pair in scored_titles if pair[0] <= 3), default=(None, None)
        )
        expected.append((title, job_count, entry, distance))
    assert_rows_equal(queries.suggest_title_mappings(spark, data_dir), expected)


def test_agreement_pattern_counts_match_brute_force(spark):
    rng = Random(8)
    profiles = [(n, *rng.choices(["a", "b", "c", None], k=5)) for n in range(60)]
    expected = Counter(
        frozenset(
            name
            for name, a, b in zip(linkage.MATCH_FIELDS, left[1:], right[1:])
            if a and a == b
        )
        for left, right in combinations(profiles, 2)
    )
    schema = "candidate_id int, " + ", ".join(
        f"{name} string" for name in linkage.MATCH_FIELDS
    )
    assert (
        Counter(linkage.count_patterns(create_inline_table(spark, profiles, schema)))
        == expected
    )


def linked_pairs(spark, profiles, model):
    schema = "candidate_id int, " + ", ".join(
        f"{name} string" for name in linkage.MATCH_FIELDS
    )
    pairs = linkage.find_matching_pairs(
        create_inline_table(spark, profiles, schema), model
    ).collect()
    return {tuple(sorted(pair)) for pair in pairs if pair[0] != pair[1]}


def find_connected_components(pairs):
    components = {}
    for pair in pairs:
        merged = frozenset(pair).union(*(components.get(node, ()) for node in pair))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def test_links_matching_profiles_at_end_of_large_block(spark):
    # Synthetic clients of one agency; only the last two are the same person.
    profiles = [
        (n, f"first{n}", f"last{n}", "desk@agency.example", None, None)
        for n in range(500)
    ]
    profiles += [(500, "ada", "lund", "desk@agency.example", None, "oslo")]
    profiles += [(501, "ada", "lunde", "desk@agency.example", None, "oslo")]
    model = linkage.MatchModel(500, [0.9] * 5, [0.01] * 5)
    assert linked_pairs(spark, profiles, model) == {(500, 501)}


@pytest.mark.parametrize("city_rate", [0.7, 0.0001])
def test_linked_components_match_brute_force_scoring(spark, city_rate):
    rng = Random(3)
    values = [*"abcdefghijkl", None, None, None]
    profiles = [(n % 140, *rng.choices(values, k=5)) for n in range(160)]
    model = linkage.MatchModel(2000, [0.9, 0.8, 0.85, 0.75, city_rate], [0.01] * 5)
    value_counts = Counter(
        key[1:] for key in {(p[0], n, p[n]) for p in profiles for n in range(1, 6)}
    )

    def is_match(left, right):
        log_odds = log(2 * (model.matches + 1) / 1000**2)
        agreement_count = 0
        for field, rate in enumerate(model.agreement, 1):
            if left[field] and left[field] == right[field]:
                log_odds += log(rate * 1000 / (value_counts[field, left[field]] - 1))
                agreement_count += 1
            elif left[field] and right[field]:
                log_odds += log(1 - rate)
        return agreement_count >= 2 and log_odds >= log(9)

    expected = {
        (a[0], b[0])
        for a in profiles
        for b in profiles
        if a[0] < b[0] and is_match(a, b)
    }
    actual = linked_pairs(spark, profiles, model)
    assert len(find_connected_components(expected)) > 5
    assert actual <= expected and find_connected_components(
        actual
    ) == find_connected_components(expected)


def generate_population(num_people, skew=1):
    """Yield events for synthetic applicants, about a fifth of whom reapply under new IDs.

    `candidate_id // 10` identifies the person. A `skew` above 1 makes a few names and cities very common.
    """
    rng = Random(9)
    cardinalities = {"first_name": 150, "last_name": 600, "city": 40}
    cardinalities |= {"email_address": 10**9, "mobile_phone": 10**9}

    def generate_value(field):
        if field == "email_address" and rng.random() < 0.1:
            return "desk@agency.example"
        sample = rng.random() ** (skew if cardinalities[field] < 10**9 else 1)
        number = 10**7 + int(cardinalities[field] * sample)
        return f"{number}@mail.example" if field == "email_address" else str(number)

    for person_id in range(num_people):
        profile = {field: generate_value(field) for field in cardinalities}
        for record_index in range(rng.choice([1] * 8 + [2, 3])):
            changed_field = rng.choice(list(cardinalities))
            noise = {changed_field: rng.choice([None, generate_value(changed_field)])}
            yield event(10 * person_id + record_index, **profile | noise)


@pytest.mark.parametrize("skew, recall", [(1, 0.9), (5, 0.85)])
def test_unsupervised_linkage_meets_precision_and_recall_thresholds(
    spark, skew, recall
):
    events = list(generate_population(3000, skew))
    masters = linkage.build_master_records(
        make_input_df(spark, "applicants_typed", events)
    ).collect()

    def count_pairs(key_func):
        return sum(n * (n - 1) // 2 for n in Counter(map(key_func, masters)).values())

    true_positives = count_pairs(lambda row: (row.master_id, row.candidate_id // 10))
    assert len(masters) == len(events)
    assert true_positives / count_pairs(lambda row: row.master_id) > 0.98
    assert true_positives / count_pairs(lambda row: row.candidate_id // 10) > recall


def test_master_record_uses_latest_valid_values_and_does_not_link_anonymized_ids(spark):
    # Synthetic profile of one person who applied under three IDs.
    profile = {"first_name": "Ana", "last_name": "Lund", "mobile_phone": "999 000 1234"}
    events = [
        event(-3, **profile, email_address="ana@mail.example", city="Old Town"),
        event(-2, **profile, email_address="n/a", city="New Town", created_date=day(9)),
        event(-1, **profile, email_address="ana@mail.example"),
        event(-1, **ANONYMIZED_VALUES),
        event(None, **profile),
    ]
    applicants = make_input_df(
        spark, "applicants_typed", [*events, *generate_population(500)]
    )
    expected_master = (
        -3,
        2,
        "Ana",
        "Lund",
        "ana@mail.example",
        "999 000 1234",
        "New Town",
    )
    assert_rows_equal(
        linkage.build_master_records(applicants).filter("candidate_id < 0"),
        [(-3, *expected_master), (-2, *expected_master), (-1, -1, 1, *[None] * 5)],
    )


def test_shared_email_links_name_variants_but_not_agency_clients(spark):
    # Synthetic records for one person, plus unrelated candidates who applied through the same agency.
    contact = {
        "email_address": "lund@mail.example",
        "mobile_phone": "999 000 1234",
        "city": "Oslo",
    }
    events = [
        event(candidate_id, first_name=name, last_name="Lund", **contact)
        for candidate_id, name in enumerate(["Robert", "Rob", "Bob"])
    ]
    events += [
        event(candidate_id, email_address="desk@agency.example")
        for candidate_id in range(3, 6)
    ]
    masters = linkage.build_master_records(
        make_input_df(spark, "applicants_typed", events)
    )
    unlinked_rows = [
        (candidate_id, "desk@agency.example", None, None)
        for candidate_id in range(3, 6)
    ]
    assert_rows_equal(
        masters.select("master_id", *contact),
        [(0, *contact.values())] * 3 + unlinked_rows,
    )


def test_linkage_agrees_with_held_out_recruiter_reviews(spark, large_dir):
    masters = queries.candidate_record_linkage(spark, large_dir).select(
        "candidate_id", "master_id"
    )
    master_ids = dict(masters.collect())
    confusion_matrix = Counter(
        (label, master_ids[left_id] == master_ids[right_id])
        for left_id, right_id, label in sql_rows(
            large_dir, "FROM candidate_pair_reviews"
        )
        if left_id != right_id and left_id in master_ids and right_id in master_ids
    )
    assert confusion_matrix["different", True] < 0.03 * confusion_matrix["same", True]
    assert confusion_matrix["same", False] < 0.25 * confusion_matrix["same", True]


def test_linkage_handles_empty_input(spark, empty_dir):
    assert queries.candidate_record_linkage(spark, empty_dir).isEmpty()
