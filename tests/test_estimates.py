"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from hireloom.quality import queries as quality
from hireloom.reports import queries as reports
from hireloom.sql_specs import load_specs
from tests.comparison import assert_rows_equal, sql_rows

SPECS = load_specs()


@pytest.fixture(params=["medium_dir", "dirty_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {tuple(row[:-1]): row[-1] for row in rows}


def assert_counts_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, count in exact.items():
        assert abs(estimated[key] - count) <= 0.03 * count, key


def test_column_cardinalities(spark, data_dir):
    exact_sql = f"""
        SELECT table_name, position, header, ifnull(sum(n), 0), count(value)
        FROM ({SPECS["raw_columns"]}) LEFT JOIN ({SPECS["raw_values"]}) USING (table_name, header)
        WHERE table_name IN ('applicants_untyped', 'jobs_untyped', 'offers_untyped') GROUP BY ALL
    """
    estimated = quality.approx_column_cardinality(spark, data_dir).collect()
    assert_counts_close(
        index_by_key(estimated), index_by_key(sql_rows(data_dir, exact_sql))
    )


def test_distinct_candidates(spark, data_dir):
    exact_sql = """
        SELECT ['month', 'source', '', 'total'][grouping(source, month) + 1], source, month,
            count(DISTINCT candidate_id)
        FROM (SELECT *, date_trunc('month', application_date)::DATE AS month FROM applicants_typed)
        WHERE candidate_id IS NOT NULL AND month IS NOT NULL
        GROUP BY ROLLUP (source, month) HAVING count(*) > 0
    """
    estimated = reports.approx_distinct_candidates(spark, data_dir).collect()
    assert_counts_close(
        index_by_key(estimated), index_by_key(sql_rows(data_dir, exact_sql))
    )


def test_frequent_values(spark, data_dir):
    columns = ", ".join(f"{name}::VARCHAR AS {name}" for name in quality.SKEW_COLUMNS)
    unpivot_sql = f"UNPIVOT (SELECT {columns} FROM applicants_typed) ON COLUMNS(*)"
    exact = index_by_key(
        sql_rows(data_dir, f"SELECT *, count(*) FROM ({unpivot_sql}) GROUP BY ALL")
    )
    [[row_count]] = sql_rows(data_dir, "SELECT count(*) FROM applicants_typed")
    estimated = index_by_key(quality.approx_frequent_values(spark, data_dir).collect())
    assert {
        key for key, count in exact.items() if count >= 0.005 * row_count
    } <= estimated.keys()
    for key, count in estimated.items():
        assert exact[key] >= 0.0025 * row_count >= abs(count - exact[key]), key


def test_duration_quantiles(spark, data_dir):
    durations_sql = f"""
        SELECT application_status, list(days_in_status ORDER BY days_in_status)
        FROM ({SPECS["application_status_intervals"]}) WHERE days_in_status IS NOT NULL GROUP BY ALL
    """
    exact = dict(sql_rows(data_dir, durations_sql))
    estimated = reports.approx_status_duration_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in estimated} == {
        key: len(days) for key, days in exact.items()
    }
    for status, count, *quantiles in estimated:
        for probability, days in zip((0.5, 0.9, 0.99), quantiles):
            assert days in exact[status]
            assert bisect_left(exact[status], days) <= (probability + 0.002) * count + 1
            assert (
                bisect_right(exact[status], days) >= (probability - 0.002) * count - 1
            )


def test_hire_probabilities_match_iterated_markov_chain(spark, data_dir):
    status_counts_sql = f"""
        SELECT application_status, count(*) - count(next_status)
        FROM ({SPECS["application_status_intervals"]}) GROUP BY ALL
    """
    active_transitions_sql = f"""
        SELECT application_status, next_status, share FROM ({SPECS["status_transition_matrix"]})
        ANTI JOIN application_status_alignment_untyped
            ON ats_application_status = application_status
            AND application_disposition_type IS NOT NULL
        WHERE application_status <> 'Hired'
    """
    counts = dict(sql_rows(data_dir, status_counts_sql))
    transitions = sql_rows(data_dir, active_transitions_sql)
    hire_probs = initial_probs = {status: float(status == "Hired") for status in counts}
    for _ in range(2000):
        previous_probs, hire_probs = hire_probs, dict(initial_probs)
        for status, next_status, transition_prob in transitions:
            hire_probs[status] += transition_prob * previous_probs[next_status]
    assert_rows_equal(
        reports.status_hire_probability(spark, data_dir),
        [
            (status, hire_probs[status], n, hire_probs[status] * n)
            for status, n in counts.items()
        ],
    )
