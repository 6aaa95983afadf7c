"""Test header normalization, type inference and staging jobs."""

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, lit

from hireloom.plans.staging import (
    load_declared,
    load_inferred,
    load_with_clean_names,
    load_with_quarantine,
)
from hireloom.quality.extracts import detect_schema_drift
from hireloom.sources.literals import create_inline_table
from hireloom.sources.stores import CatalogStore, FolderStore
from hireloom.staging.extracts import ALL_EXTRACTS, JOBS, ColumnSpec
from hireloom.staging.headers import generate_column_names, to_snake_case
from hireloom.staging.loading import stage_declared, stage_table
from hireloom.staging.profiling import TEXT_SAMPLE_SIZE, infer_schemas
from hireloom.staging.types import ColumnType
from hireloom.views.extracts import offers_with_inferred_types
from tests.comparison import assert_rows_equal, sql_rows
from tests.tables import make_input_df

PAYMENTS = (
    ColumnSpec("Pay ID", "pay_id", ColumnType.NUMBER),
    ColumnSpec("Due", "due", ColumnType.DATE),
)


def raw_table(spark, headers, *rows):
    schema = ", ".join(f"c{index} string" for index in range(len(headers)))
    return create_inline_table(spark, rows, schema).toDF(*headers)


@pytest.mark.parametrize(
    "header, name",
    {
        "Bonus %": "bonus_pc",
        "R&D Cost": "r_and_d_cost",
        "Contact@Work": "contact_at_work",
        "Total # of Hires #": "total_number_of_hires",
        "Req #": "req_number",
        "# of Openings": "of_openings",
        "2023 Total": "total",
        "ID VALID": "id_valid",
        "HRManager": "hrm_anager",
        "remoteFlag": "remote_flag",
        "Año İ (net)!": "ao_net",
    }.items(),
)
def test_converts_header_to_snake_case(header, name):
    assert to_snake_case(header) == name


@pytest.mark.parametrize("table_name", ALL_EXTRACTS)
def test_declared_names_match_normalized_headers(table_name):
    headers, names, _ = zip(*ALL_EXTRACTS[table_name])
    # Four declared job column names omit the role description included in their headers.
    normalized = [
        re.sub("_professional_role_.*_role", "", name)
        for name in generate_column_names(headers)
    ]
    assert normalized == list(names)


def test_colliding_and_numeric_headers_get_unique_names():
    names = generate_column_names(["A", "a_2", "A:", "123", "Col 4"])
    assert names == ["a", "a_2", "a_3", "col_4", "col_4_2"]


@settings(database=None, deadline=None)
@given(strategies.lists(strategies.text()))
def test_header_normalization_is_idempotent_and_yields_unique_valid_names(headers):
    names = generate_column_names(headers)
    assert len(set(names)) == len(headers)
    assert all(re.fullmatch("[a-z][a-z0-9]*(_[a-z0-9]+)*", name) for name in names)
    assert generate_column_names(names) == names


INFERENCE_CASES = {
    (None, None, None): ColumnType.VARCHAR,
    ("true", "FALSE", None): ColumnType.BOOLEAN,
    ("1", "on", "true"): ColumnType.BOOLEAN,
    ("Yes", "No", "tRUE"): ColumnType.VARCHAR,
    ("0", "1", None): ColumnType.NUMBER,
    ("007", "1.5", "3"): ColumnType.NUMBER,
    ("1.5", "1.5", "3"): ColumnType.FLOAT,
    ("1", "2", ""): ColumnType.VARCHAR,
    ("2023-06-15", "6/16/2023", "2023-06-15 10:00:00"): ColumnType.DATE,
    ("2023-06-15", "6/16/2023 1:00:00", "2023-06-15 10:00:00"): ColumnType.TIMESTAMP,
    ("06/15/2023 01:02:03 PM", None, None): ColumnType.TIMESTAMP_TYPE2,
    ("06/15/2023 01:02:03 PM", "2023-06-15", None): ColumnType.VARCHAR,
    ("soon", None, None): ColumnType.VARCHAR,
}


def test_type_inference_uses_all_values_and_ignores_column_names(spark):
    raw = raw_table(
        spark,
        [f"Start `Date` v.{n}" for n in range(len(INFERENCE_CASES))],
        *zip(*INFERENCE_CASES),
    )
    assert infer_schemas({"raw": raw}) == {"raw": list(INFERENCE_CASES.values())}


def test_type_inference_considers_values_beyond_initial_sample(spark):
    num_rows = 3 * TEXT_SAMPLE_SIZE
    raw = spark.range(1, num_rows + 1, numPartitions=1).selectExpr(
        "'text' AS note",
        f"if(id = {num_rows}, 'x', string(id)) AS late_text",
        f"if(id = {num_rows}, 'true', 'Yes') AS late_boolean",
        f"if(id = {num_rows}, '7', NULL) AS late_number",
    )
    expected = [
        ColumnType.VARCHAR,
        ColumnType.VARCHAR,
        ColumnType.BOOLEAN,
        ColumnType.NUMBER,
    ]
    assert infer_schemas({"raw": raw}) == {"raw": expected}


def test_single_value_infers_float_or_timestamp_when_min_evidence_is_one(spark):
    raw = raw_table(
        spark, ["a", "b"], ["1.5", "2023-06-15 10:00:00"], ["2", "2023-06-15"]
    )
    types = infer_schemas({"raw": raw}, min_evidence=1)["raw"]
    assert types == [ColumnType.FLOAT, ColumnType.TIMESTAMP]


def test_staging_with_inferred_types_preserves_non_null_counts(spark, sample_dir):
    staged = offers_with_inferred_types(spark, sample_dir)
    counts_sql = "SELECT count(COLUMNS(*)), count(*) FROM offers_untyped"
    assert_rows_equal(
        staged.agg(*map(count, staged.columns)), sql_rows(sample_dir, counts_sql)
    )
    assert {"bigint", "double", "boolean", "timestamp_ntz"} <= set(
        dict(staged.dtypes).values()
    )


def test_only_lenient_timestamp_type_casts_invalid_values_to_null(spark):
    raw = raw_table(spark, ["Sent"], ["3/7/2024 9:05"], ["by phone"])
    staged = stage_table(raw, "raw", "Acme", [ColumnType.TIMESTAMP])
    assert_rows_equal(staged, [(datetime(2024, 3, 7, 9, 5), "Acme"), (None, "Acme")])
    with pytest.raises(PySparkException, match="raw.sent: cannot convert"):
        stage_table(raw, "raw", "Acme", [ColumnType.TIMESTAMP_TYPE2]).collect()


def test_varchar_limit_counts_code_points_and_raises_instead_of_truncating(spark):
    def stage_text(text):
        return stage_table(
            raw_table(spark, ["Note"], [text]), "it's", "Acme", [ColumnType.VARCHAR]
        )

    assert stage_text("😀" * 32767).first().note == "😀" * 32767
    with pytest.raises(PySparkException, match="it's.note: text over 32767"):
        stage_text("x" + " " * 32767).collect()


def test_declared_columns_are_resolved_by_header_or_name_in_any_order(spark):
    raw = make_input_df(
        spark, "jobs_untyped", [{"job_req_id": "7", "elt_member_last_name": "Lund"}]
    )
    reordered = raw.select(lit("x"), *raw.columns[::-1])
    reordered = reordered.toDF("Extra", *(column.header for column in JOBS[::-1]))
    expected = stage_declared(raw, "jobs", JOBS, "Acme").collect()
    assert_rows_equal(stage_declared(reordered, "jobs", JOBS, "Acme"), expected)


def test_missing_header_fails_before_any_write(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    store.write(raw_table(spark, ["Pay ID", "Due"], ["1", None]), "good_untyped")
    store.write(raw_table(spark, ["Pay ID"], ["1"]), "short_untyped")
    with pytest.raises(
        ValueError, match="short_untyped lacks the declared columns due"
    ):
        load_declared(store, store, "Acme", dict.fromkeys(store.names(), PAYMENTS))
    assert store.names() == ["good_untyped", "short_untyped"]


def test_load_refuses_to_overwrite_input(spark, tmp_path):
    source = FolderStore(spark, str(tmp_path / "pay_typed"))
    source.write(raw_table(spark, ["Pay ID"], ["1"]), "pay_untyped")
    for folder in (tmp_path / "x" / "..", tmp_path / "pay_typed" / "pay_untyped"):
        with pytest.raises(ValueError, match="would overwrite the input pay_untyped"):
            load_inferred(source, FolderStore(spark, str(folder)), "Acme")


@pytest.mark.parametrize("in_catalog", [False, True])
def test_load_discovers_raw_tables_and_overwrites_output_on_rerun(
    spark, tmp_path, in_catalog
):
    store = FolderStore(spark, str(tmp_path))
    if in_catalog:
        spark.sql(f"CREATE DATABASE onboarding LOCATION '{tmp_path}'")
        store = CatalogStore(spark, "onboarding")
    store.write(
        raw_table(spark, ["Pay ID", "Global Nickname"], ["007", "x"]), "pay_UNTYPED"
    )
    store.write(raw_table(spark, ["a"], ["1"]), "untyped_notes")
    for tenant in ("First", "Second"):
        assert load_inferred(store, store, tenant) == ["pay_typed"]
    assert store.read("pay_typed").columns == [
        "pay_id",
        "global_nickname_2",
        "global_nickname",
    ]
    assert_rows_equal(store.read("pay_typed"), [(7, "x", "Second")])


def test_renaming_preserves_values_and_column_order(spark, tmp_path):
    target = FolderStore(spark, str(tmp_path))
    mapping = load_with_clean_names(
        {"pay": raw_table(spark, ["Z.z", "2025"], ["007", " "])}, target
    )
    assert_rows_equal(mapping, [("pay", 1, "Z.z", "zz"), ("pay", 2, "2025", "col_2")])
    assert target.read("pay").first().asDict() == {"zz": "007", "col_2": " "}


def test_invalid_rows_are_quarantined_with_raw_values(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    rows = [["1", "3/7/2024"], ["02", "soon"], ["", "2/30/2024"], [None, None]]
    store.write(raw_table(spark, ["Pay ID", "Due"], *rows), "pay_untyped")
    for _ in range(2):
        valid_table, quarantine_table = load_with_quarantine(
            store, store, "Acme", "pay_untyped", PAYMENTS
        )
    assert_rows_equal(
        store.read(valid_table), [(1, date(2024, 3, 7), "Acme"), (None, None, "Acme")]
    )
    assert_rows_equal(
        store.read(quarantine_table),
        [("02", "soon", "Acme", "due"), ("", "2/30/2024", "Acme", "pay_id,due")],
    )


def test_drift_report_lists_missing_and_new_headers(spark):
    raw = raw_table(spark, ["Pay ID", "Bonus %"], ["x", "5"])
    assert_rows_equal(
        detect_schema_drift({"pay": raw}, {"pay": PAYMENTS}).drop("table_name"),
        [
            ("pay_id", "bigint", "string", "drifted"),
            ("due", "date", None, "missing"),
            ("bonus_pc", None, "bigint", "new"),
        ],
    )
