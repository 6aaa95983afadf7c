"""Tests for stateful jobs: resumable refreshes, multi-tenant marts and merges."""

from dataclasses import replace
from pathlib import Path

import pytest

from hireloom.mart.inputs import StagedTables
from hireloom.mart.model import Mart, open_mart
from hireloom.mart.schemas import DIMENSIONS, MART_TABLES, table_schema
from hireloom.operators.conform import keys_as_hex
from hireloom.plans.journal import RefreshJournal
from hireloom.plans.merges import merge_application_history, upsert_jobs
from hireloom.plans.refresh import raw_to_mart, refresh_mart
from hireloom.plans.tenants import describe_tenants, publish_tenant, read_shared
from hireloom.settings import STORED_EXTRACT
from hireloom.sources.stores import FolderStore
from hireloom.sql_specs import load_specs
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.tables import (
    day,
    job,
    write_tables,
)

SPECS = load_specs()


class CrashingStore(FolderStore):
    """A store that fails after writing a single row of the recruiter dimension."""

    def write(self, df, name):
        super().write(df.limit(1) if name == "dim_recruiter" else df, name)
        if name == "dim_recruiter":
            raise InterruptedError(name)


def get_data_file_mtimes(folder, pattern):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).glob(f"{pattern}/*.parquet")
    }


def test_resumed_refresh_builds_only_incomplete_tables(spark, dirty_dir, tmp_path):
    with pytest.raises(InterruptedError):
        refresh_mart(open_mart(spark, dirty_dir), CrashingStore(spark, str(tmp_path)))
    mtimes_before = get_data_file_mtimes(tmp_path, "dim_applicant")

    target = FolderStore(spark, str(tmp_path))
    run_by_table = refresh_mart(open_mart(spark, dirty_dir), target, resume=True)
    assert {name for name in run_by_table if run_by_table[name] == 1} == set(
        DIMENSIONS
    ) - {"dim_recruiter"}
    assert (
        mtimes_before
        and get_data_file_mtimes(tmp_path, "dim_applicant") == mtimes_before
    )
    for name, stored_df in target.read_all(MART_TABLES).items():
        assert stored_df.schema == table_schema(name)
        assert_matches_sql(keys_as_hex(stored_df), dirty_dir, SPECS[name])


def test_table_is_reused_only_if_completed_with_same_settings_and_input(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "my input")
    target = FolderStore(spark, str(tmp_path / "mart"))

    def make_journal(**overrides):
        settings = replace(STORED_EXTRACT, **overrides)
        return RefreshJournal(open_mart(spark, data_dir, settings), target)

    make_journal().finish("numbers", run=1)
    assert make_journal().finished_in("numbers") is None
    target.write(spark.range(1), "numbers")
    assert make_journal().finished_in("numbers") == 1
    assert make_journal(tenant="ACME").finished_in("numbers") is None
    assert make_journal(as_of=day(0)).finished_in("numbers") is None

    make_journal(tenant="ACME").begin("numbers")
    assert make_journal().finished_in("numbers") is None
    make_journal().finish("numbers", run=1)
    write_tables(Path(data_dir), jobs_typed=[job(1)])
    assert make_journal().finished_in("numbers") is None


def test_table_from_custom_dataframe_is_reused_only_if_version_matches(
    spark, dirty_dir, tmp_path
):
    source = FolderStore(spark, dirty_dir)
    target = FolderStore(spark, tmp_path)
    history_df = source.read("applicants_typed")
    target.write(spark.range(1), "numbers")

    def make_journal(applicants_df=None, version=None):
        staged = StagedTables(source, applicants_df, version=version)
        return RefreshJournal(Mart(staged, STORED_EXTRACT), target)

    make_journal().finish("numbers", run=1)
    assert make_journal(history_df).finished_in("numbers") == 1
    assert (
        make_journal(history_df.filter("job_req_id = 7")).finished_in("numbers") is None
    )
    make_journal(history_df.filter("job_req_id = 7"), "seven").finish("numbers", run=2)
    assert (
        make_journal(history_df.filter("job_req_id = 7"), "seven").finished_in(
            "numbers"
        )
        == 2
    )
    assert (
        make_journal(history_df.filter("job_req_id = 8"), "eight").finished_in(
            "numbers"
        )
        is None
    )


def test_staging_failure_writes_no_mart_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input", jobs_untyped=[{"approved_date": "last week"}]
    )
    with pytest.raises(
        Exception, match="jobs_untyped.approved_date: cannot convert 'last week'"
    ):
        raw_to_mart(spark, data_dir, output_dir=str(tmp_path / "output"))
    assert not set(FolderStore(spark, str(tmp_path / "output")).names()) & set(
        MART_TABLES
    )


def test_publish_tenant_preserves_other_tenant_partitions(
    spark, dirty_dir, empty_dir, tmp_path
):
    shared_store = FolderStore(spark, str(tmp_path))
    other_settings = replace(STORED_EXTRACT, tenant="Other")
    publish_tenant(open_mart(spark, dirty_dir), shared_store)
    mtimes_before = get_data_file_mtimes(tmp_path, "*/tenant=Acme")
    publish_tenant(open_mart(spark, dirty_dir, other_settings), shared_store)
    summary = describe_tenants(shared_store).collect()
    assert len(summary) == 18 and all(
        row.row_count and not row.shared_keys for row in summary
    )

    publish_tenant(open_mart(spark, empty_dir, other_settings), shared_store)
    assert (
        mtimes_before
        and get_data_file_mtimes(tmp_path, "*/tenant=Acme") == mtimes_before
    )
    remaining_df = read_shared(shared_store, "fact_applications").drop("tenant")
    assert_matches_sql(keys_as_hex(remaining_df), dirty_dir, SPECS["fact_applications"])


def test_merges_are_idempotent(spark, dirty_dir, tmp_path):
    first_df, second_df = (
        upsert_jobs(spark, dirty_dir, output_dir=str(tmp_path)) for _ in range(2)
    )
    assert_rows_equal(
        second_df.drop("merge_action"), first_df.drop("merge_action").collect()
    )
    assert second_df.filter("merge_action IN ('inserted', 'updated')").isEmpty()

    for _ in range(2):
        history_df = merge_application_history(
            spark, dirty_dir, output_dir=str(tmp_path)
        )
    assert_matches_sql(history_df, dirty_dir, SPECS["merge_application_history"])
