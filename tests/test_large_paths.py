"""Tests for the execution paths used on large, skewed tables."""

import pytest
from hireloom.mart.model import open_mart
from hireloom.mart.schemas import MART_TABLES
from hireloom.session import session_settings
from tests.plans import LARGE_TABLE_SETTINGS, physical_plan
from tests.tables import at_noon, job, write_tables


def test_only_dim_applicant_scans_history_after_pinning(spark, dirty_dir):
    pinned_mart = open_mart(spark, dirty_dir).pinned()
    tables_scanning_history = [
        n
        for n in MART_TABLES
        if "applicants_typed" in str(pinned_mart.table(n).inputFiles())
    ]
    assert tables_scanning_history == ["dim_applicant"]


def test_job_tie_breaking_preserves_column_pruning(spark, tmp_path):
    versions = [job(1, approved_date=at_noon(n // 2), city=str(n)) for n in range(4)]
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        mart = open_mart(spark, write_tables(tmp_path, jobs_typed=versions))
        plan = physical_plan(mart.table("dim_recruiter"))
    assert "recruiter_last_name" in plan and "job_shift" not in plan
