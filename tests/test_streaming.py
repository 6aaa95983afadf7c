"""Tests for streaming jobs, each run on two input files with a restart in between."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from hireloom.mart.model import open_mart
from hireloom.staging.extracts import APPLICANTS, JOBS
from hireloom.staging.loading import build_raw_schema, build_typed_schema
from hireloom.streaming import jobs
from tests.comparison import assert_rows_equal
from tests.tables import ANONYMIZED_VALUES, arrow_table, at_noon, day, event, job


@pytest.fixture
def target(tmp_path):
    return jobs.StreamTarget(str(tmp_path / "job"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new landing file and returns a stream of all files.

    Each file's modification time is set 30 days earlier than the previous file's.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    schemas = {
        "applicants_untyped": build_raw_schema(APPLICANTS),
        "applicants_typed": build_typed_schema(APPLICANTS),
        "jobs_typed": build_typed_schema(JOBS),
    }

    def write_and_stream(rows, table_name="applicants_typed"):
        file_index = len(list(landing_dir.iterdir()))
        path = tmp_path / f"{file_index}.parquet"
        pq.write_table(arrow_table(table_name, rows), path)
        mtime = time.time() - file_index * timedelta(days=30).total_seconds()
        os.utime(path, (mtime, mtime))
        path.rename(landing_dir / path.name)
        return jobs.read_file_stream(
            spark, str(landing_dir), schemas[table_name], files_per_batch=1
        )

    return write_and_stream


def test_staging_appends_exactly_once_and_does_not_commit_failed_batch(
    spark, deliver, target
):
    def stage_applicants(*ids):
        raw_df = deliver(
            [{"application_id": raw_id} for raw_id in ids], "applicants_untyped"
        )
        return jobs.stage_applicant_stream(raw_df, "Acme", target).select(
            "application_id"
        )

    stage_applicants("1", "1")
    assert_rows_equal(stage_applicants("2.0"), [(1,), (1,), (2,)])
    with pytest.raises(
        Exception, match="applicants_untyped.application_id: cannot convert 'x'"
    ):
        stage_applicants("3", "x")
    assert spark.read.parquet(target.table).count() == 3


def test_late_older_version_does_not_overwrite_latest_job(deliver, target):
    newer = job(1, approved_date=at_noon(5), city="new")
    older = job(1, approved_date=at_noon(1))
    jobs.keep_latest_jobs(deliver([newer, job(None)], "jobs_typed"), target)
    result_df = jobs.keep_latest_jobs(
        deliver([older, newer, job(2)], "jobs_typed"), target
    )
    assert_rows_equal(
        result_df.select("job_req_id", "city", "rows_seen"),
        [(1, "new", 3), (2, None, 1)],
    )


@pytest.mark.parametrize(
    "keep, table_name, row",
    [
        (
            jobs.keep_latest_jobs,
            "jobs_typed",
            lambda openings: job(1, number_of_openings=openings),
        ),
        (jobs.keep_weekly_activity, "applicants_typed", event),
    ],
)
def test_batch_replay_is_idempotent(
    deliver, target, monkeypatch, keep, table_name, row
):
    original_merge = jobs.KeyedTable.merge

    def merge_and_crash(*args):
        original_merge(*args)
        raise InterruptedError("stopped before the batch was recorded as done")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(jobs.KeyedTable, "merge", merge_and_crash)
        keep(deliver([row(1), row(2)], table_name), target)
    result_df = keep(deliver([row(3)], table_name), target)
    assert_rows_equal(result_df.select(result_df.columns[-1]), [(3,)])


def test_anonymized_application_stays_deleted(deliver, target):
    first_batch = [
        event(1),
        event(2, created_date=day(9)),
        event(3, **ANONYMIZED_VALUES),
        event(None),
    ]
    assert jobs.keep_milestones(deliver(first_batch), target).count() == 2
    result_df = jobs.keep_milestones(
        deliver([event(1, **ANONYMIZED_VALUES), event(2), event(3)]), target
    )
    assert_rows_equal(
        result_df.select("application_id", "date_application_review"), [(2, day(9))]
    )


def test_late_event_updates_earliest_date_but_not_status(
    spark, dirty_dir, deliver, target
):
    alignment_df = open_mart(spark, dirty_dir).staged.alignment
    jobs.upsert_current_status(
        deliver([event(1, "Hired"), event(2, "Hired")]), alignment_df, target
    )
    late_events = [
        event(1, "Withdrew", created_date=day(-300)),
        event(1),
        event(2, "Unmapped"),
    ]
    assert_rows_equal(
        jobs.upsert_current_status(deliver(late_events), alignment_df, target),
        [
            (1, "Hired", "Live", day(0), day(-300)),
            (2, "Unmapped", None, day(0), day(0)),
        ],
    )


def test_weekly_activity_deduplicates_and_counts_late_events_by_event_time(
    deliver, target
):
    jobs.keep_weekly_activity(deliver([event(1, "Hired"), event(1, None)]), target)
    second_batch = [
        event(1, "Hired", created_date=day(offset)) for offset in (0, 6, -365)
    ]
    result_df = jobs.keep_weekly_activity(deliver(second_batch), target)
    assert_rows_equal(result_df, [(day(0), "Hired", 2), (day(-371), "Hired", 1)])


def test_acceptance_matches_all_offers_in_preceding_14_days(deliver, target):
    def build_events(application_id, status, day_offsets):
        return [event(application_id, status, created_date=day(n)) for n in day_offsets]

    offers = ("Verbal Offer Extended", range(40))
    acceptances = ("Offer Accepted", [20, 22])
    jobs.keep_offer_responses(
        deliver(build_events(1, *offers) + build_events(2, *acceptances)), target
    )
    stream_df = deliver(build_events(2, *offers) + build_events(1, *acceptances))
    responses = {n: (day(20), 20 - n) for n in range(6, 21)} | {
        21: (day(22), 1),
        22: (day(22), 0),
    }
    assert_rows_equal(
        jobs.keep_offer_responses(stream_df, target),
        [
            (key, day(n), *responses.get(n, (None, None)))
            for key in (1, 2)
            for n in range(40)
        ],
    )


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, deliver, target
):
    interval_target = replace(target, interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.keep_weekly_activity, deliver([event(1, "Hired")]), interval_target
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                deliver([event(2, "Hired")])
                query.processAllAvailable()
            finally:
                query.stop()
    assert_rows_equal(future.result(), [(day(0), "Hired", 2)])
