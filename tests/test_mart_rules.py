"""Unit tests for the mart's business rules."""

from datetime import date, datetime

import pytest

from hireloom.mart.model import open_mart
from hireloom.settings import JobStatusRule, MartRules, Settings
from tests.comparison import assert_rows_equal
from tests.tables import (
    ALIGNMENT,
    ANONYMIZED_VALUES,
    alignment_row,
    day,
    event,
    job,
    write_tables,
)


@pytest.fixture
def mart_of(spark, tmp_path):
    def build_mart(events=(), jobs=(job(1),), alignment=ALIGNMENT, **rules):
        data_dir = write_tables(
            tmp_path,
            applicants_typed=list(events),
            jobs_typed=list(jobs),
            application_status_alignment_untyped=alignment,
        )
        return open_mart(
            spark, data_dir, Settings("Acme", date(2024, 1, 31), MartRules(**rules))
        )

    return build_mart


def test_orphaned_undated_and_anonymized_applications_are_dropped(mart_of):
    events = [
        event(1, job_req_id=99),
        event(2, application_date=None),
        event(3),
        event(3, job_req_id=None, **ANONYMIZED_VALUES),
        event(4, **{**ANONYMIZED_VALUES, "email_address": None}),
        event(5, **{name: "anonymized" for name in ANONYMIZED_VALUES}),
        event(None, **ANONYMIZED_VALUES),
    ]
    mart = mart_of(events)
    assert_rows_equal(mart.survivors.select("application_id"), [(4,), (5,), (None,)])
    assert mart.table("dim_applicant").count() == 6


def test_deduplication_prefers_active_over_terminal_or_unranked_applications(mart_of):
    events = [
        event(1, "Under Recruiter Review", candidate_id=7),
        event(2, "Not Selected", candidate_id=7, application_date=day(9)),
        event(3, "Parked", candidate_id=7, application_date=day(9)),
    ]
    mart = mart_of(events, alignment=[*ALIGNMENT, alignment_row("Parked", "high")])
    assert_rows_equal(
        mart.survivors.select("application_id", "application_status_ranker"), [(1, 1)]
    )


def test_milestones_use_latest_event_and_calendar_days(mart_of):
    events = [
        event(1, "Interview Completed", created_date=day(3)),
        event(1, "Interview Completed", created_date=day(5), hired_on=day(1)),
        event(1, "Interview Completed", created_date=day(8), application_date=day(-1)),
    ]
    mart = mart_of(events, [job(1, approved_date=datetime(2024, 1, 1, 23, 59)), job(1)])
    columns = ["date_hm_interview", "elapsed_days_to_hire", "customer_key"]
    assert_rows_equal(
        mart.table("fact_applications").select(columns),
        [(datetime(2024, 1, 6), 1, None)],
    )


@pytest.mark.parametrize(
    "rule, statuses",
    [
        (JobStatusRule.ANY_APPLICATION, ["Closed", "Closed", "Cancelled", "Open"]),
        (JobStatusRule.ACCEPTED_OFFER, ["Cancelled", "Closed", "Cancelled", "Open"]),
        (JobStatusRule.MANUAL, ["Cancelled", "Cancelled", "Cancelled", "Approved"]),
    ],
)
def test_job_status_follows_configured_rule(mart_of, rule, statuses):
    manual_statuses = ["Cancelled", "Cancelled", "Cancelled", "Approved"]
    jobs = [
        job(n, job_req_status_manual_update=status)
        for n, status in enumerate(manual_statuses, 1)
    ]
    events = [
        event(1),
        event(2, "Offer Accepted", job_req_id=2),
        event(3, job_req_id=4),
    ]
    latest_jobs_df = mart_of(events, jobs, job_status=rule).jobs_with_status
    assert_rows_equal(
        latest_jobs_df.select("job_req_id", "job_req_status"), enumerate(statuses, 1)
    )


@pytest.mark.parametrize(
    "chosen, reason", [(False, "Redeployment"), (True, "Replacement")]
)
def test_redeployment_can_count_as_replacement(mart_of, chosen, reason):
    jobs = [job(1, headcount_type="Redeployment")]
    mart = mart_of(jobs=jobs, redeployment_is_replacement=chosen)
    assert mart.jobs.first().job_opening_justification == reason


@pytest.mark.parametrize("chosen, net_days", [(False, None), (True, 30)])
def test_null_hold_days_can_count_as_zero(mart_of, chosen, net_days):
    jobs = [
        job(1, job_req_status_manual_update="Open", approved_date=datetime(2024, 1, 1))
    ]
    requisitions_df = mart_of(jobs=jobs, missing_hold_as_zero=chosen).table(
        "dim_job_requisition"
    )
    assert requisitions_df.first().elapsed_days_job_open_less_hold == net_days


@pytest.mark.parametrize("max_seats", [1000, 1200])
def test_seat_count_is_clamped_between_one_and_max_seats(mart_of, max_seats):
    jobs = [
        job(n, number_of_openings=count)
        for n, count in enumerate([None, 0, -2, 3, 1500])
    ]
    seats_df = mart_of(jobs=jobs, max_seats=max_seats).table("fact_job_opening")
    assert_rows_equal(
        seats_df.groupBy("job_req_id").count(), zip("01234", [1, 1, 1, 3, max_seats])
    )


@pytest.mark.parametrize("one_each, filled", [(False, 2), (True, 1)])
def test_accepted_offer_fills_one_seat_per_event_or_per_application(
    mart_of, one_each, filled
):
    events = [event(1, "Offer Accepted")] * 2
    jobs = [job(1, number_of_openings=3)]
    seats_df = mart_of(events, jobs, one_seat_per_application=one_each).table(
        "fact_job_opening"
    )
    filled_seats_df = seats_df.dropna(subset="application_key").select("job_opening_id")
    assert_rows_equal(
        filled_seats_df, [(f"1|Seat-{number + 1}",) for number in range(filled)]
    )


def test_text_exceeding_max_length_raises(mart_of):
    with pytest.raises(Exception, match="dim_applicant.applicant_city: text over 250"):
        mart_of([event(1, city="x" * 251)]).table("dim_applicant").collect()
