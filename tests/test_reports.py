"""Test report edge cases that randomly generated data rarely covers."""

from datetime import date

from hireloom.mart.jobs import dedupe_jobs
from hireloom.reports import funnel, requisitions, statuses, volume, workload
from hireloom.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal
from tests.tables import ALIGNMENT, at_noon, day, event, make_input_df, job


def latest_jobs(spark, *versions):
    return dedupe_jobs(make_input_df(spark, "jobs_typed", list(versions)))


def test_runners_up_skip_any_number_of_same_job_applicants(spark):
    jobs = [
        (1, "Welder", True),
        (2, "Welder", True),
        (3, "Welder", False),
        (4, "Clerk", True),
    ]
    # Candidate n interviewed n days ago, for job 1 unless overridden here.
    job_overrides = {7: 3, 8: 2, 30: 3, 31: 3}
    interviews = [(n, job_overrides.get(n, 1), day(-n), None) for n in range(40)]
    hired_elsewhere = (0, 4, None, day(0))
    schema = "candidate_id int, job_req_id int, date_hm_interview date, date_hire date"
    runners_up = workload.find_runners_up(
        create_inline_table(spark, [*interviews, hired_elsewhere], schema),
        create_inline_table(
            spark, jobs, "job_req_id int, job_title string, is_open boolean"
        ),
        per_job=3,
    )
    expected = [(1, 1, 7), (1, 2, 8), (1, 3, 30), (2, 1, 1), (2, 2, 2), (2, 3, 3)]
    assert_rows_equal(runners_up.drop("last_interview"), expected)


def test_team_options_list_each_open_job_once_when_no_teams_exist(spark):
    jobs = latest_jobs(spark, job(1, job_req_status_manual_update="Open"), job(2))
    options = workload.list_team_options(
        jobs, make_input_df(spark, "recruiters_untyped", [{}])
    )
    assert_rows_equal(options, [(1, None, False, 0)])


def test_out_of_order_dates_do_not_produce_negative_inventory(spark):
    jobs = latest_jobs(
        spark,
        job(1, approved_date=at_noon(2), closed_date=day(1)),
        job(
            2,
            approved_date=at_noon(1),
            requisition_put_on_hold_date=day(0),
            closed_date=day(2),
        ),
        job(3, approved_date=at_noon(-9), requisition_taken_off_hold_date=day(1)),
    )
    inventory = requisitions.compute_daily_inventory(jobs, day(0), day(2)).drop(
        "region", "open_seats"
    )
    assert_rows_equal(inventory, [(day(0), 1, 0), (day(1), 1, 1), (day(2), 1, 0)])


def test_survival_counts_open_jobs_as_at_risk_and_can_reach_zero(spark):
    jobs = latest_jobs(
        spark,
        job(1, approved_date=at_noon(0), closed_date=day(2)),
        job(2, approved_date=at_noon(5), closed_date=day(99)),
        job(3, approved_date=at_noon(0), closed_date=day(8)),
    )
    curve = requisitions.compute_survival_curve(jobs, as_of=day(10)).drop("tier")
    assert_rows_equal(curve, [(2, 3, 1, 2 / 3), (8, 1, 1, 0.0)])


def test_month_end_backlog_includes_interval_start_and_excludes_end(spark):
    intervals = [
        ("Waiting", date(2024, 1, 31), date(2024, 3, 31)),
        ("Withdrew", day(0), None),
    ]
    backlog = statuses.compute_month_end_backlog(
        create_inline_table(
            spark,
            intervals,
            "application_status string, created_date date, left_date date",
        ),
        make_input_df(spark, "application_status_alignment_untyped", ALIGNMENT),
        first_day=day(0),
        last_day=date(2024, 4, 15),
    )
    expected = [(date(2024, 1, 31), 0.0), (date(2024, 2, 29), 29.0)]
    assert_rows_equal(backlog.select("month_end", "mean_wait_days"), expected)


def test_trailing_rate_window_uses_calendar_months(spark):
    offer_types = ("verbal", "written")
    columns = [
        f"date_{kind}_offer_{step}"
        for step in ("extend", "accept")
        for kind in offer_types
    ]
    offers = [(day(40), day(0), None, day(300)), (None, date(2024, 5, 9), None, None)]
    milestones = create_inline_table(
        spark, offers, ", ".join(f"{name} date" for name in columns)
    )
    trend = funnel.compute_acceptance_trend(milestones).select(
        "offer_month", "offers", "trailing_rate"
    )
    months = [date(2024, month, 1) for month in range(1, 6)]
    assert_rows_equal(trend, zip(months, [1, 0, 0, 0, 1], [1.0, 1.0, 1.0, None, 0.0]))


def test_forecast_extrapolates_downward_trend_and_clamps_at_zero(spark):
    weeks = [0] * 7 + [1] * 5 + [2] * 3
    events = [
        event(n, application_date=day(7 * week + 6)) for n, week in enumerate(weeks)
    ]
    applicants = make_input_df(spark, "applicants_typed", events)
    forecast = volume.forecast_weekly_volume(
        applicants, day(23), training_weeks=3, forecast_weeks=2
    )
    assert_rows_equal(forecast.drop("source"), [(day(21), 1.0, 15), (day(28), 0.0, 15)])
