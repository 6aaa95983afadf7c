"""Named reports over the staged tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireloom.mart.model import open_mart
from hireloom.reports import funnel, requisitions, statuses, volume, workload
from hireloom.settings import STORED_EXTRACT, Settings
from hireloom.sources.stores import open_output_store

CONTESTED_JOBS_PER_REGION = 10
RUNNERS_UP_PER_JOB = 3
MAX_IDLE_DAYS = 30
TRAINING_WEEKS = 104
FORECAST_WEEKS = 8
SKETCH_TABLE = "candidate_sketches"
OPEN_PERIOD = ("date_job_opened", "date_job_closed")
HOLD_PERIOD = ("date_job_hold", "date_job_removed_hold")


def hiring_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Count the applications in each monthly cohort that reached or passed each stage."""
    return funnel.build_cohort_funnel(open_mart(spark, data_dir, settings).milestones())


def stage_conversion_times(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Compute the conversion rate and duration of the six hiring stage transitions.

    An application counts towards a transition if it reached the starting stage and the alignment
    sheet's flag for that transition includes its current status.
    """
    mart = open_mart(spark, data_dir, settings)
    return funnel.compute_stage_conversions(mart.milestones(), mart.staged.alignment)


def time_to_hire_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Compute exact percentiles of the days from job opening to hire, by region and quarter."""
    mart = open_mart(spark, data_dir, settings)
    return funnel.compute_time_to_hire(mart.milestones(), mart.job_columns("region"))


def source_effectiveness(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Count interviews, hires and withdrawals per source, with subtotals and a grand total."""
    return funnel.summarize_source_outcomes(
        open_mart(spark, data_dir, settings).applications()
    )


def offer_acceptance_trend(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Compute the monthly and trailing three-month offer acceptance rates.

    An offer is attributed to the month in which it was first made, verbally or in writing,
    regardless of when it was accepted. Months without offers are zero-filled.
    """
    return funnel.compute_acceptance_trend(
        open_mart(spark, data_dir, settings).milestones()
    )


def selection_rate_parity(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Compare each demographic group's hire rate with the highest group rate, per job function.

    A low `impact_ratio` flags a group for a fair-hiring audit. Groups of fewer than 30 applications
    are listed but not compared.
    """
    mart = open_mart(spark, data_dir, settings)
    demographics = {name: name for name in funnel.DEMOGRAPHICS}
    jobs = mart.job_columns("job_posting_function")
    return funnel.compute_selection_rates(mart.milestones(demographics), jobs)


def application_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's status intervals, with the next status and the duration.

    Covers the full history, not just survivor records. Same-day events are ordered by status rank.
    """
    staged = open_mart(spark, data_dir).staged
    return statuses.build_status_intervals(staged.applicants, staged.alignment)


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean duration of each status transition."""
    intervals = application_status_intervals(spark, data_dir)
    return statuses.build_transition_matrix(statuses.count_transitions(intervals))


def status_hire_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of an eventual hire and the expected hires for each status.

    Applications are modelled as a Markov chain that follows the probabilities in
    `status_transition_matrix` until it reaches a hire or another terminal status.
    """
    staged = open_mart(spark, data_dir).staged
    intervals = statuses.build_status_intervals(staged.applicants, staged.alignment)
    return statuses.estimate_hire_probabilities(intervals, staged.alignment)


def backlog_by_month_end(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Count applications per active status at each month end of the current and previous year.

    The backlog is derived from the status intervals, so no stored snapshots are needed.
    """
    staged = open_mart(spark, data_dir).staged
    intervals = statuses.build_status_intervals(staged.applicants, staged.alignment)
    return statuses.compute_month_end_backlog(
        intervals, staged.alignment, *_get_reporting_period(settings)
    )


def approx_status_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the days spent in each status.

    Each estimate is an observed duration with a rank error of at most 0.1% of the status's
    completed intervals.
    """
    return statuses.estimate_duration_quantiles(
        application_status_intervals(spark, data_dir)
    )


def open_requisitions_daily(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Count open and on-hold jobs per region for each day of the current and previous year.

    Uses the approval, hold and close dates, because the status field only has the current state.
    """
    jobs = open_mart(spark, data_dir, settings).listed_seats(
        "region", *OPEN_PERIOD, *HOLD_PERIOD
    )
    return requisitions.compute_daily_inventory(jobs, *_get_reporting_period(settings))


def ageing_band_report(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Count open jobs by business unit and net age band."""
    mart = open_mart(spark, data_dir, settings)
    jobs = mart.job_columns("business_unit", "is_open", "date_job_opened", *HOLD_PERIOD)
    return requisitions.count_jobs_by_age_band(jobs, settings.as_of)


def seat_fill_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Roll up seats and the share filled by offers, by department, business unit and division."""
    mart = open_mart(spark, data_dir, settings)
    return requisitions.compute_seat_fill_rates(
        mart.listed_seats(*requisitions.ORGANISATION), mart.survivors
    )


def most_contested_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return the top ten jobs in each region by surviving applications per seat."""
    mart = open_mart(spark, data_dir, settings)
    jobs = mart.listed_seats("region", "job_title")
    return requisitions.rank_jobs_by_applications_per_seat(
        jobs, mart.survivors, CONTESTED_JOBS_PER_REGION
    )


def time_to_close_survival(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Compute the time-to-close survival curve for each job tier."""
    mart = open_mart(spark, data_dir, settings)
    return requisitions.compute_survival_curve(
        mart.job_columns("tier", *OPEN_PERIOD), settings.as_of
    )


def recruiter_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return each recruiter's workload, hires, time to hire and rank within their team."""
    mart = open_mart(spark, data_dir, settings)
    jobs = mart.job_columns("recruiter_name", "is_open")
    return workload.build_scorecard(jobs, mart.milestones(), mart.staged.recruiters)


def open_job_team_options(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Cross join open jobs with recruitment teams to list reassignment options."""
    mart = open_mart(spark, data_dir, settings)
    jobs = mart.job_columns("recruiter_name", "is_open")
    return workload.list_team_options(jobs, mart.staged.recruiters)


def stalled_applications(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Return active applications to open jobs that have been idle for more than 30 days.

    Recruiters use this list to find candidates whose decision is overdue.
    """
    mart = open_mart(spark, data_dir, settings)
    jobs = mart.job_columns("recruiter_name", "is_open")
    return workload.find_stalled_applications(
        mart.milestones(), jobs, settings.as_of, MAX_IDLE_DAYS
    )


def runner_up_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Suggest up to three unhired candidates per open job who interviewed for the same title.

    Candidates are ranked by most recent interview and are excluded from jobs they applied to.
    """
    mart = open_mart(spark, data_dir, settings)
    jobs = mart.job_columns("job_title", "is_open")
    return workload.find_runners_up(mart.milestones(), jobs, RUNNERS_UP_PER_JOB)


def application_volume_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Forecast eight weeks of application volume per source from the past two years' trend."""
    applicants = open_mart(spark, data_dir).staged.applicants
    return volume.forecast_weekly_volume(
        applicants, settings.as_of, TRAINING_WEEKS, FORECAST_WEEKS
    )


def approx_distinct_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch per source and month, then estimate distinct candidates from them."""
    applicants = open_mart(spark, data_dir).staged.applicants
    output_store = open_output_store(spark, output_dir, "sketches")
    output_store.write(volume.build_candidate_sketches(applicants), SKETCH_TABLE)
    return volume.estimate_distinct_candidates(output_store.read(SKETCH_TABLE))


def _get_reporting_period(settings: Settings) -> tuple[date, date]:
    return date(settings.as_of.year - 1, 1, 1), settings.as_of
