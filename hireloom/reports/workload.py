"""Reports and work lists for recruiters and their teams."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    try_divide,
)

from hireloom.functions.columns import all_not_null
from hireloom.functions.dates import days_between
from hireloom.mart.dimensions import with_recruitment_team
from hireloom.operators.joins import (
    left_cross_join,
    anti_join,
    flag_matching,
    lookup_join,
)
from hireloom.operators.numbering import number_within
from hireloom.operators.ranking import top_n_per_group
from hireloom.sources.scratch import materialize

JOB_ID = "job_req_id"


def build_scorecard(
    jobs: DataFrame, milestones: DataFrame, recruiters: DataFrame
) -> DataFrame:
    """Aggregate workload and hiring metrics per recruiter, ranked by hires within each team."""
    per_job = milestones.groupBy(JOB_ID).agg(
        count("*").alias("applications"),
        count("date_hire").alias("hires"),
        count("elapsed_days_to_hire").alias("timed_hires"),
        F.sum("elapsed_days_to_hire").alias("days_to_hire"),
    )
    per_recruiter = (
        jobs.filter(all_not_null("recruiter_name"))
        .join(per_job, JOB_ID, "left")
        .groupBy("recruiter_name")
        .agg(
            count("*").alias("jobs"),
            count_if("is_open").alias("open_jobs"),
            F.sum("applications").alias("applications"),
            F.sum("hires").alias("hires"),
            try_divide(F.sum("days_to_hire"), F.sum("timed_hires")).alias(
                "mean_days_to_hire"
            ),
        )
        .fillna(0, ["applications", "hires"])
    )
    rank = F.rank().over(Window.partitionBy("recruitment_team").orderBy(desc("hires")))
    return with_recruitment_team(per_recruiter, recruiters).select(
        "recruiter_name",
        "recruitment_team",
        *per_recruiter.columns[1:],
        rank.alias("team_rank")
    )


def list_team_options(jobs: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Cross join open jobs with recruitment teams, including each team's open job count."""
    open_jobs = (
        jobs.filter("is_open")
        .filter(all_not_null(JOB_ID))
        .select(JOB_ID, "recruiter_name")
    )
    open_jobs = materialize(open_jobs, "open-jobs")
    team_members = recruiters.select("recruiter_name", "recruitment_team")
    team_members = team_members.filter(all_not_null("recruitment_team")).distinct()
    team_workloads = (
        team_members.join(
            open_jobs.groupBy("recruiter_name").count(), "recruiter_name", "left"
        )
        .groupBy("recruitment_team")
        .agg(F.sum("count").alias("team_open_jobs"))
    )
    job_team_pairs = left_cross_join(
        open_jobs, materialize(team_workloads, "team-loads")
    )
    return (
        flag_matching(
            job_team_pairs, team_members, team_members.columns, "is_current_team"
        )
        .select(JOB_ID, "recruitment_team", "is_current_team", "team_open_jobs")
        .fillna(0, ["team_open_jobs"])
    )


def find_stalled_applications(
    milestones: DataFrame, jobs: DataFrame, as_of: date, max_idle_days: int
) -> DataFrame:
    """Return active applications to open jobs whose last event is more than `max_idle_days` old."""
    last_activity = coalesce("date_last_event", "date_application_created")
    is_active = col("survivor_application_status_ranker").isNotNull() & isnull(
        "date_hire"
    )
    active = milestones.filter(is_active).select(
        "application_id",
        col("survivor_job_req_id").alias(JOB_ID),
        col("survivor_application_current_status").alias("application_current_status"),
        last_activity.alias("last_activity"),
        days_between(last_activity, lit(as_of)).alias("idle_days"),
    )
    open_jobs = jobs.filter("is_open").select(JOB_ID, "recruiter_name")
    stalled = lookup_join(
        active.filter(col("idle_days") > max_idle_days), open_jobs, JOB_ID, "inner"
    )
    return stalled.select(
        "application_id", JOB_ID, "recruiter_name", *active.columns[2:]
    )


def find_runners_up(milestones: DataFrame, jobs: DataFrame, per_job: int) -> DataFrame:
    """For each open job, return the unhired candidates most recently interviewed for its title.

    Joining jobs to candidates on title would fan out for common titles, so candidates are ranked
    once per title instead. A job's own applicants are excluded, so each suggestion is at most
    `per_job` positions after either the start of the ranking or one of those applicants. Only
    those positions are evaluated.
    """
    titles = materialize(
        jobs.select(JOB_ID, "job_title", "is_open").dropna(), "job-titles"
    )
    applications = milestones.filter(all_not_null("candidate_id")).select(
        "candidate_id", JOB_ID, "date_hm_interview", "date_hire"
    )
    applications = materialize(
        lookup_join(applications, titles, JOB_ID), "titled-applications"
    )
    ranked_candidates = materialize(
        _rank_unhired_candidates(applications), "interviewed"
    )

    job_keys = [JOB_ID, "job_title"]
    existing_applicants = lookup_join(
        applications.filter("is_open"),
        ranked_candidates,
        ["job_title", "candidate_id"],
        "inner",
    )
    start_positions = titles.filter("is_open").withColumn("position", lit(0))
    eligible_positions = (
        existing_applicants.select(*job_keys, "position")
        .union(start_positions.select(*job_keys, "position"))
        .withColumn("behind", explode(sequence(lit(0), lit(per_job))))
        .groupBy(*job_keys, (col("position") + col("behind")).alias("position"))
        .agg(F.min("behind").alias("behind"))
        .filter(col("behind") > 0)
    )
    top_positions = top_n_per_group(
        eligible_positions, [JOB_ID], [asc("position")], per_job, "place"
    )
    return lookup_join(
        top_positions, ranked_candidates, ["job_title", "position"], "inner"
    ).select(JOB_ID, "place", "candidate_id", "last_interview")


def _rank_unhired_candidates(applications: DataFrame) -> DataFrame:
    """Rank each title's interviewed but never hired candidates by most recent interview."""
    interviewed = (
        applications.filter(all_not_null("job_title", "date_hm_interview"))
        .groupBy("job_title", "candidate_id")
        .agg(F.max("date_hm_interview").alias("last_interview"))
    )
    unhired = anti_join(
        interviewed, applications.filter(all_not_null("date_hire")), "candidate_id"
    )
    order_by = [desc("last_interview"), asc("candidate_id")]
    return number_within(unhired, ["job_title"], order_by, "position")
