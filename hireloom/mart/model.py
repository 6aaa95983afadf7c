"""Derive the mart's tables and intermediate results from the staged tables."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.aggregates import max_per_column
from hireloom.functions.columns import ColumnOrName
from hireloom.mart import dimensions, facts, histories
from hireloom.mart.applications import dedupe_applications
from hireloom.mart.entries import aggregate_events, aggregate_events_without_sort
from hireloom.mart.inputs import StagedTables
from hireloom.mart.jobs import (
    MANUAL_STATUS,
    dedupe_jobs,
    with_ageing,
    with_classification,
    with_job_status,
    with_capped_seats,
)
from hireloom.mart.schemas import conform_to_table_schema
from hireloom.session import run_concurrently
from hireloom.settings import STORED_EXTRACT, Settings
from hireloom.sources.scratch import materialize
from hireloom.sources.stores import open_store


class Mart:
    """One tenant's mart as lazy DataFrames. A query reads only the tables and columns it needs."""

    def __init__(self, staged: StagedTables, settings: Settings):
        self.staged = staged
        self.settings = settings
        self._is_pinned = False

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the staged tables belong to."""
        return self.staged.store.spark

    @cached_property
    def entries(self) -> DataFrame:
        """Aggregated status events, used to deduplicate applications and build the fact tables."""
        return aggregate_events(self.staged.applicants)

    @cached_property
    def survivors(self) -> DataFrame:
        """Deduplicated applications: one per candidate and job."""
        _, jobs, alignment = self.staged.open("applicants", "jobs", "alignment")
        return dedupe_applications(self.entries, jobs, alignment, self.settings.rules)

    @cached_property
    def jobs(self) -> DataFrame:
        """The latest version of each job, with `is_open` derived without reading the history."""
        return dedupe_jobs(self.staged.jobs, self.settings.rules)

    @cached_property
    def jobs_with_status(self) -> DataFrame:
        """The latest version of each job with `job_req_status`, which depends on the history."""
        return with_job_status(
            self.jobs, self.staged.applicants, self.settings.rules.job_status
        )

    def job_columns(self, *columns: str, with_status: bool = False) -> DataFrame:
        """Select the id and `columns` of `jobs`, pruning the other columns to reduce work.

        Set `with_status` to include `job_req_status`.
        """
        staged, rules = self.staged, self.settings.rules
        if self._is_pinned:
            return self.jobs.select(
                "job_req_id", *columns, *["job_req_status"] * with_status
            )
        if not with_status:
            return dedupe_jobs(staged.jobs, rules, columns)
        jobs = dedupe_jobs(staged.jobs, rules, [*columns, MANUAL_STATUS])
        return with_job_status(jobs, staged.applicants, rules.job_status).drop(
            MANUAL_STATUS
        )

    def listed_seats(self, *columns: str) -> DataFrame:
        """Return `job_columns` plus `seats`, capped at the seat inventory limit."""
        return with_capped_seats(
            self.job_columns("seats", *columns), self.settings.rules
        )

    def milestones(
        self, extra_columns: Mapping[str, ColumnOrName] | None = None
    ) -> DataFrame:
        """Return the milestones of each deduplicated application.

        Each of `extra_columns` is included as its maximum over the application's history.
        """
        staged, rules = self.staged, self.settings.rules
        agg_events = (
            aggregate_events(staged.applicants, extra_columns)
            if extra_columns
            else self.entries
        )
        extra_aggs = max_per_column({name: name for name in extra_columns or ()})
        return histories.milestones(
            agg_events, self.survivors, staged.jobs, rules, extra_aggs
        )

    def applications(self) -> DataFrame:
        """Return the milestones, source and outcome of each deduplicated application."""
        staged, rules = self.staged, self.settings.rules
        return histories.build_milestones_and_outcomes(
            self.entries, self.survivors, staged.jobs, staged.source_segments, rules
        )

    def pinned(self, scratch_dir: str | None = None) -> "Mart":
        """Return a copy with `entries`, `survivors` and `jobs` materialized once for reuse."""
        mart = Mart(self.staged, self.settings)

        def materialize_history() -> None:
            mart.entries = materialize(
                aggregate_events_without_sort(self.staged.applicants),
                "entries",
                scratch_dir,
            )
            mart.survivors = materialize(mart.survivors, "survivors", scratch_dir)

        def materialize_jobs() -> None:
            mart.jobs = mart.jobs_with_status = materialize(
                self.jobs_with_status, "jobs", scratch_dir
            )

        run_concurrently(
            self.spark, lambda task: task(), [materialize_history, materialize_jobs]
        )
        mart._is_pinned = True
        return mart

    def table(self, name: str) -> DataFrame:
        """Build a dimension or fact table conformed to its declared schema, ready to write."""
        return conform_to_table_schema(self._sourced_columns(name), name)

    def _sourced_columns(self, name: str) -> DataFrame:
        staged = self.staged
        tenant = self.settings.tenant
        rules = self.settings.rules
        match name:
            case "dim_applicant":
                return dimensions.dim_applicant(
                    staged.applicants, staged.customers, tenant
                )
            case "dim_application_status":
                return dimensions.dim_application_status(
                    staged.alignment, staged.customers, tenant
                )
            case "dim_job_event":
                return dimensions.dim_job_event(self.spark, tenant)
            case "dim_job_requisition":
                jobs = with_classification(
                    self.jobs_with_status,
                    staged.job_segments,
                    staged.states,
                    staged.countries,
                )
                jobs = with_ageing(
                    jobs, self.settings.as_of, rules.missing_hold_as_zero
                )
                return dimensions.dim_job_requisition(jobs, staged.customers, tenant)
            case "dim_recruiter":
                jobs = self.job_columns("recruiter_name")
                return dimensions.dim_recruiter(
                    jobs, staged.recruiters, staged.customers, tenant
                )
            case "fact_applications":
                return facts.fact_applications(
                    self.applications(), staged.customers, tenant
                )
            case "fact_job_requisition_transactions":
                jobs = self.job_columns(*facts.EVENT_JOB_COLUMNS)
                return facts.fact_job_requisition_transactions(
                    jobs, staged.customers, tenant
                )
            case "fact_recruitment_transactions":
                jobs = self.job_columns("recruiter_name")
                return facts.fact_recruitment_transactions(
                    self.entries, self.survivors, jobs, staged.customers, tenant
                )
            case "fact_job_opening":
                jobs = self.job_columns(*facts.SEAT_JOB_COLUMNS, with_status=True)
                seats = facts.assign_offers_to_seats(
                    self.entries, self.survivors, jobs, rules
                )
                return facts.fact_job_opening(seats, staged.customers, self.settings)
        raise KeyError(name)


def open_mart(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> Mart:
    """Open a mart over the staged tables in a directory or in `catalog:<namespace>`."""
    return Mart(StagedTables(open_store(spark, data_dir)), settings)
