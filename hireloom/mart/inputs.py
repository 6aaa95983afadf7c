"""Staged input tables for the mart and the reports."""

from pyspark.sql import DataFrame

from hireloom.session import run_concurrently
from hireloom.sources import files
from hireloom.sources.stores import TableStore
from hireloom.staging.extracts import MART_EXTRACTS
from hireloom.staging.loading import (
    convert_leniently,
    select_declared_columns,
    stage_extract,
    typed_name,
)


class StagedTables:
    """A store's staged tables, each loaded lazily on first access.

    DataFrames passed in override the stored tables. A manually maintained lookup table that has
    not been staged is read from its raw table, with non-numeric ranks treated as null.
    `version` identifies the contents of the overrides, so a refresh that uses them can be resumed.
    """

    def __init__(
        self,
        store: TableStore,
        applicants: DataFrame | None = None,
        jobs: DataFrame | None = None,
        customers: DataFrame | None = None,
        version: str | None = None,
    ):
        self.store = store
        overrides = {
            "applicants_typed": applicants,
            "jobs_typed": jobs,
            "dim_customer": customers,
        }
        self._opened = {name: df for name, df in overrides.items() if df is not None}
        self._given = list(self._opened.values())
        self._version = version

    @classmethod
    def from_raw(cls, store: TableStore, tenant: str) -> "StagedTables":
        """Stage the raw applicants and jobs on the fly instead of reading the typed tables."""
        return cls(
            store,
            applicants=stage_extract(store, "applicants_untyped", tenant),
            jobs=stage_extract(store, "jobs_untyped", tenant),
        )

    @property
    def applicants(self) -> DataFrame:
        """One row per application status event."""
        return self._table("applicants_typed")

    @property
    def jobs(self) -> DataFrame:
        """One row per version of a job requisition."""
        return self._table("jobs_typed")

    @property
    def customers(self) -> DataFrame:
        """The tenant dimension, which is maintained outside this mart."""
        return self._table("dim_customer")

    @property
    def alignment(self) -> DataFrame:
        """Lookup table mapping each source status to a standard name, step and rank."""
        return self._sheet("application_status_alignment_untyped")

    @property
    def countries(self) -> DataFrame:
        """Lookup table of standard country names."""
        return self._sheet("country_untyped")

    @property
    def states(self) -> DataFrame:
        """Lookup table of state names."""
        return self._sheet("state_untyped")

    @property
    def recruiters(self) -> DataFrame:
        """Lookup table mapping recruiters to teams."""
        return self._sheet("recruiters_untyped")

    @property
    def source_segments(self) -> DataFrame:
        """Lookup table mapping application sources to categories."""
        return self._sheet("source_segmentation_untyped")

    @property
    def job_segments(self) -> DataFrame:
        """Lookup table mapping job titles to categories."""
        return self._sheet("job_segmentation_untyped")

    def open(self, *names: str) -> list[DataFrame]:
        """Open tables by property name (all by default), fetching their schemas concurrently."""
        all_names = [
            name
            for name, attr in vars(StagedTables).items()
            if isinstance(attr, property)
        ]
        return run_concurrently(
            self.store.spark, lambda name: getattr(self, name), names or all_names
        )

    def fingerprint(self) -> str | None:
        """Return a fingerprint that changes whenever the data may have, or `None` if unavailable.

        Input files do not reflect a caller's transformations, so a transformed DataFrame needs an
        explicit `version`.
        """
        if self._version is None and not all(map(files.is_plain_scan, self._given)):
            return None
        stored_tables = [
            df for df in self.open() if self._version is None or df.inputFiles()
        ]
        digest = files.fingerprint(self.store.spark, stored_tables)
        return digest and f"{digest} {self._version!r}"

    def _table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.store.read(name)
        return self._opened[name]

    def _sheet(self, raw_name: str) -> DataFrame:
        name = typed_name(raw_name)
        extract = MART_EXTRACTS[raw_name]
        if name not in self._opened and not self.store.exists(name):
            raw_df = select_declared_columns(
                self.store.read(raw_name), raw_name, extract
            )
            self._opened[name] = convert_leniently(raw_df, extract)
        return self._table(name)
