"""Rebuild the mart's five dimensions and four fact tables from staged tables or raw extracts."""

from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hireloom.mart.inputs import StagedTables
from hireloom.mart.model import Mart, open_mart
from hireloom.mart.schemas import DIMENSIONS, FACTS, MART_TABLES
from hireloom.plans.journal import RefreshJournal
from hireloom.plans.staging import load_declared
from hireloom.plans.summaries import describe_tables
from hireloom.settings import NEW_EXTRACT, STORED_EXTRACT, Settings
from hireloom.sources.scratch import temporary_folder
from hireloom.sources.stores import TableStore, open_store, open_output_store

# Tables that depend on neither the survivor records nor the latest jobs.
INDEPENDENT_TABLES = ("dim_applicant", "dim_application_status", "dim_job_event")


def build_tables(
    mart: Mart,
    table_names: Collection[str],
    write: Callable[..., None],
    ahead: bool = False,
) -> None:
    """Build tables from one shared set of survivor records and latest jobs, and `write` each one.

    Dimensions are written before facts to preserve referential integrity. With `ahead`, `write` is
    called as soon as a table can be computed, and receives the DataFrame, its name and a callback
    to invoke before overwriting anything. The callback blocks until upstream builds finish and
    re-raises any upstream failure.
    """
    if not table_names:
        return

    def submit(func: Callable, *args: object) -> Future:
        return pool.submit(inheritable_thread_target(mart.spark)(func), *args)

    def build_table(name: str, upstream_futures: list[Future]) -> None:
        df = (
            mart if name in INDEPENDENT_TABLES else pinned_mart_future.result()
        ).table(name)
        if ahead:
            write(df, name, lambda: _wait_for_jobs(upstream_futures))
        else:
            _wait_for_jobs(upstream_futures)
            write(df, name)

    with (
        temporary_folder(mart.spark, "mart-refresh") as temp_dir,
        ThreadPoolExecutor(len(table_names) + 1) as pool,
    ):
        pinned_mart_future = submit(mart.pinned, temp_dir)
        futures = [pinned_mart_future]
        for layer in (DIMENSIONS, FACTS):
            requested_names = [name for name in layer if name in table_names]
            futures = futures + [
                submit(build_table, name, futures) for name in requested_names
            ]
    _wait_for_jobs(futures)


def _wait_for_jobs(futures: list[Future]) -> None:
    for future in futures:
        future.result()


def refresh_mart(
    mart: Mart, target: TableStore, resume: bool = False
) -> dict[str, int]:
    """Overwrite the nine mart tables in `target` and return the number of the run that wrote each.

    With `resume`, skip tables that an interrupted run completed with the same inputs and settings.
    """
    journal = RefreshJournal(mart, target)
    previous_runs = {
        name: journal.finished_in(name) if resume else None for name in MART_TABLES
    }
    run_number = max(filter(None, previous_runs.values()), default=0) + 1

    def write_table(df: DataFrame, name: str) -> None:
        journal.begin(name)
        target.write(df, name)
        journal.finish(name, run_number)

    build_tables(
        mart, [name for name in MART_TABLES if not previous_runs[name]], write_table
    )
    return {name: previous_runs[name] or run_number for name in MART_TABLES}


def stage_and_refresh(
    source: TableStore,
    target: TableStore,
    settings: Settings,
    customers: DataFrame | None = None,
    staging: TableStore | None = None,
) -> list[str]:
    """Stage the raw extracts, build the mart from them and return the names of all tables written.

    A staging failure aborts the run before any mart table is modified. `customers` supplies the
    tenant dimension if it is not stored in `source`. Typed tables are written to `staging`, which
    defaults to `target`.
    """
    customers = StagedTables(source, customers=customers).customers
    staging = staging or target
    typed_names = load_declared(source, staging, settings.tenant)
    runs_by_table = refresh_mart(
        Mart(StagedTables(staging, customers=customers), settings), target
    )
    return [*typed_names, *runs_by_table]


def mart_full_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STORED_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the mart from the staged tables in `data_dir` and summarize each output table."""
    target = open_output_store(spark, output_dir, "mart")
    written_tables = refresh_mart(open_mart(spark, data_dir, settings), target)
    return describe_tables(target.read_all(written_tables))


def raw_to_mart(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = NEW_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the mart from the raw extracts in `data_dir` and summarize each output table."""
    target = open_output_store(spark, output_dir, "mart")
    written_tables = stage_and_refresh(open_store(spark, data_dir), target, settings)
    return describe_tables(target.read_all(written_tables))
