"""Command-line interface. See `python -m hireloom --help`; also runs under `spark-submit`."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireloom.catalog import named_queries
from hireloom.mart.inputs import StagedTables
from hireloom.mart.model import Mart
from hireloom.plans.refresh import refresh_mart, stage_and_refresh
from hireloom.plans.snapshots import add_snapshot, read_snapshots, count_seats_by_status
from hireloom.plans.staging import (
    load_declared,
    load_inferred,
    load_reviewed,
    save_inferred_schema,
)
from hireloom.plans.summaries import count_table_rows
from hireloom.plans.tenants import describe_tenants, publish_tenant
from hireloom.reports.stored import STORED_REPORTS
from hireloom.session import build_session
from hireloom.settings import CURRENT_RULES, EARLIER_RULES, Settings
from hireloom.sources.stores import CATALOG_PREFIX, FolderStore, TableStore, open_store
from hireloom.staging.extracts import APPLICANTS, JOBS
from hireloom.staging.loading import build_raw_schema, build_typed_schema
from hireloom.streaming import jobs as streams

STORE_HELP = f"a folder of Parquet tables, or {CATALOG_PREFIX}<namespace>"
RULE_SETS = {"current": CURRENT_RULES, "earlier": EARLIER_RULES}
MAX_DISPLAY_ROWS = 50

# Streaming jobs whose only input is the staged files of a single extract.
PLAIN_STREAMS = {
    "latest_jobs": (streams.keep_latest_jobs, JOBS),
    "milestones": (streams.keep_milestones, APPLICANTS),
    "weekly_activity": (streams.keep_weekly_activity, APPLICANTS),
    "offer_responses": (streams.keep_offer_responses, APPLICANTS),
}


def stage(source: StagedTables, target: TableStore, settings: Settings) -> DataFrame:
    """Load the mart's raw extracts using their declared schemas."""
    return count_table_rows(
        target, load_declared(source.store, target, settings.tenant)
    )


def onboard(source: StagedTables, target: TableStore, settings: Settings) -> DataFrame:
    """Load every raw table using an inferred schema."""
    return count_table_rows(
        target, load_inferred(source.store, target, settings.tenant)
    )


def refresh(source: StagedTables, target: TableStore, settings: Settings) -> DataFrame:
    """Rebuild the mart from staged tables."""
    return count_table_rows(target, refresh_mart(Mart(source, settings), target))


def resume(source: StagedTables, target: TableStore, settings: Settings) -> DataFrame:
    """Resume an interrupted refresh."""
    return count_table_rows(
        target, refresh_mart(Mart(source, settings), target, resume=True)
    )


def run(source: StagedTables, target: TableStore, settings: Settings) -> DataFrame:
    """Stage the raw extracts and rebuild the mart from them."""
    return count_table_rows(
        target, stage_and_refresh(source.store, target, settings, source.customers)
    )


def publish(source: StagedTables, target: FolderStore, settings: Settings) -> DataFrame:
    """Overwrite one tenant's rows in a multi-tenant mart folder."""
    publish_tenant(Mart(source, settings), target)
    return describe_tenants(target)


def snapshot(
    source: StagedTables, target: FolderStore, settings: Settings
) -> DataFrame:
    """Add the seat inventory as of the reporting date to a snapshot folder."""
    add_snapshot(Mart(source, settings), target)
    return count_seats_by_status(read_snapshots(target))


FOLDER_JOBS = (publish, snapshot)
BATCH_JOBS = (stage, onboard, refresh, resume, run, *FOLDER_JOBS)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand except `list` sets a `handler` that runs it."""
    parser = argparse.ArgumentParser(
        prog="hireloom", description="Recruiting analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    for job in BATCH_JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__)
        command.set_defaults(handler=_run_job, job=job)
        command.add_argument("input", help=STORE_HELP)
        command.add_argument(
            "output", help="a folder" if job in FOLDER_JOBS else STORE_HELP
        )
        command.add_argument("--tenant", required=True)
        command.add_argument("--as-of", type=date.fromisoformat, default=date.today())
        command.add_argument("--rules", choices=RULE_SETS, default="current")
        command.add_argument(
            "--shared", help="the store with dim_customer, if not the input"
        )
        if job is stage:
            command.add_argument(
                "--schema", help="load under this reviewed schema file instead"
            )

    infer = commands.add_parser(
        "infer", help="Save the inferred schema of raw tables for review."
    )
    infer.set_defaults(handler=_run_inference)
    infer.add_argument("input", help=STORE_HELP)
    infer.add_argument("schema", help="the CSV file to write")

    report = commands.add_parser(
        "report", help="Report from a stored mart, without the history."
    )
    report.set_defaults(handler=_run_report)
    report.add_argument("mart", help=STORE_HELP)
    report.add_argument("--name", choices=STORED_REPORTS, default="hiring_by_segment")
    report.add_argument("--save", help="a new Parquet folder for the whole result")

    stream = commands.add_parser(
        "stream", help="Keep a table current from arriving files."
    )
    stream.set_defaults(handler=_run_stream)
    stream.add_argument(
        "name", choices=["stage_applicants", "current_status", *PLAIN_STREAMS]
    )
    stream.add_argument("input", help="the folder in which Parquet files arrive")
    stream.add_argument("output", help="the folder for the table and the checkpoint")
    stream.add_argument("--tenant", help="needed by stage_applicants")
    stream.add_argument(
        "--sheets", help="the store with the alignment sheet, for current_status"
    )
    stream.add_argument(
        "--interval", help="keep running, and look this often, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    commands.add_parser("list", help="List the named queries.")
    query = commands.add_parser(
        "query", help="Run a named query and show or save its result."
    )
    query.set_defaults(handler=_run_query)
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("input", help=STORE_HELP)
    query.add_argument("--tenant")
    query.add_argument("--as-of", type=date.fromisoformat)
    query.add_argument(
        "--output", help="where a query that keeps tables or models keeps them"
    )
    query.add_argument("--save", help="a new Parquet folder for the whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    result = args.handler(build_session(f"hireloom {args.command}"), args)
    if getattr(args, "save", None):
        result.write.parquet(args.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    customers = (
        StagedTables(open_store(spark, args.shared)).customers if args.shared else None
    )
    source = StagedTables(open_store(spark, args.input), customers=customers)
    target = open_store(spark, args.output)
    if args.job in FOLDER_JOBS and not isinstance(target, FolderStore):
        raise SystemExit(f"{args.command} writes to a folder, not to the catalog")
    if getattr(args, "schema", None):
        return count_table_rows(
            target, load_reviewed(source.store, args.schema, target, args.tenant)
        )
    return args.job(
        source, target, Settings(args.tenant, args.as_of, RULE_SETS[args.rules])
    )


def _run_inference(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    save_inferred_schema(open_store(spark, args.input), args.schema)
    return spark.read.csv(args.schema, header=True, escape='"', multiLine=True)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return STORED_REPORTS[args.name](open_store(spark, args.mart))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    def read_stream(schema: StructType) -> DataFrame:
        return streams.read_file_stream(spark, args.input, schema, args.files_per_batch)

    def require_option(name: str) -> str:
        if not getattr(args, name):
            raise SystemExit(f"{args.name} needs --{name}")
        return getattr(args, name)

    target = streams.StreamTarget(args.output, args.interval)
    if args.name == "stage_applicants":
        raw_stream = read_stream(build_raw_schema(APPLICANTS))
        return streams.stage_applicant_stream(
            raw_stream, require_option("tenant"), target
        )
    if args.name == "current_status":
        alignment = StagedTables(open_store(spark, require_option("sheets"))).alignment
        return streams.upsert_current_status(
            read_stream(build_typed_schema(APPLICANTS)), alignment, target
        )
    job, extract = PLAIN_STREAMS[args.name]
    return job(read_stream(build_typed_schema(extract)), target)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query, options = named_queries()[args.name], {}
    parameters = inspect.signature(query).parameters
    if args.tenant or args.as_of:
        if "settings" not in parameters:
            raise SystemExit(
                f"{args.name} depends on neither the tenant nor the reporting date"
            )
        defaults = parameters["settings"].default
        tenant = args.tenant or defaults.tenant
        as_of = args.as_of or defaults.as_of
        options["settings"] = replace(defaults, tenant=tenant, as_of=as_of)
    if args.output:
        if "output_dir" not in parameters:
            raise SystemExit(f"{args.name} keeps no tables; use --save for its result")
        options["output_dir"] = args.output
    return query(spark, args.input, **options)
