"""Snapshot the seat inventory for each reporting date to track it over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from hireloom.mart.inputs import StagedTables
from hireloom.mart.model import Mart
from hireloom.mart.schemas import table_schema
from hireloom.settings import NEW_EXTRACT, STORED_EXTRACT
from hireloom.sources.stores import FolderStore, open_store, open_output_store

SNAPSHOT_TABLE = "fact_job_opening_snapshots"


def add_snapshot(mart: Mart, target: FolderStore) -> None:
    """Write the mart's seats, overwriting only the partition for its reporting date."""
    seats_df = mart.table("fact_job_opening")
    target.write_partition(
        seats_df, SNAPSHOT_TABLE, "snapshot", mart.settings.as_of.isoformat()
    )


def read_snapshots(target: FolderStore) -> DataFrame:
    """Read the seat snapshots for all reporting dates."""
    return target.read_partitioned(SNAPSHOT_TABLE, table_schema("fact_job_opening"))


def count_seats_by_status(snapshots_df: DataFrame) -> DataFrame:
    """Count seats, seats filled by an offer, and distinct jobs per snapshot date and job status."""
    return snapshots_df.groupBy("snapshot", "job_opening_status").agg(
        count("*").alias("seats"),
        count("application_key").alias("filled_seats"),
        count_distinct("job_req_id").alias("jobs"),
    )


def opening_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the seats of the stored and new extracts, and count them by status.

    The new date is written twice to simulate a corrective rerun, which overwrites its partition.
    """
    source = open_store(spark, data_dir)
    target = open_output_store(spark, output_dir, "snapshots")
    stored_mart = Mart(StagedTables(source), STORED_EXTRACT)
    new_mart = Mart(StagedTables.from_raw(source, NEW_EXTRACT.tenant), NEW_EXTRACT)
    for mart in (stored_mart, new_mart, new_mart):
        add_snapshot(mart, target)
    return count_seats_by_status(read_snapshots(target))
