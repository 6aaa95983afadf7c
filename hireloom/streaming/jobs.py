"""Structured Streaming jobs. Each incrementally processes new files and returns its output table.

When restarted on the same target after a clean shutdown or a failure, a job resumes from its
checkpoint without losing or duplicating rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hireloom.session import session_settings
from hireloom.sources.files import child
from hireloom.sources.keyed import KeyedTable
from hireloom.sources.literals import create_inline_table
from hireloom.staging.extracts import APPLICANTS
from hireloom.staging.loading import stage_declared
from hireloom.streaming import trackers

# State grows with the number of keys, so store it on disk (RocksDB) and checkpoint only changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark silently skips a file that is a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamTarget:
    """Table and checkpoint location, trigger interval and retention for a streaming job.

    With an `interval`, such as `5 minutes`, the job polls for new files until it is stopped.
    Otherwise it processes the available files and exits. While running, it deletes files it wrote
    that have been obsolete for `retention`, so reads of the table must finish within that period.
    """

    folder: str
    interval: str | None = None
    retention: timedelta = timedelta(hours=6)

    @property
    def table(self) -> str:
        """The path of the job's output table."""
        return child(self.folder, "table")

    def run(self, writer: DataStreamWriter) -> None:
        """Start the streaming query from its checkpoint and block until it terminates."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", child(self.folder, "checkpoint"))
        writer.trigger(**trigger).start().awaitTermination()


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in `input_dir` as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def stage_applicant_stream(
    raw_df: DataFrame, tenant: str, target: StreamTarget
) -> DataFrame:
    """Cast raw status events to the declared schema and append them to the staged table.

    A failed cast stops the stream, and no rows from that micro-batch are committed.
    """
    typed_df = stage_declared(raw_df, "applicants_untyped", APPLICANTS, tenant)
    target.run(typed_df.writeStream.format("parquet").option("path", target.table))
    return raw_df.sparkSession.read.schema(typed_df.schema).parquet(target.table)


def keep_latest_jobs(versions: DataFrame, target: StreamTarget) -> DataFrame:
    """Upsert the latest version of each job, regardless of arrival order."""
    return _upsert_stream(trackers.latest_jobs(versions), ["job_req_id"], target)


def keep_milestones(events: DataFrame, target: StreamTarget) -> DataFrame:
    """Upsert each application's milestones and permanently delete anonymized applications."""
    milestones = trackers.track_application_milestones(events)
    return _upsert_stream(milestones, ["application_id"], target, deleted="anonymized")


def upsert_current_status(
    events: DataFrame, alignment: DataFrame, target: StreamTarget
) -> DataFrame:
    """Upsert each application's latest status and step."""
    return _upsert_stream(
        trackers.current_status(events, alignment), ["application_id"], target
    )


def keep_weekly_activity(events: DataFrame, target: StreamTarget) -> DataFrame:
    """Maintain distinct event counts per week and status, counting redelivered events once."""
    table = _open_table(
        events.sparkSession, target, trackers.WEEK_KEY, trackers.WEEK_SCHEMA
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(trackers.update_weekly_counts(table.read(), batch_df, batch_id))
        table.expire(target.retention)

    _run_update_stream(trackers.deduplicate_events(events), upsert_counts, target)
    return table.read().drop("last_batch")


def keep_offer_responses(events: DataFrame, target: StreamTarget) -> DataFrame:
    """Upsert each verbal offer with its acceptance, if one falls within the response window."""
    return _upsert_stream(
        trackers.offer_responses(events), ["application_id", "offer_date"], target
    )


def _upsert_stream(
    updates: DataFrame,
    keys: Sequence[str],
    target: StreamTarget,
    deleted: str | None = None,
) -> DataFrame:
    """Merge each micro-batch's changed rows into the table. Replaying a batch is idempotent."""
    table_schema = StructType(
        [field for field in updates.schema if field.name != deleted]
    )
    table = _open_table(updates.sparkSession, target, keys, table_schema.toDDL())

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df, deleted)
        table.expire(target.retention)

    _run_update_stream(updates, upsert_batch, target)
    return table.read()


def _open_table(
    spark: SparkSession, target: StreamTarget, keys: Sequence[str], schema: str
) -> KeyedTable:
    table = KeyedTable(spark, target.table, keys)
    if not table.exists():
        table.replace(create_inline_table(spark, [], schema))
    return table


def _run_update_stream(
    updates: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    target: StreamTarget,
) -> None:
    with session_settings(updates.sparkSession, STATE_SETTINGS):
        target.run(updates.writeStream.outputMode("update").foreachBatch(write_batch))
