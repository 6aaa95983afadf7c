"""Table stores backed by a folder of Parquet tables or a Spark catalog namespace."""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object
from pyspark.sql.types import StructType

from hireloom.functions.columns import quote_name, quote_sql_string
from hireloom.session import run_concurrently
from hireloom.sources import files
from hireloom.sources.keyed import KeyedTable
from hireloom.sources.scratch import (
    materialize,
    generate_scratch_path,
    create_session_folder,
    temporary_folder,
)

PARQUET_SUFFIX = ".parquet"
CATALOG_PREFIX = "catalog:"
REPLACED_FOLDER = "_replaced"


class TableStore(ABC):
    """A collection of named tables. Jobs take a source store and a target store."""

    spark: SparkSession

    @property
    @abstractmethod
    def root(self) -> str:
        """The root folder for the store's tables."""

    @abstractmethod
    def names(self) -> list[str]:
        """Return the table names in sorted order."""

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def location(self, name: str) -> str:
        """Return the table's storage path, whether or not the table exists yet."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table."""

    @abstractmethod
    def write(self, df: DataFrame, name: str) -> None:
        """Write `df` as a table, overwriting an existing one only after all rows are computed."""

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read multiple tables, fetching their schemas concurrently."""
        names = list(names)
        return dict(zip(names, run_concurrently(self.spark, self.read, names)))


class FolderStore(TableStore):
    """A folder of Parquet tables, each a file or subfolder named `name` or `name.parquet`.

    Writes go to a temporary folder and are moved to the target path on completion. The previous
    version is archived, not deleted; `replaced_tables` lists these versions for a retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str | PathLike):
        self.spark = spark
        self._folder = fspath(folder)

    @property
    def root(self) -> str:
        return self._folder

    def names(self) -> list[str]:
        entries = files.list_names(self.spark, self.root)
        visible_entries = (
            entry for entry in entries if not entry.startswith(("_", "."))
        )
        return sorted({entry.removesuffix(PARQUET_SUFFIX) for entry in visible_entries})

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self.location(name))

    def location(self, name: str) -> str:
        path = files.child(self.root, name)
        return (
            path + PARQUET_SUFFIX
            if files.exists(self.spark, path + PARQUET_SUFFIX)
            else path
        )

    def read(self, name: str) -> DataFrame:
        location = self.location(name)
        keyed_table = KeyedTable.at(self.spark, location)
        return keyed_table.read() if keyed_table else self.spark.read.parquet(location)

    def write(self, df: DataFrame, name: str) -> None:
        self._publish(df, name, self.location(name))

    def replaced_tables(self) -> list[str]:
        """Return the paths of archived table and partition versions."""
        folder = files.child(self.root, REPLACED_FOLDER)
        return [
            files.child(folder, name) for name in files.list_names(self.spark, folder)
        ]

    def read_partitioned(self, name: str, schema: StructType) -> DataFrame:
        """Read a partitioned table with an explicit schema, so a tenant like `007` stays a string."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.location(name))
            .select(schema.names)
        )

    def write_partition(
        self,
        df: DataFrame,
        name: str,
        column: str,
        value: str,
        before_commit: Callable | None = None,
    ) -> None:
        """Overwrite only the partition where `column` equals `value`.

        `before_commit` is called after the new rows are written; the partition is replaced once it
        returns. Dynamic partition overwrite is not used, as it would keep the old rows if `df` is empty.
        """
        if not value:
            raise ValueError(f"The {column} of a partition of {name} must not be empty")
        escaped = re.sub(
            r"[^\w.\-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", value
        )
        partition_path = files.child(self.location(name), f"{column}={escaped}")
        self._publish(df.drop(column), name, partition_path, before_commit)

    def _publish(
        self,
        df: DataFrame,
        name: str,
        target_path: str,
        before_commit: Callable | None = None,
    ) -> None:
        with temporary_folder(self.spark, "_writing", self.root) as folder:
            temp_path = files.child(folder, name)
            df.write.parquet(temp_path)
            if before_commit:
                before_commit()
            if files.exists(self.spark, target_path):
                archive_path = generate_scratch_path(
                    self.spark, name, files.child(self.root, REPLACED_FOLDER)
                )
                files.move(self.spark, target_path, archive_path)
            files.move(self.spark, temp_path, target_path)


class CatalogStore(TableStore):
    """A table store backed by a namespace in the session's catalog."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    @property
    def root(self) -> str:
        return self.spark.catalog.getDatabase(self.namespace).locationUri

    def names(self) -> list[str]:
        tables = self.spark.catalog.listTables(self.namespace)
        return sorted(table.name for table in tables if not table.isTemporary)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._identifier(name))

    def location(self, name: str) -> str:
        if self.exists(name):
            metadata_df = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self._identifier(name)} AS JSON"
            )
            table_path = metadata_df.select(
                get_json_object("json_metadata", "$.location")
            ).first()[0]
            if table_path:
                return table_path
        return files.child(self.root, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._identifier(name))

    def write(self, df: DataFrame, name: str) -> None:
        with temporary_folder(self.spark, "table") as folder:
            # Spark drops the existing table before writing, so materialize first in case the query fails.
            output_df = materialize(df, name, folder) if self.exists(name) else df
            output_df.write.mode("overwrite").saveAsTable(self._identifier(name))

    def register(self, name: str, location: str) -> None:
        """Register existing Parquet files as an external table in the namespace."""
        path = files.qualify_path(self.spark, location)
        self.spark.catalog.createTable(self._identifier(name), path, "parquet")

    def _identifier(self, name: str) -> str:
        return f"{self.namespace}.{quote_name(name)}"


def open_store(spark: SparkSession, uri: str | PathLike) -> TableStore:
    """Open the store at `uri`, either a folder path or `catalog:<namespace>`."""
    if fspath(uri).startswith(CATALOG_PREFIX):
        return CatalogStore(spark, fspath(uri).removeprefix(CATALOG_PREFIX))
    return FolderStore(spark, uri)


def create_session_namespace(spark: SparkSession, label: str) -> CatalogStore:
    """Create a namespace whose files are deleted when the application exits."""
    namespace = f"{label}_{uuid.uuid4().hex}"
    folder = create_session_folder(spark, label)
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION {quote_sql_string(files.qualify_path(spark, folder))}"
    )
    return CatalogStore(spark, namespace)


def open_output_store(
    spark: SparkSession, folder: str | None, label: str
) -> FolderStore:
    """Open the store at `folder`, defaulting to a temporary one deleted on application exit."""
    return FolderStore(spark, folder or create_session_folder(spark, label))


def validate_no_overlap(
    source: TableStore,
    inputs: Iterable[str],
    target: TableStore,
    outputs: Iterable[str],
) -> None:
    """Raise `ValueError` if an output path equals, contains or is nested under an input path."""

    def resolve_paths(store: TableStore, names: Iterable[str]) -> dict[str, str]:
        return {
            name: files.qualify_path(store.spark, store.location(name)) + "/"
            for name in names
        }

    input_paths = resolve_paths(source, inputs)
    for output_name, output_path in resolve_paths(target, outputs).items():
        for input_name, input_path in input_paths.items():
            if output_path.startswith(input_path) or input_path.startswith(output_path):
                raise ValueError(
                    f"Writing {output_name} to {output_path} would overwrite the input {input_name}"
                )
