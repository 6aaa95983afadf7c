"""File access through the Hadoop FileSystem API, to support HDFS and object store paths."""

from collections.abc import Iterable
from functools import lru_cache
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


@lru_cache(maxsize=16)
def java_class(spark: SparkSession, name: str) -> JavaClass:
    """Return a class from the session's JVM. Cached because lookups search the whole classpath."""
    return getattr(spark._jvm, name)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def child(directory: str, *parts: str) -> str:
    """Join `directory` and `parts` into a single path."""
    return "/".join([directory.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, directory)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(jvm_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, normalized path, so that equivalent paths compare equal."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or directory to `destination`, which must not already exist."""
    file_system, source_path = hadoop_path(spark, path)
    _, target_path = hadoop_path(spark, destination)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot move {path} to {destination}")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return `None` if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    if file_system.getScheme() == "file":
        # Bypass Hadoop's sidecar checksum for local files, because a manually edited file would
        # fail verification.
        file_system = file_system.getRawFileSystem()
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` is an untransformed table scan, whose rows depend only on its files."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "SubqueryAlias":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def fingerprint(spark: SparkSession, tables: Iterable[DataFrame]) -> str | None:
    """Hash the paths, sizes and modification times of the input files, without reading them.

    Returns `None` if any table has no input files, because changes to it cannot be detected.
    """
    listings = [table.inputFiles() for table in tables]
    if not all(listings):
        return None
    paths = sorted({unquote(path) for listing in listings for path in listing})
    input_files = spark.read.format("binaryFile").load(paths)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(input_files.agg(digest).first()[0])
