"""Run vectorised Python functions on text inside Spark tasks, in chunks of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from hireloom.llm.arrays import iter_chunk_bounds
from hireloom.sources import files
from hireloom.sources.scratch import create_session_folder

CHUNK_BYTES = 1024 * 1024
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Batches this small reuse the JVM's pooled buffers. Larger ones fragment its native memory.
BATCH_BYTES = 900_000
PACKAGE_DIR = Path(__file__).parents[1]

Batches = Iterable[pa.RecordBatch]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))


def map_chunks(
    df: DataFrame,
    func: Callable[[Batches], Iterable[dict]],
    schema: str,
    by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's chunks. It must yield dicts of columns matching `schema`.

    Each chunk holds at most `chunk_bytes` in the column `by`, or a single oversized row.
    """
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_chunks(batches, by, chunk_bytes)):
            result = pa.RecordBatch.from_pydict(columns, arrow_schema)
            batch_rows = max(1, len(result) * BATCH_BYTES // max(1, result.nbytes))
            yield from (
                result[i : i + batch_rows] for i in range(0, len(result), batch_rows)
            )
        # The worker is reused by other operators, which cannot use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which maps an array of texts to one value per text.

    Null texts are passed to `func` as empty strings.
    """
    _prepare_session(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[rows]).cast(arrow_type)
            for rows in _iter_slices(texts, CHUNK_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return lambda text: text_udf(coalesce(text, lit("")))


def to_struct(columns: dict) -> pa.Array:
    """Combine equal-length columns into a struct array."""
    return pa.RecordBatch.from_pydict(columns).to_struct_array()


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive."""
    if not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = create_session_folder(spark, PACKAGE_DIR.name)
    path = files.child(folder, f"{Path(folder).name}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and set the Arrow batch byte limit if it is not configured."""
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))


def _iter_chunks(batches: Batches, by: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split or merge batches into chunks of up to `max_bytes` in the column `by`."""
    buffer, buffered_bytes = [], 0
    for part in (
        batch[rows] for batch in batches for rows in _iter_slices(batch[by], max_bytes)
    ):
        if buffer and buffered_bytes + part[by].nbytes > max_bytes:
            chunk = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield chunk
        buffer.append(part)
        buffered_bytes += part[by].nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return (slice(start, end) for start, end in iter_chunk_bounds(sizes, max_bytes))
