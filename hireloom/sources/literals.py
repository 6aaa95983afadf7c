"""DataFrames built from literals and ranges rather than read from storage."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows and a DDL `schema`.

    Passing the rows as an Arrow table gives a relation of known size that needs no Python worker.
    """
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def generate_number_series(
    spark: SparkSession, max_value: int, column_name: str
) -> DataFrame:
    """Return a single-column DataFrame of the integers from 1 to `max_value`, inclusive."""
    return spark.range(1, max_value + 1).toDF(column_name)
