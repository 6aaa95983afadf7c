"""Read and write a staging schema as a CSV file that can be reviewed and edited between loads.

The file has one line per column: the source `table_name` and `header`, the target `column_name` and
`type`, and the `inferred_type` for comparison. A type is a `ColumnType` name or `decimal(38,0)`.
Columns are loaded in file order, and unlisted columns are dropped.
"""

import csv
import io
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hireloom.sources import files
from hireloom.staging.extracts import ColumnSpec, ExtractSchema
from hireloom.staging.headers import generate_column_names
from hireloom.staging.loading import TENANT_COLUMN
from hireloom.staging.profiling import infer_schemas
from hireloom.staging.types import STORED_TYPES, ColumnType

TYPE_NAMES = {
    **ColumnType.__members__,
    STORED_TYPES[ColumnType.DECIMAL]: ColumnType.DECIMAL,
}


class SchemaLine(NamedTuple):
    """One line of the schema file, defining a single column."""

    table_name: str
    header: str
    column_name: str
    type: str
    inferred_type: str


def propose_schema(tables: Mapping[str, DataFrame]) -> list[SchemaLine]:
    """Return the normalized name and inferred type of every column in the given raw tables."""
    lines = []
    for table_name, types in infer_schemas(tables).items():
        headers = tables[table_name].columns
        for header, name, column_type in zip(
            headers, generate_column_names(headers, [TENANT_COLUMN]), types
        ):
            lines.append(
                SchemaLine(table_name, header, name, column_type.name, column_type.name)
            )
    return lines


def write_schema(spark: SparkSession, path: str, lines: Iterable[SchemaLine]) -> None:
    """Write schema lines to a CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows([SchemaLine._fields, *lines])
    files.write_text(spark, path, buffer.getvalue())


def read_schema(spark: SparkSession, path: str) -> list[SchemaLine]:
    """Read schema lines from a CSV file."""
    text = files.read_text(spark, path)
    if text is None:
        raise FileNotFoundError(f"There is no schema at {path}")
    # Strip the byte order mark that spreadsheet programs add.
    return [
        SchemaLine(**line)
        for line in csv.DictReader(io.StringIO(text.removeprefix("\ufeff")))
    ]


def build_extract_schemas(lines: Iterable[SchemaLine]) -> dict[str, ExtractSchema]:
    """Build each table's schema. Raise on an unknown type or an empty, reserved or duplicate name."""
    extracts: dict[str, ExtractSchema] = {}
    for table_name, header, name, type_name, _ in lines:
        existing_columns = extracts.get(table_name, ())
        if type_name not in TYPE_NAMES:
            raise ValueError(f"{table_name}.{name} has the unknown type '{type_name}'")
        if name.lower() in (
            "",
            TENANT_COLUMN,
            *(column.name.lower() for column in existing_columns),
        ):
            raise ValueError(
                f"{table_name} cannot take a column called '{name}' for '{header}'"
            )
        extracts[table_name] = (
            *existing_columns,
            ColumnSpec(header, name, TYPE_NAMES[type_name]),
        )
    return extracts
