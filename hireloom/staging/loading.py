"""Convert each raw table to a typed table in a single projection, with no shuffle or dropped rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from hireloom.functions.columns import quote_name
from hireloom.operators.conform import conform
from hireloom.sources.stores import TableStore
from hireloom.staging.extracts import ALL_EXTRACTS, ExtractSchema
from hireloom.staging.headers import (
    generate_column_names,
    normalize_columns,
    to_snake_case,
)
from hireloom.staging.profiling import infer_schemas
from hireloom.staging.types import STORED_TYPES, ColumnType, convert, try_convert

RAW_SUFFIX = "untyped"
TYPED_SUFFIX = "typed"
TENANT_COLUMN = "global_nickname"
BAD_COLUMNS = "bad_columns"
RAW_ROW = "raw_row"

# Maximum lengths of staged strings and tenant names, in code points.
MAX_TEXT_LENGTH = 32767
MAX_TENANT_LENGTH = 255


def read_raw_tables(store: TableStore) -> dict[str, DataFrame]:
    """Read every table whose name ends in `untyped` (case-insensitive)."""
    names = [name for name in store.names() if name.lower().endswith(RAW_SUFFIX)]
    if not names:
        raise ValueError(
            f"No table in {store.root} has a name that ends in '{RAW_SUFFIX}'"
        )
    return store.read_all(names)


def typed_name(raw_name: str) -> str:
    """Return the staged name of a raw table, e.g. `jobs_typed` for `jobs_untyped`."""
    if not raw_name.lower().endswith(RAW_SUFFIX):
        raise ValueError(
            f"The name of the raw table {raw_name} does not end in '{RAW_SUFFIX}'"
        )
    return raw_name[: -len(RAW_SUFFIX)] + TYPED_SUFFIX


def build_raw_schema(extract: ExtractSchema) -> StructType:
    """Build an all-string schema from an extract's declared column names."""
    return StructType([StructField(column.name, StringType()) for column in extract])


def build_typed_schema(extract: ExtractSchema) -> StructType:
    """Build an extract's staged schema, including the tenant column."""
    columns = [f"{column.name} {STORED_TYPES[column.type]}" for column in extract]
    return StructType.fromDDL(", ".join([*columns, f"{TENANT_COLUMN} string"]))


def tag_tenant(df: DataFrame, tenant: str) -> DataFrame:
    """Add a column containing the tenant name."""
    if len(tenant) > MAX_TENANT_LENGTH:
        raise ValueError(
            f"A tenant's name may have at most {MAX_TENANT_LENGTH} characters"
        )
    return df.withColumn(TENANT_COLUMN, lit(tenant))


def stage_table(
    raw: DataFrame,
    table_name: str,
    tenant: str,
    types: Sequence[ColumnType] | None = None,
) -> DataFrame:
    """Normalize a raw table's headers, convert its values and add the tenant column.

    `types` holds one type per column; if omitted, types are inferred at the cost of an extra scan.
    An unparseable or oversized value fails the query with an error naming the table and column.
    """
    if types is None:
        types = infer_schemas({table_name: raw})[table_name]
    string_df = _cast_to_string(normalize_columns(raw, reserved=[TENANT_COLUMN]))
    return convert_table(string_df, table_name, tenant, types)


def convert_table(
    text: DataFrame, table_name: str, tenant: str, types: Sequence[ColumnType]
) -> DataFrame:
    """Stage a table whose string columns already have their final names. See `stage_table`."""
    typed_df = text.withColumns(
        {
            name: convert(col(quote_name(name)), column_type, f"{table_name}.{name}")
            for name, column_type in zip(text.columns, types, strict=True)
            if column_type is not ColumnType.VARCHAR
        }
    )
    return tag_tenant(
        conform(typed_df, typed_df.schema, table_name, MAX_TEXT_LENGTH), tenant
    )


def with_declared_names(raw: DataFrame, extract: ExtractSchema) -> DataFrame:
    """Rename columns to their declared names, matching on either source header or declared name."""
    name_mapping = {
        to_snake_case(column.header): column.name for column in reversed(extract)
    }
    return raw.toDF(
        *(name_mapping.get(name, name) for name in generate_column_names(raw.columns))
    )


def select_declared_columns(
    raw: DataFrame, table_name: str, extract: ExtractSchema
) -> DataFrame:
    """Select the declared columns as strings, in schema order. Raise if any are missing."""
    renamed_df = with_declared_names(raw, extract)
    missing = [
        column.name for column in extract if column.name not in renamed_df.columns
    ]
    if missing:
        raise ValueError(
            f"{table_name} lacks the declared columns {', '.join(missing)}"
        )
    return _cast_to_string(renamed_df, [column.name for column in extract])


def select_columns_by_header(
    raw: DataFrame, table_name: str, extract: ExtractSchema
) -> DataFrame:
    """Select columns as in `select_declared_columns`, but match only on the exact source header."""
    missing = [column.header for column in extract if column.header not in raw.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the headers {', '.join(missing)}")
    return raw.select(
        [raw[quote_name(c.header)].cast("string").alias(c.name) for c in extract]
    )


def stage_declared(
    raw: DataFrame, table_name: str, extract: ExtractSchema, tenant: str
) -> DataFrame:
    """Stage a batch or streaming DataFrame using its declared schema."""
    types = [column.type for column in extract]
    return stage_table(
        select_declared_columns(raw, table_name, extract), table_name, tenant, types
    )


def stage_extract(store: TableStore, raw_name: str, tenant: str) -> DataFrame:
    """Read a known extract from `store` and stage it using its declared schema."""
    return stage_declared(
        store.read(raw_name), raw_name, ALL_EXTRACTS[raw_name], tenant
    )


def convert_leniently(text: DataFrame, extract: ExtractSchema) -> DataFrame:
    """Convert columns to their declared types, replacing unparseable values with null."""
    return text.withColumns(
        {column.name: try_convert(col(column.name), column.type) for column in extract}
    )


def convert_and_flag(text: DataFrame, extract: ExtractSchema) -> DataFrame:
    """Convert columns leniently and flag rows with conversion failures.

    `bad_columns` lists the columns that failed to convert, and `raw_row` holds the original row.
    Both are null for valid rows.
    """
    converted_df = convert_leniently(text.withColumn(RAW_ROW, struct("*")), extract)
    raw_row = col(RAW_ROW)
    bad_columns = col(BAD_COLUMNS)
    failures = [
        when(raw_row[name].isNotNull() & isnull(name), name) for _, name, _ in extract
    ]
    return converted_df.withColumn(BAD_COLUMNS, concat_ws(",", *failures)).withColumns(
        {
            RAW_ROW: when(bad_columns != "", raw_row),
            BAD_COLUMNS: when(bad_columns != "", bad_columns),
        }
    )


def _cast_to_string(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    return df.selectExpr(
        *(f"CAST(`{name}` AS string) AS `{name}`" for name in names or df.columns)
    )
