"""Conform a DataFrame to a target table schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from hireloom.functions.columns import quote_name, quote_sql_string


def conform(
    df: DataFrame, schema: StructType, table_name: str, max_length: int
) -> DataFrame:
    """Select the schema's columns in order and cast each to its target type.

    Columns missing from `df` are filled with nulls, and hex strings are decoded for binary columns.
    Strings longer than `max_length` code points fail the query instead of being truncated.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    return df.selectExpr(
        *(
            f"{_build_cast_expr(field, source_types.get(field.name), table_name, max_length)}"
            f" AS {quote_name(field.name)}"
            for field in schema
        )
    )


def keys_as_hex(df: DataFrame) -> DataFrame:
    """Convert binary columns to lowercase hex strings so keys are easy to read and compare."""
    binary_cols = [field.name for field in df.schema if field.dataType == BinaryType()]
    return df.withColumns({name: lower(F.hex(name)) for name in binary_cols})


def _build_cast_expr(
    field: StructField, source_type: DataType | None, table_name: str, max_length: int
) -> str:
    column = quote_name(field.name)
    target_type = field.dataType
    if source_type is None:
        return f"CAST(NULL AS {target_type.simpleString()})"
    if source_type == StringType() and target_type == BinaryType():
        return f"unhex({column})"
    if source_type == StringType() and target_type == StringType():
        message = quote_sql_string(
            f"{table_name}.{field.name}: text over {max_length} characters"
        )
        # Check the cheap byte length first, since counting code points scans the string.
        too_long = f"octet_length({column}) > {max_length} AND char_length({column}) > {max_length}"
        return f"if({too_long}, raise_error({message}), {column})"
    return f"CAST({column} AS {target_type.simpleString()})"
