"""Staging jobs that load raw extracts into typed tables.

The `load_*` functions work with any source and target store. The named queries below them read from
`data_dir` and write to `output_dir`, which defaults to a new directory in the shared scratch space.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from hireloom.plans.summaries import describe_columns
from hireloom.session import run_concurrently
from hireloom.settings import NEW_EXTRACT, Settings
from hireloom.sources import files
from hireloom.sources.scratch import materialize, temporary_folder
from hireloom.sources.stores import (
    TableStore,
    open_store,
    open_output_store,
    validate_no_overlap,
)
from hireloom.staging import loading, schema_file
from hireloom.staging.extracts import MART_EXTRACTS, OFFERS, ExtractSchema
from hireloom.staging.headers import build_header_mapping, normalize_columns
from hireloom.staging.loading import BAD_COLUMNS, RAW_ROW, typed_name
from hireloom.staging.profiling import MIN_EVIDENCE, infer_schemas
from hireloom.staging.types import ColumnType

QUARANTINE_SUFFIX = "_quarantine"


def load_declared(
    source: TableStore,
    target: TableStore,
    tenant: str,
    extract_schemas: Mapping[str, ExtractSchema] = MART_EXTRACTS,
) -> list[str]:
    """Load raw tables using their declared schemas and return the typed table names.

    All headers are validated before any table is written.
    """
    validate_no_overlap(
        source, extract_schemas, target, map(typed_name, extract_schemas)
    )
    tables = {
        name: loading.select_declared_columns(raw_df, name, extract_schemas[name])
        for name, raw_df in source.read_all(extract_schemas).items()
    }
    return _write_typed(tables, _get_column_types(extract_schemas), target, tenant)


def load_inferred(
    source: TableStore,
    target: TableStore,
    tenant: str,
    min_evidence: int = MIN_EVIDENCE,
) -> list[str]:
    """Load every raw table using an inferred schema and return the typed table names."""
    tables = loading.read_raw_tables(source)
    validate_no_overlap(source, tables, target, map(typed_name, tables))
    return _write_typed(tables, infer_schemas(tables, min_evidence), target, tenant)


def save_inferred_schema(source: TableStore, schema_path: str) -> None:
    """Infer the schema of every raw table and save it for review, without loading any tables.

    An existing file is never overwritten because it may contain manual edits.
    """
    if files.exists(source.spark, schema_path):
        raise FileExistsError(f"There is a schema at {schema_path} already")
    proposed_schema = schema_file.propose_schema(loading.read_raw_tables(source))
    schema_file.write_schema(source.spark, schema_path, proposed_schema)


def load_reviewed(
    source: TableStore, schema_path: str, target: TableStore, tenant: str
) -> list[str]:
    """Load the tables defined in a saved schema file and return the typed table names.

    No inference is performed, so types cannot drift between extracts. All headers are validated
    before any table is written.
    """
    extract_schemas = schema_file.build_extract_schemas(
        schema_file.read_schema(source.spark, schema_path)
    )
    validate_no_overlap(
        source, extract_schemas, target, map(typed_name, extract_schemas)
    )
    tables = {
        name: loading.select_columns_by_header(raw_df, name, extract_schemas[name])
        for name, raw_df in source.read_all(extract_schemas).items()
    }
    return _write_typed(
        tables,
        _get_column_types(extract_schemas),
        target,
        tenant,
        loading.convert_table,
    )


def load_with_quarantine(
    source: TableStore,
    target: TableStore,
    tenant: str,
    raw_name: str,
    extract_schema: ExtractSchema,
) -> tuple[str, str]:
    """Load a raw table, quarantining rows that fail type conversion with their raw values.

    Returns the names of the typed table and the quarantine table. In the latter, `bad_columns`
    identifies the columns that failed in each row.
    """
    valid_name = typed_name(raw_name)
    quarantine_name = valid_name + QUARANTINE_SUFFIX
    validate_no_overlap(source, [raw_name], target, [valid_name, quarantine_name])
    raw_df = loading.select_declared_columns(
        source.read(raw_name), raw_name, extract_schema
    )
    flagged_df = loading.convert_and_flag(
        loading.tag_tenant(raw_df, tenant), extract_schema
    )
    with temporary_folder(target.spark, "quarantine") as temp_dir:
        # Type conversion costs more than materializing, so convert once for both outputs.
        converted_df = materialize(flagged_df, "converted", temp_dir)
        is_valid = isnull(BAD_COLUMNS)
        outputs = {
            valid_name: converted_df.filter(is_valid).drop(RAW_ROW, BAD_COLUMNS),
            quarantine_name: converted_df.filter(~is_valid).select(
                f"{RAW_ROW}.*", BAD_COLUMNS
            ),
        }
        run_concurrently(
            target.spark, lambda name: target.write(outputs[name], name), outputs
        )
    return valid_name, quarantine_name


def load_with_clean_names(
    tables: Mapping[str, DataFrame], target: TableStore
) -> DataFrame:
    """Write tables with normalized column names and unchanged values; return the header mapping."""
    run_concurrently(
        target.spark,
        lambda name: target.write(normalize_columns(tables[name]), name),
        tables,
    )
    return build_header_mapping(target.spark, tables)


def stage_declared_schema(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = NEW_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the mart's eight extracts using declared schemas and summarize each output column."""
    target = open_output_store(spark, output_dir, "staging")
    written_tables = load_declared(open_store(spark, data_dir), target, settings.tenant)
    return describe_columns(target.read_all(written_tables))


def auto_stage_schema(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = NEW_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a new tenant's raw tables using inferred schemas and summarize each output column."""
    target = open_output_store(spark, output_dir, "staging")
    written_tables = load_inferred(open_store(spark, data_dir), target, settings.tenant)
    return describe_columns(target.read_all(written_tables))


def stage_applicants(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = NEW_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the raw status events into their typed table, and return it."""
    target = open_output_store(spark, output_dir, "staging")
    return _load_table(
        open_store(spark, data_dir), target, settings.tenant, "applicants_untyped"
    )


def stage_jobs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = NEW_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the raw job versions into their typed table, and return it."""
    target = open_output_store(spark, output_dir, "staging")
    return _load_table(
        open_store(spark, data_dir), target, settings.tenant, "jobs_untyped"
    )


def stage_offers_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = NEW_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Load offers, quarantining invalid rows, and return all rows with best-effort conversion."""
    source = open_store(spark, data_dir)
    target = open_output_store(spark, output_dir, "staging")
    written_tables = load_with_quarantine(
        source, target, settings.tenant, "offers_untyped", OFFERS
    )
    valid_df, quarantined_df = target.read_all(written_tables).values()
    coerced_df = loading.convert_leniently(quarantined_df, OFFERS)
    return valid_df.unionByName(coerced_df, allowMissingColumns=True)


def _load_table(
    source: TableStore, target: TableStore, tenant: str, raw_name: str
) -> DataFrame:
    [table_name] = load_declared(
        source, target, tenant, {raw_name: MART_EXTRACTS[raw_name]}
    )
    return target.read(table_name)


def _get_column_types(
    extract_schemas: Mapping[str, ExtractSchema],
) -> dict[str, list[ColumnType]]:
    return {
        name: [column.type for column in schema]
        for name, schema in extract_schemas.items()
    }


def _write_typed(
    tables: Mapping[str, DataFrame],
    schemas: Mapping[str, list[ColumnType]],
    target: TableStore,
    tenant: str,
    transform: Callable[..., DataFrame] = loading.stage_table,
) -> list[str]:
    def convert_and_write(name: str) -> str:
        typed_df = transform(tables[name], name, tenant, schemas[name])
        target.write(typed_df, typed_name(name))
        return typed_name(name)

    return run_concurrently(target.spark, convert_and_write, tables)
