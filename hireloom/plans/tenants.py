"""Maintain a shared multi-tenant mart, partitioned by tenant."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    count,
    explode,
    get,
    lit,
    when,
)

from hireloom.mart.model import Mart
from hireloom.mart.schemas import MART_TABLES, table_schema
from hireloom.operators.joins import semi_join
from hireloom.operators.reshape import union_all
from hireloom.plans.refresh import build_tables
from hireloom.plans.summaries import find_first_key_column
from hireloom.sources.scratch import materialize
from hireloom.sources.stores import FolderStore

TENANT = "tenant"


def publish_tenant(mart: Mart, shared_store: FolderStore) -> None:
    """Overwrite one tenant's partition in the nine shared tables, leaving other tenants intact."""

    def write(df: DataFrame, name: str, wait: Callable[[], None]) -> None:
        shared_store.write_partition(df, name, TENANT, mart.settings.tenant, wait)

    build_tables(mart, MART_TABLES, write, ahead=True)


def read_shared(shared_store: FolderStore, name: str) -> DataFrame:
    """Read a shared table with its declared schema plus the tenant partition column."""
    return shared_store.read_partitioned(name, table_schema(name).add(TENANT, "string"))


def describe_tenants(shared_store: FolderStore) -> DataFrame:
    """Count rows, distinct keys and keys shared with other tenants, per tenant and table."""
    tables = {name: read_shared(shared_store, name) for name in MART_TABLES}
    keys = union_all(
        df.select(
            TENANT,
            lit(name).alias("table_name"),
            col(find_first_key_column(df)).alias("row_key"),
        )
        for name, df in tables.items()
    )
    # Every published tenant has job events, even if its other tables are empty.
    published_tenants = tables["dim_job_event"].select(TENANT).distinct()
    counts = count_keys(keys, [tenant for [tenant] in published_tenants.collect()])
    expected_pairs = published_tenants.withColumn(
        "table_name", explode(lit(list(MART_TABLES)))
    )
    return expected_pairs.join(counts, [TENANT, "table_name"], "left").fillna(0)


def count_keys(keys: DataFrame, tenants: Sequence[str]) -> DataFrame:
    """Count rows and distinct and shared `row_key` values per `table_name` for each of `tenants`.

    Keys that belong to a single tenant are counted in one aggregation pass. Only rows with keys
    shared across tenants need a second pass.
    """
    tenant_names = lit(list(tenants)).cast("array<string>")
    key = col("row_key")
    indexed_keys = keys.withColumn("holder", array_position(tenant_names, col(TENANT)))
    # Null keys never count as shared, so group them separately for each tenant.
    key_stats = indexed_keys.groupBy(
        "table_name", key, when(key.isNull(), col("holder"))
    ).agg(
        F.min("holder").alias("low"),
        F.max("holder").alias("high"),
        count("*").alias("rows"),
    )
    shared_key = when(col("low") != col("high"), key).alias("contested")
    counts = key_stats.groupBy("low", "table_name", shared_key).agg(
        F.sum("rows").alias("rows"), count(key).alias("keys")
    )
    counts = materialize(
        counts.withColumnRenamed("contested", "row_key"), "tenant-keys"
    )

    tenant = get(tenant_names, (col("low") - 1).cast("int")).alias(TENANT)
    exclusive_counts = counts.filter(key.isNull()).select(
        tenant, "table_name", key, "rows", "keys"
    )
    shared_counts = (
        semi_join(keys, counts.filter(key.isNotNull()), ["table_name", "row_key"])
        .groupBy(TENANT, "table_name", key)
        .agg(count("*").alias("rows"), lit(1).alias("keys"))
    )
    return (
        exclusive_counts.unionByName(shared_counts)
        .filter(array_contains(tenant_names, col(TENANT)))
        .groupBy(TENANT, "table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("keys").alias("distinct_keys"),
            count(key).alias("shared_keys"),
        )
    )
