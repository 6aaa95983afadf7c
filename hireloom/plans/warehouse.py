"""Run staging and the mart build across namespaces in the session catalog."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.plans.refresh import stage_and_refresh
from hireloom.reports.stored import hiring_by_segment
from hireloom.session import run_concurrently
from hireloom.settings import NEW_EXTRACT, Settings
from hireloom.sources.stores import CatalogStore, open_store, create_session_namespace
from hireloom.staging.extracts import MART_EXTRACTS


def refresh_namespaces(
    spark: SparkSession, raw: str, staging: str, mart: str, settings: Settings
) -> DataFrame:
    """Stage the extracts from the `raw` namespace into `staging`, then build the mart in `mart`.

    All three namespaces must exist, and `raw` must also contain the tenant dimension. Existing
    tables are overwritten. Returns the `hiring_by_segment` report for the newly written mart.
    """
    raw_store, staging_store, mart_store = (
        CatalogStore(spark, name) for name in (raw, staging, mart)
    )
    stage_and_refresh(raw_store, mart_store, settings, staging=staging_store)
    return hiring_by_segment(mart_store)


def catalog_mart_report(
    spark: SparkSession, data_dir: str, settings: Settings = NEW_EXTRACT
) -> DataFrame:
    """Build the mart in the catalog and report hiring by country and job category.

    The raw tables are registered in place. The three namespaces are temporary, and their files
    only last until the Spark application ends. Use `refresh_namespaces` for persistent namespaces.
    """
    source = open_store(spark, data_dir)
    raw, staging, mart = (
        create_session_namespace(spark, label) for label in ("raw", "staging", "mart")
    )
    table_names = [*MART_EXTRACTS, "dim_customer"]
    run_concurrently(
        spark, lambda name: raw.register(name, source.location(name)), table_names
    )
    return refresh_namespaces(
        spark, raw.namespace, staging.namespace, mart.namespace, settings
    )
