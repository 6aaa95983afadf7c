"""Named data quality queries over the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hireloom.mart.model import Mart, open_mart
from hireloom.mart.schemas import MART_TABLES, MAX_TEXT_LENGTH
from hireloom.operators.sketches import estimate_cardinalities, find_frequent_values
from hireloom.quality import extracts, lookups, reconciliation, records
from hireloom.session import run_concurrently
from hireloom.settings import EARLIER_RULES, NEW_EXTRACT, STORED_EXTRACT, Settings
from hireloom.sources.stores import open_store
from hireloom.staging.extracts import ALL_EXTRACTS, MART_EXTRACTS, OFFERS
from hireloom.staging.loading import (
    convert_leniently,
    select_declared_columns,
    stage_extract,
)

LARGE_EXTRACTS = ["applicants_untyped", "jobs_untyped", "offers_untyped"]
CONVERTED_EXTRACTS = [*LARGE_EXTRACTS, "application_status_alignment_untyped"]

# Status history columns where a dominant value would skew a join or indicate a placeholder.
SKEW_COLUMNS = ["job_req_id", "candidate_id", "source_details", "email_address", "city"]
MIN_FREQUENT_SHARE = 0.005


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which declared number, date and time columns would fail a load, and on what value.

    This applies the same casts as staging without raising on invalid values, so run it first.
    """
    tables = open_store(spark, data_dir).read_all(CONVERTED_EXTRACTS)
    return extracts.find_cast_failures(tables, ALL_EXTRACTS)


def precision_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report declared columns that would silently lose decimals, leading zeros or a time of day."""
    tables = open_store(spark, data_dir).read_all(CONVERTED_EXTRACTS)
    return extracts.find_precision_losses(tables, ALL_EXTRACTS)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the columns and inferred types of the raw extracts with their declared schemas.

    A column can drift while all of its values still load, which is an early sign of an upstream
    change.
    """
    tables = open_store(spark, data_dir).read_all(MART_EXTRACTS)
    return extracts.detect_schema_drift(tables, MART_EXTRACTS)


def text_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged string columns against the mart's maximum text length."""
    tables = open_store(spark, data_dir).read_all(["applicants_typed", "jobs_typed"])
    return extracts.profile_text_lengths(tables, MAX_TEXT_LENGTH)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality in the large extracts, to distinguish keys from categories."""
    tables = open_store(spark, data_dir).read_all(LARGE_EXTRACTS)
    return estimate_cardinalities(tables).withColumnRenamed("column_name", "header")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent jobs, candidates, sources, emails and cities in the status history.

    Values in at least 0.5% of rows are always included, and values below 0.25% never are.
    """
    applicants = open_mart(spark, data_dir).staged.applicants
    return find_frequent_values(applicants, SKEW_COLUMNS, MIN_FREQUENT_SHARE)


def unmapped_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values missing from the lookup sheets, with their row counts and any near match.

    Each value produces nulls in the mart until it is manually added to its sheet.
    """
    staged = open_mart(spark, data_dir).staged
    return lookups.find_unmapped_values(
        lookups.count_lookup_key_usage(staged), lookups.read_lookup_rows(staged.store)
    )


def lookup_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the lookup sheets and how many rows they would add in a join."""
    staged = open_mart(spark, data_dir).staged
    return lookups.find_duplicate_keys(
        lookups.count_lookup_key_usage(staged), lookups.read_lookup_rows(staged.store)
    )


def orphan_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report application job IDs missing from the jobs extract, with orphaned record counts."""
    staged = open_mart(spark, data_dir).staged
    return records.find_orphaned_history(staged.applicants, staged.jobs)


def applicant_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting candidate attributes and whether the dimension has the latest value."""
    return records.find_attribute_conflicts(
        open_mart(spark, data_dir).staged.applicants
    )


def date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applications and jobs whose out-of-order dates would produce negative durations."""
    staged = open_mart(spark, data_dir).staged
    application_violations = records.find_date_order_violations(
        staged.applicants,
        "application",
        "application_id",
        records.APPLICATION_DATE_RULES,
    )
    job_violations = records.find_date_order_violations(
        staged.jobs, "job", "job_req_id", records.JOB_DATE_RULES
    )
    return application_violations.union(job_violations)


def current_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applications whose recorded current status does not match their latest events."""
    return records.find_stale_current_statuses(
        open_mart(spark, data_dir).staged.applicants
    )


def offer_history_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offers with no matching offer event in the stored history or the new extract."""
    store = open_store(spark, data_dir)
    raw_offers = select_declared_columns(
        store.read("offers_untyped"), "offers_untyped", OFFERS
    )
    incoming = stage_extract(store, "applicants_untyped", NEW_EXTRACT.tenant)
    history = store.read("applicants_typed").unionByName(incoming)
    return records.find_offer_mismatches(convert_leniently(raw_offers, OFFERS), history)


def seat_shortfall_report(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Report jobs whose openings or offers exceed their seat inventory."""
    mart = open_mart(spark, data_dir, settings)
    return reconciliation.find_seat_shortfalls(
        mart.listed_seats("number_of_openings"), mart.survivors
    )


def application_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged application is kept in the mart, or why it is dropped.

    The outcome is the first match among `anonymized`, `unknown_job`, `no_date` and `duplicate`,
    or `kept` if none applies.
    """
    mart = open_mart(spark, data_dir)
    return reconciliation.classify_drop_reasons(
        mart.entries, mart.staged.jobs, mart.survivors
    )


def mart_key_integrity(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Check that every hashed foreign key in the fact tables matches exactly one dimension row."""
    mart = open_mart(spark, data_dir, settings).pinned()
    tables = run_concurrently(spark, mart.table, MART_TABLES)
    return reconciliation.check_referential_integrity(dict(zip(MART_TABLES, tables)))


def mart_rule_version_diff(
    spark: SparkSession, data_dir: str, settings: Settings = STORED_EXTRACT
) -> DataFrame:
    """Report applications and jobs that differ between the earlier and current mart rules.

    The earlier rules kept anonymized applications, used a screen's completion date as its pending
    date, and passed the manually maintained job status through unchanged.
    """
    current_mart = open_mart(spark, data_dir, settings)
    earlier_mart = Mart(current_mart.staged, replace(settings, rules=EARLIER_RULES))
    return reconciliation.diff_marts(earlier_mart, current_mart)
