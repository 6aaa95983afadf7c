"""Named matching queries over the staged tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.mart.model import open_mart
from hireloom.matching import identity, linkage, referrals, titles

MAX_TITLE_EDITS = 3


def candidate_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster candidate ids transitively linked by shared email addresses or phone numbers.

    Each cluster is identified by its minimum id. Placeholders and anonymized values are ignored,
    but a valid, widely shared email still links candidates; `candidate_record_linkage` is stricter.
    """
    return identity.cluster_by_contact_details(
        open_mart(spark, data_dir).staged.applicants
    )


def similar_candidate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate profiles: same city and first name, last names within one edit."""
    return identity.find_similar_names(open_mart(spark, data_dir).staged.applicants)


def candidate_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each candidate id to its master record using learned match weights."""
    return linkage.build_master_records(open_mart(spark, data_dir).staged.applicants)


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hire's referrer, referral chain root and number of downstream hires.

    A referral records only a name, which resolves to the most recent earlier hire with that name.
    """
    return referrals.build_referral_chains(open_mart(spark, data_dir).staged.applicants)


def suggest_title_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest segmentation sheet title, within three edits, for each unmapped title."""
    staged = open_mart(spark, data_dir).staged
    return titles.find_nearest_titles(staged.jobs, staged.job_segments, MAX_TITLE_EDITS)
