"""Find candidate ids with shared contact details or similar names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_replace,
    trim,
    when,
)

from hireloom.functions.columns import all_not_null
from hireloom.functions.text import fold
from hireloom.mart.vocabulary import ANONYMIZED
from hireloom.operators.graph import connected_components, build_star_edges
from hireloom.operators.joins import flag_matching
from hireloom.operators.similarity import pair_members, find_pairs_within_one_edit
from hireloom.sources.scratch import materialize

CANDIDATE_ID = "candidate_id"
MIN_PHONE_DIGITS = 7


def comparable_text(column: str) -> Column:
    """Normalize text for matching; return null if it is blank."""
    return when(trim(column) != "", fold(column))


def comparable_name(column: str) -> Column:
    """Normalize a name; return null if it is blank or anonymized."""
    return when(~_is_anonymized(column), comparable_text(column))


def comparable_email(column: str = "email_address") -> Column:
    """Normalize an email address; return null for placeholders and anonymized values."""
    return when(col(column).contains("@") & ~_is_anonymized(column), fold(column))


def comparable_phone(column: str = "mobile_phone") -> Column:
    """Normalize a phone number to digits; return null if too short, all zeros or anonymized."""
    digits = regexp_replace(column, "[^0-9]", "")
    is_valid = digits.rlike(rf"\A(?!0*\z)\d{{{MIN_PHONE_DIGITS}}}")
    return when(is_valid & ~_is_anonymized(column), digits)


def cluster_candidates(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each candidate with the minimum id and size of its connected component in `edges`."""
    components = connected_components(edges)
    return (
        candidates.select(CANDIDATE_ID)
        .distinct()
        .join(components.withColumnRenamed("node", CANDIDATE_ID), CANDIDATE_ID, "left")
        .select(
            CANDIDATE_ID,
            coalesce("component", CANDIDATE_ID).alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def cluster_by_contact_details(applicants: DataFrame) -> DataFrame:
    """Cluster candidates transitively linked by shared email addresses or phone numbers."""
    contacts = _distinct_rows(applicants, "email_address", "mobile_phone").select(
        CANDIDATE_ID,
        comparable_email().alias("email"),
        comparable_phone().alias("phone"),
    )
    contacts = materialize(contacts, "contacts")
    # Emails contain "@" and phone numbers contain only digits, so the two key types cannot collide.
    members = contacts.select(
        CANDIDATE_ID, explode(array("email", "phone")).alias("link")
    )
    return cluster_candidates(
        contacts, build_star_edges(members.dropna(), CANDIDATE_ID, "link")
    )


def find_similar_names(applicants: DataFrame) -> DataFrame:
    """Find candidate pairs with the same first name and city, and last names within one edit.

    Names are matched once per distinct spelling, then joined back to their candidates. Two
    candidates with one spelling each can be paired only once, so they skip the deduplication shuffle.
    """
    profiles = _distinct_rows(applicants, "first_name", "last_name", "city").select(
        CANDIDATE_ID,
        comparable_name("first_name").alias("first_name"),
        comparable_name("last_name").alias("last_name"),
        comparable_text("city").alias("city"),
    )
    profiles = materialize(profiles.dropna().distinct(), "name-profiles")
    multi_profile_ids = profiles.groupBy(CANDIDATE_ID).count().filter("count > 1")

    def group_key(last_name_col: str, flag_col: str) -> Column:
        return array("first_name", "city", last_name_col, col(flag_col).cast("string"))

    members = flag_matching(
        profiles, multi_profile_ids, CANDIDATE_ID, "respelt"
    ).select(
        group_key("last_name", "respelt").alias("group"),
        col(CANDIDATE_ID).alias("member"),
    )
    flag_values = explode(lit([False, True]))
    group_pairs = (
        materialize(_find_similar_last_names(profiles), "close-spellings")
        .withColumn("respelt", flag_values)
        .withColumn("other_respelt", flag_values)
        .select(
            group_key("last_name", "respelt").alias("group"),
            group_key("other", "other_respelt").alias("other_group"),
            (col("respelt") | col("other_respelt")).alias("may_recur"),
            "distance",
        )
    )
    left = col("member")
    right = col("other_member")
    ids = least(left, right).alias(CANDIDATE_ID), greatest(left, right).alias(
        "other_candidate_id"
    )
    # Exact name matches appear in both orders, so keep only one.
    is_valid_pair = when(col("distance") == 0, left < right).otherwise(left != right)
    pairs = pair_members(members, group_pairs).filter(is_valid_pair)
    deduped = pairs.filter("may_recur").groupBy(*ids).agg(F.min("distance"))
    return pairs.filter(~col("may_recur")).select(*ids, "distance").union(deduped)


def _find_similar_last_names(profiles: DataFrame) -> DataFrame:
    """Pair each last name with any `other` one edit away in its block, and with itself if shared."""
    blocking_keys = ["first_name", "city"]
    fuzzy = find_pairs_within_one_edit(profiles, blocking_keys, "last_name").withColumn(
        "distance", lit(1)
    )
    exact = (
        profiles.groupBy(*blocking_keys, "last_name")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    return fuzzy.unionByName(
        exact.withColumns({"other": col("last_name"), "distance": lit(0)})
    )


def _distinct_rows(applicants: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate each candidate's details up front so they are normalized only once."""
    return (
        applicants.filter(all_not_null(CANDIDATE_ID))
        .select(CANDIDATE_ID, *columns)
        .distinct()
    )


def _is_anonymized(column: str) -> Column:
    return col(column).rlike(f"(?i){ANONYMIZED}")
