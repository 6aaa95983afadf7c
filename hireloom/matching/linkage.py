"""Merge duplicate candidate profiles into master records using probabilistic record linkage.

Uses the Fellegi-Sunter model. Per-field agreement rates for matching profiles are fitted without
labels by expectation-maximization, on pair counts derived from group sizes. Agreement weights are
adjusted for term frequency, so a common name or an agency's email address is weak evidence, and a
disagreement lowers the score. Any two profiles that the model classifies as a match end up in the
same master record, without an all-pairs comparison.
"""

from collections.abc import Iterable
from itertools import combinations
from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    explode,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from hireloom.functions.aggregates import latest_value
from hireloom.functions.columns import all_of, is_true, alias_columns, all_not_null
from hireloom.functions.labels import mask_when
from hireloom.mart.entries import is_anonymized
from hireloom.matching import identity
from hireloom.matching.identity import CANDIDATE_ID
from hireloom.operators.joins import flag_matching, lookup_join
from hireloom.operators.ranking import dedupe_by_key
from hireloom.sources.scratch import materialize

# Comparison fields mapped to their normalization functions.
MATCH_FIELDS = {
    "first_name": identity.comparable_name,
    "last_name": identity.comparable_name,
    "email_address": identity.comparable_email,
    "mobile_phone": identity.comparable_phone,
    "city": identity.comparable_text,
}
APPLICATION_ID = "application_id"

# When estimating value frequencies, treat a small table as a sample from a population of this size.
MIN_POPULATION = 1000
MIN_MATCH_PROBABILITY = 0.9
MIN_AGREEING_FIELDS = 2
FIT_ITERATIONS = 200

Pattern = frozenset[str]
PATTERNS = [
    Pattern(fields)
    for size in range(len(MATCH_FIELDS) + 1)
    for fields in combinations(MATCH_FIELDS, size)
]


class MatchModel(NamedTuple):
    """Estimated match count and per-field m (`agreement`) and u (`coincidence`) probabilities."""

    matches: float
    agreement: list[float]
    coincidence: list[float]


def build_candidate_profiles(applicants: DataFrame) -> DataFrame:
    """Return each candidate's distinct profiles, with normalized fields and raw values in `written`.

    Events whose candidate id differs from the most frequent one on their application are treated
    as misattributed, and their match fields are masked. Anonymized candidates are also masked, so
    that linkage cannot re-identify them.
    """
    details = (
        applicants.filter(all_not_null(CANDIDATE_ID))
        .groupBy(CANDIDATE_ID, APPLICATION_ID, *MATCH_FIELDS)
        .agg(F.max("created_date").alias("last_seen"), count("*").alias("events"))
    )
    details = materialize(details, "details")
    grouped = details.groupBy(APPLICATION_ID, col(CANDIDATE_ID).alias("owner"))
    owners = dedupe_by_key(
        grouped.agg(F.sum("events").alias("share")), [APPLICATION_ID], ["share"]
    )
    flagged = flag_matching(
        lookup_join(details, owners, APPLICATION_ID),
        details.filter(is_anonymized()),
        CANDIDATE_ID,
        "erased",
    )
    should_mask = col("erased") | is_true(col("owner") != col(CANDIDATE_ID))
    normalized = {
        name: mask_when(normalize(name), should_mask)
        for name, normalize in MATCH_FIELDS.items()
    }
    profiles = flagged.groupBy(
        CANDIDATE_ID, struct(*MATCH_FIELDS).alias("written"), *alias_columns(normalized)
    )
    return materialize(profiles.agg(F.max("last_seen").alias("last_seen")), "profiles")


def count_patterns(profiles: DataFrame) -> dict[Pattern, int]:
    """Count candidate pairs by agreement pattern, the exact set of fields on which they agree.

    Group sizes give the number of pairs that agree on at least each set. Exact counts follow by
    inclusion-exclusion, so only one number per set is collected to the driver.
    """
    candidates = profiles.groupBy(CANDIDATE_ID).agg(
        *(
            F.max(_null_if_incomplete([name], xxhash64(name))).alias(name)
            for name in MATCH_FIELDS
        )
    )
    keys = [
        _null_if_incomplete(fields, xxhash64(lit(0), *sorted(fields)))
        for fields in PATTERNS
    ]
    group_size = col("count").cast("decimal(18,0)")
    totals = (
        candidates.select(posexplode(array(*keys)).alias("pattern", "key"))
        .dropna()
        .groupBy("pattern", "key")
        .count()
        .filter(col("count") > 1)
        .groupBy("pattern")
        .agg(F.sum(group_size * (group_size - 1)))
    )
    inclusive_counts = {
        PATTERNS[index]: int(ordered_pairs) // 2
        for index, ordered_pairs in totals.collect()
    }

    def count_exact(pattern: Pattern) -> int:
        supersets = [other for other in inclusive_counts if other >= pattern]
        return sum(
            (-1) ** len(other - pattern) * inclusive_counts[other]
            for other in supersets
        )

    return {pattern: count_exact(pattern) for pattern in PATTERNS}


def fit_match_model(pattern_counts: dict[Pattern, int]) -> MatchModel:
    """Fit a match/non-match mixture model to the pattern counts by expectation-maximization."""
    agreement_matrix = np.array(
        [[name in pattern for name in MATCH_FIELDS] for pattern in pattern_counts]
    )
    counts = np.array(list(pattern_counts.values()), dtype=float)

    def estimate_rates(weights: np.ndarray) -> np.ndarray:
        return (weights @ agreement_matrix + 0.5) / (weights.sum() + 1.0)

    def estimate_counts(weights: np.ndarray) -> np.ndarray:
        likelihoods = np.where(
            agreement_matrix, estimate_rates(weights), 1.0 - estimate_rates(weights)
        )
        return (weights.sum() + 0.5) * likelihoods.prod(axis=1)

    matches = counts * (agreement_matrix.sum(axis=1) > len(MATCH_FIELDS) / 2)
    for _ in range(FIT_ITERATIONS):
        expected_matches = estimate_counts(matches)
        expected_non_matches = estimate_counts(counts - matches)
        matches = counts * expected_matches / (expected_matches + expected_non_matches)
    return MatchModel(
        matches.sum(),
        estimate_rates(matches).tolist(),
        estimate_rates(counts - matches).tolist(),
    )


def find_matching_pairs(profiles: DataFrame, model: MatchModel) -> DataFrame:
    """Return edges connecting all candidates that match with at least `MIN_MATCH_PROBABILITY`.

    Profiles are blocked on every set of values sufficient for a match. Within a block, a pair's
    score is bounded below by assuming it disagrees on every other field populated on both sides.
    The bound is exact in the block keyed on all of the pair's shared values. Profiles with the same
    populated fields therefore share a signature, and a profile that matches a signature matches
    all of its members. Linking to each signature's minimum candidate id connects those pairs in
    linear time.
    """
    population = max(MIN_POPULATION, profiles.select(CANDIDATE_ID).distinct().count())
    prior = lit(log(2 * (model.matches + 1) / population**2))
    threshold = log(MIN_MATCH_PROBABILITY / (1 - MIN_MATCH_PROBABILITY))
    disagreement_weights = {
        name: log(1 - m_prob) for name, m_prob in zip(MATCH_FIELDS, model.agreement)
    }

    blocking_keys = []
    signature = []
    block_log_odds = prior
    log_odds = prior
    for name, disagreement_weight in disagreement_weights.items():
        value = col(name)
        weight = col(f"{name}_weight")
        is_key = array_contains("pattern", name)
        blocking_keys.append(when(is_key, value))
        block_log_odds += when(is_key, weight).otherwise(0.0)
        # Agreeing on a very common value can score below a disagreement, so it gets its own signature.
        weak_value = when(weight < disagreement_weight, value).alias("weak")
        signature.append(
            struct(value.isNotNull().alias("known"), weak_value).alias(name)
        )
        other = col("kind")[name]
        agrees = is_key | (value == other["weak"])
        both_present = value.isNotNull() & other["known"]
        log_odds += (
            when(agrees, weight).when(both_present, disagreement_weight).otherwise(0.0)
        )

    patterns = [
        lit(sorted(fields)) for fields in PATTERNS if len(fields) >= MIN_AGREEING_FIELDS
    ]
    blocked = (
        materialize(_with_weights(profiles, model, population), "weighed-profiles")
        .withColumn("pattern", explode(array(*patterns)))
        .filter(block_log_odds >= threshold)
        .withColumn("block", array(*blocking_keys))
    )
    representatives = blocked.groupBy("block", struct(*signature).alias("kind")).agg(
        F.min(CANDIDATE_ID).alias("other_candidate_id")
    )
    pairs = lookup_join(blocked, representatives, "block", "inner").filter(
        log_odds >= threshold
    )
    pairs = pairs.select(CANDIDATE_ID, "other_candidate_id")
    return pairs.filter(col(CANDIDATE_ID) != col("other_candidate_id"))


def build_master_records(applicants: DataFrame) -> DataFrame:
    """Map each candidate id to its master id, merged id count and latest valid details."""
    profiles = build_candidate_profiles(applicants)
    pairs = find_matching_pairs(profiles, fit_match_model(count_patterns(profiles)))
    clusters = identity.cluster_candidates(profiles, pairs)
    clusters = materialize(
        clusters.toDF(CANDIDATE_ID, "master_id", "merged_ids"), "clusters"
    )
    details = {
        name: latest_value(
            when(col(name).isNotNull(), col("written")[name]), "last_seen"
        )
        for name in MATCH_FIELDS
    }
    masters = (
        lookup_join(profiles, clusters, CANDIDATE_ID)
        .groupBy("master_id")
        .agg(*alias_columns(details))
    )
    return lookup_join(clusters, materialize(masters, "masters"), "master_id")


def _with_weights(profiles: DataFrame, model: MatchModel, population: int) -> DataFrame:
    """Add `<field>_weight` columns: the log-likelihood ratio of agreement, null for unshared values."""
    values = (
        profiles.unpivot(CANDIDATE_ID, list(MATCH_FIELDS), "field", "value")
        .dropna()
        .distinct()
    )
    shared = values.groupBy("field", "value").count().filter(col("count") > 1)
    shared = materialize(shared, "shared-values")
    weighted = profiles.select(CANDIDATE_ID, *MATCH_FIELDS)
    for name, m_prob, u_prob in zip(MATCH_FIELDS, model.agreement, model.coincidence):
        # Exclude the pair itself, and smooth by up to one unseen occurrence if non-matches ever agree.
        adjusted_u_prob = (col("count") - 2 + min(1, population * u_prob)) / population
        weights = shared.filter(col("field") == name).select(
            "value", F.log(m_prob / adjusted_u_prob)
        )
        weighted = lookup_join(weighted, weights.toDF(name, f"{name}_weight"), name)
    return weighted


def _null_if_incomplete(fields: Iterable[str], key: Column) -> Column:
    """Return `key`, or null if any of `fields` is null, since missing values never match."""
    return when(all_of(col(name).isNotNull() for name in fields), key)
