"""Interpolated Kneser-Ney bigram models for binary text classification, one per class.

Unigrams and bigrams both use continuation counts (distinct preceding tokens) instead of raw
frequencies, so duplicate documents and repeated phrases count only once. An n-gram keeps per-class
counts only if the classes differ significantly on it. All other n-grams, especially rare ones, use
pooled counts and cancel out of the likelihood ratio, where their noise would otherwise outweigh the
few discriminative n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from hireloom.llm.arrays import mix64, counts_to_offsets, concat_ranges, reduce_rows
from hireloom.llm.tasks import Batches, map_chunks
from hireloom.llm.words import dictionary_encode_lists, hash_strings, split_words
from hireloom.session import run_concurrently
from hireloom.sources.scratch import materialize, temporary_folder

DISCOUNT = 0.75
STEM_LETTERS = 5
MAX_ENTRIES = 500_000
# A difference is significant if a G-test shows one class's rate exceeds RATE_RATIO times the other.
RATE_RATIO = 2.0
MIN_G_STATISTIC = 10.0


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch whose `codes` index into `hashes`. Code 0 marks the start of a text."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def preceding(self, codes: np.ndarray) -> np.ndarray:
        """Lag `codes` by one position within each text, filling the first position with 0."""
        shifted = np.roll(codes, 1)
        shifted[counts_to_offsets(self.counts)[:-1][self.counts > 0]] = 0
        return shifted


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase alphanumeric tokens, inserting a stem before each long word.

    Stem tokens let the model generalize across different forms of a word.
    """
    raw_words = split_words(texts)
    words = dictionary_encode_lists(
        pc.split_pattern_regex(pc.utf8_lower(raw_words.spellings), r"[^\pL\pM\pN]+")
    )
    stems = pc.utf8_slice_codeunits(
        words.spellings, 0, STEM_LETTERS
    ).dictionary_encode()
    hashes = (
        np.zeros(1, np.uint64),
        *map(hash_strings, (words.spellings, stems.dictionary)),
    )

    is_long = (pc.utf8_length(words.spellings).to_numpy() > STEM_LETTERS)[words.codes]
    stem_codes = (
        1 + len(words.spellings) + stems.indices.to_numpy()[words.codes[is_long]]
    )
    spelling_tokens = np.insert(1 + words.codes, np.flatnonzero(is_long), stem_codes)
    tokens_per_spelling = words.counts + reduce_rows(is_long, words.counts)
    lengths = tokens_per_spelling[raw_words.codes]
    codes = spelling_tokens[
        concat_ranges(counts_to_offsets(tokens_per_spelling)[raw_words.codes], lengths)
    ]
    return Tokens(
        np.concatenate(hashes).view(np.int64),
        codes,
        reduce_rows(lengths, raw_words.counts),
    )


class _LookupTable:
    """Maps 64-bit keys to per-class values, with a default for missing keys."""

    def __init__(
        self, keys: np.ndarray, values: np.ndarray, default: np.ndarray | float
    ):
        self.keys = pd.Index(keys)
        self._values = np.vstack((values, np.broadcast_to(default, (1, 2))))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values.take(self.keys.get_indexer(keys), axis=0)


@dataclass(frozen=True)
class ClassModels:
    """P(token | previous) = `bigram` + `backoff` * `unigram`, negative class first."""

    unigram: _LookupTable
    backoff: _LookupTable
    bigram: _LookupTable

    def probabilities(
        self, hashes: np.ndarray, prev_codes: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Return the per-class probability of each token in `codes` given its previous token."""
        probs = self.unigram[hashes].take(codes, axis=0)
        probs *= self.backoff[hashes].take(prev_codes, axis=0)
        probs += self.bigram[_pair_keys(hashes[prev_codes], hashes[codes])]
        return probs

    def log_ratios(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood ratio (positive over negative) and token count."""
        tokens = tokenize(texts)
        probs = self.probabilities(
            tokens.hashes, tokens.preceding(tokens.codes), tokens.codes
        )
        return (
            reduce_rows(np.log(probs[:, 1] / probs[:, 0]), tokens.counts),
            tokens.counts,
        )


def fit_class_models(
    examples: DataFrame, max_entries: int = MAX_ENTRIES
) -> ClassModels:
    """Fit one model per class from the `text` column and the boolean `positive` label.

    The models keep the `max_entries` most frequent tokens, contexts and repeated bigrams. Pruned
    counts are redistributed to the next lower order.
    """

    def iter_trigrams(chunks: Batches) -> Iterator[dict]:
        for chunk in chunks:
            tokens = tokenize(chunk["text"])
            prev_codes = tokens.preceding(tokens.codes)
            yield {
                "positive": np.repeat(chunk["positive"].to_numpy(False), tokens.counts),
                "earlier": tokens.hashes[tokens.preceding(prev_codes)].astype(np.int32),
                "previous": tokens.hashes[prev_codes],
                "token": tokens.hashes[tokens.codes],
            }

    def collect_most_frequent(counts: DataFrame) -> pd.DataFrame:
        sort_cols = (desc(col("negatives") + col("positives")), *counts.columns)
        return counts.orderBy(*sort_cols).limit(max_entries).toArrow().to_pandas()

    spark = examples.sparkSession
    count_cols = ("negatives", "positives")
    schema = "positive boolean, earlier int, previous bigint, token bigint"
    distinct_trigrams = map_chunks(
        examples.select("positive", "text"), iter_trigrams, schema
    ).distinct()
    bigrams = distinct_trigrams.groupBy("previous", "token").agg(
        count_if(~col("positive")).alias("negatives"),
        count_if("positive").alias("positives"),
    )
    with temporary_folder(spark, "kneser-ney") as folder:
        bigrams = materialize(bigrams, "bigrams", folder)
        tables = (
            bigrams.groupBy("token").agg(
                *(count_if(col(c) > 0).alias(c) for c in count_cols)
            ),
            bigrams.groupBy("previous").agg(*(F.sum(c).alias(c) for c in count_cols)),
            bigrams.where(col("negatives") + col("positives") > 1),
        )
        return _fit_smoothed_models(
            *run_concurrently(spark, collect_most_frequent, tables)
        )


def _fit_smoothed_models(
    tokens: pd.DataFrame, contexts: pd.DataFrame, bigrams: pd.DataFrame
) -> ClassModels:
    token_counts, context_counts, bigram_counts = (
        table[["negatives", "positives"]].to_numpy(float)
        for table in (tokens, contexts, bigrams)
    )

    proportions = _class_proportions(token_counts)
    is_significant = _differ_significantly(token_counts, proportions)
    counts, discounted = _discount(token_counts, is_significant, proportions)
    totals = counts.sum(axis=0) + proportions
    pooled = np.append(token_counts.sum(axis=1) * ~is_significant, 0) + 1
    smoothing_mass = np.outer(
        pooled / pooled.sum(), 1 - discounted.sum(axis=0) / totals
    )
    unigram = _LookupTable(
        tokens["token"].to_numpy(),
        discounted / totals + smoothing_mass[:-1],
        smoothing_mass[-1],
    )

    context_idx = pd.Index(contexts["previous"]).get_indexer(bigrams["previous"])
    in_vocab = (context_idx >= 0) & bigrams["token"].isin(tokens["token"]).to_numpy()
    bigrams, bigram_counts, context_idx = (
        bigrams[in_vocab],
        bigram_counts[in_vocab],
        context_idx[in_vocab],
    )
    # Pooling a bigram must not mask a discriminative token, unless the previous token (its stem)
    # already carries that signal.
    significant_mask = (
        bigrams[["previous", "token"]]
        .isin(tokens["token"][is_significant].to_numpy())
        .to_numpy()
    )
    proportions = _class_proportions(context_counts)
    context_proportions = (context_counts + proportions) / (
        context_counts.sum(axis=1, keepdims=True) + 1
    )
    is_per_class = (
        significant_mask[:, 1] & ~significant_mask[:, 0]
    ) | _differ_significantly(bigram_counts, context_proportions[context_idx])
    counts, discounted = _discount(bigram_counts, is_per_class, proportions)

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(context_idx, column, len(contexts)) for column in values.T]
        )

    pruned_counts = (context_counts - sum_by_context(bigram_counts)).sum(axis=1)
    totals = sum_by_context(counts) + np.outer(pruned_counts + 1, proportions)
    backoff = _LookupTable(
        contexts["previous"].to_numpy(), 1 - sum_by_context(discounted) / totals, 1.0
    )
    keys = _pair_keys(bigrams["previous"].to_numpy(), bigrams["token"].to_numpy())
    return ClassModels(
        unigram, backoff, _LookupTable(keys, discounted / totals[context_idx], 0.0)
    )


def _class_proportions(counts: np.ndarray) -> np.ndarray:
    return (counts.sum(axis=0) + 1) / (counts.sum() + 2)


def _differ_significantly(counts: np.ndarray, proportions: np.ndarray) -> np.ndarray:
    is_significant = np.zeros(len(counts), bool)
    for class_idx, relative_rates in enumerate(([RATE_RATIO, 1], [1, RATE_RATIO])):
        expected = (
            proportions
            * relative_rates
            * (counts.sum(axis=1) / (proportions @ relative_rates))[:, None]
        )
        g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=1
        )
        is_significant |= (counts[:, class_idx] > expected[:, class_idx]) & (
            g_statistic > MIN_G_STATISTIC
        )
    return is_significant


def _discount(
    counts: np.ndarray, is_per_class: np.ndarray, proportions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return class counts before and after discounting, pooling rows not marked `is_per_class`."""
    pooled = counts.sum(axis=1)
    is_per_class = is_per_class[:, None]
    return (
        np.where(is_per_class, counts, np.outer(pooled, proportions)),
        np.where(
            is_per_class,
            np.maximum(counts - DISCOUNT, 0),
            np.outer(pooled - DISCOUNT, proportions),
        ),
    )


def _pair_keys(prev_hashes: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    return mix64(prev_hashes.view(np.uint64)).view(np.int64) ^ token_hashes
