"""Train a recurrent language model on a corpus and compute the likelihood of each document.

Tokens are ASCII-lowercased words, plus one end token per document. The most frequent words each
have a dedicated symbol in the network. Every other word maps to a shared symbol by its two-letter
prefix and receives a fraction of that symbol's probability in proportion to its smoothed corpus
count, so every word has an exact probability.

Training is a single pass split into a few rounds. In each round, every task trains the same
starting weights on its own documents, and Spark averages the results (McDonald, Hall and Mann,
2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
)

from hireloom.functions.columns import is_true
from hireloom.llm import gru
from hireloom.llm.arrays import (
    append_to_rows,
    from_binary,
    reduce_rows,
    to_binary,
    to_lists,
)
from hireloom.llm.tasks import Batches, select_id_and_text, map_chunks
from hireloom.llm.words import Words, hash_strings, split_words
from hireloom.operators.joins import lookup_join
from hireloom.sources.files import child
from hireloom.sources.scratch import materialize, create_session_folder

# Words are never empty, so the empty string can serve as the end-of-document token.
END_TOKEN = ""
PSEUDO_COUNT = 0.1
MAX_VOCAB_WORD_BYTES = 64
CHUNK_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters.

    Attributes:
        hidden: Size of the recurrent hidden state.
        classes, class_size: The two factors of the softmax; their product is the number of symbols.
        shared_symbols: Number of symbols that represent a prefix group rather than a single word.
        listed_words: Maximum size of the broadcast vocabulary. Counts for the remaining words are
            looked up with a join, which gives the same result.
        learning_rates: Learning rate for each training round.
    """

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    shared_symbols: int = 384
    listed_words: int = 400_000
    learning_rates: tuple[float, ...] = (0.03, 0.015, 0.005)

    def __post_init__(self):
        if not 0 < self.shared_symbols < self.classes * self.class_size <= 2**16:
            raise ValueError(
                "There must be own and shared symbols, and at most 65,536 in all"
            )

    @property
    def own_symbols(self) -> int:
        """Number of symbols dedicated to a single token, including the end token."""
        return self.classes * self.class_size - self.shared_symbols


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary `words` and their `counts`: the end token first, then by descending frequency.

    `masses` holds the smoothed count of each symbol. `tokens` and `distinct` are the total and
    distinct token counts of the corpus.
    """

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame, held_out: Column, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Train on rows not matching `held_out`, a predicate on `doc_id`, and score every `text`.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    and two log10 probabilities of the full text: `base_score` from the smoothed unigram counts, and
    `score` from the network. The latter varies slightly with the input partitioning.

    A null or empty text consists of just the end token. Every row is counted and scored, including
    rows with duplicate ids. Rows where `held_out` is null are used for training. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs).withColumn("held_out", is_true(held_out))
    counts = materialize(
        count_tokens(texts.filter(~col("held_out")), config), "token-counts"
    )
    vocab = build_vocabulary(counts, config)
    encoded = _encode(texts, vocab, config)
    scored = _score_symbols(encoded, train_network(encoded, vocab, config), vocab)

    oov_words = encoded.select("row", explode("unlisted").alias("word"))
    # Out-of-vocabulary words were scored as unseen; correct those that have a training count.
    corrections = (
        lookup_join(oov_words, counts.select("word", "count"), "word", "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(col("count") / PSEUDO_COUNT + 1)).alias("gain"),
        )
    )
    log_counts = col("log_counts") + coalesce("gain", lit(0.0))
    log_total = log10(vocab.tokens + PSEUDO_COUNT * (vocab.distinct + 1))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_listed") + coalesce("n_found", lit(0))).alias("n_known"),
        lit(vocab.tokens).cast("bigint").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_chance_per_count")).alias("score"),
    )


def count_tokens(texts: DataFrame, config: ModelConfig) -> DataFrame:
    """Return the `count` and prefix `group` of each `word`."""

    def count_partition(chunks: Batches) -> Iterator[dict]:
        for chunk in chunks:
            words, codes, _ = _tokenize(chunk["text"])
            yield {
                "word": words,
                "group": _prefix_groups(words, config),
                "count": np.bincount(codes),
            }

    schema = "word string, group int, count bigint"
    partial_counts = map_chunks(
        texts.select("text"), count_partition, schema, chunk_bytes=CHUNK_BYTES
    )
    return partial_counts.groupBy("word").agg(
        F.max("group").alias("group"), F.sum("count").alias("count")
    )


def build_vocabulary(counts: DataFrame, config: ModelConfig) -> Vocabulary:
    """Build the broadcast vocabulary from token counts. Its size is bounded by `config`."""
    word, count = col("word"), col("count")
    short_words = counts.filter(octet_length(word).between(1, MAX_VOCAB_WORD_BYTES))
    # The unpartitioned window is small: there are at most sqrt(2 * total tokens) distinct counts.
    cumulative_words = (
        F.sum("words").over(Window.orderBy(count.desc())).alias("as_common")
    )
    histogram = (
        short_words.groupBy("count")
        .agg(F.count("*").alias("words"))
        .select("count", cumulative_words)
    )
    min_count = (
        histogram.filter(col("as_common") < config.listed_words)
        .agg(F.min(count))
        .scalar()
    )
    vocab_table = (
        short_words.filter(count >= min_count)
        .unionByName(counts.filter(word == END_TOKEN))
        .toArrow()
    )
    if not vocab_table.num_rows:
        vocab_table = pa.table({"word": [END_TOKEN], "group": [0], "count": [0]})
    vocab_table = vocab_table.append_column(
        "is_word", pc.not_equal(vocab_table["word"], END_TOKEN)
    ).sort_by(
        [("is_word", "ascending"), ("count", "descending"), ("word", "ascending")]
    )

    n_tokens, n_distinct = np.zeros((2, config.shared_symbols), np.int64)
    for group, *totals in (
        counts.groupBy("group").agg(F.sum(count), F.count("*")).collect()
    ):
        n_tokens[group], n_distinct[group] = totals
    top_counts, top_groups = (
        vocab_table[name].to_numpy()[: config.own_symbols]
        for name in ("count", "group")
    )
    top_masses = (top_counts + PSEUDO_COUNT) * (top_counts > 0)
    shared_masses = (
        n_tokens
        + PSEUDO_COUNT * n_distinct
        - np.bincount(top_groups, top_masses, len(n_tokens))
    )
    dedicated_counts = np.pad(top_counts, (0, config.own_symbols - len(top_counts)))
    return Vocabulary(
        words=vocab_table["word"].combine_chunks(),
        counts=vocab_table["count"].to_numpy(),
        masses=np.concatenate((dedicated_counts, shared_masses.clip(0))) + PSEUDO_COUNT,
        tokens=int(n_tokens.sum()),
        distinct=int(n_distinct.sum()),
    )


def train_network(
    encoded: DataFrame, vocab: Vocabulary, config: ModelConfig
) -> gru.Weights:
    """Train on the `symbols` of each `round` in order. A failed task reruns only its partition."""
    weights = gru.initialize_weights(
        vocab.masses.reshape(config.classes, -1), config.hidden
    )
    for round_idx, learning_rate in enumerate(config.learning_rates):
        weights = _train_round(
            encoded.filter(col("round") == round_idx), weights, learning_rate
        )
    return weights


def _train_round(
    encoded: DataFrame, weights: gru.Weights, learning_rate: float
) -> gru.Weights:
    def train_partition(chunks: Batches) -> Iterator[dict]:
        trainer = gru.Trainer(weights, learning_rate)
        n_tokens = 0
        for chunk in chunks:
            symbols, _ = from_binary(chunk["symbols"], gru.SYMBOL_TYPE)
            trainer.learn(symbols)
            n_tokens += len(symbols)
        if n_tokens:
            indices = np.arange(len(trainer.vector))
            yield {
                "place": indices,
                "value": trainer.vector,
                "tokens": np.full(len(indices), n_tokens),
            }

    schema = "place int, value float, tokens bigint"
    task_weights = map_chunks(
        encoded.select("symbols"), train_partition, schema, "symbols", CHUNK_BYTES
    )
    weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    averaged = (
        task_weights.groupBy("place")
        .agg(weighted_mean.cast("float").alias("value"))
        .toArrow()
    )
    return (
        weights.over(averaged.sort_by("place")["value"].to_numpy())
        if averaged.num_rows
        else weights
    )


def _encode(texts: DataFrame, vocab: Vocabulary, config: ModelConfig) -> DataFrame:
    """Write each row's symbols, out-of-vocabulary words and unique id, partitioned by round."""
    spark = texts.sparkSession
    vocab_broadcast = spark.sparkContext.broadcast(vocab)

    def encode_partition(chunks: Batches) -> Iterator[dict]:
        vocab_words = vocab_broadcast.value.words
        vocab_counts = vocab_broadcast.value.counts
        for chunk in chunks:
            words, codes, lengths = _tokenize(chunk["text"])
            vocab_idx = pc.index_in(words, vocab_words).fill_null(-1).to_numpy()
            counts = np.where(vocab_idx < 0, 0, vocab_counts[vocab_idx])
            is_dedicated = (vocab_idx >= 0) & (vocab_idx < config.own_symbols)
            symbols = np.where(
                is_dedicated,
                vocab_idx,
                config.own_symbols + _prefix_groups(words, config),
            )
            is_oov = (vocab_idx < 0)[codes]
            yield {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "symbols": to_binary(symbols.astype(gru.SYMBOL_TYPE)[codes], lengths),
                "n_listed": reduce_rows((counts > 0)[codes], lengths),
                "log_counts": reduce_rows(
                    np.log10(counts + PSEUDO_COUNT)[codes], lengths
                ),
                "unlisted": to_lists(
                    words.take(codes[is_oov]), reduce_rows(is_oov, lengths)
                ),
            }

    schema = (
        "doc_id bigint, held_out boolean, symbols binary, n_listed bigint, log_counts double, "
        "unlisted array<string>"
    )
    round_idx = pmod(F.hash("doc_id"), lit(max(1, len(config.learning_rates))))
    encoded = map_chunks(
        texts, encode_partition, schema, chunk_bytes=CHUNK_BYTES
    ).withColumns(
        {
            "row": monotonically_increasing_id(),
            "round": when(col("held_out"), -1).otherwise(round_idx),
        }
    )
    path = child(create_session_folder(spark, "language-model"), "encoded")
    encoded.write.partitionBy("round").parquet(path)
    return spark.read.schema(encoded.schema).parquet(path)


def _score_symbols(
    encoded: DataFrame, weights: gru.Weights, vocab: Vocabulary
) -> DataFrame:
    """Compute the log10 probability of each row's symbols, minus the sum of their log10 masses."""
    passthrough_cols = ("row", "doc_id", "held_out", "n_listed", "log_counts")
    log_masses = np.log10(vocab.masses)

    def score_partition(chunks: Batches) -> Iterator[dict]:
        for chunk in chunks:
            symbols, lengths = from_binary(chunk["symbols"], gru.SYMBOL_TYPE)
            log_probs = gru.log_likelihoods(weights, symbols, lengths) / log(10)
            yield {
                **{name: chunk[name] for name in passthrough_cols},
                "n_tokens": lengths,
                "log_chance_per_count": log_probs
                - reduce_rows(log_masses[symbols], lengths),
            }

    schema = (
        "row bigint, doc_id bigint, held_out boolean, n_listed bigint, log_counts double, "
        "n_tokens bigint, log_chance_per_count double"
    )
    rows = encoded.select(*passthrough_cols, "symbols")
    return map_chunks(rows, score_partition, schema, "symbols", CHUNK_BYTES)


def _tokenize(texts: pa.Array) -> Words:
    words, codes, counts = split_words(pc.ascii_lower(texts))
    words_with_end = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
    return Words(words_with_end, append_to_rows(codes, counts, len(words)), counts + 1)


def _prefix_groups(words: pa.Array, config: ModelConfig) -> np.ndarray:
    prefixes = pc.utf8_slice_codeunits(words, 0, 2).dictionary_encode()
    groups = hash_strings(prefixes.dictionary) % np.uint64(config.shared_symbols)
    return groups.astype(np.int32)[prefixes.indices.to_numpy()]
