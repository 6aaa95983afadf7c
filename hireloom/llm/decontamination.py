"""Detect benchmark contamination with case-insensitive approximate substring matching."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, size, sort_array, struct

from hireloom.llm.arrays import to_lists
from hireloom.llm.qgram_search import PassageIndex, normalize_texts
from hireloom.llm.tasks import make_text_udf, to_struct
from hireloom.sources.scratch import materialize

MATCHES_TYPE = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Benchmark matching settings. Lengths are measured after `qgram_search.normalize_texts`.

    Attributes:
        passage_chars: Minimum passage length. A passage is any substring of an item at least this
            long, or the entire item if it is shorter. One matching passage flags a document.
        error_rate: Edits allowed per character of a passage.
        q: The q-gram length. Must be less than 1 / `error_rate`.
        min_item_chars: Minimum item length. Shorter items, such as bare answers, are skipped
            because they can match by chance.
        block_chars: Approximate limit on the benchmark characters indexed and broadcast at once.
            Larger benchmarks are searched block by block, with the same result.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_item_chars: int = 24
    block_chars: int = 2_000_000

    def __post_init__(self):
        min_length = min(self.passage_chars, self.min_item_chars)
        if not 0 <= self.q * self.error_rate < 1 or not 0 < 2 * self.q <= min_length:
            raise ValueError(f"With {self} a match need not share any q-gram")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's `doc_id` and the benchmark `matches` found in its full `text`.

    Each match holds the `item_id`, the passage's `start` and `end` offsets in code points, and the
    number of `edits`. Among matched passages that overlap in an item's `text`, the closest match is
    reported, with ties broken by longest length and then earliest position.

    Null or empty text on either side never matches. Rows with null or duplicate IDs are still
    searched, while benchmark items are deduplicated. Other columns are ignored. An empty benchmark
    produces no matches, and empty `docs` produces no rows.
    """
    matches_df = _search_benchmark(docs, col("doc_id"), benchmark, config)
    return matches_df.select("carried", sort_array("matches")).toDF("doc_id", "matches")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that match the benchmark, preserving all columns regardless of their names."""
    matches_df = _search_benchmark(docs, struct("*"), benchmark, config)
    return matches_df.filter(size("matches") == 0).select("carried.*")


def _search_benchmark(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    config: OverlapConfig,
) -> DataFrame:
    empty_matches = array().cast(MATCHES_TYPE).alias("matches")
    df = docs.select(passthrough_col.alias("carried"), "text", empty_matches)
    for block_idx, (item_ids, items) in enumerate(
        _iter_benchmark_blocks(benchmark, config)
    ):
        if block_idx:
            # Search each block in a separate pass so a task holds only one index at a time.
            df = materialize(df, "searched")
        index = PassageIndex(items, config.q, config.error_rate, config.passage_chars)
        block_matches = _match_passages(
            docs.sparkSession, index, pa.array(item_ids, pa.int64())
        )
        df = df.withColumn("matches", concat("matches", block_matches))
    return df


def _match_passages(
    spark: SparkSession, index: PassageIndex, item_ids: pa.Array
) -> Column:
    broadcast_index = spark.sparkContext.broadcast((index, item_ids))

    def search(texts: pa.Array) -> pa.Array:
        passage_index, ids = broadcast_index.value
        text_idx, passage_idx, edits, start, end = passage_index.search(texts)
        columns = {
            "item_id": ids.take(passage_idx),
            "start": start,
            "end": end,
            "edits": edits,
        }
        return to_lists(to_struct(columns), np.bincount(text_idx, minlength=len(texts)))

    return make_text_udf(spark, search, MATCHES_TYPE)("text")


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: OverlapConfig
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Yield IDs and normalized items in blocks of about `block_chars`, without splitting items."""
    items = benchmark.select(col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    item_ids, normalized_items, num_chars = [], [], 0
    for item_id, text in items.distinct().coalesce(8).toLocalIterator():
        codes = normalize_texts(pa.array([text])).codes[:-1]
        if len(codes) < config.min_item_chars:
            continue
        item_ids.append(item_id)
        normalized_items.append(codes)
        num_chars += len(codes)
        if num_chars >= config.block_chars:
            yield item_ids, normalized_items
            item_ids, normalized_items, num_chars = [], [], 0
    if normalized_items:
        yield item_ids, normalized_items
