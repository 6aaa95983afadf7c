"""Deduplicate and anti-join wide tables without a full shuffle when few rows are removed.

Only 64-bit hashes are shuffled to find candidates for removal. A Bloom filter of those hashes,
capped at the broadcast threshold, lets all other rows skip the shuffle. Candidates are compared
exactly, so hash collisions or a saturated filter affect performance but never correctness.

The input is scanned three times, so it must be deterministic, like a stored table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from hireloom.functions.columns import all_of, is_true, quote_name
from hireloom.operators.joins import (
    get_broadcast_threshold,
    anti_join,
    is_broadcastable,
)

DIGEST = "_digest"
BLOCK = "_block"
# Each hash selects one filter block and one bit in each of its words, using six hash bits per word.
WORDS = ("_word_0", "_word_1", "_word_2", "_word_3")
BLOCK_BYTES = 96


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate like `df.distinct()`, shuffling only potential duplicates."""
    if not _should_use_bloom_filter(df):
        return df.distinct()
    row_hash = xxhash64(*map(quote_name, df.columns))
    duplicate_hashes_df = df.groupBy(row_hash.alias(DIGEST)).count().filter("count > 1")
    unique_df, maybe_duplicate_df = _split_by_bloom_filter(
        df, row_hash, duplicate_hashes_df
    )
    return unique_df.unionByName(maybe_duplicate_df.distinct())


def drop_replaced(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is in `changes_df` (null-safe), shuffling only potential matches."""
    change_keys_df = changes_df.select(*keys)
    if not (_should_use_bloom_filter(change_keys_df) and _should_use_bloom_filter(df)):
        return anti_join(df, change_keys_df, keys, nulls_match=True)
    common_schema = df.select(*keys).union(change_keys_df).schema
    key_hash = xxhash64(*(col(key).cast(common_schema[key].dataType) for key in keys))
    existing_hashes_df = df.select(
        key_hash.alias(DIGEST), lit(False).alias("is_change")
    )
    change_hashes_df = change_keys_df.select(
        key_hash.alias(DIGEST), lit(True).alias("is_change")
    )
    on_both_sides = (F.min("is_change") != F.max("is_change")).alias("on_both_sides")
    shared_hashes_df = (
        existing_hashes_df.union(change_hashes_df)
        .groupBy(DIGEST)
        .agg(on_both_sides)
        .filter("on_both_sides")
    )

    unmatched_df, maybe_matched_df = _split_by_bloom_filter(
        df, key_hash, shared_hashes_df
    )
    _, filtered_keys_df = _split_by_bloom_filter(
        change_keys_df, key_hash, shared_hashes_df
    )
    return unmatched_df.unionByName(
        anti_join(maybe_matched_df, filtered_keys_df, keys, nulls_match=True)
    )


def _should_use_bloom_filter(df: DataFrame) -> bool:
    return get_broadcast_threshold(
        df.sparkSession
    ) >= BLOCK_BYTES and not is_broadcastable(df)


def _split_by_bloom_filter(
    df: DataFrame, hash_expr: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose hash is definitely not in `hashes_df` and possible matches."""
    num_blocks = 1 << (
        (get_broadcast_threshold(df.sparkSession) // BLOCK_BYTES).bit_length() - 1
    )
    block_index = shiftrightunsigned(DIGEST, 6 * len(WORDS)).bitwiseAND(num_blocks - 1)
    bitmasks = {
        word: expr(f"shiftleft(1L, int(shiftright({DIGEST}, {6 * word_index}) & 63))")
        for word_index, word in enumerate(WORDS)
    }
    bloom_df = hashes_df.groupBy(block_index.alias(BLOCK)).agg(
        *(bit_or(mask).alias(word) for word, mask in bitmasks.items())
    )
    probed_df = df.withColumn(DIGEST, hash_expr).join(
        broadcast(bloom_df), block_index == col(BLOCK), "left"
    )
    might_contain = is_true(
        all_of(col(word).bitwiseAND(mask) != 0 for word, mask in bitmasks.items())
    )
    columns = list(map(quote_name, df.columns))
    return probed_df.filter(~might_contain).select(columns), probed_df.filter(
        might_contain
    ).select(columns)
