"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a sketch of each text. Rows with identical shingle sets collapse into a single *node*.
2. Nodes whose sketches match in an LSH band share a *bucket*. Each bucket is assigned to its most
   central node, the *hub*, and a hub's buckets form one *neighbourhood*. Every candidate pair
   therefore shares a neighbourhood, without the pairs being materialized.
3. Verify neighbourhoods against the full sets in bounded-size *tiles*, each of which returns a
   spanning forest. Oversized neighbourhoods are first reduced without changing the result: each
   set is replaced by its symmetric difference with the hub's, nodes linked to the hub need not be
   compared with each other, and nodes with too many unique differences to match are pruned.
4. The connected components of those forests are the duplicate groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log, log1p, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from hireloom.llm.arrays import counts_to_offsets, to_lists
from hireloom.llm.similarity_sketch import (
    band_keys,
    cluster_similar_sets,
    shingle_sets,
    sketch_sets,
)
from hireloom.llm.tasks import Batches, select_id_and_text, map_chunks
from hireloom.operators.graph import connected_components
from hireloom.operators.joins import lookup_join
from hireloom.session import shuffle_partitions
from hireloom.sources.scratch import materialize, temporary_folder

ROW_KEY = ["doc_id", "text_key"]
SET_KEY = ["digest_high", "digest_low"]
MEMBER_COLUMNS = ["hub", "node", "n_shingles", "shingles"]
# Minimum weight of a node, in shingles, when sizing blocks. This bounds the nodes per tile.
MIN_NODE_WEIGHT = 256
MIN_BLOCK_NODES = 48


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two documents to be linked.
        band_rows: Rows per LSH band. Higher values give fewer false positives but need more bands.
        miss_chance: Maximum probability that a pair exactly at the threshold shares no band.
        block_shingles: Approximate number of shingles per block; a tile spans at most two blocks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_chance: float = 1e-6
    block_shingles: int = 2**17

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"{self} describes no possible search")

    @property
    def bands(self) -> int:
        """Minimum number of bands that keeps the false negative rate within `miss_chance`."""
        match_prob = self.threshold**self.band_rows
        return ceil(log(self.miss_chance) / log1p(-match_prob)) if match_prob < 1 else 1

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, numerator: Column, denominator: Column) -> Column:
        """Return whether `numerator / denominator` is at least the threshold."""
        return (
            numerator.cast("bigint") * self.fraction.denominator
            >= denominator * self.fraction.numerator
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its group).

    Text is ASCII-lowercased, and shingles are compared by 64-bit hash. A text shorter than one
    shingle is treated as a single shingle. Null texts and texts without words are never linked.

    Every row is compared on its own full `text` and returned, including rows with null or duplicate
    ids. A group whose ids are all null has a null `component_id`. Other columns are ignored, and
    empty input returns no rows.
    """
    return _group_rows(docs, config).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `group_near_duplicates` group, preserving all columns regardless of name.

    The row with the smallest id is kept, with nulls ordered last. Rows with the same id and text
    are deduplicated. Rows without words belong to no group and are otherwise all kept.
    """
    keys = _group_rows(docs, config).groupBy(ROW_KEY)
    keys = keys.agg(bool_or("leads").alias("leads"), count("*").alias("copies"))
    # Most rows have no duplicates, so materialize and join only the keys of those that do.
    duplicate_keys = materialize(
        keys.filter(~col("leads") | (col("copies") > 1)), "duplicates"
    )
    rows = docs.select("doc_id", _text_key(), struct("*").alias("row"))
    unique_rows = lookup_join(
        rows, duplicate_keys, ROW_KEY, "left_anti", nulls_match=True
    )
    exact_duplicates = lookup_join(
        rows, duplicate_keys.filter("leads"), ROW_KEY, "left_semi", nulls_match=True
    )
    return unique_rows.union(exact_duplicates.dropDuplicates(ROW_KEY)).select("row.*")


def _group_rows(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `ROW_KEY`, `n_shingles`, `component_id` and `leads` (group representative) per row."""
    texts = select_id_and_text(docs).select("*", _text_key())
    rows = materialize(_sketch(texts, config), "sketches")
    non_empty = rows.filter(col("n_shingles") > 0)
    duplicate_sets = non_empty.groupBy(SET_KEY).agg(
        F.min("row").alias("node"), count("*").alias("copies")
    )
    duplicate_sets = materialize(
        duplicate_sets.filter(col("copies") > 1).drop("copies"), "copies"
    )
    rows = lookup_join(rows, duplicate_sets, SET_KEY).withColumn(
        "node", coalesce("node", "row")
    )
    nodes = rows.filter((col("node") == col("row")) & (col("n_shingles") > 0))

    with temporary_folder(docs.sparkSession, "near-duplicates") as folder:
        members = materialize(_build_neighbourhoods(nodes, folder), "members", folder)
        is_oversized = _block_count(lit(True), config) > 1
        hub_stats = members.groupBy("hub").agg(
            is_oversized.alias("crowded"), count("*").alias("size")
        )
        candidates = lookup_join(members, hub_stats, "hub").join(
            nodes.select("node", *ROW_KEY), "node"
        )
        candidate_sets = _compute_shingle_sets(
            texts, materialize(candidates, "candidates", folder), config
        )
        edges = _verify_candidates(
            materialize(candidate_sets, "sets", folder), config, folder
        )
        components = materialize(connected_components(edges).drop("size"), "groups")

    rows = lookup_join(rows, components, "node").select(
        *ROW_KEY, "n_shingles", coalesce("component", "node").alias("component")
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)
    representatives = rows.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return lookup_join(rows, representatives, "component").select(
        *ROW_KEY,
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        sort_key.eqNullSafe(col("leader")).alias("leads"),
    )


def _sketch(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_partition(chunks: Batches) -> Iterator[dict]:
        n_bands = config.bands
        for chunk in chunks:
            shingles, counts = shingle_sets(chunk["text"], config.shingle_words)
            keys = band_keys(
                sketch_sets(shingles, counts, n_bands * config.band_rows), n_bands
            )
            digests = b"".join(
                map(
                    xxh3_128_digest, np.split(shingles, counts_to_offsets(counts)[1:-1])
                )
            )
            yield {
                **{name: chunk[name] for name in ROW_KEY},
                **dict(zip(SET_KEY, np.frombuffer(digests, np.int64).reshape(-1, 2).T)),
                "n_shingles": counts,
                "buckets": to_lists(keys.ravel(), np.full(len(counts), n_bands)),
            }

    bigint_fields = ", ".join(
        f"{name} bigint" for name in (*ROW_KEY, *SET_KEY, "n_shingles")
    )
    sketches = map_chunks(
        texts, sketch_partition, f"{bigint_fields}, buckets array<bigint>"
    )
    return sketches.withColumn("row", monotonically_increasing_id())


def _build_neighbourhoods(nodes: DataFrame, folder: str) -> DataFrame:
    """Return `hub`, `node` and `n_shingles` for each node in a hub's buckets, including the hub."""
    entries = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").count().filter(col("count") > 1)
    bucket_sizes = materialize(bucket_sizes, "bucket-sizes", folder)
    collisions = materialize(
        lookup_join(entries, bucket_sizes, "bucket", "inner"), "buckets", folder
    )

    # The node with the most bucket collisions is closest to the original that the others copy.
    degrees = collisions.groupBy("node").agg(F.sum(col("count") - 1).alias("mates"))
    central_node = F.max(struct("mates", "node"))["node"]
    hubs = (
        collisions.join(degrees, "node")
        .groupBy("bucket")
        .agg(central_node.alias("hub"))
    )
    members = lookup_join(collisions, hubs, "bucket", "inner")
    return members.select("hub", "node", "n_shingles").distinct()


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute `shingles` for candidates only, since shingle sets are larger than the texts."""
    passthrough_cols = ("hub", "node", "n_shingles", "crowded", "size")

    def shingle_partition(chunks: Batches) -> Iterator[dict]:
        for chunk in chunks:
            shingles, counts = shingle_sets(chunk["text"], config.shingle_words)
            shingle_lists = to_lists(shingles.view(np.int64), counts)
            yield {
                **{name: chunk[name] for name in passthrough_cols},
                "shingles": shingle_lists,
            }

    candidate_texts = lookup_join(texts, candidates, ROW_KEY, "inner", nulls_match=True)
    schema = f"{candidates.select(*passthrough_cols).schema.toNullable().toDDL()}, shingles array<bigint>"
    return map_chunks(
        candidate_texts.select(*passthrough_cols, "text").distinct(),
        shingle_partition,
        schema,
    )


def _verify_candidates(
    candidate_sets: DataFrame, config: SimilarityConfig, folder: str
) -> DataFrame:
    """Return edges that span the components formed by verified matches in each neighbourhood."""
    single_tile = array(_tile_key(lit(0), lit(0))).alias("tiles")
    assignments = candidate_sets.filter(~col("crowded")).select(
        *MEMBER_COLUMNS, single_tile
    )
    hub_diffs = materialize(
        _diff_against_hub(candidate_sets.filter("crowded"), config), "crowd", folder
    )
    if not hub_diffs.isEmpty():
        pruned = materialize(_prune_candidates(hub_diffs, config), "thinned", folder)
        assignments = assignments.unionByName(_assign_tiles(pruned, config))

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        shingle_lists = tile["shingles"].combine_chunks()
        nodes = tile["node"].to_numpy()
        roots = nodes[
            cluster_similar_sets(
                shingle_lists, tile["n_shingles"].to_numpy(), config.fraction
            )
        ]
        return pa.table(
            {"node": nodes[nodes != roots], "leader": roots[nodes != roots]}
        )

    tiles = assignments.select(*MEMBER_COLUMNS, inline("tiles")).groupBy(
        "hub", "low", "high"
    )
    forests = tiles.applyInArrow(build_spanning_forest, "node bigint, leader bigint")
    return forests.union(hub_diffs.filter("settled").select("node", "hub"))


def _diff_against_hub(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace `shingles` with the symmetric difference from the hub; flag matches as `settled`."""
    hubs = members.filter(col("node") == col("hub")).select(
        "hub", col("shingles").alias("ours")
    )
    symmetric_diff = concat(
        array_except("shingles", "ours"), array_except("ours", "shingles")
    )
    hub_diffs = lookup_join(members, hubs, "hub").withColumn("shingles", symmetric_diff)
    total_size = col("n_shingles") + size("ours")
    diff_size = size("shingles")
    matches_hub = config.reached(total_size - diff_size, total_size + diff_size)
    return hub_diffs.select(*MEMBER_COLUMNS, "size", matches_hub.alias("settled"))


def _prune_candidates(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop members with too many unique differences to reach the threshold with any other member.

    This needs an extra shuffle, so neighbourhoods with only a few long texts are not pruned.
    """
    shingle_counts = (
        members.filter(col("size") * MIN_NODE_WEIGHT > config.block_shingles)
        .select("hub", "node", explode("shingles").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
    )
    unique_counts = (
        shingle_counts.filter(col("holders") == 1).groupBy("hub", "node").count()
    )
    set_size = col("n_shingles")
    can_match = config.reached(set_size, set_size + coalesce("count", lit(0)))
    return (
        members.join(unique_counts, ["hub", "node"], "left")
        .filter(can_match)
        .drop("count")
    )


def _assign_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash members into blocks and list their `tiles`: block pairs that are not both `settled`."""
    matches_hub = col("settled")
    n_unmatched_blocks = col("n_open")
    n_matched_blocks = col("n_settled")
    # Use more blocks than memory requires when needed to give each task a few tiles.
    target_blocks = lit(ceil(sqrt(2 * shuffle_partitions(members.sparkSession))))

    def count_blocks(condition: Column) -> Column:
        max_useful_blocks = F.ceil(count_if(condition) / MIN_BLOCK_NODES).cast("int")
        return greatest(
            _block_count(condition, config), least(target_blocks, max_useful_blocks)
        )

    block_counts = members.groupBy("hub").agg(
        count_blocks(~matches_hub).alias("n_open"),
        count_blocks(matches_hub).alias("n_settled"),
    )
    node_hash = F.hash("node", "hub")
    block = when(
        matches_hub, n_unmatched_blocks + pmod(node_hash, n_matched_blocks)
    ).otherwise(pmod(node_hash, n_unmatched_blocks))
    paired_blocks = sequence(
        lit(0),
        n_unmatched_blocks - 1 + when(matches_hub, 0).otherwise(n_matched_blocks),
    )
    tiles = transform(
        paired_blocks, lambda paired_block: _tile_key(block, paired_block)
    )
    with_counts = lookup_join(
        members, block_counts.filter(n_unmatched_blocks > 0), "hub", "inner"
    )
    return with_counts.select(*MEMBER_COLUMNS, tiles.alias("tiles"))


def _block_count(condition: Column, config: SimilarityConfig) -> Column:
    """Return an aggregate for the number of blocks needed by members matching `condition`."""
    weight = when(condition, greatest("n_shingles", lit(MIN_NODE_WEIGHT))).otherwise(0)
    required_blocks = F.ceil(F.sum(weight) / config.block_shingles)
    return least(required_blocks, count_if(condition)).cast("int")


def _tile_key(block: Column, paired_block: Column) -> Column:
    return struct(
        least(block, paired_block).alias("low"),
        greatest(block, paired_block).alias("high"),
    )


def _text_key() -> Column:
    return xxhash64(coalesce("text", lit(""))).alias("text_key")
