"""Join-based graph algorithms whose iteration count is logarithmic in the longest path.

Each iteration is materialized to shared scratch storage, so losing an executor costs at most one
iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from hireloom.operators.joins import lookup_join
from hireloom.sources.scratch import materialize, temporary_folder


def build_star_edges(members: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Connect each node to the minimum node of its group, avoiding all-pairs edges."""
    hubs = members.groupBy(group_col).agg(
        F.min(node_col).alias("hub"), F.max(node_col).alias("_last")
    )
    # Few groups have multiple nodes. Materializing them exposes their size and may avoid a shuffle.
    multi_node_hubs = materialize(
        hubs.filter(col("hub") < col("_last")).drop("_last"), "hubs"
    )
    return lookup_join(members, multi_node_hubs, group_col, "inner").select(
        node_col, "hub"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` and its `size` for each non-isolated `node` in the two-column `edges`.

    A component is identified by its minimum node. Each iteration contracts every node into the
    neighbor that comes first in a new pseudo-random order and relabels the edges. This shrinks any
    graph by a constant factor until no edges remain (randomized contraction: Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        edges, mappings = materialize(_normalize_edges(edges), "edges", temp_dir), []
        while True:
            mappings.append(
                materialize(
                    _select_leaders(edges, seed=len(mappings)), "moves", temp_dir
                )
            )
            relabeled = lookup_join(edges, mappings[-1].toDF("low", "new_low"), "low")
            relabeled = lookup_join(
                relabeled, mappings[-1].toDF("high", "new_high"), "high"
            )
            edges = materialize(
                _normalize_edges(relabeled.select("new_low", "new_high")),
                "edges",
                temp_dir,
            )
            if edges.isEmpty():
                break

        leaders = mappings.pop()
        for mapping in reversed(mappings):
            leaders = lookup_join(
                mapping, leaders.toDF("leader", "end"), "leader"
            ).select("node", coalesce("end", "leader").alias("leader"))
        leaders = materialize(leaders, "components")

    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(leaders, components, "leader").drop("leader")


def traverse_forest(parents: DataFrame) -> DataFrame:
    """Compute the `root`, `depth` and `descendants` count of each `node` from its nullable `parent`.

    Uses pointer jumping, doubling `hops` on each iteration. Each node tracks its ancestor that many
    levels up, or the root if closer, and the number of nodes fewer than `hops` levels below it.
    Full paths are never materialized.
    """
    initial_state = parents.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        col("parent").isNotNull().cast("int").alias("depth"),
        lit(1).cast("bigint").alias("nodes"),
    )
    with temporary_folder(parents.sparkSession, "forest") as temp_dir:
        state, hops = materialize(initial_state, "forest", temp_dir), 1
        while not (active_nodes := state.filter(col("depth") == hops)).isEmpty():
            ancestors = state.select("node", "ancestor", "depth").toDF(
                "ancestor", "higher", "further"
            )
            new_descendants = (
                active_nodes.groupBy("ancestor").sum("nodes").toDF("node", "gained")
            )
            next_state = lookup_join(
                state.join(new_descendants, "node", "left"), ancestors, "ancestor"
            ).select(
                "node",
                col("higher").alias("ancestor"),
                (col("depth") + col("further")).alias("depth"),
                (col("nodes") + coalesce("gained", lit(0))).alias("nodes"),
            )
            state, hops = materialize(next_state, "forest", temp_dir), 2 * hops
        descendants = (col("nodes") - 1).alias("descendants")
        result = state.select(
            "node", col("ancestor").alias("root"), "depth", descendants
        )
        return materialize(result, "forest")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(least(*edges.columns), greatest(*edges.columns)).toDF(
        "low", "high"
    )
    return endpoints.filter(col("low") < col("high")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's `leader`: the node with the lowest hash among itself and its neighbors."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    edge_leader = when(hash_node("low") <= hash_node("high"), col("low")).otherwise(
        col("high")
    )
    return (
        edges.select(
            explode(array("low", "high")).alias("node"), edge_leader.alias("leader")
        )
        .groupBy("node")
        .agg(min_by("leader", hash_node("leader")).alias("leader"))
    )
