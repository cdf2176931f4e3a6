"""Community detection on an item-group graph by maximizing bipartite modularity (Barber, 2007; Liu and Murata, 2010).

Every item starts in its own community. Each iteration assigns every group to the community where its item count
most exceeds the expected count, reassigns items in the same way based on their groups, and merges communities where
that increases modularity. Iteration stops when modularity converges, so the number of communities is not preset.
An iteration costs one row per membership regardless of group size, and no community spans disconnected components.

The graph is cached as partitioned adjacency lists, so an iteration joins nodes rather than edges, and shuffles the
edges once in each direction.
"""

from __future__ import annotations

import math
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import symmetrize_pairs
from playmart.operators.joins import skew_join
from playmart.operators.skew import (
    transform_by_group_size,
    hot_keys,
    with_group_aggregate,
)
from playmart.storage.scratch import ScratchTable, materialize

_ADJACENCY_LIST_LENGTH = 1024
_EDGES_PER_TASK = 2_000_000
_MESSAGE_COLUMNS = ("community", "volume")


def detect_item_communities(
    memberships: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Assign a `community` to each item that shares a group with another. Expects distinct (`item`, `group`) rows."""
    with ExitStack() as cleanup:
        with_sizes = with_group_aggregate(
            materialize(memberships.dropna(), cleanup), ["group"], "size", F.count("*")
        )
        graph = cleanup.enter_context(
            ScratchTable(with_sizes.filter("size > 1"), total=F.count("*"))
        )
        num_edges = graph.metrics["total"]
        degrees = graph.rows.groupBy("item").agg(F.count("*").alias("degree"))
        item_index = materialize(
            degrees.withColumn("node", F.monotonically_increasing_id()), cleanup
        )
        edges = materialize(
            skew_join(graph.rows, item_index, ["item"]).drop("item"), cleanup
        )
        to_groups = _AdjacencyLists(
            edges.select("node", "degree", "group", "size"), num_edges, cleanup
        )
        to_items = _AdjacencyLists(
            edges.select("group", "size", "node", "degree"), num_edges, cleanup
        )
        items = cleanup.enter_context(
            ScratchTable(
                item_index.withColumn("community", F.xxhash64("item")).drop("item")
            )
        )

        modularity, is_best = -1.0, F.col("community") == F.col("best")
        while num_edges:
            with ExitStack() as scratch:
                group_assignments = to_groups.choices(items.rows).filter(is_best)
                groups = materialize(
                    group_assignments.select("node", "degree", "community"), scratch
                )
                gain = F.sum(F.when(is_best, F.col("gain")))
                candidates = scratch.enter_context(
                    ScratchTable(to_items.choices(groups), gain=gain)
                )
                previous_modularity, modularity = (
                    modularity,
                    candidates.metrics["gain"] / num_edges,
                )
                merges = _select_merges(candidates.rows, groups, num_edges, scratch)
                item_assignments = skew_join(
                    candidates.rows.filter(is_best), merges, ["best"], "left"
                )
                items.replace(
                    item_assignments.select(
                        "node", "degree", F.coalesce("into", "best").alias("community")
                    )
                )
            if modularity - previous_modularity < tolerance:
                break
        return materialize(
            item_index.join(items.rows, "node").select("item", "community")
        )


class _AdjacencyLists:
    """Adjacency lists for one direction of the graph, built from (node, degree, neighbor, neighbor degree) rows."""

    def __init__(self, edges: DataFrame, total: int, stored: ExitStack):
        edges = edges.toDF("node", "degree", "neighbor", "neighbor_degree")
        num_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total / _EDGES_PER_TASK),
        )
        salted_edges = edges.withColumn(
            "part", F.pmod(F.xxhash64("neighbor"), _adjacency_list_count())
        )
        neighbor_aggs = F.collect_list("neighbor").alias("neighbors"), F.collect_list(
            "neighbor_degree"
        ).alias("degrees")
        self._lists = (
            salted_edges.repartition(num_partitions, "node", "part")
            .groupBy("node", "part")
            .agg(*neighbor_aggs)
            .persist()
        )
        stored.callback(self._lists.unpersist)
        self._hot = hot_keys(edges, ["neighbor"])
        self._total = total

    def choices(self, members: DataFrame) -> DataFrame:
        """Count each neighboring `node`'s `links` to each community in `members`, and pick its `best` one by gain."""
        with_volumes = with_group_aggregate(
            members, ["community"], "volume", F.sum("degree")
        )
        replicated = with_volumes.select(
            "node",
            F.explode(F.sequence(F.lit(0), _adjacency_list_count() - 1)).alias("part"),
            *_MESSAGE_COLUMNS,
        )
        joined = self._lists.join(replicated.hint("shuffle_hash"), ["node", "part"])
        messages = joined.select(
            F.inline(F.arrays_zip("neighbors", "degrees")), *_MESSAGE_COLUMNS
        ).toDF("node", "degree", *_MESSAGE_COLUMNS)
        gain = F.col("links") - F.col("degree") * (F.col("volume") / self._total)
        best = F.max(F.struct("gain", "community"))

        def compute_gains(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*df.columns)
                .agg(F.count("*").alias("links"))
                .withColumn("gain", gain)
                .drop("volume")
            )

        def score_regular_nodes(df: DataFrame) -> DataFrame:
            return with_group_aggregate(
                compute_gains(df.repartition("node")), ["node"], "best", best, []
            )

        def score_hot_nodes(df: DataFrame) -> DataFrame:
            return compute_gains(df).join(
                F.broadcast(compute_gains(df).groupBy("node").agg(best.alias("best"))),
                "node",
            )

        candidates = transform_by_group_size(
            messages, ["node"], score_regular_nodes, score_hot_nodes, self._hot
        )
        return candidates.withColumn("best", F.col("best.community"))


def _adjacency_list_count() -> Column:
    """Return the number of lists to split a node's neighbors into, to keep each list short."""
    return F.ceil(F.col("degree") / _ADJACENCY_LIST_LENGTH)


def _select_merges(
    candidates: DataFrame, groups: DataFrame, total: int, scratch: ExitStack
) -> DataFrame:
    """Select the communities (`best`) to merge `into` their neighbor with the highest normalized modularity gain.

    The target must be the larger of the two and must not itself have a merge target.
    """
    items = candidates.filter("community = best").selectExpr(
        "community", "degree AS items", "0L AS groups"
    )
    nodes = items.union(groups.selectExpr("community", "0L", "degree"))
    size = F.struct(F.sum("items").alias("items"), F.sum("groups").alias("groups"))
    community_sizes = materialize(
        nodes.groupBy("community").agg(size.alias("size")), scratch
    )
    pair_exprs = "least(best, community) AS a", "greatest(best, community) AS b"
    cross_edges = candidates.filter("community <> best").selectExpr(
        *pair_exprs, "links"
    )
    pairs = cross_edges.groupBy("a", "b").agg(F.sum("links").alias("links"))
    for side in "ab":
        pairs = skew_join(
            pairs, community_sizes.toDF(side, f"of_{side}"), [side], profile=cross_edges
        )

    gain = F.expr(
        f"links - (double(of_a.items) * of_b.groups + double(of_b.items) * of_a.groups) / {total}"
    )
    side_exprs = (
        f"struct(double(of_{side}.items + of_{side}.groups) AS volume, {side} AS id) AS {side}"
        for side in "ab"
    )
    positive_gain_pairs = symmetrize_pairs(
        pairs.withColumn("gain", gain)
        .filter("gain > 0")
        .selectExpr(*side_exprs, "gain"),
        "a",
        "b",
    )
    merge_target = F.expr(
        "max_by(if(b > a, b.id, NULL), struct(gain / sqrt(a.volume * b.volume), b.id))"
    )
    proposed_merges = materialize(
        positive_gain_pairs.groupBy("a.id")
        .agg(merge_target)
        .toDF("best", "into")
        .dropna(),
        scratch,
    )
    return skew_join(
        proposed_merges,
        proposed_merges.selectExpr("best AS into"),
        ["into"],
        "left_anti",
    )
