"""Graph algorithms implemented as iterative joins. Nodes have an `id`; edges have `src` and `dst`.

Each iteration is checkpointed to shared scratch storage, which truncates lineage and limits recomputation after
an executor failure to one iteration. Only counts and sums are collected, to check for convergence. High-degree
nodes are salted like any other hot key.
"""

from __future__ import annotations

from contextlib import ExitStack
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import symmetrize_pairs, union_all
from playmart.operators.joins import salted_join, skew_join
from playmart.operators.skew import hot_keys
from playmart.storage.scratch import ScratchTable, materialize

_STEPS_PER_PASS = 8
_LEVELS_PER_PRUNING = 8

# Frontiers up to this size are broadcast, so the small final BFS levels avoid shuffling all edges.
_SMALL_FRONTIER = 50_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with a `component`: the id of a representative node in its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is merged into the node with the
    lowest hash in its neighborhood. The graph shrinks by a constant factor per iteration, even for a path graph.
    The first iteration orders by raw id, which immediately contracts any star centered on its minimum id.
    """
    with ExitStack() as scratch:
        mappings = []
        for seed in count():
            undirected_edges = symmetrize_pairs(
                edges.select("src", "dst").filter("src <> dst"), "src", "dst"
            )
            graph = scratch.enter_context(
                ScratchTable(undirected_edges.distinct(), size=F.count("*"))
            )
            if not graph.metrics["size"]:
                break
            mapping = materialize(_merge_targets(graph.rows, seed), scratch)
            mappings.append(mapping)
            edges = _relabel(
                _relabel(graph.rows, "src", mapping), "dst", mapping, profile=graph.rows
            )

        # Compose the id mappings in reverse order, starting with the smallest.
        components = nodes.selectExpr("id AS _from", "id AS _to").limit(0)
        for mapping in reversed(mappings):
            components = _relabel(mapping, "_to", components)
        return materialize(
            _relabel(nodes.selectExpr("id", "id AS component"), "component", components)
        )


def hop_counts(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest distance (`hops`) from any source to each reachable node, using breadth-first search.

    Each level writes only newly visited nodes. Edges into visited nodes are pruned periodically, so later
    levels scan less data and need no anti join against the levels before the pruning.
    """
    metrics = {"size": F.count("*")}
    with ScratchTable(edges.select("src", "dst")) as graph, ExitStack() as scratch:
        hot_hashes = hot_keys(graph.rows, ["src"])
        level = scratch.enter_context(
            ScratchTable(
                sources.select("id", F.lit(0).alias("hops")).distinct(), **metrics
            )
        )
        pruned_levels, recent_levels = [], []
        for depth in count(1):
            recent_levels.append(level.rows)
            if not level.metrics["size"]:
                return union_all(
                    [*pruned_levels, materialize(union_all(recent_levels))]
                )
            is_small, visited = level.metrics["size"] <= _SMALL_FRONTIER, union_all(
                recent_levels
            )
            if len(recent_levels) == _LEVELS_PER_PRUNING or not is_small:
                pruned_levels.append(materialize(visited))
                graph.replace(
                    skew_join(
                        graph.rows,
                        pruned_levels[-1].selectExpr("id AS dst"),
                        ["dst"],
                        "left_anti",
                    )
                )
                recent_levels, visited = [], visited.limit(0)
            frontier = level.rows.selectExpr("id AS src")
            frontier = F.broadcast(frontier) if is_small else frontier
            frontier_edges = salted_join(
                graph.rows, frontier, ["src"], "left_semi", hot_hashes
            )
            new_nodes = (
                frontier_edges.selectExpr("dst AS id")
                .distinct()
                .join(visited, "id", "left_anti")
            )
            level = scratch.enter_context(
                ScratchTable(new_nodes.withColumn("hops", F.lit(depth)), **metrics)
            )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> DataFrame:
    """Compute each node's PageRank `score` from edges with a `weight`.

    Scores sum to 1 and their L1 error is within `tolerance`. A random walk teleports to any node when it does
    not follow an edge or reaches a dangling node. The teleport mass is computed once per pass and held constant
    across its steps, so each step is a single join and aggregation. This does not noticeably slow convergence
    and leaves the fixed point unchanged.
    """
    with ScratchTable(
        _transition_probabilities(nodes, edges, damping), size=F.count_if("is_loop")
    ) as graph:
        num_nodes = graph.metrics["size"]
        hot_hashes = hot_keys(graph.rows, ["src"])
        totals = {
            "mass": F.sum("score"),
            "walking": F.sum(F.col("score") * F.col("leaves")),
        }

        def update_scores(scores: DataFrame, teleport: float) -> DataFrame:
            # A hash join shuffles the edges once per pass and avoids sorting them.
            sources = scores.selectExpr("id AS src", "score").hint("shuffle_hash")
            contributions = salted_join(
                graph.rows, sources, ["src"], "inner", hot_hashes
            )
            return contributions.groupBy(F.col("dst").alias("id")).agg(
                (F.expr("sum(score * chance)") + teleport).alias("score"),
                F.expr("max(leaves) AS leaves"),
            )

        ranks = ScratchTable(
            graph.rows.filter("is_loop").selectExpr(
                "src AS id", "1D AS score", "leaves"
            ),
            **totals,
        )
        if not num_nodes:
            return ranks.rows.select("id", "score")
        for _ in range(max_passes):
            teleport = (ranks.metrics["mass"] - ranks.metrics["walking"]) / num_nodes
            previous = current = ranks.rows
            for _ in range(_STEPS_PER_PASS):
                previous, current = current, update_scores(current, teleport)
            comparison_df = current.join(
                previous.selectExpr("id", "score AS before"), "id"
            )
            ranks.replace(
                comparison_df,
                change=F.sum(F.abs(F.col("score") - F.col("before"))),
                **totals,
            )
            # Upper bound on the distance to the fixed point; normalizing the scores at most doubles it.
            error = (
                ranks.metrics["change"]
                / ranks.metrics["mass"]
                * damping
                / (1 - damping)
            )
            if 2 * error <= tolerance:
                return ranks.rows.select(
                    "id", (F.col("score") / ranks.metrics["mass"]).alias("score")
                )
    raise RuntimeError(
        f"PageRank is still off by {error:g} after {max_passes * _STEPS_PER_PASS} steps"
    )


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return each edge's transition probability, plus a zero-probability self-loop for each node.

    The self-loop retains the node in every step. Its `leaves` column is the probability of taking an outgoing edge.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    probability = damping * F.col("weight") / F.col("total")
    transitions = skew_join(edges, out_weights, ["src"]).withColumns(
        {"chance": probability, "is_loop": F.lit(False)}
    )
    self_loops = (
        nodes.selectExpr("id AS src", "id AS dst", "0D AS chance", "true AS is_loop")
        .join(out_weights, "src", "left")
        .withColumn("leaves", F.when(F.isnotnull("total"), damping).otherwise(0.0))
    )
    return union_all([transitions, self_loops]).select(
        "src", "dst", "chance", "is_loop", "leaves"
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node (`_from`) to the node with the lowest sort key among itself and its neighbors (`_to`)."""

    def get_sort_key(id_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), id_col) if seed else F.lit(0),
            F.col(id_col).alias("id"),
        )

    min_node = F.min(F.least(get_sort_key("src"), get_sort_key("dst")))
    return edges.groupBy(F.col("src").alias("_from")).agg(min_node["id"].alias("_to"))


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Replace the ids in `column` with their `_to` value in `mapping`, leaving unmapped ids unchanged."""
    lookup_df = mapping.select(F.col("_from").alias(column), F.col("_to").alias("_new"))
    joined_df = skew_join(df, lookup_df, [column], "left", profile)
    return joined_df.withColumn(column, F.coalesce("_new", column)).drop("_new")
