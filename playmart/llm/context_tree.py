"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), fitted on byte n-gram counts.

Each byte is decomposed into eight binary decisions, and each bit prefix has its own context tree over the preceding
bytes. A node mixes its Krichevsky-Trofimov estimate with the product of its children's probabilities. The result
depends only on counts, not on their order, so subtrees are fitted independently.

A node id is its bit prefix followed by its context, most recent byte first; dropping a byte gives the parent id.
Subtrees are rooted at two bytes of context. The two levels above them have at most 65,535 nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GRAMS_PER_GROUP = 100_000


class _Level(NamedTuple):
    """The nodes at one depth, with their counts of zeros and ones and the joint log probability of their children."""

    nodes: np.ndarray
    counts: np.ndarray
    log_split: np.ndarray | None


class _Mixture(NamedTuple):
    """Mixture terms for a node's context: `P(bit) = own[bit] + passed * P(bit under the deeper nodes)`."""

    own: np.ndarray
    passed: np.ndarray
    above: _Level


def code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in `bits` of each n-gram's last byte, given the preceding `depth` bytes.

    `ngrams` has one row per `key` from `words.byte_grams` with its `count`, which is 0 for n-grams that are only scored.
    """
    num_groups = max(math.ceil(ngrams.count() / _GRAMS_PER_GROUP), 1)
    two_byte_context = F.shiftright("key", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    subtrees = ngrams.withColumn(
        "group", F.pmod(F.xxhash64(two_byte_context), num_groups)
    ).groupBy("group")

    def summarize_group(group: pa.Table) -> pa.Table:
        levels = (mixture.above for *_, mixture in _iter_bit_decisions(group, depth))
        names = ["node", "zeros", "ones", "log_split"]
        return pa.concat_tables(
            pa.table([level.nodes, *level.counts, level.log_split], names)
            for level in levels
        )

    partial_sums = subtrees.applyInArrow(
        summarize_group, "node long, zeros double, ones double, log_split double"
    )
    totals = (
        partial_sums.groupBy("node")
        .sum("zeros", "ones", "log_split")
        .toArrow()
        .sort_by("node")
    )
    top_nodes, zeros, ones, log_split = (column.to_numpy() for column in totals.columns)
    top_mixture = _mix_upwards(_Level(top_nodes, np.stack([zeros, ones]), log_split), 2)
    top_broadcast = ngrams.sparkSession.sparkContext.broadcast(
        (top_nodes, top_mixture.own, top_mixture.passed)
    )

    def score_group(group: pa.Table) -> pa.Table:
        (nodes, weighted_probs, residual_weights), bits = top_broadcast.value, np.zeros(
            len(group)
        )
        for leaves, leaf_idx, bit, mixture in _iter_bit_decisions(group, depth):
            top_idx = np.searchsorted(nodes, leaves >> 8 * (depth - 1))[leaf_idx]
            bits -= np.log2(
                weighted_probs[bit, top_idx]
                + residual_weights[top_idx] * mixture.own[bit, leaf_idx]
            )
        return pa.table({"key": group["key"], "bits": bits})

    return subtrees.applyInArrow(score_group, "key long, bits double")


def _iter_bit_decisions(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, _Mixture]]:
    """For each bit position, yield the leaves, each n-gram's leaf index and bit, and the mixture up to depth 2."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["count"].to_numpy()
    byte, context = np.divmod(keys, 256**depth)
    for shift in range(8):
        prefix, bit = np.divmod((256 + byte) >> shift, 2)
        leaves, leaf_idx = np.unique(prefix * 256**depth + context, return_inverse=True)
        bit_counts = np.stack(
            [np.bincount(leaf_idx, counts * (bit == value)) for value in (0, 1)]
        )
        yield leaves, leaf_idx, bit, _mix_upwards(
            _Level(leaves, bit_counts, None), depth - 1
        )


def _mix_upwards(level: _Level, levels: int) -> _Mixture:
    num_nodes = len(level.nodes)
    weighted_probs = np.zeros((2, num_nodes))
    residual_weights = np.ones(num_nodes)
    ancestor_idx = np.arange(num_nodes)
    for _ in range(levels):
        total = level.counts.sum(axis=0)
        log_weighted = (
            _log_gamma(level.counts + 0.5).sum(axis=0)
            - _log_gamma(total + 1)
            - math.log(math.pi)
        )
        weight = np.ones(len(total))
        if level.log_split is not None:
            log_sum = np.logaddexp(log_weighted, level.log_split)
            weight = np.exp(log_weighted - log_sum)
            log_weighted = log_sum - math.log(2)
        weighted_probs = (weight * (level.counts + 0.5) / (total + 1))[
            :, ancestor_idx
        ] + (1 - weight)[ancestor_idx] * weighted_probs
        residual_weights = (1 - weight)[ancestor_idx] * residual_weights

        parents, parent_idx = np.unique(level.nodes >> 8, return_inverse=True)
        counts = np.stack(
            [np.bincount(parent_idx, bit_counts) for bit_counts in level.counts]
        )
        level, ancestor_idx = (
            _Level(parents, counts, np.bincount(parent_idx, log_weighted)),
            parent_idx[ancestor_idx],
        )
    return _Mixture(weighted_probs, residual_weights, level)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return np.array([math.lgamma(value) for value in distinct])[
        np.searchsorted(distinct, values)
    ]
