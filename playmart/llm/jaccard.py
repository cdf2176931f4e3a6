"""An exact Jaccard self-join on word shingles by prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu, WWW 2008).

1. Count shingles across the corpus and sort each set by ascending frequency. Similar sets must share a prefix
   shingle, so documents whose prefix shingles occur nowhere else are pruned. This eliminates most documents.
2. Deduplicate identical sets, then partition the rest into bounded-size packs by a prefix shingle (the anchor).
3. Join packs on prefix shingles. Each matching pair of packs is a tile, so a pair of sets is in at most one tile.
4. Within each tile, join sets on their prefixes, apply the length, positional and suffix filters, and verify the
   candidates. Tiles emit link counts and a spanning forest, so pairs are never materialized as rows.

A large cluster of near duplicates would still need pairwise verification. However, Jaccard distance is a metric,
so all sets within half the maximum distance of the cluster center are similar to each other. This core is handled
in linear time, like exact duplicates, and only pairs with a set outside the core are verified in tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    list_sums,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from playmart.llm.blocks import Blocks, Lookup
from playmart.llm.corpus import join_by_id, select_valid_texts, deduplicate_by_id
from playmart.llm.words import Words
from playmart.operators.graph import connected_components
from playmart.operators.joins import skew_join
from playmart.operators.pairs import generate_bucket_pairs
from playmart.storage.scratch import ScratchTable, materialize

# A token stores a shingle's log frequency in the high bits and its hash in the low bits, so rare tokens sort first.
_HASH_BITS, _HIGHEST_LEVEL = 58, 63

# Counter collisions only overestimate shingle frequencies, which affects token order but not the results.
_COUNTERS_PER_BYTE = 16

# A pack holds about half a million shingles, and about 500 sets at most.
_PACK_SHINGLES = 1 << 19
_SHINGLES_PER_SET = 1 << 10
_SUFFIX_PARTITIONS = 8

_SETS_SCHEMA = "doc_id long, n_shingles long, n_shared long, digest binary, anchor long, prefix array<long>, shared binary"


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `similarity`.

    Returns doc_id, n_shingles, component_id (the smallest id in the connected component) and n_links per document.
    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words forms one
    shingle; a null text or one without words has no shingles and no links. Shingles are compared by 58-bit hashes.
    Rows are deduplicated by id, and rows with a null id are excluded.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    with ExitStack() as scratch:
        sets = materialize(
            _build_ordered_sets(select_valid_texts(docs), shingle_words, threshold),
            scratch,
        )
        candidates = sets.filter(F.isnotnull("digest"))
        agg_exprs = [
            F.min(name).alias(name) for name in ("doc_id", "n_shingles", "anchor")
        ]
        distinct_sets = materialize(
            candidates.groupBy("digest").agg(F.count("*").alias("copies"), *agg_exprs),
            scratch,
        )
        links = materialize(
            _find_similarity_links(candidates, distinct_sets, threshold, scratch),
            scratch,
        )

        set_results = distinct_sets.join(
            _label_components(links, scratch), "doc_id", "left"
        ).selectExpr(
            "digest",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        doc_results = skew_join(
            candidates, materialize(set_results, scratch), ["digest"]
        )
        singletons = sets.filter(F.isnull("digest")).selectExpr(
            "doc_id", "n_shingles", "doc_id", "0L"
        )
        return materialize(
            doc_results.select("doc_id", "n_shingles", "component_id", "n_links").union(
                singletons
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns and any rows with a null id."""
    duplicate_ids = (
        near_duplicates(docs, shingle_words, similarity)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return join_by_id(deduplicate_by_id(docs), duplicate_ids, "left_anti")


def _build_ordered_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each set's size and, if one of its prefix shingles occurs elsewhere, its sorted `shared` tokens.

    Tokens unique to one set sort first and cannot match, so only their count is needed.
    """
    blocks = Blocks(texts)
    n_counters = _COUNTERS_PER_BYTE * blocks.text_bytes

    def build_shingle_sets(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = Words(chunk["text"]).shingles(shingle_words)
        hashes = _sort_within_lists(hashes >> (64 - _HASH_BITS), offsets)
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[offsets < len(hashes)]] = True
        return (
            hashes[distinct_mask].view(np.int64),
            sizes_to_offsets(distinct_mask)[offsets],
        )

    def sort_by_frequency(
        chunk: pa.RecordBatch, lookup_frequency: Lookup
    ) -> pa.RecordBatch:
        hashes, hash_offsets = build_shingle_sets(chunk)
        sizes = np.diff(hash_offsets)
        frequencies = lookup_frequency(hashes % n_counters, 1)
        n_shared = list_sums(frequencies > 1, hash_offsets)
        prefix_lengths = _prefix_lengths(sizes, n_shared, threshold)
        keep_mask = (frequencies > 1) & np.repeat(prefix_lengths > 0, sizes)
        offsets = sizes_to_offsets(n_shared * (prefix_lengths > 0))
        levels = np.minimum(
            2 * np.log2(frequencies[keep_mask] + 0.25), _HIGHEST_LEVEL
        ).astype(np.uint64)
        tokens = _sort_within_lists(
            levels << _HASH_BITS | hashes[keep_mask].view(np.uint64), offsets
        )

        digests = [None] * len(chunk)
        anchors = np.zeros(len(chunk), np.uint64)
        for row in np.flatnonzero(prefix_lengths):
            row_tokens = tokens[offsets[row] : offsets[row + 1]]
            digests[row] = hashlib.sha256(
                hashes[hash_offsets[row] : hash_offsets[row + 1]]
            ).digest()[:16]
            # Near duplicates are most likely to share the first token of the prefix's highest frequency level.
            anchors[row] = row_tokens[
                np.searchsorted(
                    row_tokens,
                    row_tokens[prefix_lengths[row] - 1] >> _HASH_BITS << _HASH_BITS,
                )
            ]
        prefix_tokens = tokens[concat_ranges(offsets[:-1], prefix_lengths)].view(
            np.int64
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "n_shared": n_shared,
                "digest": pa.array(digests, pa.binary()),
                "anchor": anchors.view(np.int64),
                "prefix": to_list_array(
                    prefix_tokens,
                    parent_indices(sizes_to_offsets(prefix_lengths)),
                    len(chunk),
                ),
                "shared": to_binary_array(tokens, offsets),
            }
        )

    return blocks.apply(
        blocks.frequencies(lambda chunk: build_shingle_sets(chunk)[0] % n_counters),
        sort_by_frequency,
        _SETS_SCHEMA,
    )


def _sort_within_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values


def _prefix_lengths(
    sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of shared tokens in each set's prefix."""
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.clip(n_shared - min_overlap + 1, 0, n_shared)


def _meets_threshold(overlap, total_size, threshold: Fraction):
    """Check the Jaccard threshold given two sets' overlap and the sum of their sizes. Accepts columns or arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _find_similarity_links(
    sets: DataFrame, distinct_sets: DataFrame, threshold: Fraction, scratch: ExitStack
) -> DataFrame:
    """Return each distinct set's link count (`links`) and local `root` for every tile or core that links it."""
    assignments, core_links = _assign_join_units(
        sets, distinct_sets, threshold, scratch
    )
    prefixes = join_by_id(
        sets.select("doc_id", "n_shingles", "n_shared", "prefix"),
        assignments,
        cleanup=scratch,
    )
    tiles = _candidate_unit_pairs(prefixes, threshold)
    unit_packs = materialize(assignments.select("unit", "pack").distinct(), scratch)
    for unit_col, side in [("a", "left"), ("b", "right")]:
        tiles = tiles.join(unit_packs.toDF(unit_col, side), unit_col).drop(unit_col)
    tile_packs = tiles.withColumn(
        "pack", F.explode(F.array_distinct(F.array("left", "right")))
    )
    tile_assignments = assignments.select("doc_id", "copies", "pack").join(
        tile_packs, "pack"
    )
    tile_members = join_by_id(
        sets.select("doc_id", "n_shingles", "shared"), tile_assignments, cleanup=scratch
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _tile_spanning_forest(tile.sort_by("doc_id"), threshold)

    return (
        tile_members.groupBy("left", "right")
        .applyInArrow(find_tile_links, "doc_id long, root long, links long")
        .union(core_links)
    )


def _assign_join_units(
    sets: DataFrame, distinct_sets: DataFrame, threshold: Fraction, scratch: ExitStack
) -> tuple[DataFrame, DataFrame]:
    """Assign each set a `pack` and a join `unit` (its core, if any, or its pack). Also return links within cores."""
    n_packs = F.ceil(
        F.sum(F.col("n_shingles") + _SHINGLES_PER_SET) / _PACK_SHINGLES
    ).alias("packs")
    packs_per_anchor = distinct_sets.groupBy("anchor").agg(n_packs)
    skewed_anchors = scratch.enter_context(
        ScratchTable(packs_per_anchor.filter("packs > 1"), size=F.count("*"))
    )
    if not skewed_anchors.metrics["size"]:
        assignments = distinct_sets.selectExpr(
            "doc_id", "copies", "anchor AS pack", "anchor AS unit"
        )
        return assignments, distinct_sets.selectExpr(
            "doc_id", "doc_id", "copies"
        ).limit(0)

    skewed_sets = skew_join(distinct_sets, skewed_anchors.rows, ["anchor"]).select(
        "doc_id", "copies", "packs"
    )
    core_members = materialize(
        _find_core_members(
            join_by_id(sets, skewed_sets, cleanup=scratch), threshold, scratch
        ),
        scratch,
    )
    cores = core_members.groupBy("core").agg(
        n_packs, F.min("doc_id").alias("root"), F.sum("copies").alias("documents")
    )
    core_members = skew_join(core_members, materialize(cores, scratch), ["core"])
    non_core_sets = skew_join(
        distinct_sets, skewed_anchors.rows, ["anchor"], "left"
    ).join(core_members, "doc_id", "left_anti")
    anchor_pack, core_pack = (
        F.xxhash64(key, F.pmod(F.xxhash64("doc_id"), "packs"))
        for key in ("anchor", "core")
    )
    assignments = non_core_sets.select(
        "doc_id", "copies", anchor_pack.alias("pack"), anchor_pack.alias("unit")
    )
    assignments = assignments.union(
        core_members.select("doc_id", "copies", core_pack, "core")
    )
    return materialize(assignments, scratch), core_members.selectExpr(
        "doc_id", "root", "documents - copies"
    )


def _find_core_members(
    skewed_sets: DataFrame, threshold: Fraction, scratch: ExitStack
) -> DataFrame:
    """Return the sets close to their cluster center, using the center's hash as the `core` id.

    The choice of center affects performance but not correctness. It is built from the tokens that occur in a
    majority of the sets in one pack.
    """

    def compute_center(pack: pa.Table) -> pa.Table:
        tokens, counts = np.unique(
            to_byte_buffer(pack["shared"])[0].view(np.uint64), return_counts=True
        )
        return pa.table(
            {
                "anchor": pack["anchor"][:1],
                "center": [tokens[2 * counts > len(pack)].tobytes()],
            }
        )

    @F.arrow_udf("long")
    def count_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = (
            (np.frombuffer(tokens.as_buffer(), np.uint64) for tokens in side)
            for side in (left, right)
        )
        return pa.array(
            [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(*sides, strict=True)
            ],
            "int64",
        )

    first_packs = skewed_sets.filter(F.xxhash64("doc_id") % F.col("packs") == 0).select(
        "anchor", "shared"
    )
    centers = materialize(
        first_packs.groupBy("anchor").applyInArrow(
            compute_center, "anchor long, center binary"
        ),
        scratch,
    )
    total_size = F.expr("n_shingles + octet_length(center) div 8")
    is_close = _meets_threshold(
        count_overlap("shared", "center"), total_size, (1 + threshold) / 2
    )
    core_members = skew_join(skewed_sets, centers, ["anchor"]).filter(is_close)
    return core_members.select(
        "doc_id", "copies", "n_shingles", F.xxhash64("center").alias("core")
    )


def _candidate_unit_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return unit pairs (a, b) that share a prefix token early enough for their smallest sets to meet the threshold."""
    prefix_tokens = prefixes.select(
        "unit",
        "pack",
        "n_shingles",
        "n_shared",
        F.posexplode("prefix").alias("place", "token"),
    )
    postings = prefix_tokens.groupBy("token", "unit").agg(
        F.expr("count_if(unit = pack) AS unverified"),
        F.min("n_shingles").alias("size"),
        F.expr("max(n_shared - place) AS reach"),
    )
    buckets = postings.select(
        "token",
        F.struct("unit", "size", "reach", "unverified").alias("posting"),
        F.count("*").over(Window.partitionBy("token")).alias("units"),
    )
    pairs = generate_bucket_pairs(
        buckets.filter("units > 1"), ["token"], "posting", "units"
    )
    candidate_pairs = pairs.filter(
        _meets_threshold(
            F.least("a.reach", "b.reach"), F.col("a.size") + F.col("b.size"), threshold
        )
    )
    self_join_units = postings.filter(
        (F.col("unverified") > 1)
        & _meets_threshold(F.col("reach"), 2 * F.col("size"), threshold)
    )
    return (
        candidate_pairs.selectExpr("a.unit AS a", "b.unit AS b")
        .union(self_join_units.select("unit", "unit"))
        .distinct()
    )


def _tile_spanning_forest(tile: pa.Table, threshold: Fraction) -> pa.Table:
    doc_ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(doc_ids))
    link_counts = np.zeros(len(doc_ids), np.int64)
    for row, neighbors in _similar_sets(tile, threshold):
        link_counts[row] += copies[neighbors].sum()
        link_counts[neighbors] += copies[row]
        merge_mask = np.zeros(len(doc_ids), bool)
        merge_mask[roots[neighbors]] = merge_mask[roots[row]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    return pa.table(
        {"doc_id": doc_ids, "root": doc_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _similar_sets(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield left-pack row indices with the indices of similar right-pack rows. Each pair is emitted once."""
    data, offsets = to_byte_buffer(tile["shared"])
    vocabulary, tokens = np.unique(data.view(np.uint64), return_inverse=True)
    sizes = tile["n_shingles"].to_numpy()
    offsets = offsets // 8
    parent_rows = parent_indices(offsets)
    n_shared = np.diff(offsets)
    prefix_lengths = _prefix_lengths(sizes, n_shared, threshold)
    on_left, on_right = (
        tile["pack"].to_numpy() == tile[side].to_numpy() for side in ("left", "right")
    )

    postings = concat_ranges(offsets[:-1], prefix_lengths * on_right)
    postings = postings[np.argsort(tokens[postings])]
    posting_offsets = sizes_to_offsets(
        np.bincount(tokens[postings], minlength=len(vocabulary))
    )
    row_token_keys = parent_rows * len(vocabulary) + tokens
    token_mask = np.zeros(len(vocabulary), bool)

    for row in np.flatnonzero(on_left):
        row_tokens = tokens[offsets[row] : offsets[row + 1]]
        starts = posting_offsets[row_tokens[: prefix_lengths[row]]]
        ends = posting_offsets[row_tokens[: prefix_lengths[row]] + 1]
        matches = postings[concat_ranges(starts, ends - starts)]
        candidates, first_match = np.unique(parent_rows[matches], return_index=True)
        total_sizes = sizes[row] + sizes[candidates]

        length_mask = _meets_threshold(
            np.minimum(sizes[row], sizes[candidates]), total_sizes, threshold
        )
        positional_bound = np.minimum(
            len(row_tokens) - np.searchsorted(row_tokens, tokens[matches[first_match]]),
            offsets[candidates + 1] - matches[first_match],
        )
        candidates = candidates[
            length_mask
            & _meets_threshold(positional_bound, total_sizes, threshold)
            & (~on_left[candidates] | (candidates < row))
        ]
        if not len(candidates):
            continue

        # Suffix filter: partition both sets at suffix pivots. The smaller partition of each pair bounds its overlap.
        pivots = (
            prefix_lengths[row]
            - 1
            + (len(row_tokens) - prefix_lengths[row])
            * np.arange(_SUFFIX_PARTITIONS)
            // _SUFFIX_PARTITIONS
        )
        candidate_splits = np.searchsorted(
            row_token_keys,
            candidates[:, None] * len(vocabulary)
            + [0, *row_tokens[pivots], len(vocabulary)],
        )
        suffix_bound = np.minimum(
            np.diff(candidate_splits), np.diff([0, *pivots, len(row_tokens)])
        ).sum(axis=1)
        candidates = candidates[
            _meets_threshold(suffix_bound, sizes[row] + sizes[candidates], threshold)
        ]

        token_mask[row_tokens] = True
        overlaps = list_sums(
            token_mask[
                tokens[concat_ranges(offsets[candidates], n_shared[candidates])]
            ],
            sizes_to_offsets(n_shared[candidates]),
        )
        token_mask[row_tokens] = False
        yield row, candidates[
            _meets_threshold(overlaps, sizes[row] + sizes[candidates], threshold)
        ]


def _label_components(links: DataFrame, scratch: ExitStack) -> DataFrame:
    """Return the component_id and total link count of each linked set."""
    nodes = links.groupBy(F.col("doc_id").alias("id")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(
        nodes, links.selectExpr("doc_id AS src", "root AS dst")
    )
    component_ids = materialize(
        components.groupBy("component").agg(F.min("id").alias("component_id")), scratch
    )
    labelled = skew_join(components, component_ids, ["component"])
    return labelled.join(nodes, "id").selectExpr(
        "id AS doc_id", "component_id", "links"
    )
