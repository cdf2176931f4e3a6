"""Exact set-similarity join of word runs against the runs of earlier documents, using prefix filtering.

With shingles sorted by ascending frequency, two similar runs must share one of their first few shingles (the prefix).
Prefix shingles are the join keys, so a frequent line only pairs up runs that contain almost nothing rarer. Runs that
differ only in singleton shingles (those that occur once in the corpus) are compared once, and hot keys are split
into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    merge_intervals,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from playmart.llm.blocks import NO_HIGH, NO_LOW, Blocks, Entries, Lookup, min_max_by_key
from playmart.llm.words import Words
from playmart.operators.joins import skew_join
from playmart.storage.scratch import materialize

if TYPE_CHECKING:
    from playmart.llm.passages import SimilarityConfig

_RUNS_SCHEMA = "doc_id long, stretch long, word long, start long, end long, size long, tokens binary, slots array<long>"
_MATCHES_SCHEMA = (
    "digest long, source_doc_id long, source_start long, similarity double"
)

# Size of the key space per byte of text, for counting and joining shingles. Collisions only add comparisons.
_KEYS_PER_BYTE = 256
_SORT_BATCH_SIZE = 5_000
_TILE_RUNS = 512

# A token packs a shingle's frequency level (high bits) and hash (low bits). Level 0 marks singleton shingles.
_HASH_BITS, _TOP_LEVEL = 58, 63


def find_shared_spans(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Find the text spans with enough repeated shingles for a run to possibly match another.

    Returns doc_id, `stretch` (the span's start in code points), text and `levels` (one frequency byte per shingle).
    """
    blocks = Blocks(texts)
    key_count = _key_count(blocks)

    def extract_keys(chunk: pa.RecordBatch) -> np.ndarray:
        return (
            Words(chunk["text"]).shingles(likeness.shingle_words)[0] % key_count
        ).view(np.int64)

    def extract_spans(
        chunk: pa.RecordBatch, lookup_frequency: Lookup
    ) -> pa.RecordBatch:
        words = Words(chunk["text"])
        shingles, offsets = words.shingles(likeness.shingle_words)
        counts = lookup_frequency((shingles % key_count).view(np.int64), 1)
        rows, start_word = _find_candidate_runs(counts == 1, offsets, likeness)
        rows, start_word, end_word = merge_intervals(
            rows, start_word, start_word + likeness.words
        )
        sizes = end_word - start_word - likeness.shingle_words + 1
        levels = np.minimum(
            2 * np.log2(counts[concat_ranges(offsets[rows] + start_word, sizes)]),
            _TOP_LEVEL,
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "stretch": words.character_spans(rows, start_word, end_word)[0],
                "text": words.excerpts(rows, start_word, end_word),
                "levels": to_binary_array(
                    levels.astype(np.uint8), sizes_to_offsets(sizes)
                ),
            }
        )

    return blocks.apply(
        blocks.frequencies(extract_keys),
        extract_spans,
        "doc_id long, stretch long, text string, levels binary",
    )


def match_remaining_runs(
    shared: DataFrame,
    passages: DataFrame,
    likeness: SimilarityConfig,
    cleanup: ExitStack,
) -> DataFrame:
    """Match runs not fully covered by `passages` to earlier documents, keeping the earliest source for each.

    The result has the same columns as `passages`. Both locate a row by its `word` offset within a span (`stretch`).
    """
    matched_spans = passages.groupBy("doc_id", "stretch").agg(
        F.collect_list(F.struct("word", "n_words")).alias("found")
    )
    candidates = _find_runs_sharing_keys(Blocks(shared, facts=matched_spans), likeness)
    runs = materialize(
        candidates.withColumn("digest", F.xxhash64("size", "tokens")), cleanup
    )
    grouped = runs.withColumn("slot", F.explode("slots")).groupBy(
        "slot", "digest", "size", "tokens"
    )
    earliest_runs = grouped.agg(F.min(F.struct("doc_id", "start")).alias("first"))
    distinct_runs = earliest_runs.selectExpr(
        "slot div 2 AS key",
        "slot % 2 = 1 AS asks",
        "digest",
        "size",
        "tokens",
        "first.*",
    )
    matches = _assign_tiles(materialize(distinct_runs, cleanup), cleanup).mapInArrow(
        partial(_match_tiles, likeness), _MATCHES_SCHEMA
    )
    best_source = F.min(
        F.struct(
            "source_doc_id",
            (-F.col("similarity")).alias("rank"),
            "source_start",
            "similarity",
        )
    )
    sources = materialize(
        matches.groupBy("digest")
        .agg(best_source.alias("source"))
        .select("digest", "source.*"),
        cleanup,
    )
    probe_runs = runs.where("exists(slots, slot -> slot % 2 = 1)").withColumn(
        "n_words", F.lit(likeness.words)
    )
    return (
        skew_join(probe_runs, sources, ["digest"])
        .where("source_doc_id < doc_id")
        .select(*passages.columns)
    )


def _key_count(blocks: Blocks) -> int:
    return min(_KEYS_PER_BYTE * blocks.text_bytes, 1 << _HASH_BITS) | 1


def _max_missing_shingles(size: np.ndarray | int, share: float) -> np.ndarray:
    """Return how many of `size` shingles a match can lack while still containing the fraction `share` of them."""
    return np.floor(size * (1 - share) + 1e-9).astype(np.int64)


def _find_candidate_runs(
    is_singleton: np.ndarray, offsets: np.ndarray, likeness: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start word of runs with few enough singleton shingles to reach the threshold."""
    width = likeness.width
    singleton_cumsum = sizes_to_offsets(is_singleton)
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    starts = starts[
        singleton_cumsum[starts + width] - singleton_cumsum[starts]
        <= _max_missing_shingles(width, likeness.similarity)
    ]
    rows = parent_indices(offsets)[starts]
    return rows, starts - offsets[rows]


class _CandidateRuns:
    """Candidate runs in a batch of spans, located by row index (`rows`) and start word (`first`).

    All runs are on the build side of the join. `ask` marks the probe side: runs that still have unmatched words.
    """

    def __init__(self, chunk: pa.RecordBatch, likeness: SimilarityConfig):
        self.words = Words(chunk["text"])
        self._likeness = likeness
        shingles, offsets = self.words.shingles(likeness.shingle_words)
        levels = to_byte_buffer(chunk["levels"])[0].astype(np.uint64)
        self.rows, self.first = _find_candidate_runs(levels == 0, offsets, likeness)
        self.ids, self._starts = (
            chunk["doc_id"].to_numpy()[self.rows],
            offsets[self.rows] + self.first,
        )
        self._tokens = sliding_window_view(
            levels << _HASH_BITS | shingles >> (64 - _HASH_BITS), likeness.width
        )

        matched_spans = pc.list_flatten(chunk["found"])
        span_rows = pc.list_parent_indices(chunk["found"]).to_numpy()
        is_unmatched = np.ones(len(self.words.ids), bool)
        is_unmatched[
            concat_ranges(
                self.words.offsets[span_rows] + matched_spans.field("word").to_numpy(),
                matched_spans.field("n_words").to_numpy(),
            )
        ] = 0
        unmatched_cumsum = sizes_to_offsets(is_unmatched)
        word_positions = self.words.offsets[self.rows] + self.first
        self.ask = (
            unmatched_cumsum[word_positions + likeness.words]
            > unmatched_cumsum[word_positions]
        )

    def tokens(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of sorted tokens for each run, and a mask marking the first occurrence of each token."""
        tokens = np.sort(self._tokens[self._starts[runs]])
        distinct_mask = np.ones(tokens.shape, bool)
        distinct_mask[:, 1:] = tokens[:, 1:] != tokens[:, :-1]
        return tokens, distinct_mask

    def slots(
        self, key_count: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (first run, run count, slot) for groups of consecutive runs with the same prefix.

        A slot is 2 * key on the build side and 2 * key + 1 on the probe side. Singleton shingles produce no slots.
        Runs without duplicate shingles have the same size, so they join each other on a shorter head of their prefix
        (key type 0). The tail (type 1) only needs to join with the prefixes of smaller runs (type 2).
        """
        width = self._likeness.width
        threshold = self._likeness.similarity
        for batch_start in range(0, len(self.rows), _SORT_BATCH_SIZE):
            runs = np.arange(
                batch_start, min(batch_start + _SORT_BATCH_SIZE, len(self.rows))
            )
            tokens, distinct_mask = self.tokens(runs)
            sizes = np.count_nonzero(distinct_mask, axis=1)
            leading_tokens = tokens[:, : _max_missing_shingles(width, threshold) + 1]
            is_group_start = (
                run_start_mask(self.ids[runs])
                | run_start_mask(self.ask[runs])
                | run_start_mask(sizes)
                | (sizes < width)
            )
            is_group_start[1:] |= (leading_tokens[1:] != leading_tokens[:-1]).any(
                axis=1
            )
            group_starts = runs[is_group_start]
            run_counts = np.diff(runs[is_group_start], append=runs[-1] + 1)
            sizes = sizes[is_group_start]

            prefix_lengths = np.minimum(
                _max_missing_shingles(sizes, threshold) + 1, sizes
            )
            groups = parent_indices(sizes_to_offsets(prefix_lengths))
            rank = concat_ranges(np.zeros_like(prefix_lengths), prefix_lengths)
            prefixes = tokens[is_group_start][distinct_mask[is_group_start]][
                sizes_to_offsets(sizes)[groups] + rank
            ]
            is_repeated = prefixes >= 1 << _HASH_BITS
            groups = groups[is_repeated]
            rank = rank[is_repeated]
            keys = 3 * (prefixes[is_repeated] % key_count)
            is_small = sizes[groups] < width
            keys = keys.view(np.int64)
            in_tail = ~is_small & (
                rank > _max_missing_shingles(width, 2 * threshold / (1 + threshold))
            )
            build_keys = np.append(keys + in_tail, keys[is_small] + 2)
            probe_keys = np.append(keys + 2 * in_tail, keys[is_small] + 1)
            groups = np.append(groups, groups[is_small])
            is_probe = self.ask[group_starts[groups]]
            groups = np.append(groups, groups[is_probe])
            yield group_starts[groups], run_counts[groups], np.append(
                2 * build_keys, 2 * probe_keys[is_probe] + 1
            )


def _find_runs_sharing_keys(blocks: Blocks, likeness: SimilarityConfig) -> DataFrame:
    """Return runs with a probe key found in an earlier document, or a build key that a later document probes."""
    key_count = _key_count(blocks)

    def emit_doc_id_bounds(chunk: pa.RecordBatch) -> Entries:
        """Return the minimum build-side doc_id and maximum probe-side doc_id for each key."""
        runs, parts = _CandidateRuns(chunk, likeness), []
        for group_starts, _, slots in runs.slots(key_count):
            doc_ids = runs.ids[group_starts]
            is_probe = slots & 1
            parts.append(
                min_max_by_key(
                    slots >> 1,
                    np.where(is_probe, NO_LOW, doc_ids),
                    np.where(is_probe, doc_ids, NO_HIGH),
                )[1]
            )
        return np.concatenate(parts, axis=1)

    def select_joinable_runs(
        chunk: pa.RecordBatch, lookup_bound: Lookup
    ) -> pa.RecordBatch:
        runs, parts = _CandidateRuns(chunk, likeness), []
        for group_starts, run_counts, slots in runs.slots(key_count):
            doc_ids = runs.ids[group_starts]
            is_probe = (slots & 1).astype(bool)
            is_joinable = np.empty(len(slots), bool)
            is_joinable[is_probe] = (
                lookup_bound(slots[is_probe] >> 1, NO_LOW, 0) < doc_ids[is_probe]
            )
            is_joinable[~is_probe] = (
                lookup_bound(slots[~is_probe] >> 1, NO_HIGH, 1) > doc_ids[~is_probe]
            )
            run_indices = concat_ranges(
                group_starts[is_joinable], run_counts[is_joinable]
            )
            parts.append(
                np.stack(
                    [
                        run_indices,
                        np.repeat(slots[is_joinable], run_counts[is_joinable]),
                    ]
                )[:, np.argsort(run_indices)]
            )
        run_indices, slots = np.concatenate(parts, axis=1)
        selected, run_indices = np.unique(run_indices, return_inverse=True)
        (tokens, distinct_mask), rows, start_word = (
            runs.tokens(selected),
            runs.rows[selected],
            runs.first[selected],
        )
        token_mask = distinct_mask & (tokens >= 1 << _HASH_BITS)
        start, end = runs.words.character_spans(
            rows, start_word, start_word + likeness.words
        )
        span_start = chunk["stretch"].to_numpy()[rows]
        return pa.record_batch(
            {
                "doc_id": runs.ids[selected],
                "stretch": span_start,
                "word": start_word,
                "start": span_start + start,
                "end": span_start + end,
                "size": distinct_mask.sum(axis=1),
                "tokens": to_binary_array(
                    tokens[token_mask], sizes_to_offsets(token_mask.sum(axis=1))
                ),
                "slots": to_list_array(slots, run_indices, len(selected)),
            }
        )

    return blocks.apply(
        blocks.widest_ranges(emit_doc_id_bounds), select_joinable_runs, _RUNS_SCHEMA
    )


def _assign_tiles(runs: DataFrame, cleanup: ExitStack) -> DataFrame:
    """Partition and sort runs by `tile`, replicating them so every probe/build pair for a key shares a tile."""
    sides = {"asking": F.col("asks"), "holding": ~F.col("asks")}
    bucket_counts = runs.groupBy("key").agg(
        *(
            F.ceil(F.count_if(on_side) / _TILE_RUNS).alias(side)
            for side, on_side in sides.items()
        )
    )
    tiled = skew_join(
        runs,
        materialize(bucket_counts.where("asking > 1 OR holding > 1"), cleanup),
        ["key"],
        "left",
    )
    for side, on_side in sides.items():
        num_buckets = F.greatest(side, F.lit(1))
        buckets = F.when(on_side, F.array(F.pmod("digest", num_buckets))).otherwise(
            F.sequence(F.lit(0), num_buckets - 1)
        )
        tiled = tiled.withColumn(side, F.explode(buckets))
    return (
        tiled.withColumn("tile", F.xxhash64("key", *sides))
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _match_tiles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for incoming in filter(len, batches):
        batch = pa.concat_batches([*carryover, incoming])
        last_tile_start = np.flatnonzero(run_start_mask(batch["tile"].to_numpy()))[-1]
        carryover = [batch.slice(last_tile_start)]
        yield _match_batch(batch.slice(0, last_tile_start), likeness)
    for batch in carryover:
        yield _match_batch(batch, likeness)


def _match_batch(tiles: pa.RecordBatch, likeness: SimilarityConfig) -> pa.RecordBatch:
    """For each probe run in each tile, return the most similar run from the earliest matching document."""
    doc_ids, starts, sizes = (
        tiles[name].to_numpy() for name in ("doc_id", "start", "size")
    )
    is_probe, (data, offsets) = tiles["asks"].to_numpy(
        zero_copy_only=False
    ), to_byte_buffer(tiles["tokens"])
    tokens = data.view(np.int64)
    offsets = offsets // 8
    token_rows = parent_indices(offsets)
    source_rows = np.full(len(tiles), -1)
    similarity = np.zeros(len(tiles))
    for tile_start, tile_end in pairwise(
        [*np.flatnonzero(run_start_mask(tiles["tile"].to_numpy())), len(tiles)]
    ):
        runs = np.arange(tile_start, tile_end)
        token_slice = slice(offsets[tile_start], offsets[tile_end])
        probe_rows = runs[is_probe[runs]]
        build_rows = runs[~is_probe[runs]]
        if not (len(probe_rows) and len(build_rows)):
            continue
        build_rows = build_rows[np.lexsort((starts[build_rows], doc_ids[build_rows]))]
        token_codes, distinct_tokens = pd.factorize(tokens[token_slice])
        incidence = np.zeros((len(runs), len(distinct_tokens)), bool)
        incidence[token_rows[token_slice] - tile_start, token_codes] = True
        probe_matrix = incidence[probe_rows - tile_start]
        build_matrix = incidence[build_rows - tile_start]
        is_shared = probe_matrix.any(axis=0) & build_matrix.any(axis=0)
        intersection = (
            probe_matrix[:, is_shared].astype(np.float32)
            @ build_matrix[:, is_shared].astype(np.float32).T
        ).astype(float)
        jaccard = intersection / (
            sizes[probe_rows, None] + sizes[build_rows] - intersection
        )
        is_match = jaccard >= likeness.similarity
        best_match = np.argmax(
            jaccard
            * (
                doc_ids[build_rows]
                == doc_ids[build_rows][is_match.argmax(axis=1), None]
            ),
            axis=1,
        )
        source_rows[probe_rows], similarity[probe_rows] = (
            build_rows[best_match],
            jaccard[np.arange(len(probe_rows)), best_match],
        )
    matched = np.flatnonzero((source_rows >= 0) & (similarity >= likeness.similarity))
    return pa.record_batch(
        {
            "digest": tiles["digest"].take(matched),
            "source_doc_id": doc_ids[source_rows[matched]],
            "source_start": starts[source_rows[matched]],
            "similarity": similarity[matched],
        }
    )
