"""Detect near-duplicate passages across documents with compact windows (Peng, Wang and Deng, SIGMOD 2023).

For a given hash function, all passages whose smallest hash comes from the same shingle share a MinHash value.
They form a compact window: a node of the Cartesian tree over the document's hashes. A document of n shingles
has only about 2n/t windows that contain a passage of t shingles, and only their signatures are shuffled.

1. Count shingles and prune text in which too many occur only once, since it cannot match and needs no windows.
2. Map each signature to the earliest document containing it, so a passage in m documents costs O(m), not O(m^2).
3. Generate candidates where windows from enough hash functions overlap and map to an earlier document.
4. Group candidates with those source documents and verify them by exact Jaccard similarity.
5. Join the remaining runs with the runs of all earlier documents (see `run_join`) to avoid false negatives.

In a large corpus, the earliest document containing a short shingle is often unrelated. An extra tree is therefore
built over shingle blocks long enough that sharing one implies a match. This keeps exact duplicates out of the more
expensive last step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    merge_intervals,
    mix64,
    sizes_to_offsets,
    parent_indices,
    index_in,
    concat_ranges,
)
from playmart.llm.blocks import Blocks, Entries, Lookup
from playmart.llm.corpus import (
    iter_chunks,
    remove_spans,
    join_by_id,
    select_valid_texts,
    deduplicate_by_id,
    with_computed_columns,
)
from playmart.llm.run_join import match_remaining_runs, find_shared_spans
from playmart.llm.words import Words
from playmart.operators.joins import skew_join
from playmart.storage.scratch import materialize

_PASSAGES_SCHEMA = (
    "doc_id long, stretch long, word long, start long, end long, n_words long, "
    "source_doc_id long, source_start long, similarity double"
)

# Size of the signature space per corpus byte. About 1 in 50,000 signatures collides and maps to the wrong source.
_SIGNATURES_PER_BYTE = 4096
_CANDIDATES_PER_SALT = 128
_CHUNK_BYTES = 1 << 20
_COMPARISON_BATCH_SIZE = 20_000

# Break ties between equal hashes by scrambled position, which keeps the tree shallow for repetitive text.
_LOW_HALF, _SCRAMBLE = 0xFFFFFFFF, 0x9E3779B1
_UNSCRAMBLE = pow(_SCRAMBLE, -1, _LOW_HALF + 1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: runs of `words` words match if their shingle sets reach the Jaccard `similarity`.

    If at least `agreeing` of a run's `hashes` MinHash values occur in earlier documents, the earliest document for
    each value is checked first. This is an optimization and does not affect which words are flagged as duplicates.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    agreeing: int = 4

    def __post_init__(self):
        if not (
            1 <= self.shingle_words < self.words and 1 <= self.agreeing <= self.hashes
        ):
            raise ValueError(
                "a passage must be longer than a shingle, and 1 to all hashes must agree"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a run."""
        return self.words - self.shingle_words + 1

    @property
    def overlap(self) -> int:
        """The number of distinct shingles that two runs must share to match."""
        return math.ceil(2 * self.width * self.similarity / (1 + self.similarity))


def find_repeated_passages(
    docs: DataFrame, likeness: SimilarityConfig | None = None
) -> DataFrame:
    """Return one row per maximal span of a document covered by runs that match a single earlier document.

    Returns doc_id, start and end in code points, n_words, source_doc_id (a smaller ID), source_start, and the
    minimum similarity of the runs. Spans with different sources may overlap. First occurrences, repeats within a
    document, and null, empty or short texts produce no rows. Words are split on ASCII whitespace, with A-Z
    lowercased. Rows with the same ID count as one document, and rows with a null ID are ignored.

    The result covers every run that matches any earlier document, but does not list every matching source.
    """
    likeness = likeness or SimilarityConfig()
    texts = select_valid_texts(docs)
    with ExitStack() as cleanup:
        shared = materialize(find_shared_spans(texts, likeness), cleanup)
        passages = materialize(
            _match_earliest_sources(texts, shared, likeness, cleanup), cleanup
        )
        return materialize(
            _drop_subsumed_passages(
                _merge_passages(
                    passages.union(
                        match_remaining_runs(shared, passages, likeness, cleanup)
                    )
                )
            )
        )


def remove_repeated_passages(
    docs: DataFrame, likeness: SimilarityConfig | None = None
) -> DataFrame:
    """Return every document with its repeated passages removed from `text` and listed in `passages`.

    Documents with no repeated passages or a null ID keep their original text, even if it is null.
    """
    passages = find_repeated_passages(docs, likeness)
    passages_by_doc = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*passages.columns[1:]))).alias("passages")
    )
    annotated = join_by_id(
        deduplicate_by_id(docs).drop("passages"), passages_by_doc, "left"
    )
    cleaned = with_computed_columns(
        annotated,
        lambda chunk: {"text": remove_spans(chunk["text"], chunk["passages"])},
        "text string",
    )
    return cleaned.withColumn("passages", F.coalesce("passages", F.array()))


def compact_windows(
    hashes: np.ndarray, spans: np.ndarray, min_width: int
) -> np.ndarray:
    """Return rows left, center and right (exclusive) for Cartesian tree nodes spanning at least `min_width` hashes.

    Trees for all `spans` (start, end) are built together, level by level, by splitting each span at its minimum hash.
    """
    tiebreakers = np.arange(len(hashes) + 1, dtype=np.uint64) * _SCRAMBLE & _LOW_HALF
    priorities = np.pad(hashes, (0, 1)) >> 32 << 32 | tiebreakers
    nodes = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= min_width]):
        min_priorities = np.minimum.reduceat(priorities, spans.ravel())[::2]
        (left, right), center = spans.T, (
            min_priorities * _UNSCRAMBLE & _LOW_HALF
        ).view(np.int64)
        nodes.append(np.stack([left, center, right]))
        spans = np.column_stack([left, center, center + 1, right]).reshape(-1, 2)
    return np.concatenate(nodes, axis=1)


def _match_earliest_sources(
    texts: DataFrame, shared: DataFrame, likeness: SimilarityConfig, cleanup: ExitStack
) -> DataFrame:
    """Find passages in the `shared` spans that match the earliest document containing one of their signatures."""
    candidates = materialize(_generate_candidates(shared, likeness), cleanup)
    num_salts = F.ceil(F.count("*") / _CANDIDATES_PER_SALT).alias("salts")
    salt_counts = materialize(
        candidates.groupBy("source_doc_id").agg(num_salts), cleanup
    )
    position_columns = ["doc_id", "stretch", "word", "start"]
    salted = skew_join(
        candidates, salt_counts.filter("salts > 1"), ["source_doc_id"], "left"
    ).selectExpr(
        "source_doc_id",
        "coalesce(pmod(xxhash64(doc_id, start), salts), 0) AS salt",
        *position_columns,
        "text",
    )
    sources = join_by_id(
        texts, salt_counts.withColumnRenamed("source_doc_id", "doc_id"), cleanup=cleanup
    )
    replicated_sources = sources.selectExpr(
        "doc_id",
        "explode(sequence(0, salts - 1))",
        *["NULL"] * len(position_columns),
        "text",
    )
    partitioned = salted.union(replicated_sources).repartition("source_doc_id", "salt")
    ordered = partitioned.sortWithinPartitions("source_doc_id", "salt", "doc_id")
    return ordered.mapInArrow(partial(_verify_queue, likeness), _PASSAGES_SCHEMA)


def _merge_passages(passages: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent passages that have the same source document."""
    group_keys = ["doc_id", "stretch", "source_doc_id"]
    end_word = F.col("word") + F.col("n_words")
    window = Window.partitionBy(*group_keys).orderBy("word")
    prev_max_end = F.max(end_word).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = passages.repartition("doc_id").withColumn(
        "gap", F.col("word") > prev_max_end
    )
    grouped = with_gaps.withColumn("part", F.count_if("gap").over(window)).groupBy(
        *group_keys, "part"
    )
    return grouped.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.max(end_word) - F.min("word")).alias("n_words"),
        F.min(F.struct("word", "source_start"))["source_start"].alias("source_start"),
        F.min("similarity").alias("similarity"),
    ).select(
        "doc_id",
        "start",
        "end",
        "n_words",
        "source_doc_id",
        "source_start",
        "similarity",
    )


def _drop_subsumed_passages(passages: DataFrame) -> DataFrame:
    """Drop a passage if the preceding passage with the largest end offset contains it and has an earlier source."""
    window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("end"), "source_doc_id"
    )
    ranked_end = F.struct((-F.col("end")).alias("rank"), "end", "source_doc_id")
    with_cover = passages.withColumn("cover", F.min(ranked_end).over(window))
    return with_cover.filter(
        "NOT (cover.end >= end AND cover.source_doc_id < source_doc_id)"
    ).drop("cover")


def _compute_windows(
    shingles: np.ndarray, offsets: np.ndarray, likeness: SimilarityConfig
) -> list[np.ndarray]:
    """Return each window's text index, half-open range of run starts, center, vote weight and signature."""
    prefix_sums = sizes_to_offsets(
        np.pad(shingles, (0, likeness.overlap)).view(np.int64)
    )
    tree_windows = []
    tree_specs = [(1, 1)] * likeness.hashes + [(likeness.overlap, likeness.agreeing)]
    for multiplier, (length, weight) in zip(
        mix64(np.arange(1, len(tree_specs) + 1)) | 1, tree_specs, strict=True
    ):
        hashes = (prefix_sums[length:] - prefix_sums[:-length])[: len(shingles)].view(
            np.uint64
        ) * multiplier
        spans = np.column_stack([offsets[:-1], offsets[1:] - length + 1])
        width = likeness.width - length + 1
        left, center, right = compact_windows(hashes, spans, width)
        range_start = np.maximum(left, center - width + 1)
        range_end = np.minimum(center, right - width) + 1
        tree_windows.append(
            [
                range_start,
                range_end,
                center,
                np.full(len(center), weight),
                hashes[center].view(np.int64),
            ]
        )
    windows = np.concatenate(tree_windows, axis=1)
    return [parent_indices(offsets)[windows[0]], *windows]


def _generate_candidates(shared: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return candidate excerpts to verify against source_doc_id, located by `stretch`, `word` and `start`."""
    blocks, width = Blocks(shared), likeness.width
    signature_space = min(_SIGNATURES_PER_BYTE * blocks.text_bytes, 1 << 62) | 1

    def emit_signatures(chunk: pa.RecordBatch) -> Entries:
        rows, *_, signatures = _compute_windows(
            *Words(chunk["text"]).shingles(likeness.shingle_words), likeness
        )
        return signatures % signature_space, chunk["doc_id"].to_numpy()[rows]

    def extract_candidates(
        chunk: pa.RecordBatch, lookup_earliest_doc: Lookup
    ) -> pa.RecordBatch:
        words = Words(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        shingles, offsets = words.shingles(likeness.shingle_words)
        *windows, signatures = _compute_windows(shingles, offsets, likeness)
        source_ids = lookup_earliest_doc(signatures % signature_space, doc_ids.max())
        has_earlier_source = source_ids < doc_ids[windows[0]]
        rows, range_start, range_end, center, weight, source_ids = (
            column[has_earlier_source] for column in (*windows, source_ids)
        )

        # Sweep-line interval join: for each run start, sum the votes of the windows containing that run.
        votes = np.cumsum(
            np.bincount(range_start, weight, len(shingles))
            - np.bincount(range_end, weight, len(shingles))
        )
        candidate_cumsum = sizes_to_offsets(votes >= likeness.agreeing)
        rows, center, source_ids = (
            column[candidate_cumsum[range_end] > candidate_cumsum[range_start]]
            for column in (rows, center, source_ids)
        )

        unique_source_ids, source_indices = np.unique(source_ids, return_inverse=True)
        center = center - offsets[rows]
        bounds = np.maximum(center - width + 1, 0), np.minimum(
            center + likeness.words, words.counts[rows]
        )
        pair_keys, range_start, range_end = merge_intervals(
            source_indices * len(doc_ids) + rows, *bounds
        )
        source_indices, rows = np.divmod(pair_keys, len(doc_ids))
        span_start = chunk["stretch"].to_numpy()[rows]
        start = span_start + words.character_spans(rows, range_start, range_end)[0]
        text = words.excerpts(rows, range_start, range_end)
        position_columns = {
            "doc_id": doc_ids[rows],
            "stretch": span_start,
            "word": range_start,
            "start": start,
        }
        return pa.record_batch(
            {
                "source_doc_id": unique_source_ids[source_indices],
                **position_columns,
                "text": text,
            }
        )

    schema = "source_doc_id long, doc_id long, stretch long, word long, start long, text string"
    return blocks.apply(
        blocks.least_values(emit_signatures), extract_candidates, schema
    )


def _verify_queue(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify a sorted partition in which each source row (null doc_id) is followed by its candidates."""
    carryover = []
    for incoming in iter_chunks(batches, _CHUNK_BYTES):
        chunk = pa.concat_batches([*carryover, incoming])
        is_source = chunk["doc_id"].is_null().to_numpy(zero_copy_only=False)
        source_rows = np.maximum.accumulate(np.arange(len(chunk)) * is_source)
        carryover = [chunk.slice(source_rows[-1], 1)]
        yield _verify_candidates(chunk, source_rows, likeness)


def _verify_candidates(
    chunk: pa.RecordBatch, source_rows: np.ndarray, likeness: SimilarityConfig
) -> pa.RecordBatch:
    words = Words(chunk["text"])
    shingles, offsets = words.shingles(likeness.shingle_words)
    shingle_rows = parent_indices(offsets)
    in_source = source_rows[shingle_rows] == shingle_rows
    starts, match_starts, similarity = _find_similar_runs(
        mix64(shingles + mix64(source_rows)[shingle_rows]), offsets, in_source, likeness
    )

    start_word = starts - offsets[shingle_rows[starts]]
    rows, start_word, end_word = merge_intervals(
        shingle_rows[starts], start_word, start_word + likeness.words
    )
    first_runs = np.searchsorted(starts, offsets[rows] + start_word)
    match_rows = source_rows[rows]
    start, end = words.character_spans(rows, start_word, end_word)
    source_start_word = match_starts[first_runs] - offsets[match_rows]
    excerpt_start = chunk["start"].take(rows).to_numpy()
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(rows),
            "stretch": chunk["stretch"].take(rows),
            "word": start_word + chunk["word"].take(rows).to_numpy(),
            "start": start + excerpt_start,
            "end": end + excerpt_start,
            "n_words": end_word - start_word,
            "source_doc_id": chunk["source_doc_id"].take(rows),
            "source_start": words.character_spans(
                match_rows, source_start_word, source_start_word + 1
            )[0],
            "similarity": np.minimum.reduceat(similarity, first_runs),
        }
    )


def _find_similar_runs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    in_source: np.ndarray,
    likeness: SimilarityConfig,
) -> tuple:
    """Match candidate runs to their source with a fast heuristic, returning start, source start and similarity.

    Shingle hashes are scoped by source. A run is paired with a source run that has identical shingles if one exists,
    and otherwise compared with the runs aligned on its first, middle and last shared shingles. Unmatched runs fall
    back to `match_remaining_runs`, which searches this source and all others exhaustively.
    """
    width = likeness.width
    shingle_rows = parent_indices(offsets)
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    candidate_starts = starts[~in_source[starts]]
    source_starts = starts[in_source[starts]]
    prefix_sums = sizes_to_offsets(shingles.view(np.int64))
    match_starts = np.append(source_starts, -1)[
        index_in(
            prefix_sums[candidate_starts + width] - prefix_sums[candidate_starts],
            prefix_sums[source_starts + width] - prefix_sums[source_starts],
        )
    ]
    similarity = (match_starts >= 0).astype(float)

    source_positions = np.append(np.flatnonzero(in_source), -1)[
        index_in(shingles, shingles[in_source])
    ]
    shared_positions = np.flatnonzero(source_positions >= 0)
    shared_cumsum = sizes_to_offsets(source_positions >= 0)
    low = shared_cumsum[candidate_starts]
    high = shared_cumsum[candidate_starts + width]
    unverified = np.flatnonzero(
        (match_starts < 0) & (high - low >= likeness.similarity * width)
    )
    for batch_start in range(0, len(unverified), _COMPARISON_BATCH_SIZE):
        runs = unverified[batch_start : batch_start + _COMPARISON_BATCH_SIZE]
        for attempt in range(3):
            anchor = shared_positions[
                low[runs] + (high[runs] - 1 - low[runs]) * attempt // 2
            ]
            source_rows = shingle_rows[source_positions[anchor]]
            match_starts[runs] = np.clip(
                candidate_starts[runs] + source_positions[anchor] - anchor,
                offsets[source_rows],
                offsets[source_rows + 1] - width,
            )
            similarity[runs] = _jaccard(
                *sliding_window_view(shingles, width)[
                    [candidate_starts[runs], match_starts[runs]]
                ]
            )
            runs = runs[similarity[runs] < likeness.similarity]
    is_match = similarity >= likeness.similarity
    return candidate_starts[is_match], match_starts[is_match], similarity[is_match]


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Jaccard similarity, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)

    union_size = count_distinct(np.hstack([left, right]))
    return (count_distinct(left) + count_distinct(right) - union_size) / union_size
