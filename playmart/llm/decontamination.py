"""Detect benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index per shard and searches it for the benchmark's
phrases. The documents are never shuffled, so duplicates and frequent passages cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    to_list_array,
    merge_intervals,
    sizes_to_offsets,
    parent_indices,
    index_in,
    concat_ranges,
    to_struct_array,
)
from playmart.llm.corpus import (
    ROW_BYTES,
    CachedBroadcast,
    remove_spans,
    filter_by_derived_columns,
    with_computed_columns,
)
from playmart.llm.fm_index import FMIndex
from playmart.llm.words import ALPHANUMERIC, Words
from playmart.storage.scratch import ScratchTable

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_MATCHES_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"

# In a shard, 0 terminates the text and 1 terminates a document, so that no match crosses a document boundary.
_SEPARATOR, _FIRST_SYMBOL = 1, 2


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    part_bytes: int = 4 << 20,
    parts_per_pass: int = 8,
) -> DataFrame:
    """Annotate each row with n_words, the `spans` to remove, their word count (n_hit) and the matched `item_ids`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A phrase is any `window`
    consecutive words of a benchmark row (item_id, text), or all words of a shorter one. Overlapping or adjacent
    matches are merged into one span, given in code points and in words. Item ids are sorted as strings.

    Null and empty texts have no words, on either side. Duplicate items count once, and an item with a null id is
    searched for but not listed. The benchmark is broadcast in parts of about `part_bytes` of text. A worker
    loads `parts_per_pass` parts and matches them all against one index; a larger benchmark takes additional passes.
    """
    if window < 1 or parts_per_pass < 1:
        raise ValueError("a phrase needs a word, and a pass needs a part")
    broadcasts = (
        CachedBroadcast(docs.sparkSession, _Phrases(items, window))
        for items in _partition_benchmark(benchmark, part_bytes)
    )
    annotated = docs.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    scratch = None
    for pass_index, parts in enumerate(
        iter(lambda: list(islice(broadcasts, parts_per_pass)), [])
    ):
        if scratch:
            scratch.replace(annotated)
        elif pass_index:
            scratch = ScratchTable(annotated)
        annotated = with_computed_columns(
            scratch.rows if scratch else annotated,
            partial(_search_shard, parts),
            _MATCHES_SCHEMA,
            shard_bytes,
        )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda total, span: total + span["n_words"]
    )
    return annotated.withColumns(
        {
            "n_hit": n_hit,
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
        }
    )


def remove_benchmark_text(annotated: DataFrame) -> DataFrame:
    """Remove the matched spans from the output of `find_benchmark_text`. Texts without matches are unchanged."""
    return with_computed_columns(
        annotated,
        lambda chunk: {"text": remove_spans(chunk["text"], chunk["spans"])},
        "text string",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows in which `find_benchmark_text` finds no match, with their original columns."""
    return filter_by_derived_columns(
        docs,
        lambda texts: find_benchmark_text(texts, benchmark, window),
        F.size("spans") == 0,
    )


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.isnotnull("text")
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_parts = math.ceil(total_bytes / part_bytes)
    for part_id in range(num_parts):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_parts) == part_id
        ).distinct().toArrow()


class _Phrases:
    """Distinct benchmark phrases, stored as slices of the items' word ids, with an inverted index to their items."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"], ALPHANUMERIC)
        self._window = window
        self._vocabulary = words.vocabulary
        self._ids = words.ids
        counts = np.maximum(words.counts - window + 1, words.counts > 0)
        item_idx = parent_indices(sizes_to_offsets(counts))
        starts = concat_ranges(words.offsets[:-1], counts)
        lengths = np.minimum(words.counts[item_idx], window)
        rows = self._rows(words.ids, starts, lengths)
        _, first_idx, phrase_ids, sizes = np.unique(
            rows, axis=0, return_index=True, return_inverse=True, return_counts=True
        )

        self._starts = starts[first_idx].astype(np.int32)
        self.lengths = lengths[first_idx].astype(np.int32)
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self._holders = item_idx[np.argsort(phrase_ids)].astype(np.int32)
        self._offsets = sizes_to_offsets(sizes)

    def spelled_in(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of phrases whose words are all in a shard's vocabulary, and their symbols in that shard."""
        ids = index_in(self._vocabulary, vocabulary)[self._ids]
        unknown_cumsum = sizes_to_offsets(ids < 0)
        candidates = np.flatnonzero(
            unknown_cumsum[self._starts + self.lengths] == unknown_cumsum[self._starts]
        )
        return candidates, self._rows(
            ids, self._starts[candidates], self.lengths[candidates]
        )

    def items(
        self, doc_idx: np.ndarray, phrase_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct (document index, item id) pairs for the given matches."""
        doc_idx, phrase_ids = np.divmod(
            np.unique(doc_idx * len(self.lengths) + phrase_ids), len(self.lengths)
        )
        sizes = self._offsets[phrase_ids + 1] - self._offsets[phrase_ids]
        pairs = (
            np.repeat(doc_idx, sizes) * len(self._item_ids)
            + self._holders[concat_ranges(self._offsets[phrase_ids], sizes)]
        )
        doc_idx, item_idx = np.divmod(np.unique(pairs), len(self._item_ids))
        return doc_idx, self._item_ids.take(item_idx)

    def _rows(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a zero-padded row of symbols for each slice of word ids."""
        symbols = np.pad((ids + _FIRST_SYMBOL).astype(np.int32), (0, self._window))
        rows = np.lib.stride_tricks.sliding_window_view(symbols, self._window)[starts]
        rows[np.arange(self._window) >= lengths[:, None]] = 0
        return rows


def _find_occurrences(
    words: Words, index: FMIndex, phrases: _Phrases
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (document index, phrase id, first word index) of every match in a shard."""
    candidates, symbols = phrases.spelled_in(words.vocabulary)
    match_idx, positions = index.find(symbols)
    doc_starts = words.offsets + np.arange(len(words.offsets))
    doc_idx = np.searchsorted(doc_starts, positions, "right") - 1
    return doc_idx, candidates[match_idx], positions - doc_starts[doc_idx]


def _search_shard(parts: list[CachedBroadcast], shard: pa.RecordBatch) -> dict:
    """Search a shard for the given benchmark parts and merge the matches with those from previous passes."""
    words = Words(shard["text"], ALPHANUMERIC)
    prev_spans = shard["spans"].flatten()
    index = FMIndex(np.insert(words.ids + _FIRST_SYMBOL, words.offsets[1:], _SEPARATOR))
    word_spans = [
        (
            pc.list_parent_indices(shard["spans"]),
            prev_spans.field("first_word"),
            prev_spans.field("n_words"),
        )
    ]
    items = [
        (
            pc.list_parent_indices(shard["item_ids"]),
            shard["item_ids"].flatten().cast(pa.string()),
        )
    ]
    for phrases in (part.value for part in parts):
        doc_idx, phrase_ids, start_word = _find_occurrences(words, index, phrases)
        word_spans.append((doc_idx, start_word, phrases.lengths[phrase_ids]))
        items.append(phrases.items(doc_idx, phrase_ids))

    doc_idx, start_word, lengths = map(np.concatenate, zip(*word_spans, strict=True))
    doc_idx, start_word, end_word = merge_intervals(
        doc_idx, start_word, start_word + lengths
    )
    start, end = words.character_spans(doc_idx, start_word, end_word)
    item_docs = np.concatenate([rows for rows, _ in items])
    item_ids = pa.concat_arrays([ids for _, ids in items])
    return {
        "n_words": words.counts,
        "spans": to_list_array(
            to_struct_array(
                start=start,
                end=end,
                first_word=start_word,
                n_words=end_word - start_word,
            ),
            doc_idx,
            len(shard),
        ),
        "item_ids": to_list_array(
            item_ids.take(np.argsort(item_docs)), item_docs, len(shard)
        ),
    }
