"""Look up corpus-wide statistics on shingles, words or n-grams for the documents that contain them.

Joining one row per occurrence would shuffle many times the corpus size, and send all occurrences of a hot key
to one task. Instead, the documents are partitioned into blocks. Each block requests its distinct keys once, the
requests are grouped and resolved by key shard (the `share` column), and the responses are cogrouped with the block.

Keys are non-negative 64-bit integers. All requests from one block to one shard are packed into a single row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    run_start_mask,
)
from playmart.llm.corpus import ROW_BYTES, iter_chunks
from playmart.operators.frames import union_all

# An array of keys, followed by any number of parallel value arrays.
Entries = Sequence[np.ndarray]

# Takes keys, a default for missing keys and, if the response has several value columns, the index of the one to read.
Lookup = Callable[..., np.ndarray]

# Bounds of an empty range: the identity values for min and max.
NO_LOW = np.iinfo(np.int64).max
NO_HIGH = np.iinfo(np.int64).min

_MIN_BLOCK_BYTES = 256 << 10
_SHARDS_PER_BLOCK = 2
_MAX_TASKS = 200_000
_MAX_UNMERGED_KEYS = 1 << 20
_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


class Blocks:
    """Documents partitioned into blocks of about `block_bytes` of text. Requests and `apply` reuse one shuffle."""

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int = 16 << 20,
        facts: DataFrame | None = None,
    ):
        """Left-join `facts` within that shuffle. The columns shared with `docs` must be a unique key of both."""
        row_sizes = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
        self.text_bytes = docs.agg(F.sum(row_sizes)).first()[0] or 1
        cores = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil(self.text_bytes / block_bytes),
            min(cores, self.text_bytes // _MIN_BLOCK_BYTES),
        )
        self._count = num_blocks
        self._shares = _SHARDS_PER_BLOCK * num_blocks + 1
        if facts is None:
            partitioned = self._dealt(
                docs.withColumn(
                    "block", F.pmod(F.xxhash64("doc_id", "text"), num_blocks)
                )
            )
        else:
            partitioned = self._dealt_with(docs, facts)
        self._blocks = partitioned.groupBy("block")

    def frequencies(
        self, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Return responses with the occurrence count of each key that occurs more than once."""
        return self._of_repeated_keys(
            lambda chunk: np.unique(extract_keys(chunk), return_counts=True), [np.add]
        )

    def least_values(
        self, extract_entries: Callable[[pa.RecordBatch], Entries]
    ) -> DataFrame:
        """Return responses with the minimum value of each key that occurs more than once."""

        def extract_with_counts(chunk: pa.RecordBatch) -> Entries:
            keys, values = extract_entries(chunk)
            return keys, np.ones_like(keys), values

        return self._of_repeated_keys(extract_with_counts, [np.add, np.minimum])

    def widest_ranges(
        self, extract_entries: Callable[[pa.RecordBatch], Entries]
    ) -> DataFrame:
        """Return responses with min(low) and max(high) for each key where min(low) < max(high)."""
        num_shards = self._shares

        def resolve(requests: pa.Table) -> pa.Table:
            (keys, *bounds), offsets = _unpack(requests, num_shards)
            group_ids, (_, lows, highs) = min_max_by_key(keys, *bounds)
            has_range = (lows < highs)[group_ids]
            results = (
                keys[has_range],
                lows[group_ids[has_range]],
                highs[group_ids[has_range]],
            )
            return _pack(
                requests["block"],
                requests["share"],
                results,
                sizes_to_offsets(has_range)[offsets],
                num_shards,
            )

        return self._ask(extract_entries, [np.minimum, np.maximum]).applyInArrow(
            resolve, _packed_schema(values=2)
        )

    def values_in(
        self, lookup_df: DataFrame, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Return responses from a lookup table of any size with one `value` per `key`."""
        num_shards = self._shares

        def resolve(requests: pa.Table, lookup_shard: pa.Table) -> pa.Table:
            (keys,), offsets = _unpack(requests, num_shards)
            indices = pd.Index(lookup_shard["key"].to_numpy()).get_indexer(keys)
            matched = indices >= 0
            results = keys[matched], lookup_shard["value"].to_numpy()[indices[matched]]
            return _pack(
                requests["block"],
                requests["share"],
                results,
                sizes_to_offsets(matched)[offsets],
                num_shards,
            )

        requests = self._ask(lambda chunk: [pd.unique(extract_keys(chunk))], [])
        lookup_by_shard = lookup_df.withColumn(
            "share", F.col("key") % num_shards
        ).groupBy("share")
        return requests.cogroup(lookup_by_shard).applyInArrow(
            resolve, _packed_schema(values=1)
        )

    def apply(
        self,
        responses: DataFrame,
        compute: Callable[[pa.RecordBatch, Lookup], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `compute` to each chunk of documents, passing it a lookup over the responses for its block."""
        num_shards = self._shares

        def process_block(docs: pa.Table, block_responses: pa.Table) -> pa.Table:
            (keys, *values), _ = _unpack(block_responses, num_shards)
            index = pd.Index(keys)

            def lookup(
                query_keys: np.ndarray, default: int, value_index: int = 0
            ) -> np.ndarray:
                return np.append(values[value_index], default)[
                    index.get_indexer(query_keys)
                ]

            return pa.Table.from_batches(
                [compute(chunk, lookup) for chunk in iter_chunks(docs.to_batches())]
            )

        return self._blocks.cogroup(
            self._dealt(responses).groupBy("block")
        ).applyInArrow(process_block, schema)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition directly by block id, since hashing would give some tasks several blocks and others none."""
        with_block_id = df.withColumn("block", F.col("block").cast("int"))
        return with_block_id.repartitionById(min(self._count, _MAX_TASKS), "block")

    def _dealt_with(self, docs: DataFrame, facts: DataFrame) -> DataFrame:
        combined = union_all([docs, facts])
        join_keys = [name for name in facts.columns if name in docs.columns]
        aggregates = (
            F.first(name, ignorenulls=True).alias(name)
            for name in combined.columns
            if name not in join_keys
        )
        partitioned = self._dealt(
            combined.withColumn("block", F.pmod(F.xxhash64(*join_keys), self._count))
        )
        return partitioned.groupBy("block", *join_keys).agg(*aggregates)

    def _of_repeated_keys(
        self,
        extract_entries: Callable[[pa.RecordBatch], Entries],
        reducers: list[np.ufunc],
    ) -> DataFrame:
        """Aggregate keys that occur more than once. The first value column is a count, and the last is returned."""
        num_shards = self._shares

        def resolve(requests: pa.Table) -> pa.Table:
            entries, offsets = _unpack(requests, num_shards)
            order = np.argsort(entries[0])
            is_run_start = run_start_mask(entries[0][order])
            starts = np.flatnonzero(is_run_start)
            group_ids = np.empty_like(order)
            group_ids[order] = np.cumsum(is_run_start) - 1
            repeated = (np.add.reduceat(entries[1][order], starts) > 1)[group_ids]
            results = (
                entries[0][repeated],
                reducers[-1].reduceat(entries[-1][order], starts)[group_ids[repeated]],
            )
            return _pack(
                requests["block"],
                requests["share"],
                results,
                sizes_to_offsets(repeated)[offsets],
                num_shards,
            )

        return self._ask(extract_entries, reducers).applyInArrow(
            resolve, _packed_schema(values=1)
        )

    def _ask(
        self,
        extract_entries: Callable[[pa.RecordBatch], Entries],
        reducers: list[np.ufunc],
    ) -> GroupedData:
        num_shards = self._shares

        def build_requests(
            block_key: tuple[pa.Scalar, ...], docs: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            entries = reduce_by_key(map(extract_entries, iter_chunks(docs)), reducers)
            shard_ids = (entries[0] % num_shards).astype(np.min_scalar_type(num_shards))
            order = np.argsort(shard_ids, kind="stable")
            shard_ids, entries = shard_ids[order], [column[order] for column in entries]
            starts = np.flatnonzero(run_start_mask(shard_ids))
            routing_keys = np.full(len(starts), block_key[0].as_py()), shard_ids[
                starts
            ].astype(np.int64)
            yield from _pack(
                *routing_keys, entries, np.append(starts, len(shard_ids)), num_shards
            ).to_batches()

        return self._blocks.applyInArrow(
            build_requests, _packed_schema(len(reducers))
        ).groupBy("share")


def reduce_by_key(batches: Iterable[Entries], reducers: Sequence[np.ufunc]) -> Entries:
    """Reduce to one entry per key, sorted by key. Merging is incremental, so duplicates do not accumulate in memory."""
    buffered = []
    for batch in batches:
        if (
            buffered
            and sum(len(keys) for keys, *_ in buffered)
            > 2 * len(buffered[0][0]) + _MAX_UNMERGED_KEYS
        ):
            buffered = [_merge_entries(buffered, reducers)]
        buffered.append(batch)
    return _merge_entries(buffered, reducers)


def min_max_by_key(
    keys: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, Entries]:
    """Return the group id of each input key, and the distinct keys with their min(low) and max(high)."""
    group_ids, distinct_keys = pd.factorize(keys)
    min_lows = np.full(len(distinct_keys), NO_LOW)
    max_highs = np.full(len(distinct_keys), NO_HIGH)
    np.minimum.at(min_lows, group_ids, lows)
    np.maximum.at(max_highs, group_ids, highs)
    return group_ids, [distinct_keys, min_lows, max_highs]


def _merge_entries(batches: list[Entries], reducers: Sequence[np.ufunc]) -> Entries:
    keys, *values = map(np.concatenate, zip(*batches, strict=True))
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    reduced = [
        reducer.reduceat(column[order], starts)
        for reducer, column in zip(reducers, values, strict=True)
    ]
    return [keys[order[starts]], *reduced]


def _packed_schema(values: int) -> str:
    return ", ".join(
        [
            "block long, share long, keys binary",
            *(f"values{n} binary" for n in range(values)),
        ]
    )


def _pack(
    block_ids, shard_ids, entries: Entries, offsets: np.ndarray, num_shards: int
) -> pa.Table:
    """Pack each non-empty list of entries into one row. Keys are sorted, so delta encoding keeps them compact."""
    keys, *values = entries
    quotients = keys // num_shards
    deltas = np.diff(quotients, prepend=0)
    starts = offsets[offsets < len(keys)]
    deltas[starts] = quotients[starts]
    packed = {
        f"values{n}": _to_varints(column, offsets) for n, column in enumerate(values)
    }
    table = pa.table(
        {
            "block": block_ids,
            "share": shard_ids,
            "keys": _to_varints(deltas, offsets),
            **packed,
        }
    )
    return table.filter(np.diff(offsets) > 0)


def _unpack(table: pa.Table, num_shards: int) -> tuple[Entries, np.ndarray]:
    deltas, offsets = _from_varints(table["keys"])
    sums = sizes_to_offsets(deltas)
    sizes = np.diff(offsets)
    keys = (sums[1:] - np.repeat(sums[offsets[:-1]], sizes)) * num_shards + np.repeat(
        table["share"].to_numpy(), sizes
    )
    return [
        keys,
        *(
            _from_varints(table[name])[0]
            for name in table.column_names
            if name.startswith("values")
        ),
    ], offsets


def _to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    remaining = values.view(np.uint64)
    byte_offsets = sizes_to_offsets(
        np.searchsorted(_VARINT_LIMITS, remaining, "right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        data[positions] = remaining.astype(np.uint8) | 128
        continued = np.flatnonzero(remaining > 127)
        positions = positions[continued] + 1
        remaining = remaining[continued] >> 7
    data[byte_offsets[1:] - 1] &= 127
    return to_binary_array(data, byte_offsets[offsets])


def _from_varints(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(column)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.arange(len(ends))
    positions = ends
    while len(positions):
        continued = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[continued]
        positions = positions[continued] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values, np.searchsorted(ends, offsets)
