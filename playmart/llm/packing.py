"""Build training sequences with dataset decomposition (Pouransari et al., NeurIPS 2024).

Each document is split by the binary decomposition of its token count, and each piece becomes one sequence. Sequences
need no padding and never cross document boundaries. A trainer samples each batch from a single length bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm.arrays import (
    to_binary_array,
    list_sums,
    sizes_to_offsets,
    index_in,
    concat_ranges,
)
from playmart.llm.corpus import CachedBroadcast, iter_chunks
from playmart.llm.words import Words
from playmart.operators.joins import skew_join
from playmart.operators.sizes import get_shuffle_partitions
from playmart.storage.files import read_text
from playmart.storage.scratch import materialize

_CHUNK_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_CALL = 1024


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split it into pieces of power-of-two length, longest first.

    Returns doc_id, start, length, doc_tokens and `ids`, which holds little-endian uint32 token IDs. A null or empty
    text produces one piece containing only the EOS token. Rows are processed independently, regardless of doc_id.

    `tokenizer_path` points to a `tokenizers` file in any location Spark can read. If the tokenizer discards
    whitespace between words, `by_word` produces the same token IDs several times faster.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    spark = docs.sparkSession
    encoder = CachedBroadcast(spark, _Encoder(read_text(spark, tokenizer_path)))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = encoder.value.by_word if by_word else encoder.value.whole
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            token_ids, token_counts = encode(chunk["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_token_id)
            token_counts = token_counts + 1
            rows, lengths = _decompose(token_counts, max_length)
            offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "start": offsets[:-1] - sizes_to_offsets(token_counts)[rows],
                    "length": lengths,
                    "doc_tokens": token_counts[rows],
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), offsets
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def bucket_sequences(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Assign a zero-based `sequence_id`, ordered by length bucket (longest first) and shuffled within each bucket.

    IDs depend only on the pieces and the seed. Each partition gets a range of the random sort key with pieces of all
    lengths, which balances tokens across tasks. Rows are numbered per partition, then shifted by a global offset.
    """
    num_shards = get_shuffle_partitions(pieces)
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "start")
    sort_key = F.shiftrightunsigned(row_hash, 32)
    sharded = pieces.withColumn(
        "_shard", F.shiftright(sort_key * num_shards, 32).cast("int")
    ).repartitionById(num_shards, "_shard")
    local_index = (
        F.row_number().over(
            Window.partitionBy("_shard", "length").orderBy(sort_key, "doc_id", "start")
        )
        - 1
    )
    indexed = materialize(sharded.withColumn("sequence_id", local_index))

    shard_counts = materialize(indexed.groupBy("length", "_shard").count())
    bucket_counts = shard_counts.groupBy("length").sum("count").collect()
    bucket_offset = sum(
        (
            F.when(F.col("length") < length, total).otherwise(0)
            for length, total in bucket_counts
        ),
        F.expr("0L"),
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("_shard")
    ) - F.col("count")
    offsets = shard_counts.select(
        "length", "_shard", (bucket_offset + shard_offset).alias("_offset")
    )
    with_offsets = skew_join(indexed, offsets, ["length", "_shard"])
    return with_offsets.select(
        F.expr("_offset + sequence_id AS sequence_id"),
        *pieces.drop("sequence_id").columns,
    )


def write_buckets(sequences: DataFrame, output_path: str) -> None:
    """Write Parquet partitioned by length, the layout a data loader expects. `output_path` must not exist yet."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(output_path)


def _decompose(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, in document order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = token_counts[:, None] // lengths
    piece_counts[:, 1:] &= 1
    rows, buckets = np.divmod(
        np.repeat(np.arange(piece_counts.size), piece_counts.ravel()), len(lengths)
    )
    return rows, lengths[buckets]


class _Encoder:
    """Encode texts as flat token IDs and per-text counts. Workers reuse the encoder and its word cache across tasks."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids_per_text = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids_per_text), np.array(
            [len(token_ids) for token_ids in ids_per_text]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word, calling the tokenizer only for cache misses."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        words = Words(texts, lower=False)
        vocab_indices = index_in(self._words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[
            np.argsort(
                pc.utf8_is_alpha(words.vocabulary.take(misses)).to_numpy(
                    zero_copy_only=False
                )
            )
        ]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.vocabulary.take(misses))
        starts = sizes_to_offsets(self._sizes)[cache_indices][words.ids]
        sizes = self._sizes[cache_indices][words.ids]
        return self._ids[concat_ranges(starts, sizes)], list_sums(sizes, words.offsets)

    def _learn(self, words: pa.Array) -> None:
        batches = (
            words[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = [(self._ids, self._sizes), *map(self._tokenize, batches)]
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._sizes = map(np.concatenate, zip(*encoded, strict=True))

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words. Fast path: encode alphabetic words as one string if the tokens mark word boundaries."""
        if self._ends_word.any() and "".join(words).isalpha():
            token_ids = np.array(
                self._tokenizer.encode(" ".join(words), add_special_tokens=False).ids,
                np.uint32,
            )
            word_ends = np.flatnonzero(self._ends_word[token_ids])
            if len(word_ends) == len(words):
                return token_ids, np.diff(word_ends, prepend=-1)
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return np.array(encoding.ids, np.uint32), sizes

    def _forget(self) -> None:
        self._words, self._ids, self._sizes = (
            pa.array([], pa.string()),
            np.empty(0, np.uint32),
            np.empty(0, np.int64),
        )
