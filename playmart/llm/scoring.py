"""Score document likelihood under a byte-level language model of the corpus and a unigram baseline.

The model is a distributed table that grows with the corpus and is never collected to a single node; see `blocks`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import list_sums
from playmart.llm.blocks import Blocks, Entries, Lookup, reduce_by_key
from playmart.llm.context_tree import code_lengths
from playmart.llm.corpus import iter_chunks
from playmart.llm.words import Words, byte_grams
from playmart.storage.scratch import ScratchTable, materialize

_BLOCK_BYTES = 32 << 20
_SMOOTHING = 0.1

# N-grams and tokens share one key space. This is the EOS token's key; other tokens add their 62-bit hash to it.
_END_TOKEN = 1 << 62

# Sum code lengths as fixed-point integers so that scores do not depend on summation order.
_UNITS_PER_BIT = 1 << 24

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, bits double, n_bytes long"


def score_documents(
    docs: DataFrame, held_out: Column | None = None, depth: int = 5
) -> DataFrame:
    """Fit context-tree weighting with `depth` bytes of context on rows that are not `held_out`, and score all rows.

    Returns doc_id, held_out and the following columns, computed with A-Z lowercased and an EOS marker appended:

    - score (log10 probability under the model) and bits_per_byte;
    - n_tokens (words plus EOS), n_known (those seen in training) and train_tokens (total training tokens);
    - base_score (log10 probability under a unigram model with additive smoothing of 0.1).

    A null or empty text is scored as EOS alone. Each row counts separately, regardless of doc_id, and a null
    `held_out` is treated as false. With no training data, each byte costs eight bits.
    """
    if not 2 <= depth <= 6:
        raise ValueError("depth must be between 2 and 6")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        is_held_out.alias("held_out"),
    )
    is_token = F.col("key") >= _END_TOKEN
    with ExitStack() as cleanup:
        metrics = {
            "tokens": F.sum(F.when(is_token, F.col("count"))),
            "distinct": F.count_if(is_token),
        }
        counts = cleanup.enter_context(ScratchTable(_count(texts, depth), **metrics))
        train_tokens = counts.metrics["tokens"] or 0
        smoothed_total = train_tokens + _SMOOTHING * (counts.metrics["distinct"] + 1)
        ngram_bits = code_lengths(counts.rows.filter(~is_token), depth)
        ngram_costs = ngram_bits.select(
            "key", F.round(F.col("bits") * _UNITS_PER_BIT).cast("long").alias("value")
        )

        def extract_keys(chunk: pa.RecordBatch) -> np.ndarray:
            return np.concatenate(
                [byte_grams(chunk["text"], depth + 1)[0], _tokens(chunk["text"])[0]]
            )

        def score_chunk(chunk: pa.RecordBatch, lookup: Lookup) -> pa.RecordBatch:
            ngrams, ngram_offsets = byte_grams(chunk["text"], depth + 1)
            tokens, offsets = _tokens(chunk["text"])
            train_counts = lookup(tokens, 0)
            return pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_tokens": np.diff(offsets),
                    "n_known": list_sums(train_counts > 0, offsets),
                    "base_score": list_sums(
                        np.log10((train_counts + _SMOOTHING) / smoothed_total), offsets
                    ),
                    "bits": list_sums(lookup(ngrams, 0), ngram_offsets)
                    / _UNITS_PER_BIT,
                    "n_bytes": np.diff(ngram_offsets),
                }
            )

        blocks = Blocks(texts, _BLOCK_BYTES)
        lookup_results = blocks.values_in(
            ngram_costs.union(counts.rows.filter(is_token)), extract_keys
        )
        scores = materialize(blocks.apply(lookup_results, score_chunk, _SCORES_SCHEMA))
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    keys = (
        np.insert(words.hashes() >> 2, words.offsets[1:], 0).view(np.int64) + _END_TOKEN
    )
    return keys, words.offsets + np.arange(len(words.offsets))


def _count(texts: DataFrame, depth: int) -> DataFrame:
    """Count each token and byte n-gram in the training rows. N-grams found only in held-out rows get a count of 0."""

    def iter_partial_counts(block: pa.RecordBatch) -> Iterator[Entries]:
        for chunk in iter_chunks([block]):
            train_texts = chunk["text"].filter(pc.invert(chunk["held_out"]))
            yield np.unique(_tokens(train_texts)[0], return_counts=True)
            yield np.unique(byte_grams(train_texts, depth + 1)[0], return_counts=True)
            held_out_ngrams = np.unique(
                byte_grams(chunk["text"].filter(chunk["held_out"]), depth + 1)[0]
            )
            yield held_out_ngrams, np.zeros_like(held_out_ngrams)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_chunks(batches, _BLOCK_BYTES):
            yield pa.record_batch(
                reduce_by_key(iter_partial_counts(block), [np.add]), ["key", "count"]
            )

    return (
        texts.mapInArrow(count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
