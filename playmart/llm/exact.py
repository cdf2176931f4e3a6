"""Exact deduplication in three aggregation stages, so that large duplicate groups do not cause task skew.

Identical texts are combined within each input chunk, then by digest and salt, and finally across salts.
Every stage compares full texts. The digest only determines which texts need to be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.corpus import (
    iter_chunks,
    join_by_id,
    select_valid_texts,
    deduplicate_by_id,
)
from playmart.operators.joins import skew_join
from playmart.storage.scratch import materialize

_CHUNK_BYTES = 16 << 20


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing, keeping the largest id in each group.

    Returns one row per document with doc_id, keep_id, group_size, kept and the SHA-256 `digest` of the lowercased
    text. Null and empty texts form one group. Rows are deduplicated by id, and rows with a null id are excluded.
    """
    texts = select_valid_texts(docs)
    with ExitStack() as scratch:
        schema = "doc_id long, winner long, copies long, digest binary"
        local_groups = materialize(texts.mapInArrow(_combine_locally, schema), scratch)
        candidates = join_by_id(
            texts,
            _salt_duplicate_candidates(local_groups.filter("doc_id = winner"), scratch),
            cleanup=scratch,
        )
        lowercased = candidates.withColumn(
            "text", F.translate("text", ascii_uppercase, ascii_lowercase)
        )
        salted_groups = materialize(
            _combine_duplicates(lowercased, "digest", "salt", "text"), scratch
        )
        global_groups = _combine_duplicates(
            salted_groups.filter("doc_id = winner"), "digest", "text"
        )

        results = global_groups.selectExpr(
            "doc_id", "winner AS keep_id", "copies AS group_size"
        )
        for stage in (salted_groups, local_groups):
            results = _propagate_results(results, stage)
        return materialize(
            results.selectExpr(
                "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop the duplicates found by `exact_duplicates`, preserving all columns and any rows with a null id."""
    return join_by_id(
        deduplicate_by_id(docs),
        exact_duplicates(docs).filter("NOT kept").select("doc_id"),
        "left_anti",
    )


def _digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def _combine_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        encoded = pc.ascii_lower(chunk["text"]).cast(pa.binary()).dictionary_encode()
        groups = encoded.indices.to_numpy()
        doc_ids = chunk["doc_id"].to_numpy()
        max_ids = np.full(len(encoded.dictionary), doc_ids.min())
        np.maximum.at(max_ids, groups, doc_ids)
        digests = pa.array(
            [_digest(content.as_py()) for content in encoded.dictionary], pa.binary()
        ).take(groups)
        group_sizes = np.bincount(groups)[groups]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "winner": max_ids[groups],
                "copies": group_sizes,
                "digest": digests,
            }
        )


def _salt_duplicate_candidates(
    representatives: DataFrame, scratch: ExitStack
) -> DataFrame:
    """Select and salt the chunk representatives that share a digest. The rest are final and need no text shuffle.

    A digest with n representatives gets about sqrt(n) salts, which limits groups in both later stages to about
    sqrt(n) rows.
    """
    duplicate_digests = materialize(
        representatives.groupBy("digest").count().filter("count > 1"), scratch
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.sqrt("count")))
    return skew_join(representatives, duplicate_digests, ["digest"]).select(
        "doc_id", "copies", "digest", salt.alias("salt")
    )


def _combine_duplicates(candidates: DataFrame, *keys: str) -> DataFrame:
    """Add each group's representative id (`winner`) and total `copies`, and null out the text of all other rows."""
    window = Window.partitionBy(*keys)
    combined = candidates.withColumns(
        {"winner": F.max("doc_id").over(window), "copies": F.sum("copies").over(window)}
    )
    return combined.withColumn(
        "text", F.when(F.col("doc_id") == F.col("winner"), F.col("text"))
    )


def _propagate_results(results: DataFrame, stage: DataFrame) -> DataFrame:
    """Join each row of `stage` to its representative's result, falling back to the stage's values if unmatched."""
    representative_results = results.selectExpr(
        "doc_id AS winner", "keep_id", "group_size"
    )
    return stage.join(representative_results, "winner", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, winner) AS keep_id",
        "coalesce(group_size, copies) AS group_size",
        "digest",
    )
