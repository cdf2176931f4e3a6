"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playmart.llm.arrays import sizes_to_offsets
from playmart.storage.scratch import ScratchTable

BROADCAST_SETTING = "spark.playmart.text.broadcastBytes"
CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that large numbers of empty texts are still split up.
ROW_BYTES = 64

_DEFAULT_BROADCAST_BYTES = 64 << 20


class CachedBroadcast:
    """A broadcast of an object whose class need not be installed on the executors. Unpickled once per worker."""

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup Arrow batches into chunks with about `chunk_bytes` of `text`. Individual texts are never split."""
    pending, remaining_bytes = [], chunk_bytes
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], chunk_bytes
    if pending:
        yield pa.concat_batches(pending)
    # Workers are reused, and Arrow would otherwise retain its peak allocation when a later task needs it for numpy.
    pa.default_memory_pool().release_unused()


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], dict],
    columns_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `columns_ddl`, which `compute` returns by name for each chunk. Does not shuffle."""
    fields = {
        field.name.lower(): field
        for field in [*docs.schema, *StructType.fromDDL(columns_ddl)]
    }.values()
    schema = StructType(
        [
            StructField(_sanitize_column_name(field.name), field.dataType)
            for field in fields
        ]
    )

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            computed = compute(chunk)
            yield pa.record_batch(
                {
                    name: computed[name] if name in computed else chunk[name]
                    for name in schema.names
                }
            )

    result = docs.toDF(*map(_sanitize_column_name, docs.columns)).mapInArrow(
        add_columns, schema
    )
    return result.toDF(*(field.name for field in fields))


def filter_by_derived_columns(
    docs: DataFrame, derive: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter rows on the columns that `derive` computes from `text`. Input columns with the same names are preserved."""
    derived = derive(
        docs.select("text", F.struct("*").withField("text", F.lit("")).alias("row"))
    )
    return (
        derived.filter(condition)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by doc_id, keeping the row whose text sorts last. All rows with a null id are kept.

    The ids are checked first, so a table without duplicates is not shuffled.
    """
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().agg(F.max("count")).first()[0] in (
        None,
        1,
    ):
        return docs
    row = F.struct("*")
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        F.max_by(row, F.struct("text", row.cast("string"))).alias("row")
    )
    return deduplicated.select("row.*").union(docs.filter(F.isnull("doc_id")))


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Return one (doc_id, text) row per id, with no nulls, as input for the operators that compare documents."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return deduplicate_by_id(texts.filter(F.isnotnull("doc_id")))


def join_by_id(
    docs: DataFrame,
    attributes: DataFrame,
    how: str = "inner",
    cleanup: ExitStack | None = None,
) -> DataFrame:
    """Join wide `docs` with narrow `attributes` on doc_id.

    The attributes are materialized until `cleanup` closes. If their uncompressed size is within `BROADCAST_SETTING`,
    they are broadcast to avoid shuffling the texts. Otherwise both sides are shuffled, without skew as ids are unique.
    """
    scratch = ScratchTable(
        attributes, size=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    if cleanup:
        cleanup.enter_context(scratch)
    threshold = int(
        docs.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    can_broadcast = (scratch.metrics["size"] or 0) <= threshold
    return docs.join(
        F.broadcast(scratch.rows) if can_broadcast else scratch.rows, "doc_id", how
    )


def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's spans. Spans are (start, end) code point offsets, sorted by start, and may overlap."""

    def remove_from_text(text: str, text_spans: list[dict]) -> str:
        pieces, position = [], 0
        for span in text_spans:
            pieces.append(text[position : span["start"]])
            position = max(position, span["end"])
        return "".join(pieces) + text[position:]

    has_spans = pc.greater(pc.list_value_length(spans), 0).fill_null(False)
    cleaned = list(
        map(
            remove_from_text,
            texts.filter(has_spans).to_pylist(),
            spans.filter(has_spans).to_pylist(),
        )
    )
    return pc.replace_with_mask(texts, has_spans, pa.array(cleaned, texts.type))


def _sanitize_column_name(name: str) -> str:
    """Hex-encode non-identifier names, since `mapInArrow` parses dots and backticks in a column name as syntax."""
    return name if name.isidentifier() else f"0x{name.encode().hex()}"
