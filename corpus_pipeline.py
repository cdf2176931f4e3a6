"""Build training sequences from raw documents, removing toxic text, duplicates and benchmark contamination.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory with the documents, labels and benchmark.
Every stage but the last filters documents without modifying them. Rows are deduplicated by doc_id, and rows with
a null doc_id are never treated as duplicates. An empty input table produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import decontamination, exact, jaccard, jobs, packing, toxicity
from playmart.llm.tables import read_table
from playmart.storage.scratch import ScratchTable


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark, since text near a question often answers it."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into numbered sequences of token ids with power-of-two lengths."""
    return packing.bucket_sequences(jobs.training_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order. Each stage's output is written to shared storage and replaces the previous one."""
    (_, first_stage), *remaining_stages = STAGES
    result = ScratchTable(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        result.replace(stage(spark, result.rows, sf_dir))
    return result.rows
