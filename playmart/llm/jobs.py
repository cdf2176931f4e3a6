"""Batch jobs that apply each text operator to a full table in a data directory and return auditable results."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    chat,
    decontamination,
    exact,
    jaccard,
    language,
    packing,
    passages,
    scoring,
    toxicity,
)
from playmart.llm.expressions import held_out
from playmart.llm.surrogates import replace_personal_data
from playmart.llm.tables import read_table

SURROGATE_KEY_SETTING = "spark.playmart.surrogates.secret"

_END_ID = 2


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of up to 4096 token ids.

    Uses the word-level vocabulary in `tokenizer_dir`, which defaults to $TOKENIZER_DIR.
    """
    vocabulary_path = f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/word_bpe_49k.json"
    return packing.tokenize_into_pieces(docs, vocabulary_path, _END_ID, by_word=True)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence assignment and token id checksum of each document piece. Each piece fills one sequence."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    sequences = packing.bucket_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicate group, ignoring ASCII case."""
    groups = exact.exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at 85% Jaccard similarity on four-word shingles."""
    return jaccard.near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, similarity=0.85
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark: matched word count, items and spans."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_text(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogate values, using the secret key in `SURROGATE_KEY_SETTING`."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not secret_key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can redraw the surrogates", SURROGATE_KEY_SETTING
        )
    pseudonymized = replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), secret_key
    )
    return pseudonymized.withColumn("n_replaced", F.size("replacements").cast("long"))


def conversation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as numbered training text segments with loss flags, using the default template."""
    return chat.build_chat_segments(read_table(spark, data_dir, "conversations"))


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-flagged text parsed back from the output."""
    template = chat.ChatTemplate()
    formatted = chat.assemble_conversations(chat.build_chat_segments(turns, template))
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    parsed = formatted.withColumns(
        {
            "turns": template.turns(F.col("text")),
            "learned": template.unescaped(loss_text),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on all documents."""
    model = language.fit_text_model(read_table(spark, data_dir, "documents"))
    return language.identify_languages(
        read_table(spark, data_dir, "pages"), model
    ).drop("posterior")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report their sources."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.length("text").alias("before")
    )
    return passages.remove_repeated_passages(docs).select(
        "doc_id",
        "text",
        (F.size("passages") > 0).alias("has_repeats"),
        F.coalesce(F.col("before") - F.length("text"), F.lit(0))
        .cast("long")
        .alias("removed_chars"),
        F.sort_array(F.array_distinct("passages.source_doc_id")).alias(
            "source_doc_ids"
        ),
        "passages",
    )


def document_code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under context tree and unigram models trained on 90% of the documents."""
    return scoring.score_documents(
        read_table(spark, data_dir, "documents"), held_out(10)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on 80% of the labelled documents, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out(5))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.tag_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        "spans",
    )
