from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from playmart.llm import context_tree, jobs
from playmart.llm.scoring import score_documents
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_words,
    make_docs_df,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix, preceding bytes in reverse order, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + lower(text).encode() + b"\xff"
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[position - depth : position][::-1], int(
                bits[bit_index]
            )


def build_reference_scorer(training_texts: list[str | None], depth: int):
    """Build a reference context tree weighting (CTW) scorer.

    Each bit is scored by the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in training_texts:
        for prefix, context, bit in iter_bit_contexts(text, depth):
            for length in range(depth + 1):
                counts[prefix, context[:length]][bit] += 1
                children[prefix, context[:length]].add(context[: length + 1])

    def kt_log_prob(zeros: int, ones: int) -> float:
        return (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )

    @cache
    def weighted_log_prob(
        prefix: str, node: bytes, context: bytes = b"", bit: int | None = None
    ) -> float:
        node_log_prob = kt_log_prob(
            *(
                count + (value == bit)
                for value, count in enumerate(counts[prefix, node])
            )
        )
        if len(node) == depth:
            return node_log_prob
        updated_child = context[: len(node) + 1]
        children_log_prob = sum(
            weighted_log_prob(prefix, child)
            for child in children[prefix, node] - {updated_child}
        )
        children_log_prob += (
            weighted_log_prob(prefix, updated_child, context, bit) if context else 0
        )
        return max(node_log_prob, children_log_prob) + math.log(
            (1 + math.exp(-abs(node_log_prob - children_log_prob))) / 2
        )

    def score(text: str | None) -> float:
        bit_contexts = iter_bit_contexts(text, depth)
        return sum(
            weighted_log_prob(prefix, b"", *rest) - weighted_log_prob(prefix, b"")
            for prefix, *rest in bit_contexts
        ) / math.log(10)

    return score


def expected_unigram_rows(
    texts: dict[int, str | None], held_out_ids: set[int]
) -> list[tuple]:
    tokens_by_doc = {doc_id: [*split(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()

    def score_unigrams(tokens: list) -> float:
        return sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )

    return [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            score_unigrams(tokens),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]


@pytest.mark.parametrize("depth", [2, 5])
def test_scores_match_reference_implementation(spark, monkeypatch, depth):
    monkeypatch.setattr(context_tree, "_GRAMS_PER_GROUP", 100)
    rng = random.Random(depth)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, 30, 40)) for _ in range(12)),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "block", "held_out")
    scored = score_documents(docs, F.col("doc_id") % 3 == 0, depth)
    score = build_reference_scorer(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], depth
    )
    assert [row.score for row in sorted(scored.collect())] == pytest.approx(
        list(map(score, texts)), rel=1e-6
    )
    expected = expected_unigram_rows(
        dict(enumerate(texts)), set(range(0, len(texts), 3))
    )
    assert_same_rows(
        scored.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        expected,
    )


def test_scores_edge_case_rows_and_empty_inputs(spark):
    rows = [(1, "ab"), (1, "ab"), (None, "ab"), (2, "xy " * 1_500_000)]
    scored = (
        score_documents(make_docs_df(spark, rows), F.col("doc_id") < 0)
        .orderBy("n_tokens")
        .collect()
    )
    assert len({row.score for row in scored[:3]}) == 1 and not any(
        row.held_out for row in scored
    )
    assert scored[3].n_tokens == 1_500_001 and scored[3].bits_per_byte < 0.001

    untrained = score_documents(make_docs_df(spark, rows[:1]), F.lit(True)).first()
    assert (untrained.bits_per_byte, untrained.n_known, untrained.train_tokens) == (
        8,
        0,
        0,
    )
    assert score_documents(make_docs_df(spark, [])).collect() == []


def test_job_matches_unigram_baseline_and_compresses_held_out_text(spark, tables):
    scored = jobs.document_code_lengths(spark, tables)
    held_out = scored.filter("held_out").collect()
    texts = {row["doc_id"]: row["text"] for row in read_rows(tables, "documents")}
    expected = expected_unigram_rows(texts, {row.doc_id for row in held_out})
    assert_same_rows(
        scored.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        expected,
    )
    assert sum(row.bits_per_byte for row in held_out) < 3 * len(held_out)
