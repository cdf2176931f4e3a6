from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import jobs
from playmart.llm.decontamination import remove_benchmark_text, find_benchmark_text
from playmart.llm.fm_index import FMIndex, suffix_array
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_words,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, read_rows

SYMBOLS = st.sampled_from([1, 2, 3, 70_000])
SIZE_CONFIGS = {
    "at once": {},
    "in parts": {"shard_bytes": 500, "part_bytes": 900},
    "in passes": {"shard_bytes": 500, "part_bytes": 450, "parts_per_pass": 2},
}


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def brute_force_overlaps(
    texts: dict[int, str | None], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram, rows = defaultdict(set), []
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return rows


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None)
@given(st.lists(SYMBOLS, max_size=200), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_fm_index_matches_linear_scan(text, phrase):
    text = [*text, *phrase]
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    _, positions = FMIndex(np.array(text)).find(np.array([[*phrase, 0]]))
    assert sorted(positions) == [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("sizes", SIZE_CONFIGS.values(), ids=SIZE_CONFIGS)
def test_overlaps_match_brute_force(spark, sizes):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            ", ".join(generate_words(rng, length, 7))
            for length in [*range(80), 200_000]
        ),
    ]
    items = [
        (n, " ".join(generate_words(rng, rng.randrange(2, 12), 8))) for n in range(25)
    ]
    items += [
        items[0],
        (100, "THE"),
        (101, None),
        (102, "?!"),
        (None, "one two"),
        (9, "日本語 😀"),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "spans", "N_WORDS", "item_ids", "n_hit"
    )
    actual = find_benchmark_text(
        docs, make_benchmark_df(spark, items), window=4, **sizes
    )
    expected = brute_force_overlaps(dict(enumerate(texts)), items, 4)
    assert_same_rows(actual.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_removes_merged_spans_without_matching_across_documents(spark):
    rows = [
        (1, "é😀 a B, c d; x a b c!"),
        (2, "y a"),
        (2, "y a"),
        (None, "b c"),
        (3, None),
    ]
    annotated = find_benchmark_text(
        make_docs_df(spark, rows).coalesce(1),
        make_benchmark_df(spark, [(7, "a b c d")]),
        window=3,
    )
    assert [tuple(span) for span in annotated.first().spans] == [
        (3, 11, 1, 4),
        (15, 20, 6, 3),
    ]
    assert_same_rows(
        remove_benchmark_text(annotated).select("doc_id", "text"),
        [(1, "é😀 ; x !"), *rows[1:]],
    )


def test_multiple_parts_use_one_pass_without_materializing_corpus(spark):
    benchmark = make_benchmark_df(spark, [(n, f"item {n}") for n in range(8)])
    annotated = find_benchmark_text(
        documents(spark, ["item 0, item 7"]), benchmark, part_bytes=100
    )
    assert (
        get_physical_plan(annotated).count("MapInArrow") == 1
        and not annotated.inputFiles()
    )
    assert annotated.first().item_ids == ["0", "7"]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_benchmark_text(
            make_docs_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        find_benchmark_text(documents(spark, ["a b"]), make_benchmark_df(spark, []))
        .first()
        .n_hit
        == 0
    )


def test_job_matches_brute_force(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tables, "documents")}
    items = [(row["item_id"], row["text"]) for row in read_rows(tables, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_overlaps(texts, items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, tables).drop("spans"), expected)
