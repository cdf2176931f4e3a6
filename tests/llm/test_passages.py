from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import jobs, passages, run_join
from playmart.llm.passages import (
    SimilarityConfig,
    compact_windows,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    make_docs_df,
    shingle_set,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows


def assert_matches_brute_force(
    spark, texts: list[str], config: SimilarityConfig
) -> list:
    def get_run_shingles(words: list[str], start: int) -> frozenset:
        return frozenset(
            shingle_set(words[start : start + config.words], config.shingle_words)
        )

    expected = set()
    runs_by_shingle = defaultdict(set)
    for doc_id, words in enumerate(map(split, texts)):
        runs = [
            get_run_shingles(words, start)
            for start in range(len(words) - config.words + 1)
        ]
        for start, run in enumerate(runs):
            overlap_counts = Counter(
                other for shingle in run for other in runs_by_shingle[shingle]
            )
            if any(
                n / (len(run) + len(other) - n) >= config.similarity
                for other, n in overlap_counts.items()
            ):
                expected |= {(doc_id, start + offset) for offset in range(config.words)}
        for run in runs:
            for shingle in run:
                runs_by_shingle[shingle].add(run)

    covered = set()
    matches = find_repeated_passages(documents(spark, texts), config).collect()
    for row in matches:
        start, words = len(split(texts[row.doc_id][: row.start])), split(
            texts[row.doc_id][row.start : row.end]
        )
        shingles = get_run_shingles(words, 0)
        source_shingles = get_run_shingles(
            split(texts[row.source_doc_id][row.source_start :]), 0
        )
        assert row.source_doc_id < row.doc_id and len(words) == row.n_words
        assert (
            config.similarity
            <= row.similarity
            <= len(shingles & source_shingles) / len(shingles | source_shingles)
        )
        covered |= {(row.doc_id, start + offset) for offset in range(row.n_words)}
    assert expected and covered == expected
    return matches


@settings(deadline=None)
@given(st.permutations(range(40)), st.integers(0, 40), st.integers(2, 9))
def test_each_eligible_run_maps_to_one_window_centered_on_its_min_hash(
    ranks, boundary, width
):
    windows = compact_windows(
        np.array(ranks, np.uint64) << 40,
        np.array([[0, boundary], [boundary, 40]]),
        width,
    ).T.tolist()
    for start in range(40):
        for end in range(start + width, 41):
            centers = [
                center
                for left, center, right in windows
                if left <= start <= center < end <= right
            ]
            assert centers == (
                []
                if start < boundary < end
                else [min(range(start, end), key=ranks.__getitem__)]
            )


def test_matches_exact_and_near_duplicates_to_earliest_source(spark):
    rng = random.Random(1)
    shared = generate_words(rng, 51)
    long = generate_words(rng, 200)
    short = generate_words(rng, 35)
    edited = [*long[:60], "other", *long[61:130], *long[131:]]
    parts = [
        long,
        shared,
        short,
        shared,
        edited,
        short,
        long + shared,
        generate_words(rng, 80) * 2,
    ]
    texts = [
        " ".join(generate_words(rng, 70) + part + generate_words(rng, 70))
        for part in parts
    ]
    texts += [" ".join(generate_words(rng, 400_000) + shared), *EDGE_CASE_TEXTS]
    matches = find_repeated_passages(
        with_conflicting_columns(documents(spark, texts), "start", "salt", "block")
    ).collect()
    assert sorted((row.doc_id, row.source_doc_id) for row in matches) == [
        (3, 1),
        (4, 0),
        (6, 0),
        (6, 1),
        (8, 1),
    ]
    for row in matches:
        passage = texts[row.doc_id][row.start : row.end]
        assert (
            " ".join(edited if row.doc_id == 4 else parts[row.source_doc_id]) in passage
        )
        shingles, source_shingles = (
            shingle_set(split(t)[:50], 5)
            for t in (passage, texts[row.source_doc_id][row.source_start :])
        )
        assert len(split(passage)) == row.n_words and 0.8 <= row.similarity <= len(
            shingles & source_shingles
        ) / len(shingles | source_shingles)


def test_matches_every_copy_of_frequent_passage_to_first_document(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(passages, "_CHUNK_BYTES", 5000)
    rng = random.Random(2)
    shared = generate_words(rng, 60)
    texts = [
        " ".join(generate_words(rng, n % 40) + shared + generate_words(rng, n % 7))
        for n in range(600)
    ]
    matches = find_repeated_passages(documents(spark, texts))
    assert_same_rows(
        matches.filter("source_doc_id = 0").select("doc_id"),
        [(doc_id,) for doc_id in range(1, 600)],
    )
    assert matches.count() < 4 * len(texts)


def test_finds_exact_duplicate_when_earlier_documents_contain_all_shingles(spark):
    rng = random.Random(4)
    shared = generate_words(rng, 50)
    parts = [shared[start : start + 20] for start in range(31)] * 20 + [shared, shared]
    texts = [
        " ".join(generate_words(rng, 30) + part + generate_words(rng, 30))
        for part in parts
    ]
    assert_same_rows(
        find_repeated_passages(documents(spark, texts)).select(
            "doc_id", "source_doc_id"
        ),
        [(621, 620)],
    )


def test_finds_near_duplicate_when_earlier_documents_contain_all_shingles(spark):
    rng = random.Random(4)
    shared = generate_words(rng, 50)
    parts = [shared[start : start + 20] for start in range(31)] * 20 + [
        shared,
        [*shared[:25], "other", *shared[26:]],
    ]
    texts = [
        " ".join(generate_words(rng, 30) + part + generate_words(rng, 30))
        for part in parts
    ]
    assert_same_rows(
        find_repeated_passages(documents(spark, texts)).select(
            "doc_id", "source_doc_id"
        ),
        [(621, 620)],
    )


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(words=20, shingle_words=2, similarity=0.7)],
)
def test_finds_all_near_duplicates_among_frequent_lines(
    spark, monkeypatch, without_broadcasts, likeness
):
    monkeypatch.setattr(run_join, "_TILE_RUNS", 16)
    rng = random.Random(5)
    # Synthetic data: a few lines, one highly repetitive, sampled in random order and randomly edited.
    lines = [generate_words(rng, length) for length in (8, 12, 15, 19, 24, 30)] + [
        generate_words(rng, 3) * 6
    ]
    parts = [
        [word for line in rng.choices(lines, k=6) for word in line] for _ in range(80)
    ]
    texts = [
        " ".join(apply_random_edits(rng, part, rng.randrange(4))) for part in parts
    ]
    assert_matches_brute_force(spark, texts, likeness)


def test_finds_near_duplicate_when_source_starts_with_same_lines_reordered(spark):
    rng = random.Random(6)
    shared = generate_words(rng, 50)
    lines = [
        word
        for start in range(30, -1, -10)
        for word in shared[start : start + 20] + generate_words(rng, 3)
    ]
    texts = [" ".join(lines + shared), " ".join([*shared[:25], "other", *shared[26:]])]
    (row,) = assert_matches_brute_force(spark, texts, SimilarityConfig())
    assert (row.doc_id, row.start, row.end, row.similarity) == (
        1,
        0,
        len(texts[1]),
        41 / 51,
    )
    assert texts[0][row.source_start :] == " ".join(shared)


def test_exact_join_shuffles_segments_once_and_accepts_extreme_ids(spark, shuffled):
    rng = random.Random(6)
    shared = generate_words(rng, 50)
    lines = [
        word
        for start in range(30, -1, -10)
        for word in shared[start : start + 20] + generate_words(rng, 3)
    ]
    rows = [
        (-(2**63), " ".join(lines + shared)),
        (2**63 - 1, " ".join([*shared[:25], "other", *shared[26:]])),
    ]
    matches = find_repeated_passages(make_docs_df(spark, rows))
    assert_same_rows(
        matches.select("doc_id", "source_doc_id", "similarity"),
        [(2**63 - 1, -(2**63), 41 / 51)],
    )
    first_occurrence_shuffle, exact_join_shuffle = shuffled["levels"]
    assert first_occurrence_shuffle == exact_join_shuffle


def test_removal_preserves_first_occurrences_and_unmatched_texts(spark):
    text = " ".join(generate_words(random.Random(3), 60))
    repetitive_text = "la " * 5000
    rows = [
        (-1, text),
        (2, f" {text}\n"),
        (2, f" {text}\n"),
        (None, text),
        (3, None),
        (4, repetitive_text),
        (5, repetitive_text),
    ]
    deduplicated = remove_repeated_passages(
        with_conflicting_columns(make_docs_df(spark, rows), "passages")
    )
    expected = [
        (-1, text, 0),
        (2, " \n", 1),
        (None, text, 0),
        (3, None, 0),
        (4, repetitive_text, 0),
        (5, " ", 1),
    ]
    assert_same_rows(
        deduplicated.selectExpr("doc_id", "text", "size(passages)"), expected
    )
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []


def test_job_finds_all_exact_duplicates_without_false_positives(spark, tables):
    words_by_doc = {
        row["doc_id"]: split(row["text"]) for row in read_rows(tables, "documents")
    }
    doc_ids_by_hash = defaultdict(set)
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - 49):
            doc_ids_by_hash[hash(tuple(words[start : start + 50]))].add(doc_id)
    expected_ids = {
        doc_id for ids in doc_ids_by_hash.values() for doc_id in ids - {min(ids)}
    }
    rows = jobs.deduplicate_passages(spark, tables).collect()
    assert (
        len(rows) == len(words_by_doc)
        and expected_ids
        and expected_ids <= {row.doc_id for row in rows if row.removed_chars}
    )
    for row in rows:
        for source_id in row.source_doc_ids:
            source_shingles, words = (
                shingle_set(words_by_doc[source_id], 5),
                words_by_doc[row.doc_id],
            )
            assert (
                sum(
                    tuple(words[start : start + 5]) in source_shingles
                    for start in range(len(words))
                )
                >= 0.8 * 46
            )
