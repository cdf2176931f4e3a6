from __future__ import annotations

import random
from itertools import combinations

import pytest

from playmart.llm import jaccard, jobs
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


def brute_force_clusters(
    texts: dict[int, str | None], width: int, percent: int
) -> list[tuple]:
    shingles = {
        doc_id: shingle_set(split(text), width) for doc_id, text in texts.items()
    }
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def generate_near_duplicate_texts(rng: random.Random) -> list[str | None]:
    """Generate exact and borderline duplicates, a transitive chain, a dense cluster and small-vocabulary texts."""
    texts = []
    for length in (3, 5, 12, 40, 150, 600, 30_000):
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(2 + length // 30))
            for _ in range(5)
        ] + [base, base]
    texts.append(generate_words(rng, 100))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    cluster_base = generate_words(rng, 120)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(5)) for _ in range(150)
    ]
    texts += [
        generate_words(rng, rng.randrange(1, 60), vocabulary=2) for _ in range(80)
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 50), (3, 100)])
def test_degrees_and_components_match_brute_force(spark, width, percent):
    texts = generate_near_duplicate_texts(random.Random(width))
    actual = jaccard.near_duplicates(
        with_conflicting_columns(documents(spark, texts), "block", "digest"),
        width,
        percent / 100,
    )
    assert_same_rows(
        actual, brute_force_clusters(dict(enumerate(texts)), width, percent)
    )


def test_dense_cluster_split_across_tiles_preserves_all_edges(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(jaccard, "_PACK_SHINGLES", 8000)
    texts = generate_near_duplicate_texts(random.Random(0))
    assert_same_rows(
        jaccard.near_duplicates(documents(spark, texts)),
        brute_force_clusters(dict(enumerate(texts)), 5, 80),
    )


def test_dense_cluster_core_is_connected_without_pairwise_verification(
    spark, monkeypatch
):
    verified_pairs = spark.sparkContext.accumulator(0)
    original_similar_sets = jaccard._similar_sets

    def count_verified_pairs(tile, threshold):
        for node, neighbors in original_similar_sets(tile, threshold):
            verified_pairs.add(len(neighbors))
            yield node, neighbors

    monkeypatch.setattr(jaccard, "_similar_sets", count_verified_pairs)
    rng, num_docs = random.Random(5), 3000
    base = generate_words(rng, 150)
    texts = [
        " ".join([*base[: n % 150], f"own{n}", *base[n % 150 + 1 :]])
        for n in range(num_docs)
    ]
    actual = jaccard.near_duplicates(documents(spark, texts))
    assert_same_rows(
        actual, [(doc_id, 146, 0, num_docs - 1) for doc_id in range(num_docs)]
    )
    assert verified_pairs.value < num_docs**2 / 10


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [" ".join(words), " ".join(words[:85]), " ".join(words[16:])]
    actual = jaccard.near_duplicates(documents(spark, texts), 1, 0.85)
    assert_same_rows(actual, [(0, 100, 0, 1), (1, 85, 0, 1), (2, 84, 2, 0)])


def test_deduplication_keeps_lowest_id_and_empty_texts(spark):
    rows = [
        (-5, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (3, "c"),
        (3, "c"),
        (4, None),
        (6, ""),
        (None, "a b"),
    ]
    deduplicated = jaccard.drop_near_duplicates(
        with_conflicting_columns(make_docs_df(spark, rows), "component_id")
    )
    assert deduplicated.columns == ["doc_id", "text", "component_id", "a.b"]
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(-5, "a b"), (3, "c"), (4, None), (6, ""), (None, "a b")],
    )
    assert jaccard.drop_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tables, "documents")}
    assert_same_rows(
        jobs.near_duplicate_groups(spark, tables), brute_force_clusters(texts, 4, 85)
    )
