from __future__ import annotations

from collections import defaultdict

from playmart.catalog import plain_sql
from playmart.llm import exact, jobs
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows

# Simulate a hot key: a third of the rows share the same text, spread across all partitions.
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"Text {n % 250}" if n % 3 else "HOT" for n in range(900)),
    "x" * 3_000_000,
    *EDGE_CASE_TEXTS,
]


def brute_force_duplicates(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[lower(text)].append(doc_id)
    return [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    ]


def test_duplicate_groups_match_brute_force(spark, without_broadcasts):
    docs = with_conflicting_columns(
        documents(spark, TEXTS), "digest", "winner", "salt", "count"
    ).repartition(12)
    assert_same_rows(
        exact.exact_duplicates(docs).drop("digest"), brute_force_duplicates(TEXTS)
    )


def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(exact, "_digest", lambda content: bytes([len(content) % 2]))
    assert_same_rows(
        exact.exact_duplicates(documents(spark, TEXTS)).drop("digest"),
        brute_force_duplicates(TEXTS),
    )


def test_deduplication_keeps_one_copy_and_all_rows_with_null_ids(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (3, "b"), (3, "c"), (None, "a"), (None, "a")]
    deduplicated = exact.drop_exact_duplicates(
        with_conflicting_columns(make_docs_df(spark, rows), "kept", "row")
    )
    assert deduplicated.columns == ["doc_id", "text", "kept", "row", "a.b"]
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(2, "A"), (3, "c"), (None, "a"), (None, "a")],
    )
    assert exact.drop_exact_duplicates(make_docs_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, tables):
    job = jobs.exact_duplicate_groups
    assert_matches_sql(job(spark, tables), tables, plain_sql(job))
