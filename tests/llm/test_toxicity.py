from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from playmart.llm import crf, jobs
from playmart.llm.toxicity import drop_toxic, fit_toxicity, tag_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows

# Synthetic insults used as test data.
INSULTS = ["blockhead", "dunderpate", "nincompoop"]


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_words(rng, 40, 300) + rng.sample(INSULTS, 2 * (n % 4 == 0))
        for n in range(300)
    ]
    docs = documents(
        spark,
        [
            *(" ".join(rng.sample(words, len(words))) for words in texts),
            *EDGE_CASE_TEXTS,
        ],
    )
    labels = [
        *((n, int(n % 4 == 0)) for n in range(300)),
        (0, 1),
        (300, 0),
        (301, 0),
        (302, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(docs.union(docs.limit(5)), "toxic", "size"),
        make_labels_df(spark, labels),
    )


def test_crf_marginals_match_brute_force_enumeration():
    scores = np.random.default_rng(0).normal(0, 3, 17)
    offsets = [0, 7, 7, 8, 17]
    coupling = 1.3
    chains = crf.Chains(np.arange(17)[:, None], np.arange(17), np.array(offsets))
    token_marginals, pair_marginals = crf.Tagger(scores, 0.0, coupling).marginals(
        chains
    )
    for start, end in pairwise(offsets):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ scores[start:end] + coupling * pairs.sum(axis=1))
        assert token_marginals[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert pair_marginals[start + 1 : end] == pytest.approx(
            weights @ pairs / weights.sum()
        )
    assert not pair_marginals[offsets[:-1]].any()


def test_crf_learns_dependency_between_adjacent_tags():
    ids = np.tile([0, 1, 2, 0, 2, 0], 50)
    tags = np.tile([False, True, True, False, False, False], 50)
    chains = crf.Chains(np.arange(3)[:, None], ids, np.arange(0, 301, 6))
    assert (
        (crf.fit(chains, tags, np.ones(50), 3).marginals(chains)[0] > 0.5) == tags
    ).all()


def test_spans_locate_toxic_words_in_full_text(spark, model):
    texts = [
        "wö1 😀 BLOCKHEAD, dunderpate! wö2 wö3 nincompoop",
        "wö1 " * 1_000_000 + "blockhead",
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        tag_toxicity(
            with_conflicting_columns(documents(spark, texts), "score", "spans"), model
        ).collect()
    )
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in rows
    ]
    assert span_texts == [
        ["BLOCKHEAD, dunderpate", "nincompoop"],
        ["blockhead"],
        *[[]] * len(EDGE_CASE_TEXTS),
    ]
    assert rows[0].score > 0.9 and all(0 <= row.score < 0.1 for row in rows[2:])


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    rows = [(1, "wö1"), (1, "wö1"), (None, None), (2, "wö2 blockhead wö3 nincompoop")]
    filtered_docs = drop_toxic(
        with_conflicting_columns(make_docs_df(spark, rows), "score", "row"), model
    )
    assert_same_rows(
        filtered_docs, [(*row, "mine", "mine", "mine") for row in rows[:3]]
    )
    assert drop_toxic(make_docs_df(spark, []), model).collect() == []


def test_learns_toxic_word_from_few_annotated_spans(spark):
    docs = documents(spark, ["é you utter blockhead you", "you utter genius you"] * 3)
    span_rows = [(0, 12, 21), (2, 13, 14), (4, 12, 21), (4, None, 3)]
    spans = spark.createDataFrame(span_rows, "doc_id long, start int, end int")
    trained_model = fit_toxicity(
        docs, make_labels_df(spark, [(n, 1 - n % 2) for n in range(6)]), spans
    )
    assert [
        span[:2]
        for span in tag_toxicity(documents(spark, ["utter blockhead"]), trained_model)
        .first()
        .spans
    ] == [(6, 15)]


def test_learns_word_stem_from_two_documents_but_not_one(spark):
    rng = random.Random(2)
    stem_variants = [
        [f"{stem}{n}" for n in rng.sample(range(99), 12)]
        for stem in ("numskull", "numskull", "teacups")
    ]
    texts = [
        generate_words(rng, 40, 300) + variants
        for variants in [*stem_variants, *[[]] * 30]
    ]
    docs = documents(
        spark, [" ".join(rng.sample(words, len(words))) for words in texts]
    )
    trained_model = fit_toxicity(
        docs,
        make_labels_df(
            spark, [(n, int(n < len(stem_variants))) for n in range(len(texts))]
        ),
    )
    spans = (
        tag_toxicity(documents(spark, ["numskullery wö1 teacups"]), trained_model)
        .first()
        .spans
    )
    assert [span[:2] for span in spans] == [(0, 11)]


def test_untrained_model_drops_no_rows(spark):
    untrained_model = fit_toxicity(make_docs_df(spark, []), make_labels_df(spark, []))
    assert drop_toxic(documents(spark, INSULTS), untrained_model).count() == len(
        INSULTS
    )


def test_job_predicts_held_out_labels(spark, large_tables):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_tables, "labels")}
    rows = [
        row
        for row in jobs.toxicity_scores(spark, large_tables)
        .filter("held_out")
        .collect()
        if row.doc_id in labels
    ]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in rows)
    assert true_positives >= 0.9 * sum(
        row.predicted for row in rows
    ) and true_positives >= 0.9 * sum(labels[row.doc_id] for row in rows)
