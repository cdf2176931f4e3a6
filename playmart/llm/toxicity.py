"""Detect toxic spans with a word-level conditional random field (CRF) and score documents from its marginals.

Token labels come from annotated spans or, given only document labels, from distant supervision: a cue is a word or
prefix that is significantly overrepresented in toxic documents, and its occurrences in them are labelled toxic.
The tagger is trained on a bounded sample. Inference takes a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import crf
from playmart.llm.arrays import (
    to_list_array,
    merge_intervals,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from playmart.llm.corpus import (
    CachedBroadcast,
    iter_chunks,
    join_by_id,
    select_valid_texts,
    filter_by_derived_columns,
    with_computed_columns,
)
from playmart.llm.words import ALPHANUMERIC, Words, hash_strings
from playmart.storage.scratch import ScratchTable

_NUM_FEATURES = 1 << 20
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)

# Minimum lift: how many times more frequent a cue must be in toxic text than in clean text.
_CUE_LIFT = 8

# Training splits texts into short sequences. Those without a cue are similar, so they are downsampled and upweighted.
_LINE_WORDS, _PLAIN_LINE_WEIGHT = 12, 10

# Ignore marginals below this threshold, which would otherwise accumulate in long texts.
_NOISE = 0.05

# Prior log odds that a document is toxic.
_PRIOR_LOG_ODDS = -3.0

_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level CRF tagger and the logistic regression coefficients that score a document from its marginals."""

    tagger: crf.Tagger
    link: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    sample_rows: int = 10_000,
    sample_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a model on the documents in `labels` (doc_id, toxic as 0 or 1), using text features only.

    `spans` (doc_id, start, end) optionally annotates their toxic spans, with offsets in code points.
    Training uses at most `sample_rows` documents and `sample_bytes` of text, half per class, sampled by a hash
    of the id. Null labels and ids are ignored, and conflicting labels resolve to 1. With no toxic examples,
    the model flags nothing as toxic.
    """
    sample, class_weights = _stratified_sample(
        select_valid_texts(docs), labels, sample_rows // 2, sample_bytes // 2
    )
    is_toxic = sample["toxic"].to_numpy()
    words = Words(sample["text"], ALPHANUMERIC)
    features = _hash_features(words.vocabulary)
    pa.default_memory_pool().release_unused()
    if spans is None:
        tags = _cue_word_mask(words, features, is_toxic)[words.ids] & np.repeat(
            is_toxic, words.counts
        )
    else:
        tags = _annotation_mask(words, sample.select(["doc_id"]), spans)
    tagger = _fit_tagger(words, features, tags)
    doc_features = [
        _document_features(*_tag_words(tagger, chunk["text"]))
        for chunk in iter_chunks(sample.to_batches())
    ]
    return ToxicityModel(
        tagger,
        _fit_logistic_regression(
            np.vstack([np.empty((0, 4)), *doc_features]),
            is_toxic,
            class_weights[is_toxic * 1],
        ),
    )


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the `spans` of words with a toxicity probability of at least 0.5.

    Each span has start and end offsets in code points and the maximum probability of its words. Null or empty
    texts get no spans and the baseline score of a text with no evidence of toxicity.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, model)
    return with_computed_columns(
        docs,
        lambda chunk: _score_texts(broadcast_model.value, chunk["text"]),
        _PREDICTION_SCHEMA,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving the input schema."""
    return filter_by_derived_columns(
        docs, lambda texts: tag_toxicity(texts, model), F.col("score") < threshold
    )


def _stratified_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Return up to `max_rows` and `max_bytes` per class, and the inverse sampling rates as (clean, toxic) weights."""
    doc_labels = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic") == 1).alias("toxic"))
    )
    doc_sizes = texts.select("doc_id", F.octet_length("text").alias("size")).join(
        doc_labels, "doc_id"
    )
    with ExitStack() as stack:
        class_counts = {
            "clean": F.count_if(~F.col("toxic")),
            "toxic": F.count_if("toxic"),
        }
        labelled = stack.enter_context(ScratchTable(doc_sizes, **class_counts))
        samples, class_weights = [], []
        for label, name in enumerate(["clean", "toxic"]):
            eligible = labelled.rows.filter(
                (F.col("toxic") == bool(label)) & (F.col("size") <= max_bytes)
            )
            candidates = (
                eligible.orderBy(F.xxhash64("doc_id")).limit(max_rows).toArrow()
            )
            samples.append(
                candidates.filter(np.cumsum(candidates["size"].to_numpy()) <= max_bytes)
            )
            class_weights.append(labelled.metrics[name] / max(len(samples[-1]), 1))
        sample_ids = texts.sparkSession.createDataFrame(pa.concat_tables(samples))
        return join_by_id(texts, sample_ids, cleanup=stack).toArrow().sort_by(
            "doc_id"
        ), np.array(class_weights)


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Return case-insensitive hashed feature indices for each word and its prefixes."""
    lowercased = pc.utf8_lower(vocabulary)
    forms = [
        lowercased,
        *(pc.utf8_slice_codeunits(lowercased, 0, length) for length in _PREFIX_LENGTHS),
    ]
    buckets = (
        mix64(hash_strings(form) + salt) % _NUM_FEATURES
        for salt, form in enumerate(forms)
    )
    return np.column_stack([column.astype(np.int32) for column in buckets])


def _fit_tagger(words: Words, features: np.ndarray, tags: np.ndarray) -> crf.Tagger:
    is_cue = np.isin(words.ids, words.ids[tags])
    starts = np.flatnonzero(
        concat_ranges(np.zeros_like(words.counts), words.counts) % _LINE_WORDS == 0
    )
    sizes = np.diff(starts, append=len(is_cue))
    has_cue = np.logical_or.reduceat(is_cue, starts)
    is_sampled = has_cue | (mix64(starts) % _PLAIN_LINE_WEIGHT == 0)
    token_indices = concat_ranges(starts[is_sampled], sizes[is_sampled])
    sequences = crf.Chains(
        features, words.ids[token_indices], sizes_to_offsets(sizes[is_sampled])
    )
    return crf.fit(
        sequences,
        tags[token_indices],
        np.where(has_cue, 1.0, _PLAIN_LINE_WEIGHT)[is_sampled],
        _NUM_FEATURES,
    )


def _annotation_mask(
    words: Words, sample_ids: pa.Table, spans: DataFrame
) -> np.ndarray:
    """Flag the words that overlap an annotated span. `sample_ids` must be sorted in ascending order."""
    sample_spans = join_by_id(
        spans.select("doc_id", "start", "end"),
        spans.sparkSession.createDataFrame(sample_ids),
    )
    doc_ids, *bounds = (
        column.to_numpy()
        for column in sample_spans.filter("start < end").distinct().toArrow().columns
    )
    span_starts, span_ends = (
        np.sort((np.searchsorted(sample_ids["doc_id"], doc_ids) << 32) + bound)
        for bound in bounds
    )
    doc_indices = parent_indices(words.offsets)
    positions = concat_ranges(np.zeros_like(words.counts), words.counts)
    word_starts, word_ends = (
        (doc_indices << 32) + bound
        for bound in words.character_spans(doc_indices, positions, positions + 1)
    )
    return np.searchsorted(span_starts, word_ends) > np.searchsorted(
        span_ends, word_starts, "right"
    )


def _cue_word_mask(
    words: Words, features: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Flag the vocabulary words with a feature that a likelihood-ratio test associates with toxic documents.

    A document counts once per distinct word with the feature, so a group of related words can be significant even
    if few documents use it. A cue must occur in at least two toxic documents.
    """
    is_new_context = _first_context_mask(words)
    doc_freqs = np.zeros((2, len(features)), np.int32)
    toxic_doc_freqs = np.zeros(
        (features.shape[1], _NUM_FEATURES), np.min_scalar_type(len(is_toxic))
    )
    for (start, end), label in zip(pairwise(words.offsets), is_toxic, strict=True):
        word_ids = words.ids[start:end][is_new_context[start:end]]
        # NumPy increments a repeated index only once, so these counts are document frequencies.
        doc_freqs[int(label), word_ids] += 1
        if label:
            toxic_doc_freqs[np.arange(features.shape[1]), features[word_ids]] += 1

    is_cue = np.zeros(len(features), bool)
    for buckets, support in zip(features.T, toxic_doc_freqs, strict=True):
        clean_counts, toxic_counts = (
            np.bincount(buckets, counts, _NUM_FEATURES).astype(np.int32)
            for counts in doc_freqs
        )
        total = toxic_counts + clean_counts
        base_rate = (toxic_counts.sum() + 1) / (total.sum() + 2)
        candidates = np.flatnonzero(
            (support > 1)
            & (toxic_counts * (1 - base_rate) > _CUE_LIFT * base_rate * clean_counts)
        )
        observed = np.stack([toxic_counts[candidates], clean_counts[candidates]])
        log_ratio = (
            observed
            * np.log(
                np.maximum(observed, 1)
                / np.outer([base_rate, 1 - base_rate], total[candidates])
            )
        ).sum(axis=0)
        is_cue |= np.isin(
            buckets, candidates[log_ratio > np.log(10 + np.count_nonzero(total > 2))]
        )
    return is_cue


def _first_context_mask(words: Words) -> np.ndarray:
    """Flag the words whose left and right trigrams are both first occurrences, so duplicated text counts once."""
    trigrams = np.zeros(len(words.ids), np.int64)
    for shift in range(3):
        trigrams *= len(words.vocabulary) | 1
        trigrams += np.roll(words.ids, -shift)
    order = np.argsort(trigrams, kind="stable")
    is_first = np.empty(len(trigrams), bool)
    trigrams.sort()
    is_first[order] = run_start_mask(trigrams)
    return is_first & np.roll(is_first, 2)


def _tag_words(tagger: crf.Tagger, texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words(texts, ALPHANUMERIC)
    return (
        words,
        tagger.marginals(
            crf.Chains(_hash_features(words.vocabulary), words.ids, words.offsets)
        )[0],
    )


def _document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build document features: intercept, max marginal, log expected count of distinct toxic words, and dilution."""
    positions = np.flatnonzero(marginals > _NOISE)
    positions = positions[np.argsort(-marginals[positions])]
    doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
    top_indices = np.unique(
        doc_indices * len(words.vocabulary) + words.ids[positions], return_index=True
    )[1]
    expected_counts = np.bincount(
        doc_indices[top_indices],
        marginals[positions[top_indices]],
        minlength=len(words.counts),
    )
    max_marginals = np.zeros(len(expected_counts))
    np.maximum.at(max_marginals, doc_indices, marginals[positions])
    dilution = max_marginals * np.log1p(
        words.counts / (100 * (expected_counts + _NOISE))
    )
    return np.column_stack(
        [
            np.ones(len(expected_counts)),
            max_marginals,
            np.log1p(expected_counts),
            dilution,
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.05,
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression using Newton's method with a bounded step size."""
    prior = np.array([_PRIOR_LOG_ODDS, 0.0, 0.0, 0.0])
    coefs = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + l2_penalty * (
            coefs - prior
        )
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max())
    return coefs


def _score_texts(model: ToxicityModel, texts: pa.Array) -> dict:
    words, marginals = _tag_words(model.tagger, texts)
    positions = np.flatnonzero(marginals >= 0.5)
    doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
    doc_indices, start_word, end_word = merge_intervals(
        doc_indices, positions, positions + 1
    )
    start, end = words.character_spans(
        doc_indices,
        start_word - words.offsets[doc_indices],
        end_word - words.offsets[doc_indices],
    )
    probability = np.maximum.reduceat(
        marginals[positions], np.searchsorted(positions, start_word)
    )
    spans = to_list_array(
        to_struct_array(start=start, end=end, probability=probability),
        doc_indices,
        len(texts),
    )
    return {
        "score": _sigmoid(_document_features(words, marginals) @ model.link),
        "spans": spans,
    }


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
