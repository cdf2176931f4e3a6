"""Bayesian language identification for web pages, based on their text, markup and URL.

    P(language | page) ~ P(text | language) * P(declared language | language) * P(language | host)

The host prior is estimated from the text of the host's other pages and smoothed hierarchically: host towards
domain, domain towards top-level domain (TLD), and TLD towards the corpus. The reliability of declared languages
is also estimated from the corpus. The text likelihood dominates for long pages, while short ones rely on the prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import list_sums
from playmart.llm.blocks import Entries, reduce_by_key
from playmart.llm.corpus import iter_chunks, with_computed_columns
from playmart.llm.expressions import let
from playmart.llm.words import byte_grams
from playmart.operators.joins import skew_join
from playmart.storage.scratch import materialize

# Country-code TLDs associated with each language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_GRAM_BYTES, _SLOTS = 3, 65_521
_MAX_LANGUAGES = 256
_BLOCK_BYTES = 32 << 20

# Prior probability that a declared language or country-code TLD is correct, before observing the corpus.
_TRUST = 0.9

# Probability floor: even a large monolingual host has occasional pages in another language.
_NOISE_FRACTION = 0.001

_MARKUP = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,32};"
)
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$|^[^.]+$"


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed byte trigrams, with one row per language."""

    languages: list[str]
    log_chances: np.ndarray


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model on all rows with non-null `text` and `lang`. Supports up to 256 languages."""

    def iter_chunk_counts(block: pa.RecordBatch) -> Iterator[Entries]:
        for chunk in iter_chunks([block]):
            counts = np.bincount(_hash_trigrams(chunk["text"])[0])
            yield np.flatnonzero(counts), counts[counts > 0]

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_chunks(batches, _BLOCK_BYTES):
            for lang in block["lang"].unique():
                slots, counts = reduce_by_key(
                    iter_chunk_counts(block.filter(pc.equal(block["lang"], lang))),
                    [np.add],
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(slots)),
                        "slot": slots,
                        "count": counts,
                    }
                )

    labelled = docs.select(F.lower("lang").alias("lang"), "text").dropna()
    partial_counts = labelled.mapInArrow(
        count_trigrams, "lang string, slot long, count long"
    )
    with ExitStack() as scratch:
        totals = materialize(
            partial_counts.groupBy("lang", "slot").agg(F.sum("count").alias("count")),
            scratch,
        )
        languages = sorted(
            lang
            for (lang,) in totals.select("lang").distinct().take(_MAX_LANGUAGES + 1)
        )
        if len(languages) > _MAX_LANGUAGES:
            raise ValueError(f"there are more than {_MAX_LANGUAGES} languages")
        sparse_counts = totals.select(
            F.array_position(_language_array(languages), F.col("lang")) - 1,
            "slot",
            "count",
        ).toArrow()
    counts = np.full((len(languages), _SLOTS), 0.1)
    counts[sparse_counts[0].to_numpy(), sparse_counts[1].to_numpy()] += sparse_counts[
        2
    ].to_numpy()
    return TextModel(
        languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    )


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict the most probable `lang` and its `confidence` for each (page_id, url, html) row.

    Also returns text_lang (predicted from text only), declared_lang, host, and the `posterior` of every language.
    `smoothing` is the weight of the parent prior, as a pseudocount of pages. Null or missing evidence is ignored,
    so a page without any gets the corpus prior. Ties are broken alphabetically by language. Rows are not
    deduplicated by id. A model with no languages produces nulls.
    """
    languages = model.languages
    with ExitStack() as scratch:
        evidence = materialize(_extract_evidence(pages, model), scratch)
        vote_sums = _vector(F.sum(F.col("vote")[i]) for i in range(len(languages)))
        declared_index = F.coalesce(
            F.array_position(_language_array(languages), F.col("declared_lang")),
            F.lit(0),
        ).cast("int")
        declaration_votes = np.zeros((len(languages) + 1, len(languages)))
        for index, counts in evidence.groupBy(declared_index).agg(vote_sums).collect():
            declaration_votes[index] = counts

        levels = ("suffix", "domain", "host")
        hosts = materialize(
            evidence.groupBy(*levels).agg(vote_sums.alias("vote")), scratch
        )
        host_stats = hosts.withColumnRenamed("vote", "host_votes")
        for level in levels[:-1]:
            totals = materialize(
                hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes")), scratch
            )
            host_stats = skew_join(host_stats, totals, [level], profile=hosts)
        enriched = skew_join(
            evidence, materialize(host_stats.drop(*levels[:-1]), scratch), ["host"]
        )

        prior = _suffix_prior(languages, declaration_votes.sum(axis=0))
        for level in levels:
            leave_one_out_votes = F.zip_with(
                f"{level}_votes",
                "vote",
                lambda total, page_vote: F.greatest(total - page_vote, F.lit(0.0)),
            )
            prior = _normalized(
                F.zip_with(
                    leave_one_out_votes,
                    prior,
                    lambda count, parent_prob: count + smoothing * parent_prob,
                )
            )
        enriched = enriched.withColumn(
            "prior",
            F.when(F.col("host") == "", _shares(declaration_votes)).otherwise(prior),
        )

        declaration_likelihood = F.array(
            *map(_vector, _declaration_likelihoods(declaration_votes, smoothing))
        )[declared_index]
        weighted_prior = F.zip_with(
            "prior",
            declaration_likelihood,
            lambda prob, likelihood: (prob + _NOISE_FRACTION) * likelihood,
        )
        scored = enriched.withColumn(
            "posterior",
            _normalized(F.zip_with(weighted_prior, "likelihood", lambda a, b: a * b)),
        )
        return materialize(
            scored.select(
                "page_id",
                _most_likely(languages, "posterior").alias("lang"),
                F.array_max("posterior").alias("confidence"),
                F.when(F.array_max("vote") > 0, _most_likely(languages, "vote")).alias(
                    "text_lang"
                ),
                "declared_lang",
                F.nullif("host", F.lit("")).alias("host"),
                F.map_from_arrays(_language_array(languages), "posterior").alias(
                    "posterior"
                ),
            )
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    trigrams, offsets = byte_grams(texts, _GRAM_BYTES)
    return trigrams % _SLOTS, offsets


def _extract_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's URL parts, declared language, relative text `likelihood` and soft `vote` for the priors."""
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST, 1)
    declarations = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    )
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(host, _DOMAIN, 0).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.lower(F.coalesce(*declarations)).alias("declared_lang"),
        F.regexp_replace("html", _MARKUP, " ").alias("text"),
    )
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(model.log_chances)

    def score_texts(chunk: pa.RecordBatch) -> dict:
        texts = pc.binary_join(
            pc.ascii_split_whitespace(pc.ascii_trim_whitespace(chunk["text"])), " "
        )
        slots, offsets = _hash_trigrams(texts)
        has_text = np.diff(offsets)[:, None] > 1
        log_likelihood = np.zeros((len(chunk), len(broadcast_log_probs.value)))
        for lang_index, log_probs in enumerate(broadcast_log_probs.value):
            # Divide by the n-gram size because overlapping n-grams count each byte several times.
            log_likelihood[:, lang_index] = (
                list_sums(log_probs.astype(float)[slots], offsets) / _GRAM_BYTES
            )
        likelihood = np.exp(
            (
                log_likelihood
                - log_likelihood.max(axis=1, keepdims=True, initial=-np.inf)
            )
            * has_text
        )
        vote = has_text * likelihood / likelihood.sum(axis=1, keepdims=True)
        row_offsets = (
            np.arange(len(chunk) + 1, dtype=np.int32) * log_likelihood.shape[1]
        )
        vectors = {"likelihood": likelihood, "vote": vote}
        return {
            name: pa.ListArray.from_arrays(row_offsets, values.ravel())
            for name, values in vectors.items()
        }

    return with_computed_columns(
        parsed, score_texts, "likelihood array<double>, vote array<double>"
    ).drop("text")


def _shares(votes: np.ndarray) -> Column:
    counts = np.atleast_2d(votes).sum(axis=0) + 1
    return _vector(counts / counts.sum())


def _suffix_prior(languages: list[str], votes: np.ndarray) -> Column:
    """Return the corpus language distribution, weighted towards the language of the page's country-code TLD, if any."""
    tld_matches = _vector(
        F.col("suffix").isin(*COUNTRY_SUFFIXES.get(lang, ())).cast("int")
        for lang in languages
    )
    return _normalized(
        F.zip_with(
            _shares(votes),
            tld_matches,
            lambda prob, is_match: (1 - _TRUST) * prob + _TRUST * is_match,
        )
    )


def _declaration_likelihoods(
    declaration_votes: np.ndarray, smoothing: float
) -> np.ndarray:
    """Estimate P(declaration | language), one row per declaration. Row 0 (missing or unknown) is uninformative."""
    n_languages = declaration_votes.shape[1]
    counts = declaration_votes[1:] + smoothing * (
        _TRUST * np.eye(n_languages) + (1 - _TRUST) / max(n_languages, 1)
    )
    return np.vstack(
        [np.ones(n_languages), counts / counts.sum(axis=0) + _NOISE_FRACTION]
    )


def _language_array(languages: list[str]) -> Column:
    return F.lit(languages).cast("array<string>")


def _vector(values) -> Column:
    return F.array(*map(F.lit, values)).cast("array<double>")


def _normalized(vector: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return let(vector, divide_by_sum)


def _most_likely(languages: list[str], scores_col: str) -> Column:
    return F.get(
        _language_array(languages),
        F.array_position(scores_col, F.array_max(scores_col)).cast("int") - 1,
    )
