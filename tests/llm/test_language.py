from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from playmart.llm import jobs
from playmart.llm.language import fit_text_model, identify_languages
from playmart.llm.tables import read_table
from tests.llm.texts import with_conflicting_columns
from tests.support import read_rows

ENGLISH = "the weather is fine and we will walk through the town this evening "
GERMAN = "das wetter ist schön und wir gehen heute abend durch die stadt "


def make_pages_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "page_id string, url string, html string")


def fit_model(spark, rows: list[tuple]):
    return fit_text_model(spark.createDataFrame(rows, "lang string, text string"))


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(
        spark,
        [
            ("en", ENGLISH * 500),
            ("DE", GERMAN * 500),
            (None, "x"),
            ("fr", None),
            ("en", ""),
        ],
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, at_scale
):
    # The URLs are synthetic test data.
    rows = [("filler", "https://news.example.com/", f'<html lang="en">{ENGLISH}')] * 200
    rows += [
        ("filler", "https://shop.laden.org/", GERMAN),
        ("filler", "https://de.example.com/", GERMAN),
    ] * 20
    cases = {
        "text": (
            "https://news.example.com/",
            f'<html lang="en"><script>{ENGLISH * 9}</script>{GERMAN * 2}',
            "de",
        ),
        "long": (None, f"<!-- {ENGLISH} -->{ENGLISH * 10}{GERMAN * 50_000}", "de"),
        "declared": (None, "<HTML class=x LANG='de-AT'>", "de"),
        "meta": (None, '<meta content="de" http-equiv="Content-Language">', "de"),
        "host": ("http://me@DE.example.com:80/a", "<p></p>", "de"),
        "domain": ("https://new.laden.org/", None, "de"),
        "suffix": ("https://unseen.de/", "", "de"),
        "corpus": (None, None, "en"),
        None: ("not an address", "<", "en"),
    }
    rows += [(name, url, html) for name, (url, html, _) in cases.items()]
    results = identify_languages(
        with_conflicting_columns(make_pages_df(spark, rows), "host", "lang", "text"),
        model,
    ).collect()
    assert len(results) == len(rows) and all(
        sum(row.posterior.values()) == pytest.approx(1) for row in results
    )
    assert {row.page_id: row.lang for row in results if row.page_id in cases} == {
        k: v[2] for k, v in cases.items()
    }


def test_unreliable_lang_attribute_gives_low_confidence(spark, model):
    def get_confidence(german_page_lang: str) -> float:
        rows = [
            ("", None, f'<html lang="en">{ENGLISH}'),
            ("", None, f"<html lang={german_page_lang}>{GERMAN}"),
        ]
        pages = make_pages_df(spark, [*rows * 100, ("bare", None, '<html lang="en">')])
        return (
            identify_languages(pages, model)
            .filter("page_id = 'bare'")
            .first()
            .confidence
        )

    assert get_confidence("en") < 0.6 and get_confidence("de") > 0.95


def test_handles_empty_pages_or_training_data(spark, model):
    assert identify_languages(make_pages_df(spark, []), model).collect() == []
    assert (
        identify_languages(
            make_pages_df(spark, [("a", "x.de", GERMAN)]), fit_model(spark, [])
        )
        .first()
        .lang
        is None
    )


def test_classifies_real_pages_with_and_without_lang_attribute(spark, tables):
    expected = {
        row["page_id"]: re.search('lang="(..)"', row["html"])[1]
        for row in read_rows(tables, "pages")
    }
    stripped_pages = read_table(spark, tables, "pages").withColumn(
        "html", F.regexp_replace("html", ' lang=".."', "")
    )
    stripped_result = identify_languages(
        stripped_pages, fit_text_model(read_table(spark, tables, "documents"))
    )
    for result in (stripped_result, jobs.page_languages(spark, tables)):
        assert sum(
            row.lang == expected[row.page_id] for row in result.collect()
        ) >= 0.97 * len(expected)
