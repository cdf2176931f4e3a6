from __future__ import annotations

import ipaddress
import re
from itertools import product

import pytest

from playmart.llm import jobs
from playmart.llm.entities import GIVEN_NAMES
from playmart.llm.surrogates import replace_personal_data
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, read_rows

# All names, addresses, numbers and keys in this file are synthetic test data.
TEXTS = [
    "Maria Keller <Maria.K@example.org> met Dr. John O'Neil. Keller's number is +1 (202) 555-0143.",
    "Ms. KELLER, MARIA: 202.555.0143, maria.k@example.org!",
    "Ольга Смирнова и Иван Смирнов, Ελένη Παππά, 张伟@example.cn",
    "4111 1111 1111 1111, 4111111111111111, 078-05-1120, 192.0.2.17, 00112233445566778899aabbccddeeff",
    "Version 1.2.3.4.5 of 2021-03-05 costs 1614902400000 or 12345; The Keller is a cellar.",
]


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


@pytest.fixture(scope="module")
def replaced(spark):
    docs = documents(
        spark, [*TEXTS, "so long " * 200_000 + "192.0.2.17", *EDGE_CASE_TEXTS]
    )
    return sorted(
        replace_personal_data(
            with_conflicting_columns(docs, "row", "replacements", "pattern"), "key"
        ).collect()
    )


def test_entity_gets_same_surrogate_across_documents(replaced):
    maria, keller, email, _, _, standalone_keller, phone = (
        replacement.text for replacement in replaced[0].replacements
    )
    assert keller == standalone_keller != "Keller"
    dotted_phone = ".".join(re.findall(r"\d{3,}", phone))
    assert (
        replaced[1].text
        == f"Ms. {keller.upper()}, {maria.upper()}: {dotted_phone}, {email.lower()}!"
    )
    assert replaced[5].text == "so long " * 200_000 + replaced[3].replacements[3].text


def test_surrogates_match_gender_script_and_format(replaced):
    maria, _, email, john, surname, _, phone = (
        replacement.text for replacement in replaced[0].replacements
    )
    olga, female_surname, ivan, male_surname, eleni, greek_surname, chinese_email = (
        replacement.text for replacement in replaced[2].replacements
    )
    groups = [
        ("latin", "female"),
        ("latin", "male"),
        ("cyrillic", "female"),
        ("cyrillic", "male"),
        ("greek", "female"),
    ]
    for name, group in zip([maria, john, olga, ivan, eleni], groups, strict=True):
        assert name in GIVEN_NAMES[group].split() and name not in " ".join(TEXTS)
    assert (
        re.fullmatch("[А-Я][а-я]{4}ов", male_surname)
        and female_surname == male_surname + "а"
        and re.fullmatch("[Α-Ω][α-ω]{4}", greek_surname)
    )
    assert re.fullmatch(r"[一-鿿]{2}@[a-z]{7}\.cn", chinese_email) and phone.startswith(
        "+1 "
    )
    assert shape(f"{email} {surname} {phone}") == shape(
        "Maria.K@example.org O'Neil +1 (202) 555-0143"
    )

    spaced_card, card, _, address, secret = (
        replacement.text for replacement in replaced[3].replacements
    )
    assert [replacement.kind for replacement in replaced[3].replacements] == [
        "card",
        "card",
        "ssn",
        "ip",
        "secret",
    ]
    assert (
        shape(replaced[3].text[:-32]) == shape(TEXTS[3][:-32])
        and spaced_card.replace(" ", "") == card
    )
    assert (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    assert ipaddress.ip_address(address) and re.fullmatch("[0-9a-f]{32}", secret)


def test_replaces_given_names_in_caseless_scripts_only_as_whole_words(spark):
    embedded_names = "रमेशा श्रीरमेश المحمدية"
    docs = documents(spark, [f"فاطمة يوسف सुनीता राहुल ❤\ufe0fMaria {embedded_names}"])
    row = replace_personal_data(docs, "key").first()
    groups = [
        *product(["arabic", "devanagari"], ["female", "male"]),
        ("latin", "female"),
    ]
    for replacement, group in zip(row.replacements, groups, strict=True):
        assert replacement.text in GIVEN_NAMES[group].split()
    assert row.text.endswith(embedded_names) and not {
        "فاطمة",
        "يوسف",
        "सुनीता",
        "राहुल",
    } & set(row.text.split())


def test_preserves_texts_without_entities_and_extra_columns(replaced):
    assert [(row.text, row.replacements) for row in [replaced[4], *replaced[6:]]] == [
        (text, []) for text in [TEXTS[4], *EDGE_CASE_TEXTS]
    ]
    assert {(row["row"], row["pattern"], row["a.b"]) for row in replaced} == {
        ("mine",) * 3
    }


def test_surrogates_depend_on_key_but_not_doc_id(spark, replaced):
    docs = make_docs_df(spark, [(None, TEXTS[0]), (1, TEXTS[0]), (1, TEXTS[0])])
    assert [row.text for row in replace_personal_data(docs, "key").collect()] == [
        replaced[0].text
    ] * 3
    assert replace_personal_data(docs, "other").first().text != replaced[0].text
    assert replace_personal_data(make_docs_df(spark, []), "key").collect() == []


def test_surrogates_are_unique_and_exclude_originals_in_small_value_space(
    spark, without_broadcasts
):
    names = [
        f"Mr. {consonant}{vowel}" for consonant in "BCDFGHJKLMNP" for vowel in "aeiou"
    ]
    texts = [
        row.text
        for row in sorted(
            replace_personal_data(
                documents(spark, names + names[:1] * 90), "k"
            ).collect()
        )
    ]
    assert len(set(texts)) == len(set(texts[: len(names)])) == len(names) and not set(
        texts
    ) & set(names)


def test_job_replaces_pii_without_python_udfs(spark, tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+(?:\.\d+){3}|\b[0-9a-fA-F]{40}\b"
    )
    before = {row["doc_id"]: row["text"] for row in read_rows(tables, "documents")}
    result = jobs.pseudonymize_documents(spark, tables)
    after = {row.doc_id: row.text for row in result.collect()}
    originals, surrogates = (
        pii_pattern.findall(" ".join(texts.values())) for texts in (before, after)
    )
    assert (
        before.keys() == after.keys()
        and len(originals) == len(surrogates) > 0
        and not set(originals) & set(surrogates)
    )
    assert all(
        after[doc_id] == text
        for doc_id, text in before.items()
        if not re.search(r"\d", text)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
