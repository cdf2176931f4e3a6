"""Test parsing raw JSON into typed rows. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from playmart.functions.text import truncate_bytes
from playmart.schemas import STAGING_EVENTS, define_table
from playmart.sources.json_paths import parse_json_path
from playmart.sources.parsing import SONG_FORMAT, JsonFormat, log_format, parse_records
from tests import plain_python, samples

LOG_FORMAT = log_format(samples.LOG_PATHS)


def parse_texts(spark, texts, json_format):
    """Parse each text with Spark and return results in the same shape as `plain_python.parse_record`."""
    rows = sorted(
        parse_records(samples.records(spark, list(texts)), json_format).collect(),
        key=lambda row: row.record_id,
    )
    values = (
        (
            tuple(row[name] for name in json_format.table.names)
            if row.verdict == "good"
            else None
        )
        for row in rows
    )
    return [
        (row.verdict, row.column_name, value)
        for row, value in zip(rows, values, strict=True)
    ]


def test_parses_valid_records(spark):
    cases = {
        "{}": {},
        ' \t{"song" : "a" }\r': {"song": "a"},
        '{"registration":1574623038893.0}': {"registration": "1574623038893.0"},
        '{"status":1E+2,"sessionId":-0,"auth":1.50}': {
            "status": "1E+2",
            "session_id": "-0",
            "auth": "1.50",
        },
        '{"song":123456789012345678901234567890}': {
            "song": "123456789012345678901234567890"
        },
        '{"song":true,"artist":null,"page":"null"}': {"song": "true", "page": "null"},
        '{"song":{ "a" : [1.0, "}"] },"artist":[ ]}': {
            "song": '{ "a" : [1.0, "}"] }',
            "artist": "[ ]",
        },
        '{"song":"[live]","length":1.50}': {"song": "[live]", "length": 1.5},
        '{"song":"take: 2.0, again","status":2.0}': {
            "song": "take: 2.0, again",
            "status": "2.0",
        },
        r'{"song":"é😀\t\"\\"}': {"song": 'é😀\t"\\'},
        '{"song":"first","song":"last","ts":"x","ts":null}': {"song": "last"},
        '{"Song":"a","extra":{"song":"b","ts":"x"}}': {},
        '{"userId":"39","length":"1e2","ts":-9223372036854775808}': {
            "user_id": 39,
            "length": 100.0,
            "ts": -(2**63),
        },
        '{"userId":"","length":"","song":""}': {"song": ""},
        json.dumps({"song": "é" * 128}): {"song": "é" * 128},
    }
    expected = [
        ("good", None, tuple(map(values.get, STAGING_EVENTS.names)))
        for values in cases.values()
    ]
    assert dict(zip(cases, parse_texts(spark, cases, LOG_FORMAT), strict=True)) == dict(
        zip(cases, expected, strict=True)
    )


def test_classifies_invalid_and_blank_records(spark):
    not_single_object = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "[{}]",
        "null",
        "7",
        '"a"',
        " ",
        "\f",
    ]
    nonstandard_json = [
        "{'a':1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":"\t"}',
        "{a:1}",
    ]
    invalid_integers = [
        "1.0",
        "1e3",
        '" 1"',
        '"+1"',
        '"01"',
        '"1\\n"',
        "true",
        "[1]",
        "9223372036854775808",
        '"٣"',
    ]
    invalid_doubles = ['"NaN"', '"Infinity"', "1e999", '"1d"', '".5"', '"0x10"']
    cases = (
        dict.fromkeys(["", " \t\r\n"], ("blank", None))
        | dict.fromkeys(not_single_object + nonstandard_json, ("json", None))
        | {f'{{"ts":{value}}}': ("type", "ts") for value in invalid_integers}
        | {f'{{"length":{value}}}': ("type", "length") for value in invalid_doubles}
        | {
            '{"itemInSession":2147483648}': ("type", "item_in_session"),
            json.dumps({"ts": "x", "song": "é" * 128 + "!"}): ("width", "song"),
        }
    )
    statuses = [result[:2] for result in parse_texts(spark, cases, LOG_FORMAT)]
    assert dict(zip(cases, statuses, strict=True)) == cases


@pytest.mark.parametrize("form", [LOG_FORMAT, SONG_FORMAT], ids=["logs", "songs"])
def test_random_and_corrupt_records_match_reference_parser(spark, form):
    rng = random.Random(0)
    strings = ["", "7", "2.50", "a: 1.0, b", "{x}", "[", 'q"\\', "é😀", "😀" * 65]
    scalars = [
        "0",
        "-0",
        "12",
        "1.0",
        "-2.5e-3",
        "null",
        "true",
        *(json.dumps(s, ensure_ascii=False) for s in strings),
    ]

    def add_whitespace(text):
        return rng.choice(["", "", " ", "\n\t"]) + text + rng.choice(["", "", " "])

    def make_value(depth):
        if depth > 4 or rng.random() < 0.8 - 0.3 * bool(depth):
            return add_whitespace(rng.choice(scalars))
        return rng.choice(
            [
                make_record(depth + 1),
                f"[{','.join(make_value(depth + 1) for _ in range(rng.randrange(3)))}]",
            ]
        )

    def make_record(depth=0):
        names = rng.choices([*form.fields, "extra", "TITLE"], k=rng.randrange(4))
        return add_whitespace(
            "{"
            + ",".join(
                f"{add_whitespace(json.dumps(name))}:{make_value(depth)}"
                for name in names
            )
            + "}"
        )

    def corrupt_text(text):
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["", *'{}[]",:.0 '])
            + text[position + rng.randrange(2) :]
        )

    texts = [make_record() for _ in range(2000)]
    texts += map(corrupt_text, texts[:])
    for text, result in zip(texts, parse_texts(spark, texts, form), strict=True):
        assert result == plain_python.parse_record(text, form), text


def test_json_paths_extract_from_nested_objects_and_arrays(spark):
    table = define_table(
        "devices", "os string, version string, second bigint, absent string"
    )
    json_format = JsonFormat(
        table, ["$.client.os", "$['client']['v.1']", "$.ids[1]", "$.ids.name"]
    )
    texts = [
        '{"client": {"os": "caf\\u00e9", "v.1": 1.10}, "ids": [[1, 2], "3"]}',
        '{"client": 5, "ids": []}',
        "{",
    ]
    assert parse_texts(spark, texts, json_format) == [
        ("good", None, ("café", "1.10", 3, None)),
        ("good", None, (None, None, None, None)),
        ("json", None, None),
    ]


@pytest.mark.parametrize("path", ["artist", "$", "$.*", "$..a", "$.a[*]", "$.a[-1]"])
def test_json_path_must_select_a_single_element(path):
    with pytest.raises(ValueError, match="single JSON element"):
        parse_json_path(path)


def test_log_format_requires_one_path_per_column():
    with pytest.raises(ValueError, match="18 columns but 17 paths"):
        log_format(samples.LOG_PATHS[1:])


def test_truncate_bytes_respects_code_point_boundaries(spark):
    texts = [
        "a" * prefix_len + char * count
        for prefix_len in range(4)
        for char in "aé～😀"
        for count in (0, 63, 64, 86, 300)
    ]
    df = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    truncated = dict(df.select("text", truncate_bytes(F.col("text"), 256)).collect())
    assert truncated == {text: plain_python.cut(text) for text in texts} | {None: None}
