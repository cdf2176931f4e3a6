"""Strict JSON parsing that preserves the source text of values.

Parsing uses `from_json`, with workarounds for two behaviors. First, it ignores trailing content after the first value,
so a sentinel is appended to each record and must be the next value parsed. Second, it reserializes values read into
string fields (1574623038893.0 becomes 1.574623038893E12), so affected numbers are quoted before parsing and nested
values are extracted from the raw record. In this module, a token is the raw source text of a value.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_WHITE_SPACE = " \t\r\n"
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_LOSSY_NUMBER = rf"(?=-0|-?[0-9]++[.eE]|-?[0-9]{{20}}){_NUMBER}"

# The sentinel is randomly generated per process so that input records cannot spoof it.
_MARKER = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only JSON whitespace."""
    return text.rlike(rf"\A{_SPACE}\z")


def field_names(text: Column) -> Column:
    """Return an array of distinct top-level field names, or null unless the text is exactly one valid object."""
    return F.array_distinct(
        F.map_keys(_parse_object(text, MapType(StringType(), StringType())))
    )


def extract_fields(text: Column, fields: Sequence[str]) -> Column:
    """Extract the top-level `fields` into an array, decoding strings and preserving other values verbatim.

    Names are case-sensitive, duplicate keys resolve to the last value, and missing fields are null. The array
    itself is null unless the text is exactly one valid object.
    """
    aliases = [f"_{position}" for position in range(len(fields))]

    def parse_values(quoted: Column) -> Column:
        # Rename fields by position because Spark resolves names case-insensitively.
        record = _parse_object(quoted, _string_schema([*fields, _MARKER])).cast(
            _string_schema([*aliases, "marker"])
        )
        return _bind(
            record,
            lambda parsed: F.when(
                parsed.isNotNull(), F.array(*(parsed[name] for name in aliases))
            ),
        )

    def restore_nested_values(parsed: Column) -> Column:
        may_be_nested = F.exists(
            parsed, lambda value: F.ascii(value).isin(ord("{"), ord("["))
        )
        names = F.from_json(F.lit(json.dumps(list(fields))), "array<string>")
        source_values = _bind(
            _parse_members(text),
            lambda members: F.transform(
                names, lambda name: _decode_token(_last_member_token(members, name))
            ),
        )
        return F.when(may_be_nested, source_values).otherwise(parsed)

    # The fast-path regex can match inside a string literal, which makes the record invalid. Such records fall
    # back to a regex that skips string literals.
    fast_path = F.regexp_replace(
        text, rf":{_SPACE}({_LOSSY_NUMBER})(?={_SPACE}[,}}])", ':"$1"'
    )
    fallback = F.regexp_replace(
        text,
        rf'\G((?:{_STRING}|[^":]|:(?!{_SPACE}{_NUMBER}))*+:{_SPACE})({_NUMBER})',
        '$1"$2"',
    )
    return _bind(
        F.coalesce(parse_values(fast_path), parse_values(fallback)),
        restore_nested_values,
    )


def extract_path(text: Column, path: Sequence[str | int]) -> Column:
    """Extract the value at a path of field names and array indices in a valid record, as in `extract_fields`."""
    if not path:
        return _decode_token(text)
    segment, *remaining_path = path
    if isinstance(segment, int):
        child = F.when(
            text.startswith("["), _trim(F.get(_split_top_level(text), segment))
        )
    else:
        child = F.when(
            _trim(text).startswith("{"),
            _last_member_token(_parse_members(text), F.lit(segment)),
        )
    return _bind(child, lambda token: extract_path(token, remaining_path))


def is_string_field(text: Column, field: Column) -> Column:
    """Check whether a top-level field of a valid record is a JSON string."""
    return _last_member_token(_parse_members(text), field).startswith('"')


def to_number(text: Column, data_type: str) -> Column:
    """Cast text that is exactly one JSON number to `data_type`. Return null if it is invalid or does not fit."""
    if data_type == "double":
        value = text.try_cast(data_type)
        return F.when(
            text.rlike(rf"\A{_NUMBER}\z") & (F.abs(value) < float("inf")), value
        )
    return F.when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast(data_type))


def _parse_object(text: Column, schema: DataType) -> Column:
    """Parse exactly one valid object, or return null. `schema` is a map, or a struct with the sentinel field."""
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit("," + json.dumps({_MARKER: ""}) + "]}")
    )
    envelope_schema = StructType(
        [StructField("values", ArrayType(schema)), StructField("corrupt", StringType())]
    )

    def unwrap_value(parsed: Column) -> Column:
        values = parsed["values"]
        is_single_value = (F.size(values) == 2) & F.get(values, 1)[_MARKER].isNotNull()
        return F.when(parsed["corrupt"].isNull() & is_single_value, values[0])

    return _bind(
        F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_value
    )


def _split_top_level(container: Column) -> Column:
    """Split the contents of a valid object or array on top-level commas.

    Nesting depth is tracked chunk by chunk. To reduce the chunk count, values up to three levels deep match whole.
    """
    nested_pattern = "(?!)"
    for _ in range(3):
        nested_pattern = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|{nested_pattern})*+[\]}}]'
    contents = F.regexp_extract(_trim(container), r"(?s)\A.(.*).\z", 1)
    chunks = F.regexp_extract_all(
        contents, F.lit(rf'(?:{_STRING}|[^"\[\]{{}},]++|{nested_pattern})++|.'), 0
    )

    def append_chunk(acc: Column, chunk: Column) -> Column:
        depth = acc["depth"] + F.when(chunk.isin("{", "["), 1).when(
            chunk.isin("}", "]"), -1
        ).otherwise(0)
        # Valid JSON never contains a raw U+0001, so it is a safe delimiter to substitute for top-level commas.
        delimited = F.when((chunk == ",") & (acc["depth"] == 0), "\1").otherwise(chunk)
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], delimited).alias("text")
        )

    initial_state = F.expr("struct(0 AS depth, '' AS text)")
    return F.aggregate(
        chunks, initial_state, append_chunk, lambda acc: F.split(acc["text"], "\1")
    )


def _parse_members(valid_object: Column) -> Column:
    """Return an array with the decoded `name` and raw `token` of each object member."""

    def parse_member(member: Column) -> Column:
        name, token = (
            F.regexp_extract(_trim(member), rf"(?s)({_STRING}){_SPACE}:{_SPACE}(.*)", i)
            for i in (1, 2)
        )
        return F.struct(
            F.get_json_object(name, "$").alias("name"), token.alias("token")
        )

    return F.transform(_split_top_level(valid_object), parse_member)


def _last_member_token(members: Column, name: Column) -> Column:
    return F.try_element_at(
        F.filter(members, lambda member: member["name"] == name), F.lit(-1)
    )["token"]


def _decode_token(token: Column) -> Column:
    return F.when(token.startswith('"'), F.get_json_object(token, "$")).when(
        ~token.isin("", "null"), token
    )


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def _string_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(field, StringType()) for field in fields])


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]
