"""Parse raw JSON records into typed staging rows, each with a validation status."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import json_text
from playmart.functions.text import truncate_bytes
from playmart.operators.frames import compute_once
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, MAX_TEXT_BYTES, TableSpec
from playmart.sources.json_paths import parse_json_path

SONG_ERROR_LIMIT = 250
"""A delivery with at least this many invalid song files is rejected."""


@dataclass(frozen=True)
class JsonFormat:
    """Column mapping and validation options for loading JSON records into a table.

    `paths` holds one JSON path per column; if omitted, columns are matched to fields by name.
    Oversized strings are truncated if `truncate` is set, and invalidate the record otherwise. A delivery
    with `error_limit` or more invalid records is rejected.
    """

    table: TableSpec
    paths: Sequence[str] | None = None
    truncate: bool = False
    error_limit: int = 1

    def __post_init__(self):
        if len(self.steps) != len(self.table.columns):
            raise ValueError(
                f"{self.table.name} has {len(self.table.columns)} columns but {len(self.steps)} paths"
            )

    @property
    def steps(self) -> list[tuple[str | int, ...]]:
        if self.paths is None:
            return [(name,) for name in self.table.names]
        return [parse_json_path(path) for path in self.paths]

    @property
    def fields(self) -> list[str]:
        """The top-level fields to extract; all others are ignored."""
        return list(
            dict.fromkeys(
                segments[0] for segments in self.steps if isinstance(segments[0], str)
            )
        )


def log_format(json_paths: Sequence[str]) -> JsonFormat:
    """Return the activity log format: columns are mapped by JSON path, and one invalid line rejects its delivery."""
    return JsonFormat(STAGING_EVENTS, json_paths)


SONG_FORMAT = JsonFormat(STAGING_SONGS, truncate=True, error_limit=SONG_ERROR_LIMIT)
"""Song metadata format: maps columns by field name, truncates long strings and tolerates some invalid files."""


class Source(NamedTuple):
    """Raw records (see `playmart.sources.records`) and the format used to parse them."""

    records: DataFrame
    form: JsonFormat


def parse_records(records: DataFrame, json_format: JsonFormat) -> DataFrame:
    """Add the table's typed columns and a validation status to a batch or streaming DataFrame of raw records.

    `verdict` is 'good', 'blank', or an error code: 'json' if the record is not a single valid JSON object,
    'width' for an oversized string, or 'type' for a value that cannot be cast to its numeric column.
    For the last two, `column_name` is the first invalid column. Only invalid records keep their `text`.
    """
    columns = json_format.table.columns
    typed_columns = {
        name: _cast_raw_value(F.col(f"_{name}"), dtype, json_format)
        for name, dtype in columns.items()
    }
    error_cases = " ".join(
        f"WHEN {_invalid_value_sql(name, dtype, json_format)} THEN '{name}'"
        for name, dtype in columns.items()
    )
    validation_status = (
        F.when(
            F.isnull("_fields"),
            F.when(json_text.is_blank(F.col("text")), "blank").otherwise("json"),
        )
        .when(F.isnull("column_name"), "good")
        .when(F.col("column_name").isin(json_format.table.text_columns), "width")
        .otherwise("type")
    )
    return (
        _with_raw_values(records, json_format)
        .withColumns(typed_columns)
        .withColumn("column_name", F.expr(f"CASE {error_cases} END"))
        .withColumn("verdict", validation_status)
        .withColumn("text", F.when(is_invalid_record(), F.col("text")))
        .select(*records.columns, "verdict", "column_name", *columns)
    )


def is_valid_record() -> Column:
    return F.col("verdict") == "good"


def is_invalid_record() -> Column:
    return F.col("verdict").isin("json", "width", "type")


def _with_raw_values(records: DataFrame, json_format: JsonFormat) -> DataFrame:
    """Add each column's raw string as `_<column>`, plus `_fields`, which is null unless the record is a JSON object."""
    text, fields = F.col("text"), json_format.fields
    parsed = compute_once(records, "_fields", json_text.extract_fields(text, fields))
    top_level_exprs = []
    for name, segments in zip(json_format.table.names, json_format.steps, strict=True):
        if len(segments) == 1 and segments[0] in fields:
            top_level_exprs.append(
                f"get(_fields, {fields.index(segments[0])}) AS `_{name}`"
            )
        else:
            parsed = compute_once(
                parsed,
                f"_{name}",
                F.when(F.isnotnull("_fields"), json_text.extract_path(text, segments)),
            )
    return parsed.selectExpr("*", *top_level_exprs)


def _cast_raw_value(raw_value: Column, dtype: str, json_format: JsonFormat) -> Column:
    if dtype != "string":
        return json_text.to_number(raw_value, dtype)
    return (
        truncate_bytes(raw_value, MAX_TEXT_BYTES) if json_format.truncate else raw_value
    )


def _invalid_value_sql(name: str, dtype: str, json_format: JsonFormat) -> str:
    """Return a SQL predicate matching invalid raw values. An empty string in a numeric column is a valid null."""
    if dtype != "string":
        return f"`{name}` IS NULL AND `_{name}` <> ''"
    return (
        "false"
        if json_format.truncate
        else f"octet_length(`_{name}`) > {MAX_TEXT_BYTES}"
    )
