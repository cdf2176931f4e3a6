"""Pure-Python, record-at-a-time reference implementation of the loader, used to verify Spark results."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta
from typing import NamedTuple

from playmart.sources.parsing import JsonFormat

_WHITESPACE = " \t\r\n"
_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def members(text: str) -> dict[str, str] | None:
    """Map each top-level key to its raw JSON value, or return None if `text` is not a single valid JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    try:
        if not isinstance(decoder.decode(text), dict):
            return None
    except ValueError:
        return None
    fields = {}
    remaining = text.strip(_WHITESPACE)[1:].lstrip(_WHITESPACE)
    while remaining != "}":
        name, end = decoder.raw_decode(remaining)
        remaining = remaining[end:].lstrip(_WHITESPACE + ":")
        _, end = decoder.raw_decode(remaining)
        fields[name], remaining = remaining[:end], remaining[end:].lstrip(
            _WHITESPACE + ","
        )
    return fields


def cut(text: str, max_bytes: int = 256) -> str:
    return text.encode()[:max_bytes].decode(errors="ignore")


def parse_record(
    text: str, json_format: JsonFormat
) -> tuple[str, str | None, tuple | None]:
    """Parse a record and return its status, the failing column (if any) and the row (if valid)."""
    fields = members(text)
    if fields is None:
        return ("json" if text.strip(_WHITESPACE) else "blank"), None, None
    row = []
    for (column, data_type), (field,) in zip(
        json_format.table.columns.items(), json_format.steps, strict=True
    ):
        raw_value = fields.get(field, "null")
        value = (
            json.loads(raw_value)
            if raw_value == "null" or raw_value.startswith('"')
            else raw_value
        )
        if value is not None and data_type == "string":
            if cut(value) != value and not json_format.truncate:
                return "width", column, None
            value = cut(value)
        elif value:
            value = _parse_number(value, data_type)
            if value is None:
                return "type", column, None
        else:
            value = None
        row.append(value)
    return "good", None, tuple(row)


class LoadResult(NamedTuple):
    rows: list[tuple]
    deliveries: list[tuple]
    errors: list[tuple]


def load(raw_rows: list[dict], json_format: JsonFormat) -> LoadResult:
    """Return the staged rows, per-delivery summaries and per-record errors for a load."""
    by_delivery = defaultdict(list)
    for record_id, delivery, path, text in map(dict.values, raw_rows):
        by_delivery[delivery].append(
            (record_id, delivery, path, *parse_record(text, json_format))
        )
    result = LoadResult([], [], [])
    for delivery, records in by_delivery.items():
        valid_rows = [row for *_, row in records if row]
        errors = [
            record[:-1] for record in records if record[3] not in ("good", "blank")
        ]
        accepted = len(errors) < json_format.error_limit
        file_count = len({record[2] for record in records})
        result.rows.extend(valid_rows if accepted else [])
        result.deliveries.append(
            (
                delivery,
                file_count,
                len(valid_rows) + len(errors),
                len(errors),
                accepted,
                len(valid_rows) * accepted,
            )
        )
        result.errors.extend(errors)
    return result


def calendar_units(millis: int) -> tuple[int, ...]:
    dt = datetime(1970, 1, 1) + timedelta(seconds=int(millis / 1000))
    return (
        millis,
        dt.hour,
        dt.day,
        dt.isocalendar().week,
        dt.month,
        dt.year,
        dt.isoweekday() % 7,
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    previous[j] + (source_char != target_char),
                    previous[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def _parse_number(text: str, data_type: str) -> float | int | None:
    match = _NUMBER_PATTERN.fullmatch(text)
    if not match:
        return None
    if data_type == "double":
        return float(text) if math.isfinite(float(text)) else None
    limit = 2 ** (31 if data_type == "int" else 63)
    return (
        int(text)
        if not match[2] and not match[3] and -limit <= int(text) < limit
        else None
    )
