"""Read and parse JSONPath lists, which map JSON elements to table columns by position."""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAGING_EVENTS
from playmart.storage import files

_PATH_SEGMENT_PATTERN = re.compile(
    r"""\.([^.\[\]*]+)|\['([^']+)'\]|\["([^"]+)"\]|\[(\d+)\]"""
)


def parse_json_path(path: str) -> tuple[str | int, ...]:
    """Split a path such as `$.client.os` or `$['tags'][0]` into field names and array indices."""
    if not re.fullmatch(rf"\$(?:{_PATH_SEGMENT_PATTERN.pattern})+", path):
        raise ValueError(f"not a path to a single JSON element: {path!r}")
    return tuple(
        int(index) if index else "".join(names)
        for *names, index in _PATH_SEGMENT_PATTERN.findall(path)
    )


def read_paths_from_file(spark: SparkSession, path: str) -> list[str]:
    """Read JSON paths from a file of the form {"jsonpaths": ["$.artist", ...]}."""
    return json.loads(files.read_text(spark, path))["jsonpaths"]


def read_paths_from_table(log_paths: DataFrame) -> list[str]:
    """Read JSON paths from (ordinal, json_path) rows, requiring exactly one per column of the events table."""
    expected_count = len(STAGING_EVENTS.columns)
    rows = log_paths.orderBy("ordinal").take(expected_count + 1)
    if [row.ordinal for row in rows] != list(range(1, expected_count + 1)):
        raise ValueError(
            f"the path table needs each ordinal from 1 to {expected_count} once"
        )
    return [row.json_path for row in rows]
