"""Track subscription level history (SCD Type 2), which the user dimension cannot store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.nulls import all_not_null
from playmart.operators.sequences import aggregate_with_neighbors, with_row_numbers
from playmart.schemas import define_table
from playmart.storage.scratch import ScratchTable
from playmart.storage.warehouse import Warehouse

LEVEL_HISTORY = define_table(
    "user_level_history",
    "user_id bigint, version int, level string, valid_from bigint, valid_to bigint",
    primary_key=("user_id", "version"),
    required=("user_id", "version", "level", "valid_from"),
)


def detect_level_changes(events: DataFrame) -> DataFrame:
    """Return each user's initial level and subsequent changes. Timestamp ties resolve to the maximum level."""
    valid_events = events.filter(
        all_not_null("user_id", "ts", "level")
    ).withColumnRenamed("ts", "valid_from")
    with_previous_level = _user_timeline(valid_events, level_before=("level", -1))
    return with_previous_level.filter("level IS DISTINCT FROM level_before").drop(
        "level_before"
    )


def write_level_history(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Write one row per continuous period at a level. `valid_to` is exclusive, and null for the current period."""
    with ScratchTable(detect_level_changes(events)) as changes:
        intervals = _user_timeline(changes.rows, valid_to=("valid_from", 1))
        versioned = with_row_numbers(intervals, ["user_id"], "valid_from", "version")
        return warehouse.ensure(LEVEL_HISTORY).replace(versioned).rows


def _user_timeline(levels: DataFrame, **neighbors: tuple[str, int]) -> DataFrame:
    return aggregate_with_neighbors(
        levels, ["user_id"], ["valid_from"], F.max("level").alias("level"), **neighbors
    )
