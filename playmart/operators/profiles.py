"""Single-pass profiling of a large table, collecting the statistics needed by its joins and insert filters."""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import DAY, floor_div
from playmart.operators.periods import DayRanges
from playmart.operators.skew import (
    MIN_SAMPLE_COUNT,
    select_hot_hashes,
    get_max_hot_keys,
    get_sample_fraction,
)

_DAYS_GROUP_ID = -1


class DataProfile:
    """The distinct days of `time_key` across all rows, and the hot keys per key set among rows matching `joined`.

    Statistics are computed lazily by the first thread that requests them, then cached.
    """

    def __init__(
        self,
        rows: DataFrame,
        time_key: str,
        key_sets: Sequence[Sequence[str]],
        joined: Column | None = None,
    ):
        self._rows = rows
        self._time_key = time_key
        self._joined = F.lit(True) if joined is None else joined
        self._key_sets = [list(keys) for keys in key_sets]
        self._lock, self._found = Lock(), None

    @property
    def days(self) -> DayRanges:
        return DayRanges(self._findings()[_DAYS_GROUP_ID])

    def hot_keys(self, keys: Sequence[str]) -> list[int]:
        return self._findings()[self._key_sets.index(list(keys))]

    def _findings(self) -> dict[int, list[int]]:
        with self._lock:
            self._found = self._found or self._measure()
            return self._found

    def _measure(self) -> dict[int, list[int]]:
        def tag_value(group_id: int, value: Column) -> Column:
            return F.struct(F.lit(group_id).alias("kind"), value.alias("value"))

        day = tag_value(_DAYS_GROUP_ID, floor_div(self._time_key, DAY))
        key_hashes = [
            tag_value(group_id, F.xxhash64(*keys))
            for group_id, keys in enumerate(self._key_sets)
        ]
        df = self._rows.withColumn(
            "_sampled", self._joined & (F.rand(0) < get_sample_fraction(self._rows))
        )
        tagged_df = df.select(
            F.inline(
                F.when(F.col("_sampled"), F.array(day, *key_hashes)).otherwise(
                    F.array(day)
                )
            )
        )
        grouped = tagged_df.filter(F.isnotnull("value")).groupingSets(
            [("kind", "value"), ("kind",)], "kind", "value"
        )
        # The collect is small: one row per distinct day, and a key count bounded by the number of partitions.
        rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("count")))
        candidates_df = grouped.count().filter(
            (F.col("kind") == _DAYS_GROUP_ID) | (F.col("count") > MIN_SAMPLE_COUNT)
        )
        should_collect = (F.col("kind") == _DAYS_GROUP_ID) | (
            F.col("rank") <= get_max_hot_keys(df) + 1
        )
        group_counts = {
            group_id: {} for group_id in range(_DAYS_GROUP_ID, len(key_hashes))
        }
        for group_id, value, count, _ in (
            candidates_df.withColumn("rank", rank).filter(should_collect).collect()
        ):
            group_counts[group_id][value] = count
        days = list(group_counts.pop(_DAYS_GROUP_ID).keys() - {None})
        return {_DAYS_GROUP_ID: days} | {
            group_id: select_hot_hashes(counts, get_max_hot_keys(df))
            for group_id, counts in group_counts.items()
        }
