"""Date range filters that limit historical scans to the relevant days and support Parquet predicate pushdown."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import DAY, floor_div

_MAX_RANGES = 16


class DayRanges:
    """A bounded number of time ranges covering a set of UTC days. With too many gaps, only the widest are excluded."""

    def __init__(self, day_numbers: Iterable[int]):
        days = self._days = sorted(set(day_numbers))
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in pairwise(days)
            if next_day - prev_day > 1
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        bounds = sorted(
            days[:1] + days[-1:] + [day for gap in widest_gaps for day in gap]
        )
        self.spans = [
            (first * DAY, (last + 1) * DAY - 1)
            for first, last in zip(bounds[::2], bounds[1::2], strict=True)
        ]

    @classmethod
    def of(cls, column: str, df: DataFrame) -> DayRanges:
        """Build ranges from an epoch-millisecond column. Only distinct days are collected, so the result is small."""
        days = df.filter(F.isnotnull(column)).select(floor_div(column, DAY)).distinct()
        return cls(day for (day,) in days.collect())

    def numbers(self, margin_days: int = 0) -> set[int]:
        """Return the epoch day numbers, including any within `margin_days` of them."""
        return {
            day + offset
            for day in self._days
            for offset in range(-margin_days, margin_days + 1)
        }

    def hold(self, column: str, margin_ms: int = 0) -> Column:
        """Return a predicate for timestamps within any range, extended by `margin_ms` on both sides."""
        return self.overlap(F.col(column), F.col(column), margin_ms)

    def overlap(self, start: Column, end: Column, margin_ms: int = 0) -> Column:
        """Return a predicate for intervals that overlap any range, extended by `margin_ms` on both sides."""
        conditions = (
            (end >= low - margin_ms) & (start <= high + margin_ms)
            for low, high in self.spans
        )
        return reduce(operator.or_, conditions, F.lit(False))
