"""UTC calendar arithmetic on epoch milliseconds.

Only integer and date types are used, never timestamp types, so the session time zone has no effect.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def start_of_day_millis(day: date) -> int:
    """Return midnight UTC of the given date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY


def floor_to(column: Column | str, step: int) -> Column:
    """Round down to a multiple of `step`. Negative values round toward negative infinity."""
    value = F.col(column) if isinstance(column, str) else column
    return value - F.pmod(value, F.lit(step))


def truncating_div(column: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", column, F.lit(divisor))


def floor_div(column: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. For an epoch time, this is its time bucket index."""
    return truncating_div(floor_to(column, divisor), divisor)


def epoch_day(millis: Column | str) -> Column:
    """Return whole days since the epoch. Used for partitioning because, unlike a date, it is never out of range."""
    return floor_div(millis, DAY)


def utc_day(millis: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(millis, DAY).cast("int"))


def utc_week(millis: Column | str) -> Column:
    """Truncate to the Monday of the UTC week."""
    return F.trunc(utc_day(millis), "week")


def utc_month(millis: Column | str) -> Column:
    """Truncate to the first day of the UTC month."""
    return F.trunc(utc_day(millis), "month")


def utc_hour(millis: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return truncating_div(F.pmod(millis, F.lit(DAY)), HOUR).cast("int")


def calendar_units(millis: Column | str) -> dict[str, Column]:
    """Return the calendar columns of the time dimension.

    The input is first truncated toward zero to whole seconds. `week` is the ISO week while `year` is the
    calendar year, and `weekday` ranges from 0 (Sunday) to 6 (Saturday).
    """
    truncated_millis = truncating_div(millis, SECOND) * SECOND
    day = utc_day(truncated_millis)
    return {
        "hour": utc_hour(truncated_millis),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": F.dayofweek(day) - 1,
    }
