"""Calendar columns of a naive (zone-free) timestamp.

Spark traps avoided here: ``dayofweek`` starts at Sunday = 1, so ``weekday``
(Monday = 0) is used; ``date_trunc`` returns a zoned timestamp, so grid
flooring uses minute arithmetic and keeps the value without zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import BLOCK_DAYS, STEP_MINUTES, points_per_day


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_start(ts) -> Column:
    """Midnight of the day of ``ts`` as a timestamp without zone."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def add_minutes(ts, minutes) -> Column:
    """``ts`` plus a whole number of minutes (a Column or an int)."""
    m = minutes if isinstance(minutes, Column) else F.lit(int(minutes))
    return F.timestamp_add("MINUTE", m, _c(ts))


def slot_to_timestamp(date_col, minutes) -> Column:
    """A day plus a slot offset in minutes; offset 1440 is the next day's 00:00."""
    return add_minutes(_c(date_col).cast("timestamp_ntz"), minutes)


def minute_of_day(ts) -> Column:
    t = _c(ts)
    return F.hour(t) * 60 + F.minute(t)


def day_block(day) -> Column:
    """Number of the block of days that a date lies in."""
    return F.floor(F.unix_date(day) / F.lit(BLOCK_DAYS))


def floor_to_grid(ts, step_minutes: int = STEP_MINUTES) -> Column:
    """Floor to the grid step: minutes below the step, seconds and fractions dropped."""
    t = _c(ts)
    floored = F.floor(minute_of_day(t) / F.lit(step_minutes)) * F.lit(step_minutes)
    return add_minutes(day_start(t), floored.cast("int"))


def slot_index(ts, step_minutes: int = STEP_MINUTES) -> Column:
    """Zero-based slot of the day for a grid step."""
    return F.floor(minute_of_day(ts) / F.lit(step_minutes)).cast("int")


def slots_per_day(step_minutes: int = STEP_MINUTES) -> Column:
    return F.lit(points_per_day(step_minutes)).cast("int")


def tariff_period(ts) -> Column:
    """0 valley for hours 0-5, 2 peak for hours 8-10 and 17-20, 1 flat otherwise."""
    h = F.hour(_c(ts))
    return (F.when(h < 6, F.lit(0))
            .when(((h >= 8) & (h < 11)) | ((h >= 17) & (h < 21)), F.lit(2))
            .otherwise(F.lit(1))).cast("int")


def is_peak(ts) -> Column:
    return (tariff_period(ts) == 2).cast("int")


def weekday(ts) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_c(ts)).cast("int")


def is_weekend(ts) -> Column:
    return (weekday(ts) >= 5).cast("int")


def hour_sin(ts) -> Column:
    return F.sin(F.lit(2 * math.pi) * F.hour(_c(ts)) / F.lit(24.0))


def hour_cos(ts) -> Column:
    return F.cos(F.lit(2 * math.pi) * F.hour(_c(ts)) / F.lit(24.0))


def calendar_columns(ts="ts") -> dict[str, Column]:
    """The calendar parts of a timestamp, by output name."""
    t = _c(ts)
    return {
        "hour": F.hour(t).cast("int"),
        "minute": F.minute(t).cast("int"),
        "weekday": weekday(t),
        "month": F.month(t).cast("int"),
        "day_of_year": F.dayofyear(t).cast("int"),
        "is_weekend": is_weekend(t),
    }


def holiday_flag(listed_rest_day, ts) -> Column:
    """1 on rest days: a listed date follows its calendar flag, an unlisted one the weekend rule."""
    return F.coalesce(_c(listed_rest_day).cast("int"), is_weekend(ts)).cast("int")
