"""Measured actuals as each day's forecast run saw them.

A day is forecast the morning before, when part of that morning's actuals and all later corrections are still to come. Features
built from today's table would show them to a model in training. Here each message counts from the first day whose run came after it.

A series' messages are replayed in this order against one array of slots, so every day sees its own state of the table and
gaps are filled from what was known then.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import floor_to_grid, slot_index
from ..functions.numeric import nan_to_null
from ..sources.day_sheets import keep_last_line, with_source_keys
from ..spec import ACTUALS, KEY, SLOTS_PER_DAY

#: Hours from a run to the start of the day that it forecasts.
RUN_LEAD_HOURS = 16
#: The features that rest on measured actuals.
SEEN_FEATURES = ["actual_sys_load_lag_1d", "actual_wind_solar_lag_1d", "load_forecast_error"]
SEEN_SCHEMA = f"{KEY} string, _slot long, _load double, _wind_solar double"


def slot_number(ts) -> Column:
    """Slots since 1970; a day's first one is a multiple of the slots of a day."""
    return F.unix_date(F.to_date(ts)).cast("long") * SLOTS_PER_DAY + slot_index(ts)


def message_states(readings: DataFrame, lead_hours: int = RUN_LEAD_HOURS) -> DataFrame:
    """(series_id, field_name, slot, day, value): what runs know of a slot from the run for ``day`` on, until a later row changes it."""
    day = F.unix_date(F.to_date(F.col("received_at") + F.make_dt_interval(hours=F.lit(lead_hours)))).cast("long") + 1
    return (readings.groupBy(KEY, "field_name", slot_number(floor_to_grid("ts")).alias("slot"), day.alias("day"))
            .agg(F.max_by(F.struct(nan_to_null("value").alias("v")), F.struct("received_at", "reading_id")).alias("_m"))
            .select(KEY, "field_name", "slot", "day", F.col("_m.v").alias("value")))


def sheet_bounds(lines: DataFrame) -> DataFrame:
    """(series_id, sheet_from, sheet_to): first and last slot of each series' sheets, which runs may look ahead to."""
    start = F.unix_date("trade_date").cast("long") * SLOTS_PER_DAY
    closes = nan_to_null("slot_2400").isNotNull().cast("int")
    return (keep_last_line(with_source_keys(lines)).groupBy(KEY)
            .agg(F.min(start).alias("sheet_from"), F.max(start + SLOTS_PER_DAY - 1 + closes).alias("sheet_to")))


def _filled(known: np.ndarray, start: int, end: int) -> np.ndarray:
    """For each slot from ``start`` to ``end`` the last known one up to it, else the first known one; -1 if there is none."""
    before = np.flatnonzero(known[:start])
    at = np.where(known[start:end], np.arange(start, end), before[-1] if len(before) else -1)
    at = np.maximum.accumulate(at)
    if at[0] < 0 and known.any():
        at[at < 0] = known.argmax()
    return at


def _replay(series: pd.DataFrame) -> pd.DataFrame:
    """Yesterday's load and renewables for every slot that a run's own table has."""
    series = series.sort_values("day", kind="stable")
    sheet = series[["sheet_from", "sheet_to"]].iloc[0].to_numpy("float64", na_value=np.nan)
    grid_from, grid_to = np.nan_to_num(sheet, nan=np.inf)[0], np.nan_to_num(sheet, nan=-np.inf)[1]
    slots, values = series["slot"].to_numpy("int64"), series["value"].to_numpy("float64", na_value=np.nan)
    first = int(min(slots.min(), grid_from)) // SLOTS_PER_DAY
    n_days = int(max(slots.max(), grid_to)) // SLOTS_PER_DAY - first + 1
    base = first * SLOTS_PER_DAY
    state = {f: np.full(n_days * SLOTS_PER_DAY, np.nan) for f in ACTUALS}
    reported = np.zeros(n_days * SLOTS_PER_DAY, bool)
    fields, days = series["field_name"].to_numpy(), series["day"].to_numpy("int64")
    ends = np.searchsorted(days, np.arange(first, first + n_days), side="right")
    found, done = [], 0
    for day, end in enumerate(ends):
        new = slice(done, end)
        done = end
        for field in ACTUALS:
            of = fields[new] == field
            state[field][slots[new][of] - base] = values[new][of]
            if field != ACTUALS[0]:
                reported[slots[new][of] - base] = True
        if new.start < new.stop:
            grid_from, grid_to = min(grid_from, slots[new].min()), max(grid_to, slots[new].max())
        if day == 0:
            continue
        start = (day - 1) * SLOTS_PER_DAY
        load, wind, solar = (state[f] for f in ACTUALS)
        at, renewable = (_filled(known, start, start + SLOTS_PER_DAY) for known in (~np.isnan(load), reported))
        now = np.arange(start, start + SLOTS_PER_DAY) + base + SLOTS_PER_DAY
        found.append(pd.DataFrame({
            "_slot": now, "_load": np.where(at < 0, np.nan, load[at]),
            "_wind_solar": np.where(renewable < 0, np.nan, np.nan_to_num(wind[renewable]) + np.nan_to_num(solar[renewable])),
        })[(now - SLOTS_PER_DAY >= grid_from) & (now <= grid_to)])
    out = pd.concat(found) if found else pd.DataFrame({"_slot": [], "_load": [], "_wind_solar": []})
    out.insert(0, KEY, series[KEY].iloc[0])
    return out


def with_seen_actuals(matrix: DataFrame, readings: DataFrame, lines: DataFrame, lead_hours: int = RUN_LEAD_HOURS) -> DataFrame:
    """The feature matrix with its features of measured actuals as the run ``lead_hours`` before each day saw them."""
    messages = message_states(readings, lead_hours).join(sheet_bounds(lines), KEY, "left")
    seen = messages.groupBy(KEY).applyInPandas(_replay, SEEN_SCHEMA)
    joined = matrix.withColumn("_slot", slot_number("ts")).join(seen, [KEY, "_slot"], "left")
    load = nan_to_null("_load")
    return (joined.withColumns(dict(zip(SEEN_FEATURES, [load, nan_to_null("_wind_solar"), load - F.col("sys_load_pred")])))
            .select(*matrix.columns))
