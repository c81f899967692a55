"""Model features of a filled panel: lags, rolling price statistics, ramps,
supply-and-demand ratios and calendar columns.

All windows partition by ``series_id`` and order by (day, ts), so Spark plans
one sort for the whole matrix on top of the panel's partitioning. In day-ahead
mode the rolling price statistics use a range frame over whole previous days;
Spark re-aggregates such a frame once per day rather than once per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.calendar import day_block
from ..functions.supply import supply_demand_columns
from ..spec import BLOCK, KEY, KNOWN_AHEAD, SLOTS_PER_DAY, TARGET
from .panel import DAY, series_window, with_day

PRICE_WINDOWS = (96, 672)
LAG_DAYS = (1, 7)

CONSTRUCTED = ["bidding_space", "net_load", "import_ratio", "renewable_penetration",
               "thermal_ratio", "reserve_margin", "negative_reserve_margin",
               "total_reserve_margin", "load_forecast_error", "renewable_volatility",
               "load_ramp", "net_load_ramp", "load_ratio_to_max"]
PRICE = ["user_price_lag_1d", "user_price_lag_7d",
         "user_price_ma_96", "user_price_ma_672", "user_price_std_96", "user_price_std_672",
         "user_price_max_96", "user_price_max_672", "user_price_min_96", "user_price_min_672"]
ACTUAL_LAGS = ["actual_sys_load_lag_1d", "actual_wind_solar_lag_1d"]
DATE = ["hour", "minute", "weekday", "month", "day_of_year", "is_weekend", "is_holiday",
        "period_type", "is_peak", "hour_sin", "hour_cos"]
FEATURES = KNOWN_AHEAD + CONSTRUCTED + PRICE + ACTUAL_LAGS + DATE
MATRIX_COLUMNS = [KEY, "ts", TARGET, "target_observed"] + FEATURES


def _ensure_day(df: DataFrame) -> DataFrame:
    return df if DAY in df.columns else with_day(df)


def lag_columns(slots_per_day: int = SLOTS_PER_DAY) -> dict[str, Column]:
    """Target one and seven days back, measured load and renewables one day back (in rows)."""
    w = series_window()
    out = {f"user_price_lag_{d}d": F.lag(TARGET, d * slots_per_day).over(w) for d in LAG_DAYS}
    out["actual_sys_load_lag_1d"] = F.lag("actual_sys_load", slots_per_day).over(w)
    out["actual_wind_solar_lag_1d"] = F.lag("actual_wind_solar", slots_per_day).over(w)
    return out


def rolling_price_columns(windows=PRICE_WINDOWS, day_ahead: bool = False,
                          slots_per_day: int = SLOTS_PER_DAY) -> dict[str, Column]:
    """Trailing mean, sample std, max and min of the target, current row excluded.

    Reference mode: the ``w`` rows before each row. Day-ahead mode: the ``w``
    rows before the day's first slot, held for the whole day; on a complete
    grid those are the rows of the ``w / slots_per_day`` previous days.
    """
    out = {}
    for w in windows:
        if day_ahead and w % slots_per_day == 0:
            frame = Window.partitionBy(KEY).orderBy(DAY).rangeBetween(-(w // slots_per_day), -1)
        else:
            frame = series_window().rowsBetween(-w, -1)
        out[f"user_price_ma_{w}"] = F.avg(TARGET).over(frame)
        out[f"user_price_std_{w}"] = F.stddev_samp(TARGET).over(frame)
        out[f"user_price_max_{w}"] = F.max(TARGET).over(frame)
        out[f"user_price_min_{w}"] = F.min(TARGET).over(frame)
    return out


def rolling_price_stats(panel: DataFrame, windows=PRICE_WINDOWS, slots_per_day: int = SLOTS_PER_DAY) -> DataFrame:
    """The statistics of ``rolling_price_columns`` over the ``w`` rows before each row, of a complete panel.

    A window frame would add up all its rows again for every row. Here each block of days is worked out with arrays, and
    also gets the days before it that its windows reach back to.
    """
    names = [f"user_price_{stat}_{w}" for w in windows for stat in ("ma", "std", "max", "min")]
    reach = -(-max(windows) // slots_per_day)

    def stats(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts", ignore_index=True)
        prices = rows[TARGET].to_numpy(float)
        out = {}
        for w in windows:
            # Row i of the view holds the w values before row i; missing ones are NaN.
            before = sliding_window_view(np.concatenate([np.full(w, np.nan), prices[:-1]]), w)
            n = np.isfinite(before).sum(axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                mean = np.nansum(before, axis=1) / n
                spread = np.sqrt(np.nansum((before - mean[:, None]) ** 2, axis=1) / (n - 1))
            values = (mean, np.where(n > 1, spread, np.nan), np.fmax.reduce(before, axis=1), np.fmin.reduce(before, axis=1))
            out |= dict(zip((f"user_price_{stat}_{w}" for stat in ("ma", "std", "max", "min")), values))
        return pd.DataFrame({KEY: rows[KEY], "ts": rows["ts"], **out})[rows["_own"]]

    day = F.to_date("ts")
    blocks = F.array_distinct(F.array(day_block(day), day_block(F.date_add(day, reach))))
    dealt = panel.select(KEY, "ts", TARGET, F.explode(blocks).alias(BLOCK)).withColumn("_own", F.col(BLOCK) == day_block(day))
    return dealt.groupBy(KEY, BLOCK).applyInPandas(
        stats, f"{KEY} string, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in names))


def _step_change(x: Column, w: Window) -> Column:
    return F.abs(x - F.lag(x, 1).over(w))


def ramp_columns() -> dict[str, Column]:
    """One-step absolute changes of renewables, load and net load."""
    w = series_window()
    load, wind, solar = F.col("sys_load_pred"), F.col("wind_power_pred"), F.col("solar_power_pred")
    return {
        "renewable_volatility": _step_change(wind + solar, w),
        "load_ramp": _step_change(load, w),
        "net_load_ramp": _step_change(load - wind - solar, w),
    }


def load_ratio_column(window_rows: int = 672) -> Column:
    """Load forecast over its maximum of this row and the ``window_rows - 1`` before it."""
    frame = series_window().rowsBetween(-(window_rows - 1), 0)
    return F.try_divide(F.col("sys_load_pred"), F.max("sys_load_pred").over(frame))


def load_forecast_error_column(slots_per_day: int = SLOTS_PER_DAY) -> Column:
    """Yesterday's measured load minus today's load forecast."""
    return F.lag("actual_sys_load", slots_per_day).over(series_window()) - F.col("sys_load_pred")


def rest_day_lookup(rest_days: DataFrame) -> DataFrame:
    """One flag per listed date; the calendar is small and bounded by its span in days."""
    return (rest_days.groupBy("cal_date").agg(F.max("is_rest_day").alias("_listed_rest"))
            .withColumnRenamed("cal_date", "_cal_date"))


def with_holiday(df: DataFrame, rest_days: DataFrame | None) -> DataFrame:
    """Add ``is_holiday``: listed dates follow the calendar, others the weekend rule.

    The calendar holds one row per listed date, a few per year, so Spark broadcasts
    it by its size and the panel keeps its partitioning.
    """
    if rest_days is None:
        return df.withColumn("is_holiday", cal.is_weekend("ts"))
    lookup = rest_day_lookup(rest_days)
    joined = df.join(lookup, F.to_date(df["ts"]) == lookup["_cal_date"], "left")
    return (joined.withColumn("is_holiday", cal.holiday_flag("_listed_rest", "ts"))
            .drop("_cal_date", "_listed_rest"))


def date_columns() -> dict[str, Column]:
    out = dict(cal.calendar_columns("ts"))
    out["period_type"] = cal.tariff_period("ts")
    out["is_peak"] = cal.is_peak("ts")
    out["hour_sin"] = cal.hour_sin("ts")
    out["hour_cos"] = cal.hour_cos("ts")
    return out


def feature_matrix(panel: DataFrame, rest_days: DataFrame | None = None, day_ahead: bool = True,
                   slots_per_day: int = SLOTS_PER_DAY) -> DataFrame:
    """The 46 model features per (series_id, ts) of a filled, complete panel.

    The panel fills the time before a series' first price with that price. Features must not
    see it before it is published, so lags and rolling statistics take such slots as missing.
    """
    df = with_holiday(_ensure_day(panel), rest_days)
    published = F.max("target_observed").over(series_window().rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("_filled_target", F.col(TARGET)).withColumn(TARGET, F.when(published, F.col(TARGET)))
    cols: dict[str, Column] = {}
    cols.update(supply_demand_columns())
    cols["load_forecast_error"] = load_forecast_error_column(slots_per_day)
    cols.update(ramp_columns())
    cols["load_ratio_to_max"] = load_ratio_column(7 * slots_per_day)
    cols.update(lag_columns(slots_per_day))
    cols.update(rolling_price_columns(PRICE_WINDOWS, day_ahead, slots_per_day))
    cols.update(date_columns())
    cols["is_holiday"] = F.col("is_holiday")
    base = {c: F.col(c) for c in [KEY, "ts", "target_observed"] + KNOWN_AHEAD}
    base[TARGET] = F.col("_filled_target")
    allc = {**base, **cols}
    return df.select(*[allc[c].alias(c) for c in MATRIX_COLUMNS], F.col(DAY))


def feature_columns(df: DataFrame) -> list[str]:
    """The feature columns of a matrix, in its column order."""
    skip = {KEY, "ts", TARGET, "target_observed", DAY}
    return [c for c in df.columns if c not in skip]


def feature_groups() -> dict[str, list[str]]:
    """The groups of features that a model can be trained without."""
    return {"price": [c for c in FEATURES if c.startswith("user_price")],
            "actual": ["actual_sys_load_lag_1d", "actual_wind_solar_lag_1d"],
            "date": FEATURES[FEATURES.index("hour"):FEATURES.index("hour_cos") + 1]}
