"""Panel and feature jobs over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.numeric import round_doubles
from ..operators import features as ft
from ..operators import panel as pn
from ..spec import KEY, KNOWN_AHEAD, STEP_MINUTES, TARGET
from . import common

MERGE_COLUMNS = [KEY, "ts", TARGET] + KNOWN_AHEAD + ["actual_sys_load", "actual_wind", "actual_solar"]


def merge_panel(spark: SparkSession, root: str) -> DataFrame:
    return pn.merge_panel(common.all_long(spark, root, keep_block=True)).select(*MERGE_COLUMNS)


def sum_series_outer(spark: SparkSession, root: str) -> DataFrame:
    return pn.sum_series_outer(common.actuals_long(spark, root, by_series=False))


def build_panel(spark: SparkSession, root: str) -> DataFrame:
    return common.panel(spark, root)


def align_to_target(spark: SparkSession, root: str) -> DataFrame:
    return pn.align_to_target(common.panel(spark, root)).select(KEY, "ts", TARGET)


def _distinct_ts(spark: SparkSession, root: str) -> DataFrame:
    return common.sheets_long(spark, root).select("ts").distinct()


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    cols = cal.calendar_columns("ts")
    return _distinct_ts(spark, root).select(
        "ts", *[c.alias(n) for n, c in cols.items()],
        cal.hour_sin("ts").alias("hour_sin"), cal.hour_cos("ts").alias("hour_cos"))


def holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    return ft.with_holiday(_distinct_ts(spark, root), common.table(spark, root, "rest_days")) \
        .select("ts", "is_holiday")


def slot_index(spark: SparkSession, root: str, step_minutes: int = STEP_MINUTES) -> DataFrame:
    return _distinct_ts(spark, root).select(
        "ts", cal.slot_index("ts", step_minutes).alias("slot"),
        cal.slots_per_day(step_minutes).alias("points_per_day"))


def tariff_period(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_ts(spark, root).select(
        "ts", cal.tariff_period("ts").alias("period_type"), cal.is_peak("ts").alias("is_peak"))


def _panel_select(spark: SparkSession, root: str, cols: dict) -> DataFrame:
    p = common.panel(spark, root, keep_day=True)
    return p.select(KEY, "ts", *[c.alias(n) for n, c in cols.items()])


def supply_demand_ratios(spark: SparkSession, root: str) -> DataFrame:
    from ..functions.supply import supply_demand_columns
    return round_doubles(_panel_select(spark, root, supply_demand_columns()))


def load_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(_panel_select(spark, root, {
        "load_forecast_error": ft.load_forecast_error_column()}))


def price_lags(spark: SparkSession, root: str) -> DataFrame:
    return _panel_select(spark, root, ft.lag_columns())


def rolling_price_stats(spark: SparkSession, root: str, day_ahead: bool = False) -> DataFrame:
    if not day_ahead:
        return round_doubles(ft.rolling_price_stats(common.panel(spark, root)))
    cols = ft.rolling_price_columns(ft.PRICE_WINDOWS, day_ahead)
    order = ["user_price_ma_96", "user_price_std_96", "user_price_max_96", "user_price_min_96",
             "user_price_ma_672", "user_price_std_672", "user_price_max_672", "user_price_min_672"]
    return round_doubles(_panel_select(spark, root, {k: cols[k] for k in order}))


def ramp_features(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(_panel_select(spark, root, ft.ramp_columns()))


def load_ratio_to_max(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(_panel_select(spark, root, {"load_ratio_to_max": ft.load_ratio_column()}))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return common.matrix(spark, root).select(*ft.MATRIX_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.splits import complete_rows
    return complete_rows(common.matrix(spark, root)).select(KEY, "ts", TARGET)
