"""Shared building blocks of the table-level jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from ..operators.features import feature_matrix
from ..operators.panel import build_panel
from ..session import prepare
from ..sources.csv_sheets import read_sheet_files, sheet_lines
from ..sources.day_sheets import ingest_day_sheets, with_source_keys
from ..sources.readings import current_actuals
from ..sources.sinks import path_exists
from ..sources.tables import SLOT_COLUMNS, read_table, table_path
from ..spec import KEY, TARGET_FIELD


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A source table; where there is no ``day_sheets`` table, its lines come from the CSV files below ``root``."""
    prepare(spark)
    if name == "day_sheets" and not path_exists(spark, table_path(root, name)):
        return sheet_lines(read_sheet_files(spark, root))
    return read_table(spark, root, name)


def sheets_long(spark: SparkSession, root: str, null_wins: bool = False, by_series: bool = False) -> DataFrame:
    """The canonical long series of the day sheets."""
    return ingest_day_sheets(table(spark, root, "day_sheets"), null_wins=null_wins, by_series=by_series)


def actuals(spark: SparkSession, root: str, by_series: bool = False) -> DataFrame:
    """The current value of every measured slot of the readings feed."""
    return current_actuals(table(spark, root, "readings"), by_series=by_series)


def actuals_long(spark: SparkSession, root: str, by_series: bool = False) -> DataFrame:
    return actuals(spark, root, by_series).select(KEY, "field_name", "ts", "value")


def all_long(spark: SparkSession, root: str, keep_block: bool = False) -> DataFrame:
    """Long rows of both feeds: sheet quantities and measured actuals.

    With ``keep_block`` they carry their block of days and are partitioned by it and the series.
    """
    if not keep_block:
        return sheets_long(spark, root).unionByName(actuals_long(spark, root))
    sheets = ingest_day_sheets(table(spark, root, "day_sheets"), keep_block=True)
    return sheets.unionByName(current_actuals(table(spark, root, "readings"), keep_block=True).select(*sheets.columns))


def panel(spark: SparkSession, root: str, strategy: str = "ffill", keep_day: bool = False) -> DataFrame:
    return build_panel(sheets_long(spark, root, by_series=True), actuals_long(spark, root, by_series=True),
                       strategy=strategy, keep_day=keep_day)


def matrix(spark: SparkSession, root: str, day_ahead: bool = True) -> DataFrame:
    """The feature matrix of all series (with the window day column)."""
    return feature_matrix(panel(spark, root, keep_day=True), table(spark, root, "rest_days"),
                          day_ahead=day_ahead)


def unfilled_target(spark: SparkSession, root: str) -> DataFrame:
    """(series_id, ts, actual): the published clearing price, unfilled."""
    return (sheets_long(spark, root).filter(F.col("field_name") == "target_price")
            .select(KEY, "ts", F.col("value").alias("actual")))


def newest_target_day(spark: SparkSession, root: str) -> dt.date:
    """The last trade date with any published in-day clearing price."""
    lines = with_source_keys(table(spark, root, "day_sheets"))
    any_value = F.coalesce(*[nan_to_null(F.col(c)) for c in SLOT_COLUMNS if c != "slot_2400"]).isNotNull()
    day = lines.filter((F.col("field_name") == TARGET_FIELD) & any_value).agg(F.max("trade_date")).first()[0]
    if day is None:
        raise ValueError(f"no published {TARGET_FIELD} in {root}")
    return day


def newest_plan_day(spark: SparkSession, root: str) -> dt.date:
    """The last trade date of any sheet line."""
    day = table(spark, root, "day_sheets").agg(F.max("trade_date")).first()[0]
    if day is None:
        raise ValueError(f"no day sheets in {root}")
    return day
