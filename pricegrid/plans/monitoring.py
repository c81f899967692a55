"""Monitoring jobs over the recorded metric history, the catalog and feature drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_doubles
from ..operators import catalog as ct
from ..operators import monitor as mn
from ..operators import scaling as sc
from ..operators.features import FEATURES
from ..sources.sinks import derived_path, write_partitions
from ..spec import KEY, TARGET
from . import common

# First and last day, both included; None leaves a side open.
Period = tuple[dt.date | str | None, dt.date | str | None]
RECENT_DAYS = 7
SCALED_COLUMNS = ["sys_load_pred", "net_load"]


def history(spark: SparkSession, root: str) -> DataFrame:
    return mn.metric_history(common.table(spark, root, "metric_log")).select(*mn.HISTORY_COLUMNS)


def metric_history(spark: SparkSession, root: str) -> DataFrame:
    """The history table, stored partitioned by eval_date; reruns replace their days."""
    path = derived_path(spark, root, "metric_history")
    write_partitions(history(spark, root), path, ["eval_date"])
    return spark.read.parquet(path).select(*mn.HISTORY_COLUMNS)


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    return mn.quality_alerts(history(spark, root))


def retrain_decision(spark: SparkSession, root: str) -> DataFrame:
    return mn.retrain_decision(history(spark, root)).select(KEY, "eval_date", "retrain", "reasons")


def periods(spark: SparkSession, root: str, baseline: Period | None, recent: Period | None) -> tuple[Period, Period]:
    """The periods as given; by default the week up to the newest price day, and all days before it."""
    if baseline and recent:
        return baseline, recent
    newest = common.newest_target_day(spark, root)
    return (baseline or (None, newest - dt.timedelta(days=RECENT_DAYS)),
            recent or (newest - dt.timedelta(days=RECENT_DAYS - 1), newest))


def _within(period: Period) -> Column:
    start, end = (F.lit(d).cast("date") for d in period)
    day = F.to_date("ts")
    return F.coalesce(day >= start, F.lit(True)) & F.coalesce(day <= end, F.lit(True))


def _psi(spark: SparkSession, root: str, baseline: Period | None, recent: Period | None) -> DataFrame:
    return mn.psi_by_feature(common.matrix(spark, root), FEATURES, *map(_within, periods(spark, root, baseline, recent)))


def psi_by_feature(spark: SparkSession, root: str, baseline: Period | None = None,
                   recent: Period | None = None) -> DataFrame:
    """How far each feature of the recent period has moved from the baseline period."""
    return round_doubles(_psi(spark, root, baseline, recent))


def drift_verdict(spark: SparkSession, root: str, baseline: Period | None = None,
                  recent: Period | None = None) -> DataFrame:
    """The feature that moved most of each series, and whether that signals drift."""
    return round_doubles(mn.drift_verdict(_psi(spark, root, baseline, recent)))


def band_importance(spark: SparkSession, root: str, model_version: str | None = None,
                    aggregate: str = "mean") -> DataFrame:
    return round_doubles(ct.band_importance(common.table(spark, root, "band_gains"), model_version, aggregate))


def _importance(spark: SparkSession, root: str, model_version: str | None) -> DataFrame:
    """Feature importance of ``model_version``, or of the latest one."""
    gains = common.table(spark, root, "band_gains")
    if model_version is not None:
        return ct.band_importance(gains, model_version)
    return ct.band_importance(gains.join(ct.latest_version(gains), "model_version", "left_semi"))


def top_features(spark: SparkSession, root: str, n: int = 10, model_version: str | None = None) -> DataFrame:
    return round_doubles(ct.top_features(_importance(spark, root, model_version), n))


def feature_catalog_current(spark: SparkSession, root: str, model_version: str | None = None) -> DataFrame:
    cat = common.table(spark, root, "feature_catalog")
    return round_doubles(ct.catalog_with_importance(cat, _importance(spark, root, model_version)))


def select_features(spark: SparkSession, root: str, category: str | None = None) -> DataFrame:
    """Matrix rows with the catalog's active features that the matrix has, in matrix order."""
    active = set(ct.active_names(common.table(spark, root, "feature_catalog"), category))
    m = common.matrix(spark, root)
    cols = [c for c in FEATURES if c in active]
    return round_doubles(m.select(KEY, "ts", TARGET, *cols))


def scale_standard(spark: SparkSession, root: str, fit_period: Period | None = None,
                   apply_period: Period | None = None) -> DataFrame:
    m = common.matrix(spark, root).select(KEY, "ts", *SCALED_COLUMNS)
    return round_doubles(sc.scale_standard(m, SCALED_COLUMNS, *periods(spark, root, fit_period, apply_period)))


def scale_minmax(spark: SparkSession, root: str, fit_period: Period | None = None,
                 apply_period: Period | None = None) -> DataFrame:
    m = common.matrix(spark, root).select(KEY, "ts", *SCALED_COLUMNS)
    return round_doubles(sc.scale_minmax(m, SCALED_COLUMNS, *periods(spark, root, fit_period, apply_period)))
