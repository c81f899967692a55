"""Quality and profiling jobs over the ingested long series and the raw sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_doubles
from ..operators import quality as q
from ..operators.panel import merge_panel as merge
from ..sources import day_sheets as ds
from ..sources import readings as rd
from ..spec import KEY, KNOWN_AHEAD
from . import common


def missing_rate(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(q.missing_rate(common.all_long(spark, root)))


def outlier_count(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    return round_doubles(q.outlier_count(common.all_long(spark, root), k))


def approx_outlier_fences(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    return q.approx_outlier_fences(common.all_long(spark, root), k)


def readings_messages(spark: SparkSession, root: str) -> DataFrame:
    return rd.distinct_messages(common.table(spark, root, "readings"))


def time_continuity(spark: SparkSession, root: str) -> DataFrame:
    return q.time_continuity(readings_messages(spark, root))


def duplicate_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return q.duplicate_timestamps(readings_messages(spark, root))


def candidate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows before the one-value-per-ts merge: sheet slot cells of kept lines and readings messages."""
    sheets = ds.block_candidates(ds.with_source_keys(common.table(spark, root, "day_sheets"))).drop("is_day_start")
    return sheets.unionByName(readings_messages(spark, root))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(q.validation_report(candidate_rows(spark, root)))


def series_describe(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(q.series_describe(common.all_long(spark, root)))


def timestamp_alignment(spark: SparkSession, root: str) -> DataFrame:
    return q.timestamp_alignment(common.all_long(spark, root, keep_block=True))


def top_missing_columns(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    from .panel import MERGE_COLUMNS
    panel = merge(common.all_long(spark, root, keep_block=True)).select(*MERGE_COLUMNS)
    return q.top_missing_columns(panel, [c for c in MERGE_COLUMNS if c not in (KEY, "ts")], n)


def panel_readiness(spark: SparkSession, root: str, expected: list[str] | None = None) -> DataFrame:
    from .panel import MERGE_COLUMNS
    panel = merge(common.all_long(spark, root, keep_block=True)).select(*MERGE_COLUMNS)
    return q.panel_readiness(panel, expected or list(KNOWN_AHEAD))


def clip_outliers_iqr(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    from ..operators.scaling import clip_outliers_iqr as clip
    long = common.all_long(spark, root).filter(F.col("field_name") != "target_price")
    return round_doubles(clip(long, factor))
