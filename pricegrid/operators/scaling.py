"""Per-series clipping and scaling fitted on one period and applied to another.

Statistics for scaling are windows over each series, so the feature rows are
computed once for both periods and keep their partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..spec import KEY
from .quality import GROUP, in_range, time_range, with_fences


def clip_outliers_iqr(long: DataFrame, factor: float = 3.0, group=GROUP) -> DataFrame:
    """Values below/above the group's IQR fences become the fence; nulls stay null."""
    f = with_fences(long, factor, group)
    v = F.col("value")
    clipped = (F.when(v.isNull(), v).when(v < F.col("_lo"), F.col("_lo"))
               .when(v > F.col("_hi"), F.col("_hi")).otherwise(v))
    return f.select(*group, "ts", clipped.alias("value"))


def _with_stats(df: DataFrame, cols: list[str], fit_period, apply_period, **stats: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``apply_period`` with statistics of each series' rows in ``fit_period``, as ``_<name>_<column>``."""
    each, fitted = Window.partitionBy(KEY), in_range(*fit_period)
    found = {f"_{name}_{c}": stat(F.when(fitted, F.col(c))).over(each) for c in cols for name, stat in stats.items()}
    return time_range(df.withColumns(found), *apply_period)


def scale_standard(df: DataFrame, cols: list[str], fit_period, apply_period) -> DataFrame:
    """Standardise ``cols`` with per-series mean and population std of the fit period."""
    rows = _with_stats(df, cols, fit_period, apply_period, mean=F.avg, std=F.stddev_pop)
    scaled = {}
    for c in cols:
        m, s = F.col(f"_mean_{c}"), F.col(f"_std_{c}")
        scaled[c] = F.when(F.col(c).isNull() | m.isNull(), F.lit(None).cast("double")) \
            .when(s == 0, F.lit(0.0)).otherwise((F.col(c) - m) / s)
    return rows.withColumns(scaled).select(*df.columns)


def scale_minmax(df: DataFrame, cols: list[str], fit_period, apply_period) -> DataFrame:
    """Min-max scale ``cols`` with per-series ranges of the fit period (not clipped)."""
    rows = _with_stats(df, cols, fit_period, apply_period, min=F.min, max=F.max)
    scaled = {}
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        scaled[c] = (F.col(c) - lo) / F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
    return rows.withColumns(scaled).select(*df.columns)
