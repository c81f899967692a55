"""Data-quality profiles of long series, grouped by (series_id, field_name).

Quartiles are aggregated per group and joined back as a broadcast table of one row
per group, so the long rows are never shuffled or sorted by group. For very long series,
``approx_outlier_fences`` uses ``percentile_approx`` with bounded memory per group.
Timestamps are counted within blocks of days first.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.blocks import dealt_by_block
from ..spec import BLOCK, KEY, PANEL_FIELDS, SLOTS_PER_DAY, STEP_MINUTES

GROUP = (KEY, "field_name")
_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _bound(value, end: bool) -> Column | None:
    if value is None:
        return None
    if isinstance(value, datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, date):
        d = value + timedelta(days=1) if end else value
        return F.lit(d).cast("timestamp_ntz")
    text = str(value).strip()
    if _DATE_RE.match(text):
        d = date.fromisoformat(text)
        return F.lit(d + timedelta(days=1) if end else d).cast("timestamp_ntz")
    return F.lit(text).cast("timestamp_ntz")


def in_range(start=None, end=None, ts: str = "ts") -> Column:
    """Whether start <= ts <= end; a date bound covers its whole day."""
    inside = F.lit(True)
    lo = _bound(start, end=False)
    if lo is not None:
        inside = inside & (F.col(ts) >= lo)
    if end is not None:
        hi = _bound(end, end=True)
        is_date = isinstance(end, date) and not isinstance(end, datetime) or bool(
            _DATE_RE.match(str(end).strip()))
        inside = inside & (F.col(ts) < hi if is_date else F.col(ts) <= hi)
    return inside


def time_range(df: DataFrame, start=None, end=None, ts: str = "ts") -> DataFrame:
    """Rows with start <= ts <= end; a date bound covers its whole day."""
    return df.filter(in_range(start, end, ts))


def missing_rate(long: DataFrame, group=GROUP) -> DataFrame:
    return long.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
    ).withColumn("missing_rate", F.col("n_missing") / F.col("n_rows"))


def _fences(q1: Column, q3: Column, k: float) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def with_fences(long: DataFrame, k: float = 3.0, group=GROUP, approx_accuracy: int | None = None) -> DataFrame:
    """Add ``_lo`` and ``_hi`` fences of each group's linearly interpolated quartiles."""
    if approx_accuracy:
        q = F.percentile_approx("value", [0.25, 0.75], approx_accuracy)
    else:
        q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75)))
    lo, hi = _fences(F.col("_q")[0], F.col("_q")[1], k)
    stats = (long.groupBy(*[F.col(c).alias(f"_of_{c}") for c in group]).agg(q.alias("_q"))
             .select(*[f"_of_{c}" for c in group], lo.alias("_lo"), hi.alias("_hi")))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group))
    return long.join(F.broadcast(stats), same).drop(*[f"_of_{c}" for c in group])


def outlier_count(long: DataFrame, k: float = 3.0, group=GROUP, approx_accuracy: int | None = None) -> DataFrame:
    """Fences and the count of values strictly outside them; 0 without values."""
    f = with_fences(long, k, group, approx_accuracy)
    outside = (F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))
    return f.groupBy(*group).agg(
        F.first("_lo").alias("lower_fence"), F.first("_hi").alias("upper_fence"),
        F.count_if(outside).cast("long").alias("outlier_count"))


def approx_outlier_fences(long: DataFrame, k: float = 3.0, group=GROUP, accuracy: int = 10000) -> DataFrame:
    """Fences from approximate quartiles (rank error about n/accuracy), bounded memory."""
    return outlier_count(long, k, group, accuracy)


def rows_per_ts(rows: DataFrame, group=GROUP, **more: Column) -> DataFrame:
    """How many rows (``_rows``) each group has at each ts, with further aggregates ``more``."""
    return dealt_by_block(rows).groupBy(*group, BLOCK, "ts").agg(
        F.count(F.lit(1)).alias("_rows"), *[c.alias(n) for n, c in more.items()])


def continuity_columns(step_minutes: int = STEP_MINUTES) -> dict[str, Column]:
    """Aggregates of grid continuity over the ``rows_per_ts`` of slot-floored rows."""
    rows = F.sum("_rows")
    span = F.timestamp_diff("MINUTE", F.min("ts"), F.max("ts"))
    expected = F.coalesce((span / F.lit(step_minutes)).cast("long") + 1, F.lit(0)).cast("long")
    distinct_ts = F.count("ts")
    return {
        "expected_periods": expected,
        "missing_periods": F.when(rows < 2, F.lit(0)).otherwise(expected - rows).cast("long"),
        "true_gaps": (expected - distinct_ts).cast("long"),
        "duplicates": (rows - distinct_ts).cast("long"),
    }


def time_continuity(rows: DataFrame, group=GROUP, step_minutes: int = STEP_MINUTES) -> DataFrame:
    c = continuity_columns(step_minutes)
    return rows_per_ts(rows, group).groupBy(*group).agg(c["expected_periods"].alias("expected_periods"),
                                                        c["missing_periods"].alias("missing_periods"),
                                                        c["true_gaps"].alias("true_gaps"))


def duplicate_timestamps(rows: DataFrame, group=GROUP) -> DataFrame:
    return rows_per_ts(rows, group).groupBy(*group).agg(continuity_columns()["duplicates"].alias("duplicates"))


WARN_MISSING_RATE = "missing_rate_high"
WARN_MISSING_PERIODS = "missing_periods"
WARN_DUPLICATES = "duplicate_timestamps"


def validation_report(candidates: DataFrame, missing_threshold: float = 0.5, k: float = 3.0,
                      group=GROUP, step_minutes: int = STEP_MINUTES,
                      slots_per_day: int = SLOTS_PER_DAY) -> DataFrame:
    """Quality report per group of candidate rows (before the one-value-per-ts merge)."""
    f = with_fences(dealt_by_block(candidates), k, group)
    c = continuity_columns(step_minutes)
    outside = (F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))
    per_ts = rows_per_ts(f, group, _missing=F.count_if(F.col("value").isNull()), _outside=F.count_if(outside))
    rep = per_ts.groupBy(*group).agg(
        F.sum("_rows").alias("total_points"),
        (F.sum("_missing") / F.sum("_rows")).alias("missing_rate"),
        c["expected_periods"].alias("expected_periods"),
        c["missing_periods"].alias("missing_periods"),
        c["true_gaps"].alias("true_gaps"),
        c["duplicates"].alias("duplicate_timestamps"),
        F.sum("_outside").cast("long").alias("outlier_count"))
    warnings = F.array_compact(F.array(
        F.when(F.col("missing_rate") > F.lit(missing_threshold), F.lit(WARN_MISSING_RATE)),
        F.when(F.col("missing_periods") > 0, F.lit(WARN_MISSING_PERIODS)),
        F.when(F.col("duplicate_timestamps") > 0, F.lit(WARN_DUPLICATES))))
    return rep.select(
        *group, F.col("total_points").cast("long").alias("total_points"),
        (F.col("total_points") / F.lit(slots_per_day)).cast("long").alias("total_rows"),
        "missing_rate", "expected_periods", "missing_periods", "true_gaps",
        "duplicate_timestamps", "outlier_count", warnings.alias("warnings"),
        (F.size(warnings) == 0).alias("passed"))


def series_describe(long: DataFrame, group=GROUP) -> DataFrame:
    v = F.col("value")
    known = long.filter(v.isNotNull())
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return known.groupBy(*group).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max"),
    ).select(*group, "count", "mean", "std", "min", F.col("_q")[0].alias("q25"),
             F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def timestamp_alignment(long: DataFrame, target_field: str = "target_price") -> DataFrame:
    """Distinct timestamps with a value in both the quantity and the target, or in one only.

    The quantities of each (series, ts) are gathered within blocks of days, then counted per series.
    """
    known, is_target = F.col("value").isNotNull(), F.col("field_name") == target_field
    per_ts = dealt_by_block(long).groupBy(KEY, BLOCK, "ts").agg(
        F.max(known & is_target).alias("_in_target"), F.collect_set(F.struct("field_name", known.alias("_known"))).alias("_fields"))
    counts = per_ts.select(KEY, "_in_target", F.inline("_fields")).groupBy(KEY, "field_name").agg(
        F.count_if(F.col("_known") & F.col("_in_target")).alias("_both"), F.count_if("_known").alias("_n"))
    n_target = F.max(F.when(is_target, F.col("_n"))).over(Window.partitionBy(KEY))
    # A series with the target gets a row for every quantity there is, also for those it never reports.
    all_fields = F.array(*(F.lit(f) for f in PANEL_FIELDS if f != target_field))
    reported = F.when(is_target, all_fields).otherwise(F.array("field_name"))
    own = [F.when(is_target, F.lit(0)).otherwise(F.col(c)).alias(c) for c in ("_both", "_n")]
    out = (counts.select(KEY, F.explode(reported).alias("_field"), *own, F.coalesce(n_target, F.lit(0)).alias("_n_target"))
           .groupBy(KEY, F.col("_field").alias("field_name")).agg(*(F.max(c).alias(c) for c in ("_both", "_n", "_n_target"))))
    return out.select(KEY, "field_name", F.col("_both").cast("long").alias("in_both"),
                      (F.col("_n_target") - F.col("_both")).cast("long").alias("only_target"),
                      (F.col("_n") - F.col("_both")).cast("long").alias("only_feature"))


def top_missing_columns(panel: DataFrame, value_cols: list[str], n: int = 10) -> DataFrame:
    """The ``n`` columns with the most null cells, ties by name, with rank."""
    counts = panel.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in value_cols])
    long = counts.unpivot([], value_cols, "column_name", "n_missing")
    w = Window.orderBy(F.desc("n_missing"), "column_name")
    return (long.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("rank", "column_name", F.col("n_missing").cast("long").alias("n_missing")))


def panel_readiness(panel: DataFrame, expected: list[str]) -> DataFrame:
    """Per series: target count, expected inputs absent or all null, and a status."""
    present = [c for c in expected if c in panel.columns]
    aggs = [F.count("target").alias("target_count")]
    aggs += [F.count(F.col(c)).alias(f"_n_{c}") for c in present]
    per = panel.groupBy(KEY).agg(*aggs)
    absent_items = []
    for c in expected:
        if c in present:
            absent_items.append(F.when(F.col(f"_n_{c}") == 0, F.lit(c)))
        else:
            absent_items.append(F.lit(c))
    absent = F.array_compact(F.array(*absent_items)) if absent_items else F.array().cast("array<string>")
    status = (F.when(F.col("target_count") == 0, F.lit("fail"))
              .when(F.size(absent) > 0, F.lit("warn")).otherwise(F.lit("ok")))
    return per.select(KEY, F.col("target_count").cast("long").alias("target_count"),
                      absent.alias("absent"), status.alias("status"))
