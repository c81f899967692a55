"""Scoring of issued forecasts against published prices, and the report tables.

Forecasts are narrow rows, so they are shuffled by (series_id, day) and by (series_id, ts) as each step
needs it: a long series spreads over many tasks. Only pooled figures gather a series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import tariff_period
from ..functions.numeric import nan_to_null, normal_quantile
from ..spec import KEY
from .metrics import metric_bundle

DAILY_COLUMNS = [KEY, "target_date", "n_forecast", "n_samples", "evaluated", "mae", "rmse", "mape",
                 "smape", "r2", "direction_accuracy", "spike_threshold", "spike_capture_rate",
                 "spike_false_alarm_rate", "spike_miss_rate", "mape_valley", "mape_flat", "mape_peak"]
POOLED_COLUMNS = [KEY, "n_days", "n_samples", "mae", "rmse", "mape", "smape", "r2",
                  "direction_accuracy", "spike_threshold", "spike_capture_rate",
                  "spike_false_alarm_rate", "spike_miss_rate"]
#: A price this near to a bound counts as inside.
BOUND_SLACK = 1e-6


def current_run(forecasts: DataFrame) -> DataFrame:
    """Forecast rows of the latest issue of each (series_id, target_date)."""
    w = Window.partitionBy(KEY, "target_date")
    return (forecasts.withColumn("_latest", F.max("issued_at").over(w))
            .filter(F.col("issued_at") == F.col("_latest")).drop("_latest"))


def attach_actuals(run: DataFrame, actual: DataFrame) -> DataFrame:
    """Current forecast rows with the raw published price; ``scored`` when both exist."""
    joined = run.join(actual.select(KEY, "ts", "actual"), [KEY, "ts"], "left")
    return joined.select(KEY, "target_date", "ts", "predicted", "actual",
                         (F.col("predicted").isNotNull() & F.col("actual").isNotNull()).alias("scored"),
                         *[c for c in ("model_version", "issued_at") if c in run.columns])


def daily_scorecard(attached: DataFrame, sigma: float = 2.0) -> DataFrame:
    """One row per forecast day: counts, evaluated flag and the metric bundle (null if unevaluated)."""
    b = metric_bundle(attached, [KEY, "target_date"], scored="scored", sigma=sigma,
                      extra=[F.count(F.lit(1)).cast("long").alias("n_forecast")])
    return b.withColumn("evaluated", F.col("n_samples") > 0).select(*DAILY_COLUMNS)


def pooled_scorecard(attached: DataFrame, start=None, end=None, sigma: float = 2.0) -> DataFrame:
    """All scored pairs of each series end to end: pooled threshold, steps across days."""
    pairs = attached.filter(F.col("scored"))
    if start is not None:
        pairs = pairs.filter(F.col("target_date") >= F.lit(start).cast("date"))
    if end is not None:
        pairs = pairs.filter(F.col("target_date") <= F.lit(end).cast("date"))
    b = metric_bundle(pairs, [KEY], sigma=sigma, periods=False,
                      extra=[F.count_distinct("target_date").cast("long").alias("n_days")])
    return b.select(*POOLED_COLUMNS)


def forecast_intervals(attached: DataFrame, level: float = 0.9, days: int = 30) -> DataFrame:
    """Each forecast price with bounds that hold a share ``level`` of the series' own recent errors.

    The errors are those of the ``days`` days before, in the same tariff period. ``covered`` tells whether the price came
    to lie between the bounds. All rows of a day share one window frame, so quantiles are taken once a day.
    """
    recent = Window.partitionBy(KEY, "_period").orderBy(F.unix_date("target_date")).rangeBetween(-days, -1)
    known = {"predicted": nan_to_null("predicted"), "actual": nan_to_null("actual")}
    rows = attached.withColumns(known).withColumns({"_period": tariff_period("ts"), "_error": F.col("actual") - F.col("predicted")})
    rows = rows.withColumns({"n_errors": F.count("_error").over(recent),
                             "_q": F.percentile("_error", [(1 - level) / 2, (1 + level) / 2]).over(recent)})
    lower, upper = (F.col("predicted") + F.col("_q")[i] for i in (0, 1))
    return rows.select(KEY, "target_date", "ts", "predicted", lower.alias("confidence_lower"), upper.alias("confidence_upper"), "n_errors",
                       F.col("actual").between(lower - BOUND_SLACK, upper + BOUND_SLACK).alias("covered"))


def error_trend(attached: DataFrame, month: str | None = None, last_days: int | None = None) -> DataFrame:
    """Per scored pair: actual, forecast, errors, and the series' range of actuals."""
    pairs = attached.filter(F.col("scored"))
    if month:
        pairs = pairs.filter(F.date_format("target_date", "yyyy-MM") == F.lit(month))
    if last_days:
        newest = F.max("target_date").over(Window.partitionBy(KEY))
        pairs = pairs.filter(F.col("target_date") > F.date_sub(newest, int(last_days)))
    y, p = F.col("actual"), F.col("predicted")
    w = Window.partitionBy(KEY)
    return pairs.select(
        KEY, "ts", y.alias("actual"), p.alias("forecast"), (y - p).alias("residual"),
        F.abs(y - p).alias("abs_error"),
        F.when(y != 0, F.lit(100.0) * F.abs(y - p) / F.abs(y)).alias("pct_error"),
        F.min(y).over(w).alias("y_min"), F.max(y).over(w).alias("y_max"))


def residual_histogram(residuals: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width residual counts per series, all bins listed (zero counts included)."""
    w = Window.partitionBy(KEY)
    r = F.col("residual")
    df = residuals.select(KEY, "residual").withColumn("_lo", F.min(r).over(w)).withColumn("_hi", F.max(r).over(w))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw = F.floor((r - F.col("_lo")) / width).cast("int") + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counts = df.withColumn("bin", b).groupBy(KEY, "bin").agg(F.count(F.lit(1)).alias("n"))
    ranges = residuals.groupBy(KEY).agg(F.min("residual").alias("_lo"), F.max("residual").alias("_hi"))
    grid = ranges.select(KEY, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    wd = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    out = grid.join(counts, [KEY, "bin"], "left")
    return out.select(KEY, F.col("bin").cast("int").alias("bin"),
                      (F.col("_lo") + (F.col("bin") - 1) * wd).alias("bin_lo"),
                      (F.col("_lo") + F.col("bin") * wd).alias("bin_hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def filliben_position(i, n):
    """Filliben's (1975) order-statistic medians of the uniform distribution."""
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    mid = (i - F.lit(0.3175)) / (n + F.lit(0.365))
    return F.when(i == n, last).when(i == 1, F.lit(1.0) - last).otherwise(mid)


def residual_qq(residuals: DataFrame) -> DataFrame:
    """Sorted residuals against normal quantiles, with the least-squares line per series."""
    order = Window.partitionBy(KEY).orderBy("residual")
    whole = Window.partitionBy(KEY)
    df = (residuals.select(KEY, "residual")
          .withColumn("i", F.row_number().over(order))
          .withColumn("_n", F.count(F.lit(1)).over(whole)))
    df = df.withColumn("theoretical", normal_quantile(filliben_position(F.col("i"), F.col("_n"))))
    df = (df.withColumn("slope", F.regr_slope("residual", "theoretical").over(whole))
          .withColumn("intercept", F.regr_intercept("residual", "theoretical").over(whole)))
    return df.select(KEY, F.col("i").cast("int").alias("i"), "theoretical",
                     F.col("residual").alias("sample"), "slope", "intercept")


def summary_documents(daily: DataFrame, pooled: DataFrame) -> DataFrame:
    """Per series with an evaluated day: sorted per-day metrics and the pooled aggregate."""
    ev = daily.filter(F.col("evaluated"))
    item = F.struct("target_date", "mae", "rmse", "mape", "direction_accuracy")
    per_day = ev.groupBy(KEY).agg(F.sort_array(F.collect_list(item)).alias("per_day"))
    agg = pooled.select(KEY, F.struct("mae", "rmse", "mape", "direction_accuracy").alias("aggregate"))
    return per_day.join(agg, KEY, "left").select(KEY, "per_day", "aggregate")
