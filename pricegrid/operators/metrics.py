"""Forecast error metrics for any grouping of (actual, predicted) pairs.

``metric_bundle`` computes every metric in one window stage and one
aggregation over the same partitioning: the window supplies the previous
scored pair (direction accuracy) and the group's spike threshold; the
aggregation reduces each group to one row. Rows that are not scored pairs may
stay in the input (they are counted, not scored), which keeps unevaluated
groups without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import tariff_period

EPS = 1e-8
PERIODS = {"mape_valley": 0, "mape_flat": 1, "mape_peak": 2}

BUNDLE_COLUMNS = ["n_samples", "mae", "rmse", "mape", "smape", "r2", "direction_accuracy",
                  "spike_threshold", "spike_capture_rate", "spike_false_alarm_rate",
                  "spike_miss_rate", "mape_valley", "mape_flat", "mape_peak"]


def mape_terms(y: Column, p: Column, eps: float = EPS) -> Column:
    """Per-pair absolute percentage error, null where |y| <= eps."""
    return F.when(F.abs(y) > F.lit(eps), F.abs((y - p) / (y + F.lit(eps))))


def _rate(num: Column, den: Column, empty: float) -> Column:
    return F.when(den == 0, F.lit(empty)).otherwise(num / den)


def prepare_pairs(df: DataFrame, group: list[str], y: str = "actual", p: str = "predicted",
                  ts: str = "ts", scored: str | None = None, sigma: float = 2.0) -> DataFrame:
    """Add the window columns the bundle needs: previous scored pair and spike threshold."""
    is_pair = F.col(scored) if scored else (F.col(y).isNotNull() & F.col(p).isNotNull())
    df = df.withColumn("_pair", is_pair)
    yv = F.when(F.col("_pair"), F.col(y))
    pv = F.when(F.col("_pair"), F.col(p))
    w = Window.partitionBy(*group).orderBy(ts)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    prev = F.last(F.when(F.col("_pair"), F.struct(F.col(y).alias("y"), F.col(p).alias("p"))),
                  ignorenulls=True).over(before)
    return (df.withColumn("_y", yv).withColumn("_p", pv)
            .withColumn("_prev", prev)
            .withColumn("_thr", F.avg(yv).over(whole) + F.lit(sigma) * F.stddev_pop(yv).over(whole)))


def bundle_aggs(eps: float = EPS, periods: bool = True, ts: str = "ts") -> list[Column]:
    """Aggregates over prepared pairs (see ``prepare_pairs``)."""
    y, p, pair = F.col("_y"), F.col("_p"), F.col("_pair")
    err = y - p
    n = F.count_if(pair)
    same = F.when(pair & F.col("_prev").isNotNull(),
                  (F.signum(y - F.col("_prev.y")) == F.signum(p - F.col("_prev.p"))).cast("double"))
    thr = F.col("_thr")
    actual_spike = pair & (y > thr)
    pred_spike = pair & (p > thr)
    tp = F.count_if(actual_spike & pred_spike)
    fp = F.count_if(~actual_spike & pred_spike)
    fn = F.count_if(actual_spike & ~pred_spike)
    sst = F.count_if(pair) * F.var_pop(y)
    r2 = F.when(n == 0, F.lit(None)).when(F.max(y) == F.min(y), F.lit(0.0)).otherwise(
        F.lit(1.0) - F.sum(err * err) / sst)
    aggs = [
        n.cast("long").alias("n_samples"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(100.0) * F.avg(mape_terms(y, p, eps))).alias("mape"),
        (F.lit(100.0) * F.avg(F.lit(2.0) * F.abs(err) / (F.abs(y) + F.abs(p) + F.lit(eps)))).alias("smape"),
        r2.cast("double").alias("r2"),
        (F.lit(100.0) * F.avg(same)).alias("direction_accuracy"),
        F.when(n > 0, F.first(thr, ignorenulls=True)).alias("spike_threshold"),
        F.when(n > 0, _rate(tp, tp + fn, 1.0)).alias("spike_capture_rate"),
        F.when(n > 0, _rate(fp, fp + tp, 0.0)).alias("spike_false_alarm_rate"),
        F.when(n > 0, _rate(fn, tp + fn, 0.0)).alias("spike_miss_rate"),
        tp.cast("long").alias("_tp"), fp.cast("long").alias("_fp"), fn.cast("long").alias("_fn"),
        F.count_if(actual_spike).cast("long").alias("_n_spikes"),
    ]
    if periods:
        period = tariff_period(F.col(ts))
        for name, code in PERIODS.items():
            term = F.when(period == code, mape_terms(y, p, eps))
            aggs.append((F.lit(100.0) * F.avg(term)).alias(name))
    return aggs


def metric_bundle(df: DataFrame, group: list[str], y: str = "actual", p: str = "predicted",
                  ts: str = "ts", scored: str | None = None, sigma: float = 2.0, eps: float = EPS,
                  periods: bool = True, extra: list[Column] | None = None,
                  keep_internal: bool = False) -> DataFrame:
    """All error metrics per group over its scored pairs, in ts order.

    ``scored`` names a boolean column marking the pairs; without it a pair is
    any row with both values. ``extra`` adds aggregates over all rows.
    """
    prepared = prepare_pairs(df, group, y, p, ts, scored, sigma)
    out = prepared.groupBy(*group).agg(*bundle_aggs(eps, periods, ts), *(extra or []))
    if not keep_internal:
        out = out.drop("_tp", "_fp", "_fn", "_n_spikes")
    return out


def spike_metrics(df: DataFrame, group: list[str], sigma: float = 2.0, **kw) -> DataFrame:
    b = metric_bundle(df, group, sigma=sigma, periods=False, keep_internal=True, **kw)
    return b.select(*group, "spike_threshold", F.col("_tp").alias("tp"), F.col("_fp").alias("fp"),
                    F.col("_fn").alias("fn"), "spike_capture_rate", "spike_false_alarm_rate",
                    "spike_miss_rate")


def period_mape(df: DataFrame, group: list[str], y: str = "actual", p: str = "predicted",
                ts: str = "ts", eps: float = EPS) -> DataFrame:
    """MAPE within each tariff period that has pairs."""
    pairs = df.filter(F.col(y).isNotNull() & F.col(p).isNotNull())
    pairs = pairs.withColumn("period_type", tariff_period(F.col(ts)))
    return pairs.groupBy(*group, "period_type").agg(
        F.count(F.lit(1)).alias("n_samples"),
        (F.lit(100.0) * F.avg(mape_terms(F.col(y), F.col(p), eps))).alias("mape"))
