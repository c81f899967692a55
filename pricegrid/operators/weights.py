"""Sample weights from the target's level per series: price level, spikes, rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import KEY, TARGET


def _stats(df: DataFrame, percentile: float, sigma: float, target: str) -> DataFrame:
    """``df`` with two limits of its series: one row a series, joined to all of its rows where they lie."""
    y = F.col(target)
    limits = df.groupBy(F.col(KEY).alias("_series")).agg(
        F.percentile(y, F.lit(percentile / 100.0)).alias("_pct"), (F.avg(y) + F.lit(sigma) * F.stddev_pop(y)).alias("_spike"))
    return df.join(F.broadcast(limits), F.col(KEY).eqNullSafe(F.col("_series")), "left").drop("_series")


def with_weights(df: DataFrame, method: str = "none", percentile: float = 80.0,
                 sigma: float = 2.0, target: str = TARGET) -> DataFrame:
    """Add ``weight`` by the values of ``target``: price_level, spike, combined, quantile; none or unknown gives 1."""
    y = F.col(target)
    if method in ("price_level", "spike", "combined"):
        s = _stats(df, percentile, sigma, target)
        if method == "price_level":
            wt = F.when(y >= F.col("_pct"), 2.0).otherwise(1.0)
        elif method == "spike":
            wt = F.when(y >= F.col("_spike"), 3.0).otherwise(1.0)
        else:
            wt = F.when(y >= F.col("_spike"), 4.0).when(y >= F.col("_pct"), 2.0).otherwise(1.0)
        return s.withColumn("weight", wt.cast("double")).drop("_pct", "_spike")
    if method == "quantile":
        rank = F.row_number().over(Window.partitionBy(KEY).orderBy(target, "ts"))
        n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
        return df.withColumn("weight", (F.lit(1.0) + F.lit(2.0) * rank / n).cast("double"))
    return df.withColumn("weight", F.lit(1.0))
