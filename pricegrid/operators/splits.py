"""Time splits of a feature matrix per series: holdout, rolling origin, validation tail.

Row positions are explicit ``row_number`` values over (day, ts) inside the
series' partition, never physical row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import KEY, SLOTS_PER_DAY, TARGET
from .features import feature_columns
from .panel import DAY, with_day


def complete_rows(matrix: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Rows whose target and every feature are non-null."""
    cols = (features or feature_columns(matrix)) + [TARGET]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return matrix.filter(cond)


def _positions(df: DataFrame) -> DataFrame:
    df = df if DAY in df.columns else with_day(df)
    w = Window.partitionBy(KEY).orderBy(DAY, "ts")
    return (df.withColumn("_j", F.row_number().over(w) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(KEY))))


def numbered_rows(df: DataFrame) -> DataFrame:
    """Rows with ``_j`` (0-based position by ts within the series) and ``_n`` (series row count)."""
    return _positions(df)


def fold_rows(numbered: DataFrame, fold: int, test_days: int = 30, n_splits: int = 5,
              slots_per_day: int = SLOTS_PER_DAY) -> DataFrame:
    """Rows of one rolling-origin fold of ``numbered_rows`` output, with ``role`` train or test.

    The same rows as ``rolling_origin_splits`` gives for that fold, without
    replicating the matrix once per fold.
    """
    t = test_days * slots_per_day
    start = F.col("_n") - F.lit(n_splits - fold) * F.lit(t)
    p = numbered.withColumn("_start", start)
    p = p.filter((F.col("_start") >= 1) & (F.col("_j") < F.col("_start") + F.lit(t)))
    role = F.when(F.col("_j") >= F.col("_start"), F.lit("test")).otherwise(F.lit("train"))
    return p.withColumn("role", role).drop("_start")


def fold_counts(numbered: DataFrame, test_days: int = 30, n_splits: int = 5,
                slots_per_day: int = SLOTS_PER_DAY) -> DataFrame:
    """(fold, series_id, n_train, n_test) of every kept fold, from the series row counts alone."""
    t = test_days * slots_per_day
    per_series = numbered.groupBy(KEY).agg(F.max("_n").alias("_n"))
    folds = per_series.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    start = F.col("_n") - (F.lit(n_splits) - F.col("fold")) * F.lit(t)
    return (folds.withColumn("n_train", start.cast("long")).filter(F.col("n_train") >= 1)
            .select(F.col("fold").cast("int").alias("fold"), KEY, "n_train",
                    F.lit(t).cast("long").alias("n_test")))


def holdout_split(df: DataFrame, test_days: int = 30, slots_per_day: int = SLOTS_PER_DAY) -> DataFrame:
    """``role`` = test for the last test_days*96 rows of each series; series too short drop out."""
    t = test_days * slots_per_day
    p = _positions(df).filter(F.col("_n") > F.lit(t))
    role = F.when(F.col("_j") >= F.col("_n") - F.lit(t), F.lit("test")).otherwise(F.lit("train"))
    return p.withColumn("role", role).drop("_j", "_n")


def rolling_origin_splits(df: DataFrame, test_days: int = 30, n_splits: int = 5,
                          slots_per_day: int = SLOTS_PER_DAY) -> DataFrame:
    """One row per (fold, row) in the fold; fold i tests [n-(k-i)T, n-(k-i-1)T)."""
    t, k = test_days * slots_per_day, n_splits
    p = _positions(df).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col("_n") - (F.lit(k) - F.col("fold")) * F.lit(t)
    p = p.withColumn("_start", start)
    p = p.filter((F.col("_start") >= 1) & (F.col("_j") < F.col("_start") + F.lit(t)))
    role = F.when(F.col("_j") >= F.col("_start"), F.lit("test")).otherwise(F.lit("train"))
    return p.withColumn("role", role).withColumn("fold", F.col("fold").cast("int")) \
        .drop("_j", "_n", "_start")


def validation_tail_split(df: DataFrame, train_share: float = 0.8) -> DataFrame:
    """``is_validation`` false for the first floor(0.8 n) rows of each series, true after."""
    p = _positions(df)
    cut = F.floor(F.col("_n") * F.lit(train_share))
    return p.withColumn("is_validation", F.col("_j") >= cut).drop("_j", "_n")
