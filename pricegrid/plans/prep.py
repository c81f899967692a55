"""Training-set preparation jobs: complete rows, splits and sample weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.numeric import round_doubles
from ..operators import panel as pn
from ..operators import splits as sp
from ..operators.weights import with_weights
from ..spec import KEY
from . import common

# Test days of a split, and folds of a validation.
TEST_DAYS = 30
N_SPLITS = 5


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    return sp.complete_rows(common.matrix(spark, root))


def holdout_split(spark: SparkSession, root: str, test_days: int = TEST_DAYS) -> DataFrame:
    return sp.holdout_split(training_rows(spark, root), test_days).select(KEY, "ts", "role")


def rolling_origin_splits(spark: SparkSession, root: str, test_days: int = TEST_DAYS,
                          n_splits: int = N_SPLITS) -> DataFrame:
    return sp.rolling_origin_splits(training_rows(spark, root), test_days, n_splits) \
        .select("fold", KEY, "ts", "role")


def validation_tail_split(spark: SparkSession, root: str) -> DataFrame:
    return sp.validation_tail_split(training_rows(spark, root)).select(KEY, "ts", "is_validation")


def _weights(spark: SparkSession, root: str, method: str) -> DataFrame:
    rows = pn.align_to_target(common.panel(spark, root))
    return round_doubles(with_weights(rows, method).select(KEY, "ts", "weight"))


def weights_price_level(spark: SparkSession, root: str) -> DataFrame:
    return _weights(spark, root, "price_level")


def weights_spike(spark: SparkSession, root: str) -> DataFrame:
    return _weights(spark, root, "spike")


def weights_combined(spark: SparkSession, root: str) -> DataFrame:
    return _weights(spark, root, "combined")


def weights_quantile(spark: SparkSession, root: str) -> DataFrame:
    return _weights(spark, root, "quantile")
