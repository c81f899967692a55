"""Wavelet jobs over the panel target, one block per (series_id, day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import wavelet as wv
from ..spec import KEY, TARGET
from . import common


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return common.panel(spark, root).select(KEY, "ts", TARGET).withColumn("date", F.to_date("ts"))


def swt_decompose(spark: SparkSession, root: str) -> DataFrame:
    return wv.swt_decompose(_blocks(spark, root))


def swt_reconstruct(spark: SparkSession, root: str) -> DataFrame:
    bands = wv.swt_decompose(_blocks(spark, root))
    return wv.swt_reconstruct(bands)


def dwt_decompose(spark: SparkSession, root: str) -> DataFrame:
    out = wv.dwt_decompose(_blocks(spark, root))
    return out.select(KEY, "date", "band", "idx", "coeff")


def dwt_reconstruct(spark: SparkSession, root: str) -> DataFrame:
    blocks = _blocks(spark, root)
    coeffs = wv.dwt_decompose(blocks)
    lengths = wv.block_arrays(blocks, TARGET).select(KEY, "date", "_ts")
    return wv.dwt_reconstruct(coeffs, lengths)


def pad_power_of_two(spark: SparkSession, root: str) -> DataFrame:
    return wv.pad_power_of_two(_blocks(spark, root))
