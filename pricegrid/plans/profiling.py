"""Profiles of the source files behind the day sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profile as pf
from . import common


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: lines, columns, numeric columns, missing cells, first and last date."""
    return pf.file_summary(common.table(spark, root, "day_sheets")).drop("file_path")


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """The summary plus column names and the first three values of the first slot column."""
    return pf.file_profile(common.table(spark, root, "day_sheets"))
