"""Intermediate results that must be computed once and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricegrid.session import checkpoint_root


def computed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the session's shared checkpoint folder.

    Spark removes the files with the frame if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
