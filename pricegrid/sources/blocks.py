"""Long histories dealt to tasks by series and block of days, so that no task holds a whole series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_block
from ..spec import BLOCK, KEY


def partition_by_block(rows: DataFrame) -> DataFrame:
    """``rows`` partitioned by series and the column of their block.

    The number of partitions is the session's. Merged by size, partitions of sheet lines would be too large for
    a task: a line unpacks to a row per slot.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), KEY, BLOCK)


def dealt_by_block(rows: DataFrame) -> DataFrame:
    """``rows`` with the block of days of their ``ts``, partitioned by it and the series."""
    if BLOCK in rows.columns:
        return rows
    return partition_by_block(rows.withColumn(BLOCK, day_block(F.to_date("ts"))))
