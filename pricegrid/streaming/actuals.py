"""The canonical actuals table kept current from the readings feed read as a stream.

Each micro-batch of raw messages is snapped to the grid and merged into the
stored table by (series_id, field_name, slot): the greatest ``received_at``
wins, ties to the greater ``reading_id``. Exact re-deliveries collapse to one
message; a correction arriving days later still replaces the stored value
when it is the newest. Only the ts-day partitions a batch touches are read and
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.ingest import upsert_actuals
from .runner import run_foreach_batch


def upsert_readings_stream(readings: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of the streamed feed into the actuals table at ``table_path``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_actuals(batch.sparkSession, batch, table_path)

    return run_foreach_batch(readings, merge_batch, checkpoint, "readings_upsert", available_now)


def read_actuals_table(spark: SparkSession, table_path: str) -> DataFrame:
    from ..sources.readings import ACTUALS_COLUMNS
    return spark.read.parquet(table_path).select(*ACTUALS_COLUMNS)
