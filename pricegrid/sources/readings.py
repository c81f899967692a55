"""The measured-actuals feed: one row per delivered message, in arrival order.

Re-delivered messages are exact copies; corrections are later messages for the
same (series_id, field_name, slot). The current value of a slot is the message
with the greatest ``received_at`` (ties: greater ``reading_id``).

Plan shape: ``max_by`` over the key is a declarative aggregate, so Spark
combines map-side before the single shuffle and copies never need a separate
``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import floor_to_grid
from ..functions.numeric import nan_to_null
from ..spec import BLOCK, KEY, STEP_MINUTES
from .blocks import dealt_by_block

ACTUALS_COLUMNS = [KEY, "market", "field_name", "ts", "value", "status", "received_at"]


def floor_readings(readings: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Each message with its grid slot and whether it was off the grid (copies kept)."""
    slot = floor_to_grid("ts", step_minutes)
    return readings.select("reading_id", "ts", slot.alias("slot_ts"),
                           (F.col("ts") != slot).alias("off_grid"))


def current_actuals(readings: DataFrame, step_minutes: int = STEP_MINUTES,
                    by_series: bool = False, keep_block: bool = False) -> DataFrame:
    """One current value per (series_id, field_name, grid slot) that has any message.

    ``by_series`` hash-partitions the messages by series_id before the merge, so
    that a panel built from the result needs no further shuffle; ``keep_block`` by
    series_id and block of days, which it adds. Otherwise Spark combines map-side and
    shuffles by the full key.
    """
    slot = floor_to_grid("ts", step_minutes).alias("ts")
    msgs = readings.select(KEY, "field_name", slot, "market", "value", "status",
                           "received_at", "reading_id")
    if by_series:
        msgs = msgs.repartition(KEY)
    elif keep_block:
        msgs = dealt_by_block(msgs)
    return latest_per_slot(msgs)


def latest_per_slot(msgs: DataFrame) -> DataFrame:
    """Reduce slot-floored messages to the latest one per key (NaN value becomes null)."""
    winner = F.max_by(
        F.struct("market", "value", "status", "received_at", "reading_id"),
        F.struct("received_at", "reading_id"))
    block = [BLOCK] if BLOCK in msgs.columns else []
    return (msgs.groupBy(*block, KEY, "field_name", "ts").agg(winner.alias("w"))
            .select(*block, KEY, F.col("w.market").alias("market"), "field_name", "ts",
                    nan_to_null(F.col("w.value")).alias("value"),
                    F.col("w.status").alias("status"),
                    F.col("w.received_at").alias("received_at"),
                    F.col("w.reading_id").alias("reading_id")))


def distinct_messages(readings: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Messages after exact copies drop, with ts floored to the grid (one row per message) and their block of days."""
    msgs = readings.select(KEY, "field_name", floor_to_grid("ts", step_minutes).alias("ts"), "reading_id",
                           nan_to_null(F.col("value")).alias("value"))
    # Copies are alike in every column, so they meet in one partition.
    return (dealt_by_block(msgs).groupBy(BLOCK, KEY, "field_name", "ts", "reading_id")
            .agg(F.first("value").alias("value")).drop("reading_id"))
