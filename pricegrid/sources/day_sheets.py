"""Day-per-row sheets: one line per published day of one quantity.

A sheet line holds metadata, a ``trade_date`` and one column per quarter-hour
slot (``slot_HHMM``), plus ``slot_2400``, the next day's midnight value. The
canonical long series has one value per (series_id, field_name, ts).

Plan shape: the lines are hash-partitioned once, by series_id and block of days
(or by series_id alone). Deduplication of re-sent lines, the unpivot of the slot
columns and the merge of a day's ``slot_2400`` with the next day's ``slot_0000``
all run inside that partitioning, so the whole ingest costs one shuffle of the
sheet lines. The last day of a block goes to the next block too, for its 24:00.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_block, slot_to_timestamp
from ..functions.numeric import nan_to_null
from ..spec import BLOCK, KEY
from .blocks import partition_by_block

_SLOT_RE = re.compile(r"^slot_(\d\d)(\d\d)$")
_LABEL_RE = re.compile(r"^(\d{1,2}):(\d\d)$")

LONG_COLUMNS = [KEY, "field_name", "ts", "value"]


def slot_minutes(columns: list[str]) -> dict[str, int]:
    """Slot columns of a sheet layout mapped to their minute offset from midnight.

    Accepts ``slot_HHMM`` names and ``HH:MM`` header labels; ``24:00`` is 1440.
    """
    out = {}
    for c in columns:
        m = _SLOT_RE.match(c) or _LABEL_RE.match(c)
        if m:
            out[c] = int(m.group(1)) * 60 + int(m.group(2))
    return out


def with_source_keys(lines: DataFrame) -> DataFrame:
    """Add series_id (the folder holding the file) and field_name (file name without .csv)."""
    parts = F.split(F.col("file_path"), "/")
    name = F.element_at(parts, -1)
    return (lines
            .withColumn(KEY, F.element_at(parts, -2))
            .withColumn("field_name", F.regexp_replace(name, r"\.csv$", "")))


def _block_of(rows: DataFrame) -> list[str]:
    return [BLOCK] if BLOCK in rows.columns else []


def keep_last_line(lines: DataFrame, order_col: str = "line_no", by_series: bool = False) -> DataFrame:
    """Of several lines for one (file, trade_date), keep the last in file order.

    The update-time column is not consulted. With ``by_series`` the lines are hash-partitioned by
    series_id first, so the merge of candidates and a later panel reuse the partitioning; otherwise
    the days of a series spread over many tasks.
    """
    w = Window.partitionBy(*_block_of(lines), KEY, "field_name", "file_path", "trade_date").orderBy(F.desc(order_col))
    return ((lines.repartition(KEY) if by_series else lines)
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def dedup_day_keep_last(lines: DataFrame) -> DataFrame:
    """Kept sheet lines, all columns unchanged (one per file and trade date)."""
    w = Window.partitionBy("file_path", "trade_date").orderBy(F.desc("line_no"))
    return (lines.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def slot_candidates(kept: DataFrame, minutes: dict[str, int] | None = None) -> DataFrame:
    """Unpivot kept lines into (series_id, field_name, ts, value, is_day_start).

    Every in-day slot cell yields a row even when empty; a ``24:00`` cell yields
    a candidate for the next day's 00:00 only when it holds a value.
    ``is_day_start`` marks a day's own 00:00 cell.
    """
    minutes = minutes or slot_minutes(kept.columns)
    cells = [F.struct(F.lit(m).alias("m"), nan_to_null(F.col(c)).alias("v"))
             for c, m in sorted(minutes.items(), key=lambda kv: kv[1])]
    block = _block_of(kept)
    long = (kept.select(*block, KEY, "field_name", "trade_date", F.inline(F.array(*cells)))
            .filter((F.col("m") < 1440) | F.col("v").isNotNull()))
    return long.select(
        *block, KEY, "field_name",
        slot_to_timestamp(F.col("trade_date"), F.col("m")).alias("ts"),
        F.col("v").alias("value"),
        (F.col("m") == 0).alias("is_day_start"))


def block_candidates(keyed: DataFrame) -> DataFrame:
    """The cells of the kept lines with their block of days, partitioned by it and the series."""
    blocks = F.array_distinct(F.array(day_block("trade_date"), day_block(F.date_add("trade_date", 1))))
    dealt = partition_by_block(keyed.withColumn(BLOCK, F.explode(blocks)))
    return slot_candidates(keep_last_line(dealt)).filter(day_block(F.to_date("ts")).eqNullSafe(F.col(BLOCK)))


def merge_candidates(cands: DataFrame, null_wins: bool = False) -> DataFrame:
    """One value per (series_id, field_name, ts): the largest non-null candidate.

    With ``null_wins`` an empty 00:00 cell of an existing day line makes the
    midnight value null even when the previous day's 24:00 cell has one.
    """
    value: Column = F.max("value")
    if null_wins:
        empty_start = F.max((F.col("is_day_start") & F.col("value").isNull()).cast("int")) == 1
        value = F.when(empty_start, F.lit(None).cast("double")).otherwise(value)
    return cands.groupBy(*_block_of(cands), KEY, "field_name", "ts").agg(value.alias("value"))


def ingest_day_sheets(lines: DataFrame, null_wins: bool = False, by_series: bool = False,
                      keep_block: bool = False) -> DataFrame:
    """Sheet lines to the canonical long series (series_id, field_name, ts, value).

    ``keep_block`` adds the block of days, by which and the series the result is then partitioned.
    """
    keyed = with_source_keys(lines)
    if by_series:
        return merge_candidates(slot_candidates(keep_last_line(keyed, by_series=True)), null_wins=null_wins)
    long = merge_candidates(block_candidates(keyed), null_wins=null_wins)
    return long if keep_block else long.drop(BLOCK)


def resolve_midnight(lines: DataFrame, null_wins: bool = False) -> DataFrame:
    """Midnight values only: where a day's 24:00 meets the next day's 00:00."""
    kept = keep_last_line(with_source_keys(lines))
    cands = slot_candidates(kept).filter(
        (F.hour("ts") == 0) & (F.minute("ts") == 0))
    return merge_candidates(cands, null_wins=null_wins)
