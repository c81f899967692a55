"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked; a row's rank divided by the size of
its source says where between 0 and 1 it belongs. Sorted by that fraction the sources are evenly
interleaved, so cutting the order into equal stretches gives every shard the same share of each.

Ranks never need a source, or the table, in one task. Rows are cut into many small ranges of the
hash (or of the fraction), the ranges are counted, and a row's rank is the number of rows in the
ranges before its own plus its place there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.llm.store import computed

#: Ranges that hashes and fractions are cut into.
RANGES = 4096


def _ranked(rows: DataFrame, within: list[str], place: Column, order: list[str]) -> DataFrame:
    """Add ``rank`` (from 0) by ``order`` among rows equal in ``within``, and ``total``, how many those are.

    ``place`` is the row's range, which must grow with ``order``.
    """
    rows = rows.withColumn("_range", place)
    keys = [*within, "_range"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*within)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                            F.sum("_n").over(whole).alias("total"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (rows.withColumn("_inside", inside).join(offsets, keys)
            .withColumn("rank", F.col("_before") + F.col("_inside")).drop("_range", "_inside", "_before"))


def interleave(rows: DataFrame, n_shards: int, source: str = "source", seed: int = 7) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in it (gapless from 0).

    Shard sizes differ by one row at most, and so do the rows of a source per shard, give or take one.
    The result depends on the rows and the seed only; equal rows are interchangeable. Rows without a
    source form a source of their own. Columns called ``shard`` or ``slot`` are replaced. Pass only
    the columns that should travel: all of them are shuffled.
    """
    own = [c for c in rows.columns if c not in {"shard", "slot"}]
    shuffled = rows.select(F.struct(*own).alias("row"), F.coalesce(F.concat(F.lit("s"), source), F.lit("")).alias("source"),
                           F.xxhash64(F.lit(seed), *own).alias("hash"))
    place = F.shiftright("hash", 64 - RANGES.bit_length() + 1)
    ranked = computed(_ranked(shuffled, ["source"], place, ["hash", "row"]).select(
        "row", "source", ((F.col("rank") + 0.5) / F.col("total")).alias("fraction")))
    everything = _ranked(ranked.withColumn("all", F.lit(0)), ["all"], F.floor(F.col("fraction") * RANGES),
                         ["fraction", "source", "row"])
    shard = f"(rank * {n_shards}) div total"
    first = f"(({shard}) * total + {n_shards - 1}) div {n_shards}"
    return everything.select("row.*", F.expr(shard).cast("int").alias("shard"), F.expr(f"rank - {first}").alias("slot"))
