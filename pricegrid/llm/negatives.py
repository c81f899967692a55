"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Vectors are laid out in blocks along a Hilbert curve, so neighbours on the curve, which lie close together, share a
block. Blocks are stored as Parquet with a zone map: the lowest and highest value of each dimension. From these,
interval arithmetic bounds the score of an anchor with any row of a block. A search first reads only
the zone maps, then the blocks in which a row can have a wanted score, and compares whole blocks with many anchors at
once. How much that spares depends on the vectors: where they form clusters most blocks are passed over, where they
point anywhere nearly all are read.

Anchors go to the tasks in waves of bounded size, and tasks send back their best rows only. No pairs are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.session import fresh_path

#: Rows of a block, bytes of a Parquet row group, and anchors sent to the tasks, and scored in a task, at a time.
BLOCK_ROWS, GROUP_BYTES, WAVE, AT_ONCE = 1024, 4 << 20, 1 << 14, 512
#: Bits of each dimension on the Hilbert curve.
CURVE_BITS = 2
#: Stretches of blocks that one read asks for.
STRETCHES = 32


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Places on the Hilbert curve of rows of cell numbers below 2 ** bits, as bytes that sort like the curve.

    Skilling's transform: undo the turns of ever smaller cubes, then the Gray code.
    """
    x, n = cells.astype(np.uint32).T.copy(), cells.shape[1]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        low = np.uint32(q - 1)
        for i in range(n):
            inverted = (x[i] & q) > 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint32)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, np.uint32(q - 1), np.uint32(0))
    x ^= turn
    planes = np.stack([(x[i] >> b) & 1 for b in range(bits - 1, -1, -1) for i in range(n)], axis=1)
    return [row.tobytes() for row in np.packbits(planes.astype(np.uint8), axis=1)]


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """Rows of whole numbers; a shorter vector is filled up with zeros."""
    rows = np.zeros((len(vectors), dims), np.int64)
    for row, v in zip(rows, vectors):
        row[:len(v)] = v
    return rows


def _packed(vectors: np.ndarray) -> bytes:
    bits = max(int(vectors.max()), -int(vectors.min()) - 1).bit_length()
    return vectors.astype("<i2" if bits < 16 else "<i4" if bits < 32 else "<i8").tobytes()


def _unpacked(vectors: bytes, n: int, dims: int) -> np.ndarray:
    return np.frombuffer(vectors, f"<i{len(vectors) // (n * dims)}").reshape(n, dims)


def lay_out(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write (id, label, vector, is_anchor) to ``path`` in blocks along the curve; returns them and the number of dimensions.

    A block's numbers are little-endian integers, those of its vectors of 2, 4 or 8 bytes, as its values need.
    """
    parts = F.col("vector")
    dims, low, high = rows.agg(F.max(F.size(parts)), F.min(F.array_min(parts)), F.max(F.array_max(parts))).first()
    dims, low, step = dims or 1, low or 0, max(((high or 0) - (low or 0)) / (1 << CURVE_BITS), 1e-9)

    @F.pandas_udf("binary")
    def place(vectors: pd.Series) -> pd.Series:
        cells = np.clip((_matrix(vectors, dims) - low) // step, 0, (1 << CURVE_BITS) - 1)
        return pd.Series(hilbert_keys(cells), dtype=object)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, nth = [], 0

        def block(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("id", kind="stable")
            vectors, labels = _matrix(rows["vector"], dims), rows["label"].to_numpy("int64")
            return pd.DataFrame({"block": [(int(rows["part"].iloc[0]) << 32) + nth], "n_anchors": int(rows["is_anchor"].sum()),
                                 "low": [vectors.min(axis=0)], "high": [vectors.max(axis=0)], "labels": [np.unique(labels)],
                                 "id": rows["id"].to_numpy("<i8").tobytes(), "label": labels.tobytes(),
                                 "is_anchor": rows["is_anchor"].to_numpy(bool).tobytes(),
                                 "vectors": _packed(vectors)})

        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= BLOCK_ROWS:
                rows = pd.concat(waiting, ignore_index=True)
                yield block(rows[:BLOCK_ROWS])
                waiting, nth = [rows[BLOCK_ROWS:]], nth + 1
        if sum(map(len, waiting)):
            yield block(pd.concat(waiting, ignore_index=True))

    # The id splits equal vectors, of which there may be more than a task should hold.
    (rows.withColumn("place", place("vector")).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
     .withColumn("part", F.spark_partition_id().cast("long"))
     .mapInPandas(blocks, "block long, n_anchors long, low array<long>, high array<long>, labels array<long>, id binary, label binary, "
                          "is_anchor binary, vectors binary")
     .write.option("parquet.block.size", GROUP_BYTES).parquet(path))
    return rows.sparkSession.read.parquet(path), dims


@dataclass
class Anchors:
    """One wave: for each anchor up to ``width`` windows of wanted scores, from ``least`` to ``most``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    keep: int

    def can_match(self, low: np.ndarray, high: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """For each anchor, whether a row within the zone can have a wanted label and score."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        top, bottom = up @ high + down @ low, up @ low + down @ high
        labelled = np.isin(self.labels, labels) if self.same_label else (labels != self.labels[:, None]).any(axis=1)
        return labelled & ((self.least <= top[:, None]) & (self.most >= bottom[:, None])).any(axis=1)

    def take(self, chosen: np.ndarray) -> Anchors:
        return Anchors(self.ids[chosen], self.labels[chosen], self.vectors[chosen], self.least[chosen], self.most[chosen],
                       self.same_label, self.keep)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products: as doubles, which are fast, where every sum fits into 53 bits."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b.astype(np.int64)).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if largest < 1 << 53 else a @ b.astype(np.int64).T


def _best(found: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The first ``keep`` rows of each anchor's window."""
    found = found.sort_values(["anchor", "window", "score", "id"], ascending=[True, True, False, True], ignore_index=True)
    return found[found.groupby(["anchor", "window"]).cumcount() < keep]


FOUND = ["anchor", "window", "id", "score"]


def _search_block(anchors: Anchors, numbers: np.ndarray, floor: np.ndarray, block) -> pd.DataFrame:
    """(anchor, window, id, score) of a block's rows that may be among the best; ``floor`` holds scores too low for that."""
    ids, labels = np.frombuffer(block.id, "<i8"), np.frombuffer(block.label, "<i8")
    scores = _scores(anchors.vectors, _unpacked(block.vectors, len(ids), anchors.vectors.shape[1]))
    allowed = (anchors.labels[:, None] == labels) == anchors.same_label
    if anchors.same_label:
        allowed &= anchors.ids[:, None] != ids
    parts = []
    for window in range(anchors.least.shape[1]):
        least = np.maximum(anchors.least[:, window], floor[:, window])
        at, row = np.nonzero(allowed & (scores >= least[:, None]) & (scores <= anchors.most[:, window, None]))
        parts.append(pd.DataFrame({"anchor": numbers[at], "window": window, "id": ids[row], "score": scores[at, row]}))
    return _best(pd.concat(parts), anchors.keep)


def _search(blocks: DataFrame, anchors: Anchors) -> DataFrame:
    """(anchor, window, id, score, rank): the best rows of ``blocks``, at most ``keep`` for each anchor and window."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wave = shared.value
        best, floor = pd.DataFrame(columns=FOUND, dtype="int64"), np.full(wave.least.shape, np.iinfo(np.int64).min)
        for batch in batches:
            for block in batch.itertuples():
                able = np.flatnonzero(wave.can_match(block.low, block.high, block.labels))
                new = [_search_block(wave.take(able[i:i + AT_ONCE]), able[i:i + AT_ONCE], floor[able[i:i + AT_ONCE]], block)
                       for i in range(0, len(able), AT_ONCE)]
                if any(map(len, new)):
                    best = _best(pd.concat([best, *new]), wave.keep)
                    last = best.groupby(["anchor", "window"])["score"].agg(["size", "min"]).reset_index()
                    last = last[last["size"] == wave.keep]
                    floor[last["anchor"], last["window"]] = last["min"]
        yield best

    found = (blocks.select("low", "high", "labels", "id", "label", "vectors")
             .mapInPandas(search, "anchor long, window long, id long, score long"))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.keep)


def _needed(blocks: DataFrame, anchors: Anchors) -> DataFrame:
    """The blocks that hold a possible match for any anchor, by their zone maps; neighbouring stretches are read as one."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Of each task, the first and last block of every stretch of needed ones.
        numbers, needed = [], []
        for batch in batches:
            numbers += batch["block"].tolist()
            needed += [bool(shared.value.can_match(*zone).any()) for zone in zip(batch["low"], batch["high"], batch["labels"])]
        turns = np.flatnonzero(np.diff(np.array([False, *needed, False]).astype(int)))
        order = np.array(numbers)
        yield pd.DataFrame({"first": order[turns[::2]], "last": order[turns[1::2] - 1]}, dtype="int64")

    found = blocks.select("block", "low", "high", "labels").mapInPandas(choose, "first long, last long")
    # Stretches that start in the same part of the block numbers are joined, so their number is bounded.
    highest = blocks.agg(F.max("block")).first()[0] or 0
    part = F.floor(F.col("first") / F.lit(highest // STRETCHES + 1))
    stretches = found.groupBy(part.alias("part")).agg(F.min("first").alias("first"), F.max("last").alias("last")).collect()
    return blocks.where(reduce(lambda a, b: a | b, (F.col("block").between(s["first"], s["last"]) for s in stretches), F.lit(False)))


def mine(rows: DataFrame, anchor: Column, id_col: str = "vec_id", label: str = "label", vector: str = "embedding", positives: int = 5,
         negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): hard negatives of the rows where ``anchor`` holds.

    Components are multiplied by ``scale`` and rounded down; scores are products of these whole numbers, and of equal ones
    the smaller id comes first. An anchor's positives are its best rows of the same label. For each, its negatives are the best
    rows of other labels that score between ``least_percent`` and ``most_percent`` of the positive's score, ranked from 1.

    Rows without an id, label or vector, or with a missing or infinite component, take no part. A shorter vector is filled up with zeros.
    Repeated rows count as often as they occur, but no row with the anchor's own id is a positive of it. A hundred times
    the highest score must fit into 64 bits. Other columns don't matter. An empty table gives an empty one.
    """
    spark = rows.sparkSession
    fine = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = (rows.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, fine))
              .select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"),
                      F.coalesce(anchor, F.lit(False)).alias("is_anchor")))
    blocks, dims = lay_out(usable, fresh_path(spark, "vector_blocks"))
    out = fresh_path(spark, "hard_negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for around, wave in _waves(blocks, dims, positives):
        # Blocks around the anchors give a first list; others are read where they can improve it.
        first = _search(blocks.where(around), wave).select(*FOUND).toPandas()
        full = first.groupby("anchor")["score"].agg(["size", "min"])
        full = full[full["size"] == positives]
        wave.least[full.index, 0] = full["min"]
        others = _search(_needed(blocks.where(~around), wave), wave).select(*FOUND).toPandas()
        found = _best(pd.concat([first, others]), positives)
        found["window"] = found.groupby("anchor").cumcount()
        at, score = (found["anchor"], found["window"]), found["score"]
        # A window that stays like this has no positive and matches nothing.
        least, most = np.ones((len(wave.ids), positives), np.int64), np.zeros((len(wave.ids), positives), np.int64)
        least[at], most[at] = -(-least_percent * score // 100), most_percent * score // 100
        asked = Anchors(wave.ids, wave.labels, wave.vectors, least, most, False, negatives)
        windows = pd.DataFrame({"anchor": at[0], "window": at[1], "anchor_id": wave.ids[at[0]], "positive_id": found["id"], "positive_score": score})
        of = spark.createDataFrame(windows, "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        (_search(_needed(blocks, asked), asked).join(F.broadcast(of), ["anchor", "window"])
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(out))
    return spark.read.schema(schema).parquet(out)


def _waves(blocks: DataFrame, dims: int, positives: int) -> Iterator[tuple[Column, Anchors]]:
    """(which blocks they lie in, anchors) along the curve, ``WAVE`` anchors or a few more at a time."""
    after = -1
    while True:
        left = blocks.where((F.col("block") > after) & (F.col("n_anchors") > 0))
        # A block holds one anchor at least, so these are enough.
        ahead = left.select("block", "n_anchors").orderBy("block").limit(WAVE).toPandas()
        if ahead.empty:
            return
        ahead = ahead[ahead["n_anchors"].cumsum() - ahead["n_anchors"] < WAVE]
        last = int(ahead["block"].iloc[-1])
        around = F.col("block").between(after + 1, last)

        def only_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for b in batch.itertuples():
                    chosen = np.frombuffer(b.is_anchor, bool)
                    vectors = _unpacked(b.vectors, len(chosen), dims)[chosen].astype("<i8")
                    yield pd.DataFrame({"id": np.frombuffer(b.id, "<i8")[chosen], "label": np.frombuffer(b.label, "<i8")[chosen],
                                        "vector": [v.tobytes() for v in vectors]})

        found = (blocks.where(around & (F.col("n_anchors") > 0)).select("id", "label", "is_anchor", "vectors")
                 .mapInPandas(only_anchors, "id long, label long, vector binary").toPandas())
        shape = (len(found), 1)
        yield around, Anchors(found["id"].to_numpy(), found["label"].to_numpy(), np.frombuffer(b"".join(map(bytes, found["vector"])), "<i8").reshape(-1, dims),
                            np.full(shape, np.iinfo(np.int64).min), np.full(shape, np.iinfo(np.int64).max), True, positives)
        after = last
