"""Packing of documents into as few sequences as possible, hardly any of them cut.

A bin-packing scheme by linear grouping. Long pieces are sorted by length and put into groups of the same size; within a
group all count as long as its longest. That leaves few different sizes, for which a linear program finds the best mix of
configurations (which sizes share a sequence). Actual documents then take the places of their group, and all that
is left, short pieces above all, goes where it fits best.

Only how many pieces there are of each length matters for this. The driver plans with these counts, at most one for each
length up to the sequence's, and returns runs: so many pieces of one length go to so many sequences in a row. A piece finds its
place by its number among those of its length. So neither texts nor pieces pass through the driver, and plan and counts have
about the same size for a thousand documents and for a trillion.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.llm.store import computed
from pricegrid.llm.tokens import load

#: Groups of long pieces, and the share of a sequence from which a piece is long.
GROUPS, LONG = 48, 1 / 4
#: Exchanges of configurations; the mix found by then is used, which is at worst a little less tight.
EXCHANGES = 2000
#: Documents that a task returns at a time, and rows of a table (of a few bytes each) that is sent to every task.
DOCUMENTS_AT_ONCE, BROADCAST_ROWS = 1000, 500_000


def best_configuration(sizes: np.ndarray, values: np.ndarray, window: int) -> np.ndarray:
    """How often each size is in the most valuable configuration that fits into the window."""
    useful = np.flatnonzero(values > 1e-12)
    best, last = np.zeros(window + 1), np.full(window + 1, -1)
    for room in range(1, window + 1):
        best[room] = best[room - 1]
        fits = useful[sizes[useful] <= room]
        if len(fits):
            gains = best[room - sizes[fits]] + values[fits]
            at = gains.argmax()
            if gains[at] > best[room] + 1e-12:
                best[room], last[room] = gains[at], fits[at]
    found, room = np.zeros(len(sizes)), window
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            found[last[room]] += 1
            room -= sizes[last[room]]
    return found


def configurations(sizes: np.ndarray, wanted: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(configurations as columns, how often each): the fewest sequences for ``wanted`` pieces of each size, in fractions.

    A simplex method that makes its columns when it needs them.
    """
    mix = np.diag((window // sizes).astype(float))
    for _ in range(EXCHANGES):
        values = np.linalg.solve(mix.T, np.ones(len(sizes)))
        new = best_configuration(sizes, values, window)
        if values @ new <= 1 + 1e-7:
            break
        times, change = np.linalg.solve(mix, np.stack([wanted, new], axis=1)).T
        limits = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        mix[:, limits.argmin()] = new
    return mix, np.linalg.solve(mix, wanted)


class Plan:
    """Runs of places: ``n`` pieces of one length, ``stacked`` in each sequence from ``sequence`` on, the first at ``offset``."""

    COLUMNS = ["length", "first", "n", "sequence", "stacked", "offset"]

    def __init__(self, counts: dict[int, int], window: int):
        self.left, self.window = Counter({k: n for k, n in counts.items() if n}), window
        self.runs: list[tuple[int, ...]] = []
        self.taken: Counter[int] = Counter()
        self.sequences = 0
        #: By free tokens: runs (first sequence, how many) with that much room.
        self.free: dict[int, list[tuple[int, int]]] = {}
        self._place_long()
        for length in sorted(self.left, reverse=True):
            self._fit(length, self.left[length])

    def _put(self, length: int, n: int, sequence: int, stacked: int, offset: int) -> None:
        self.runs.append((length, self.taken[length], n, sequence, stacked, offset))
        self.taken[length] += n

    def _open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def _place_long(self) -> None:
        """Fill whole copies of the best configurations with long pieces."""
        lengths = sorted((k for k in self.left if LONG * self.window < k < self.window), reverse=True)
        total = sum(self.left[k] for k in lengths)
        if not total:
            return
        # Each group as runs of [length, count], in falling length.
        groups, per_group = [[]], -(-total // GROUPS)
        for length in lengths:
            n = self.left[length]
            while n:
                room = per_group - sum(k for _, k in groups[-1])
                if not room:
                    groups.append([])
                    continue
                groups[-1].append([length, min(n, room)])
                n -= min(n, room)
        # Groups that begin with the same length are one size.
        sizes = sorted({g[0][0] for g in groups}, reverse=True)
        members = [[run for g in groups if g[0][0] == size for run in g] for size in sizes]
        wanted = np.array([sum(n for _, n in runs) for runs in members], float)
        mix, times = configurations(np.array(sizes), wanted, self.window)
        for configuration, copies in zip(mix.T, np.floor(times + 1e-6).astype(int)):
            # The shortest place stays open, as documents shorter than their group's size have left some room as well.
            places = [i for i, k in enumerate(configuration) for _ in range(round(k))][:-1]
            while copies > 0 and places and all(members[i] for i in places):
                # As many sequences as can hold the same lengths; a group may be asked for more than once.
                asked = Counter(places)
                n = min(copies, *(members[i][0][1] // k for i, k in asked.items()))
                if n:
                    content = [members[i][0][0] for i in places]
                    for i, k in asked.items():
                        members[i][0][1] -= k * n
                else:
                    n, content = 1, []
                    for i in places:
                        if not members[i]:
                            break
                        content.append(members[i][0][0])
                        members[i][0][1] -= 1
                        members[i] = [run for run in members[i] if run[1]]
                copies -= n
                members = [[run for run in runs if run[1]] for runs in members]
                sequence, offset = self._open(n), 0
                for length in content:
                    self._put(length, n, sequence, 1, offset)
                    self.left[length] -= n
                    offset += length
                self.free.setdefault(self.window - offset, []).append((sequence, n))

    def _fit(self, length: int, n: int) -> None:
        """Put n pieces of a length where least room is left over, and the rest into new sequences."""
        rooms = iter(sorted(room for room, runs in self.free.items() if room >= length and runs))
        while n:
            room = next(rooms, None)
            each = (room or self.window) // length
            runs = self.free.pop(room) if room else [(self._open(-(-n // each)), -(-n // each))]
            room = room or self.window
            for at, (sequence, many) in enumerate(runs):
                full = min(many, n // each)
                if full:
                    self._put(length, full * each, sequence, each, self.window - room)
                    self.free.setdefault(room - each * length, []).append((sequence, full))
                    n -= full * each
                if full < many and n:
                    self._put(length, n, sequence + full, n, self.window - room)
                    self.free.setdefault(room - n * length, []).append((sequence + full, 1))
                    full, n = full + 1, 0
                if full < many:
                    self.free.setdefault(room, []).append((sequence + full, many - full))

    def table(self) -> pd.DataFrame:
        return pd.DataFrame(self.runs, columns=self.COLUMNS, dtype="int64").sort_values(["length", "first"], ignore_index=True)


def cut(length: int, window: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: only the first may be shorter than the window."""
    first = length % window or min(length, window)
    return [(0, first), *((at, window) for at in range(first, length, window))]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 1024, id_col: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, sequence_id, offset, ids): one row a document, or more for one longer than the window.

    ``ids`` are little-endian unsigned 32-bit integers, the ``end_id`` of each document included. The pieces of a sequence
    follow each other without a gap from offset 0. An empty or missing text is its ``end_id`` alone. Repeated rows and ids are
    separate documents; other columns don't matter. An empty table gives no pieces.
    """
    dtype, spark = load(tokenizer_path).dtype, docs.sparkSession

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, seen = load(tokenizer_path), np.zeros(window + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
                some, rows = batch[at:at + DOCUMENTS_AT_ONCE], []
                for name, document in zip(some["_id"].astype(object), some["_text"]):
                    ids = np.append(tokenizer.encode(document), dtype.type(end_id))
                    for piece, (start, length) in enumerate(cut(len(ids), window)):
                        rows.append((name, piece, start, length, int(seen[length]), ids[start:start + length].tobytes()))
                        seen[length] += 1
                yield pd.DataFrame(rows, columns=["_id", "piece", "start", "length", "nth", "ids"])

    id_type = docs.select(id_col).dtypes[0][1]
    cut_up = computed(docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
                      .mapInPandas(pieces, f"_id {id_type}, piece int, start long, length long, nth long, ids binary")
                      .withColumn("part", F.spark_partition_id()))
    # A piece's number among all of its length: those of earlier tasks come first.
    counts = computed(cut_up.groupBy("length", "part").count())
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    if counts.count() <= BROADCAST_ROWS:  # Spares the tokens a shuffle. With more tasks than that they are shuffled.
        before = F.broadcast(before)
    lengths = counts.groupBy("length").agg(F.sum("count").alias("n")).toPandas()
    plan = spark.sparkContext.broadcast(Plan(dict(zip(lengths["length"].tolist(), lengths["n"].tolist())), window).table())

    @F.pandas_udf("sequence_id long, offset long, ids binary")
    def place(length: pd.Series, number: pd.Series, ids: pd.Series) -> pd.DataFrame:
        runs = plan.value
        keys = runs["length"].to_numpy() << 48 | runs["first"].to_numpy()
        run = runs.take(np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), side="right") - 1)
        nth, stacked = number.to_numpy() - run["first"].to_numpy(), run["stacked"].to_numpy()
        return pd.DataFrame({"sequence_id": run["sequence"].to_numpy() + nth // stacked,
                             "offset": run["offset"].to_numpy() + nth % stacked * length.to_numpy(),
                             "ids": [np.frombuffer(i, dtype).astype("<u4").tobytes() for i in ids]})

    placed = cut_up.join(before, ["length", "part"]).withColumn("_at", place("length", F.col("before") + F.col("nth"), "ids"))
    return placed.select(F.col("_id").alias(id_col), "piece", "start", "length", "_at.sequence_id", "_at.offset", "_at.ids")
