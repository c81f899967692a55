"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

A fingerprint bit is set if it is set in more than half the hashes of a text's word
shingles, so small edits flip few bits. Links are found by joining the binary trie of
all fingerprints with itself. Pairs of trie nodes are walked down together from the top
bit; the bits in which the two paths differ are counted, and a pair is dropped as soon as it
has used up the allowed distance or one of its nodes is empty.

Spark walks the top of the trie: each fingerprint is copied to every pair of nodes that it can
still have a partner in, and pairs that hold too many fingerprints are taken further
down before the rest of the walk runs inside tasks. A pair of nodes returns
a spanning forest of its links, so a large group of near copies costs as many rows as it has members.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.components import components
from pricegrid.llm.store import computed

BITS = 64
SEED = 42
#: Trie levels that Spark walks at first, and at a time where a pair of nodes is still too full.
FIRST_LEVELS, MORE_LEVELS = 6, 4
#: Fingerprints in a pair of nodes that one task takes.
PAIR_ROWS = 200_000
#: Pairs of nodes, and fingerprints compared with each other, that a task holds at a time.
FRONTIER = 1 << 19
#: Pairs of nodes with so few fingerprint pairs are compared outright.
LEAF_PAIRS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned SimHash of a whole text; 0 for one without words. Only A-Z is lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint`` (its 64 bits as a long); a column of that name is replaced."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], "u8").view("i8"))

    return docs.withColumn("fingerprint", prints(F.col(text)))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; root names the smallest member of each group."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def _combinations(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs (i, j) of intervals (a_from, a_to, b_from, b_to)."""
    a_from, a_to, b_from, b_to = nodes
    wide = b_to - b_from
    size = (a_to - a_from) * wide
    owner = np.repeat(np.arange(len(size)), size)
    k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return a_from[owner] + k // wide[owner], b_from[owner] + k % wide[owner]


def trie_join(left: np.ndarray, right: np.ndarray | None, level: int, used: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two sorted arrays of distinct fingerprints, or within ``left``, as a spanning forest.

    All of ``left`` agree in the first ``level`` bits, all of ``right`` too, and the two paths
    differ in ``used`` bits. Returns each linked fingerprint with another one of its group.
    """
    own = right is None
    values = left if own else np.concatenate([left, right])
    start = 0 if own else len(left)
    root = np.arange(len(values))
    waiting = [(level, np.array([[0], [len(left)], [start], [len(values)]]), np.array([used]))]
    while waiting:
        level, nodes, bits = waiting.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            waiting += [(level, nodes[:, :half], bits[:half]), (level, nodes[:, half:], bits[half:])]
            continue
        size = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        leaf = (size <= LEAF_PAIRS) | (level == BITS)
        leaves = nodes[:, leaf]
        for at in range(0, leaves.shape[1], FRONTIER // LEAF_PAIRS):
            i, j = _combinations(leaves[:, at:at + FRONTIER // LEAF_PAIRS])
            near = (np.bitwise_count(values[i] ^ values[j]) <= distance) & (i != j)
            _merge(root, i[near], j[near])
        nodes, bits = nodes[:, ~leaf], bits[~leaf]
        if not len(bits):
            continue
        bit = np.uint64(1 << (BITS - 1 - level))
        above = np.uint64((1 << BITS) - (1 << (BITS - level)))
        split = [np.clip(np.searchsorted(values[:start or None] if side == 0 else values[start:],
                                         values[nodes[2 * side]] & above | bit) + side * start,
                         nodes[2 * side], nodes[2 * side + 1]) for side in (0, 1)]
        zero, one = ([(nodes[2 * side], split[side]), (split[side], nodes[2 * side + 1])] for side in (0, 1))
        below = [(np.stack([*zero[x], *one[y]]), bits + (x != y)) for x in (0, 1) for y in (0, 1)]
        nodes, bits = np.concatenate([n for n, _ in below], axis=1), np.concatenate([b for _, b in below])
        alive = (bits <= distance) & (nodes[0] < nodes[1]) & (nodes[2] < nodes[3])
        if own:
            alive &= nodes[0] <= nodes[2]
        if alive.any():
            waiting.append((level + 1, nodes[:, alive], bits[alive]))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return values[linked], values[root[linked]]


def _descend(rows: DataFrame, level: int, levels: int, distance: int) -> DataFrame:
    """Copy each fingerprint to the pairs of nodes ``levels`` further down that can hold a partner of it."""
    masks = [sum(1 << (BITS - 1 - level - i) for i in flipped)
             for n in range(min(distance, levels) + 1) for flipped in combinations(range(levels), n)]
    signed = F.array(*(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in masks))
    top = -(1 << (BITS - level - levels))
    node = F.col("fingerprint").bitwiseAND(F.lit(top))
    return (rows.select("fingerprint", F.col("differ").alias("before"), F.explode(signed).alias("mask"))
            .where(F.bit_count("before") + F.bit_count("mask") <= distance)
            .select("fingerprint", F.col("before").bitwiseOR(F.col("mask")).alias("differ"))
            .select("fingerprint", "differ", F.least(node, node.bitwiseXOR(F.col("differ"))).alias("node"))
            .withColumn("level", F.lit(level + levels)))


def links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """(a, b): links that hold together every group of fingerprints within ``distance`` bits.

    ``fingerprints`` has one column of distinct longs. Every link between two of them is found;
    of the links inside a pair of trie nodes, those that a spanning forest needs are returned.
    """

    def join(pair: pd.DataFrame) -> pd.DataFrame:
        level, differ, node = int(pair["level"].iloc[0]), int(pair["differ"].iloc[0]), int(pair["node"].iloc[0])
        prints = pair["fingerprint"].to_numpy("i8")
        on_node = (prints & np.int64(-(1 << (BITS - level)))) == node
        left, right = (np.sort(prints[side].view("u8")) for side in (on_node, ~on_node))
        if not len(left) or (differ and not len(right)):
            return pd.DataFrame({"a": [], "b": []}, dtype="i8")
        a, b = trie_join(left, right if differ else None, level, (differ % (1 << BITS)).bit_count(), distance)
        return pd.DataFrame({"a": a.view("i8"), "b": b.view("i8")})

    rows = fingerprints.toDF("fingerprint").withColumn("differ", F.lit(0).cast("long"))
    level, step, found = 0, FIRST_LEVELS, []
    while True:
        rows = _descend(rows, level, step, distance)
        level, step = level + step, MORE_LEVELS
        full = (rows.groupBy("node", "differ").count().where(F.col("count") > PAIR_ROWS)
                .select("node", "differ"))
        full = computed(full) if level + step <= BITS else full.limit(0)
        some_full = not full.isEmpty()
        ready = rows.join(full, ["node", "differ"], "left_anti") if some_full else rows
        found.append(ready.groupBy("level", "node", "differ").applyInPandas(join, "a long, b long"))
        if not some_full:
            return reduce(DataFrame.union, found)
        rows = rows.join(full, ["node", "differ"], "left_semi").select("fingerprint", "differ")


def near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3, id_col: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document.

    ``component_id`` is the smallest id that can be reached over links of at most ``distance``
    bits. Texts without words have fingerprint 0 and link like any other. Repeated rows stay
    repeated; a missing id stays missing and never names a component, unless no member has an id.
    An empty table gives an empty one.
    """
    prints = computed(with_fingerprint(docs.select(F.col(id_col), F.col(text)), shingle, text).drop(text))
    lowest = computed(prints.groupBy("fingerprint").agg(F.min(id_col).alias("low")))
    roots = components(links(lowest.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    placed = lowest.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    named = placed.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
