"""Document fingerprints by MinHash, and the near-duplicates they lead to.

A fingerprint holds, for each of several random permutations of 32-bit hashes, the
smallest value among a text's word shingles. Two texts agree in a place as often as their
sets of shingles overlap, so the share of equal places estimates their Jaccard similarity.

A search cuts fingerprints into bands. Texts that agree in a whole band are candidates, and their
shingles decide: at a similarity of 0.8, one pair in twenty million shares no band.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import computed

PLACES, BAND, SHINGLE = 128, 4, 5
#: Shingles permuted at a time; texts may be of any length.
BLOCK = 2048


def shingle_hashes(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """64-bit hashes of a text's word shingles; one with fewer words is a single shingle, one without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    each = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ each[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """x -> a * x + b modulo 2 ** 32 is a permutation for every odd a."""
    rng = np.random.default_rng(seed)
    a, b = rng.integers(0, 1 << 32, (2, PLACES, 1), np.uint32)
    return a | np.uint32(1), b


def signature(text: str | None, permutations: tuple[np.ndarray, np.ndarray]) -> bytes:
    """``PLACES`` big-endian 32-bit minima; a text without words has the largest value everywhere."""
    a, b = permutations
    hashes = (shingle_hashes(text) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(PLACES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(hashes), BLOCK):
        np.minimum(lowest, (a * hashes[at:at + BLOCK] + b).min(axis=1), out=lowest)
    return lowest.astype(">u4").tobytes()


def fingerprint(text: Column, seed: int = 7) -> Column:
    """The fingerprint of a whole text, 4 bytes a place. A missing text has that of an empty one."""
    permutations = _permutations(seed)

    @F.pandas_udf("binary")
    def signatures(texts: pd.Series) -> pd.Series:
        return pd.Series([signature(t, permutations) for t in texts], dtype=object)

    return signatures(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of places in which two fingerprints agree: estimates the Jaccard similarity of the texts.

    Null where one of them is.
    """

    @F.pandas_udf("double")
    def agree(a: pd.Series, b: pd.Series) -> pd.Series:
        both = (a.notna() & b.notna()).to_numpy()
        left, right = (np.frombuffer(b"".join(x[both]), ">u4").reshape(-1, PLACES) for x in (a, b))
        shares = np.full(len(a), None, object)
        shares[both] = (left == right).mean(axis=1)
        return pd.Series(shares)

    return agree(a, b)


def jaccard(a: Column, b: Column) -> Column:
    """The exact share of word shingles that two texts have in common; 0 if neither has any."""

    @F.pandas_udf("double")
    def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
        shares = []
        for x, y in zip(a, b):
            x, y = np.unique(shingle_hashes(x)), np.unique(shingle_hashes(y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            shares.append(both / max(len(x) + len(y) - both, 1))
        return pd.Series(shares, dtype=float)

    # Otherwise a filter by the result computes it a second time.
    return overlap.asNondeterministic()(a, b)


def _banded(texts: DataFrame, name: str) -> DataFrame:
    """One row for each band of a text's fingerprint."""
    width = 4 * BAND
    parts = F.array(*(F.substring("print", at + 1, width) for at in range(0, 4 * PLACES, width)))
    return texts.select(F.col("text_id").alias(name), F.posexplode(parts).alias("band", "part"))


def search(queries: DataFrame, docs: DataFrame, at_least: float = 0.8, id_col: str = "doc_id",
           text: str = "text") -> DataFrame:
    """(query_id, doc_id, similarity): all ``docs`` that are near-duplicates of a query text.

    Equal texts are compared once and share the result; a query that is itself in ``docs`` finds itself.
    Texts without words, missing ones too, find nothing. Rows of one id and text count once, and
    a missing id stays missing. The result grows with the copies that the queries have, so take a part of a
    corpus as queries, not all of it.
    """
    def members(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(id_col).alias(name), F.sha2(F.col(text), 256).alias("text_id")).distinct()

    def texts(rows: DataFrame) -> DataFrame:
        each = rows.select(F.sha2(F.col(text), 256).alias("text_id"), F.col(text).alias("text")).where(F.col("text").rlike("[^ \\t-\\r]"))
        return computed(each.dropDuplicates(["text_id"]).withColumn("print", fingerprint(F.col("text"))))

    asked, known = texts(queries), texts(docs)
    candidates = _banded(asked, "asked").join(_banded(known, "known"), ["band", "part"]).select("asked", "known").distinct()
    pairs = (candidates.join(asked.select(F.col("text_id").alias("asked"), F.col("text").alias("a")), "asked")
             .join(known.select(F.col("text_id").alias("known"), F.col("text").alias("b")), "known")
             .select("asked", "known", jaccard(F.col("a"), F.col("b")).alias("similarity"))
             .where(F.col("similarity") >= at_least))
    return (pairs.join(members(queries, "query_id").withColumnRenamed("text_id", "asked"), "asked")
            .join(members(docs, "doc_id").withColumnRenamed("text_id", "known"), "known")
            .select("query_id", "doc_id", "similarity"))
