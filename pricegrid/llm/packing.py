"""Packing of documents into sequences of one length, with related documents side by side.

Documents are tokenised, ordered by what they are about, and packed shard by shard. Each document has a
key of terms drawn by a weighted min-hash: the more of their BM25 weight two documents share, the likelier they draw
the same ones. A shard is a stretch of this order, so related documents meet in it however large the corpus is.
A shard has an inverted index of BM25 weights over token ids. The window of a seed document is filled with its best-matching
unused neighbours; a document that doesn't fit is cut, and the rest of it opens the next window. So every
sequence but the last one of a shard is full. The document frequencies that
BM25 needs are counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import computed
from pricegrid.llm.tokens import load, token_ids

#: Tokens of a shard, about: they and their index are what one task holds.
SHARD_TOKENS = 2_000_000
#: Terms in a document's key.
DRAWS = 4
#: Neighbours asked for at a time.
NEIGHBOURS = 16
#: Terms in more than this share of a shard's documents have a weight for every document, rarer ones a list of documents.
FREQUENT = 0.05
K1, B = 1.2, 0.75


def weigh(documents: list[np.ndarray], idf: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, BM25 weight) of every distinct term of every document, in this order."""
    lengths = np.array([len(d) for d in documents])
    entries, times = np.unique(np.repeat(np.arange(len(documents)) << 32, lengths) | np.concatenate(documents), return_counts=True)
    owner, term = entries >> 32, entries & 0xFFFFFFFF
    return owner, term, (idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[owner] / mean_length))).astype(np.float32)


class InvertedIndex:
    """For each term, the documents that hold it and the BM25 weight that it has there."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        owner, term, weight = weigh(documents, idf, mean_length)
        self.n, self.term, self.first = len(documents), term, np.searchsorted(owner, np.arange(len(documents) + 1))
        held_by = np.bincount(term, minlength=len(idf))
        frequent = np.flatnonzero(held_by > FREQUENT * self.n)
        self.row = np.full(len(idf), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.everywhere = np.zeros((len(frequent), self.n), np.float32)
        row = self.row[term]
        self.everywhere[row[row >= 0], owner[row >= 0]] = weight[row >= 0]
        rare = np.flatnonzero(row < 0)
        rare = rare[np.argsort(term[rare], kind="stable")]
        self.owner, self.weight = owner[rare], weight[rare].astype(np.float64)
        self.begin = np.searchsorted(term[rare], np.arange(len(idf) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """How well every document matches all terms of ``seed``."""
        terms = self.term[self.first[seed]:self.first[seed + 1]]
        rows = self.row[terms]
        asked = np.zeros(len(self.everywhere), np.float32)
        asked[rows[rows >= 0]] = 1
        rare = terms[rows < 0]
        sizes = self.begin[rare + 1] - self.begin[rare]
        ends = np.cumsum(sizes)
        listed = np.arange(sizes.sum()) + np.repeat(self.begin[rare] - ends + sizes, sizes)
        return asked @ self.everywhere + np.bincount(self.owner[listed], self.weight[listed], minlength=self.n)


def pack(documents: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece; ``documents`` are arrays of token ids, none empty."""
    n, index = len(documents), InvertedIndex(documents, idf, mean_length)
    unused = np.ones(n, bool)

    def neighbours(seed: int) -> list[int]:
        score = index.scores(seed) * unused
        best = np.argpartition(-score, NEIGHBOURS)[:NEIGHBOURS] if n > NEIGHBOURS else np.arange(n)
        return [int(d) for d in best[np.argsort(-score[best], kind="stable")] if score[d] > 0]

    sequence = offset = next_seed = 0
    waiting: list[int] = []
    while True:
        if waiting:
            document = waiting.pop(0)
        else:
            while next_seed < n and not unused[next_seed]:
                next_seed += 1
            if next_seed == n:
                return
            document = next_seed
        unused[document] = False
        start, cut = 0, False
        while start < len(documents[document]):
            length = int(min(window - offset, len(documents[document]) - start))
            yield document, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset, cut = sequence + 1, 0, True
        if cut or not waiting:
            waiting = neighbours(document) if offset else []


def content_key(document: np.ndarray, idf: np.ndarray, mean_length: float, waits: np.ndarray) -> bytes:
    """``DRAWS`` terms of a document, each drawn with a chance in proportion to its BM25 weight.

    ``waits`` holds exponential random numbers, a row for each draw and a column for each term. All documents use the same
    ones, so similar documents draw alike.
    """
    _, term, weight = weigh([document], idf, mean_length)
    return term[(waits[:, term] / weight).argmin(axis=1)].astype(">u4").tobytes()


def _document_counts(tokens: DataFrame, dtype: np.dtype, n_terms: int) -> np.ndarray:
    """In how many documents each token occurs; at most one row per task and token leaves the tasks."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(n_terms, np.int64)
        for batch in batches:
            for ids in batch["_ids"]:
                seen = np.zeros(n_terms, bool)
                seen[np.frombuffer(ids, dtype)] = True
                found += seen
        yield pd.DataFrame({"term": np.flatnonzero(found), "n": found[found > 0]})

    rows = tokens.select("_ids").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(n_terms)
    counts[rows["term"].to_numpy("int64")] = rows["n"]
    return counts


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096, id_col: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids): the pieces that the documents were cut into.

    ``ids`` are little-endian unsigned 32-bit integers. Each token of each document, with the ``end_id`` after it,
    lies in exactly one piece, and the pieces of a sequence follow each other without a gap. An
    empty or missing text is its ``end_id`` alone. Repeated rows and ids are separate documents; other
    columns don't matter. An empty table gives no pieces. ``tokenizer_path`` must be readable everywhere.
    Shards are cut anew each time that Spark computes the result, so write it out before using it twice.
    """
    tokenizer = load(tokenizer_path)
    dtype, n_terms = tokenizer.dtype, tokenizer.n_ids
    tokens = computed(docs.select(F.col(id_col).alias("_id"), token_ids(F.col(text), tokenizer_path, end_id).alias("_ids"))
                      .withColumn("_row", F.monotonically_increasing_id()))
    n, total = tokens.agg(F.count("*"), F.coalesce(F.sum(F.length("_ids")), F.lit(0)) / dtype.itemsize).first()
    found = _document_counts(tokens, dtype, n_terms)
    idf = np.log1p((n - found + 0.5) / (found + 0.5)).astype(np.float32)
    waits = np.random.default_rng(7).exponential(size=(DRAWS, n_terms)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((idf, total / max(n, 1), waits))

    @F.pandas_udf("binary")
    def content(ids: pd.Series) -> pd.Series:
        return pd.Series([content_key(np.frombuffer(i, dtype), *shared.value) for i in ids], dtype=object)

    def pack_shard(names: list, documents: list[np.ndarray], shard: int) -> pd.DataFrame:
        pieces = pd.DataFrame(pack(documents, *shared.value[:2], window), columns=["at", "start", "length", "sequence_id", "offset"])
        at = pieces["at"].to_numpy()
        return pd.DataFrame({
            id_col: pd.Series(names, dtype=object).take(at).array, "start": pieces["start"], "length": pieces["length"],
            "doc_tokens": np.array([len(d) for d in documents])[at], "sequence_id": pieces["sequence_id"] + (shard << 24),
            "offset": pieces["offset"],
            "ids": [documents[d][s:s + k].astype("<u4").tobytes() for d, s, k in zip(at, pieces["start"], pieces["length"])]})

    def pack_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, documents, size, shard = [], [], 0, 0
        for batch in batches:
            for name, ids, part in zip(batch["_id"].astype(object), batch["_ids"], batch["_part"]):
                names.append(name)
                documents.append(np.frombuffer(ids, dtype))
                size += len(documents[-1])
                if size >= SHARD_TOKENS:
                    yield pack_shard(names, documents, (part << 16) + shard)
                    names, documents, size, shard = [], [], 0, shard + 1
        if names:
            yield pack_shard(names, documents, (part << 16) + shard)

    # The row number splits documents with equal keys, of which there may be more than a task should hold.
    ordered = (tokens.withColumn("_place", content("_ids")).repartitionByRange("_place", "_row").sortWithinPartitions("_place", "_row")
               .select("_id", "_ids", F.spark_partition_id().cast("long").alias("_part")))
    return ordered.mapInPandas(pack_range, f"`{id_col}` {dict(tokens.dtypes)['_id']}, start long, length long, doc_tokens long, "
                                           "sequence_id long, offset long, ids binary")
