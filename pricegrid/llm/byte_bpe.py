"""Byte-level BPE by backtracking over longest matches.

The bytes of each piece of text are read as Latin-1 characters, so pyahocorasick can hold
the vocabulary and find the longest token at a position. Tokens are taken longest first. A token may follow another only if merging the bytes of the two gives
just these two, which is remembered per pair. Where nothing fits, the last token is taken back for a
shorter one, and a position that has failed is never tried again, so the work stays linear. A
sequence whose neighbours are all compatible is the one that the merges give.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of text, and pairs of tokens, after which a worker forgets those it hasn't met for as long.
REMEMBERED = 200_000
#: Longer pieces (say, a line of dashes) are not remembered.
LONG_PIECE = 64


class Remembered(dict):
    """Values of a function, computed when first asked for.

    When too many have come together they become the older ones. Of those, only what is asked for again stays.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.older = {}

    def __missing__(self, key):
        value = self.older[key] if key in self.older else self.compute(key)
        if len(self) >= REMEMBERED:
            self.older.clear()
            self.older.update(self)
            self.clear()
        if not isinstance(key, str) or len(key) <= LONG_PIECE:
            self[key] = value
        return value


class ByteBpe:
    """Encodes with a vocabulary in which every single byte is a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.vocabulary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.vocabulary.add_word(token)
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.longest_token = max(map(len, self.ranks))
        self.shorter = Remembered(self._shorter)
        self.compatible = Remembered(self._compatible)
        self.ids_of = Remembered(self._ids_of)

    def _shorter(self, token: str) -> str | None:
        """The longest token that is a proper beginning of ``token``."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _compatible(self, pair: tuple[str, str]) -> bool:
        """Whether merging the bytes of both tokens, lowest rank first, gives these two again."""
        parts, ranks = list("".join(pair)), self.ranks
        while len(parts) > 2:
            joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == len(ranks):
                return False
            at = joined.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts) == pair and "".join(pair) not in ranks

    def _longest(self, text: str, at: int) -> str:
        """The longest token at a position. Every byte is a token, so there is one."""
        ahead = text[at:at + self.longest_token]
        found = ahead[:self.vocabulary.longest_prefix(ahead)]
        return found if found in self.ranks else self.shorter[found]

    def _ids_of(self, piece: str) -> bytes:
        """Ids of one match of the split pattern."""
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        if text in self.packed:
            return self.packed[text]
        taken: list[str] = []
        failed: set[int] = set()
        at, token = 0, self._longest(text, 0)
        while True:
            end = at + len(token)
            if end not in failed and (not taken or self.compatible[taken[-1], token]):
                taken.append(token)
                if end == len(text):
                    return b"".join(map(self.packed.__getitem__, taken))
                at, token = end, self._longest(text, end)
            elif shorter := self.shorter[token]:
                token = shorter
            else:
                failed.add(at)
                token = taken.pop()
                at -= len(token)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; none for a missing one."""
        return b"".join(map(self.ids_of.__getitem__, self.split(text or "")))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file of ``<base64 token> <rank>`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


@lru_cache(maxsize=2)
def load_tokens(path: str) -> dict[int, bytes]:
    """The bytes of each id: all that decoding needs."""
    return {rank: token for token, rank in read_ranks(path).items()}


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text as little-endian unsigned 32-bit integers.

    ``ranks_path`` must be readable on every executor. A missing text has no ids. A column called
    ``ids`` is replaced.
    """

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(load(ranks_path).encode)

    return docs.withColumn("ids", ids(F.col(text)))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for; a column of that name is replaced."""

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        tokens = load_tokens(ranks_path)
        return ids.map(lambda i: decode_ids(i, tokens))

    return encoded.withColumn("decoded", decoded("ids"))


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``, as ``encode`` and then ``decode`` give them.

    Calling those two in one plan makes Spark encode each text twice, once for either column.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        tokens = load_tokens(ranks_path)
        ids = texts.map(load(ranks_path).encode)
        return pd.DataFrame({"ids": ids, "decoded": ids.map(lambda i: decode_ids(i, tokens))})

    return (docs.withColumn("_both", both(F.col(text)))
            .withColumns({"ids": F.col("_both.ids"), "decoded": F.col("_both.decoded")}).drop("_both"))
