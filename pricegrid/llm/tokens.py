"""Token ids by the vocabularies of ``tokenizers`` files, encoded with tiktoken, which is several times faster.

Two kinds of file are read: byte-level BPE, and BPE that marks the ends of words, lower-cases and drops white space.
tiktoken has no ends of words. A line break, which no word holds, stands for them: each byte with a line break behind it
is a token of its own that is merged before all others. Nothing is remembered between texts, so workers don't grow.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
END = "</w>"
ENDINGS = regex.compile(rb"'(?:s|t|re|ve|m|ll|d)").finditer
SPACE, LETTER, NUMBER, OTHER = range(4)


def _byte_names() -> dict[str, int]:
    """Vocabulary files write a byte as its Latin-1 character, and unprintable ones as characters from 256 on."""
    unprintable = [*range(33), *range(127, 161), 173]
    return {chr(256 + unprintable.index(b)) if b in unprintable else chr(b): b for b in range(256)}


def _latin_kinds() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    return np.array([SPACE if regex.match(r"\p{White_Space}", c) else kinds.get(unicodedata.category(c)[0], OTHER)
                     for c in map(chr, range(256))], np.uint8)


KINDS = _latin_kinds()


def split_latin(text: bytes) -> bytes:
    """The matches of ``WORD_SPLIT`` in a Latin-1 text, each with a line break behind it."""
    chars = np.frombuffer(text, np.uint8)
    kind = KINDS[chars]
    after = np.append(kind[1:], np.uint8(SPACE))
    ends = (kind != SPACE) & ((kind != after) | (kind == NUMBER))
    if b"'" in text:
        for found in ENDINGS(text):
            at, end = found.span()
            if at == 0 or kind[at - 1] != OTHER or ends[at - 1]:
                ends[at], ends[end - 1] = False, True
    kept = np.flatnonzero(kind != SPACE)
    ends = ends[kept]
    split = np.full(len(kept) + np.count_nonzero(ends), ord("\n"), np.uint8)
    split[np.arange(len(kept)) + np.cumsum(ends) - ends] = chars[kept]
    return split.tobytes()


class FastTokenizer:
    """The ids that a ``tokenizers`` file gives a text, without special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.words = model.get("end_of_word_suffix") == END
        names, vocabulary = _byte_names(), model["vocab"]
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        # Tokens in the order in which they are merged.
        tokens = [*names, *(n + END for n in names if self.words), *merged]
        self.ids = np.array([vocabulary[t] for t in tokens], "<u2" if len(vocabulary) <= 1 << 16 else "<u4")
        self.n_ids = max(vocabulary.values()) + 1
        ranks = {bytes(names[c] for c in t.removesuffix(END)) + (b"\n" if self.words and t.endswith(END) else b""): rank
                 for rank, t in enumerate(tokens)}
        self.tokenizer = tiktoken.Encoding("from file", pat_str=r"[^\n]*\n" if self.words else BYTE_SPLIT,
                                           mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(WORD_SPLIT).findall

    @property
    def dtype(self) -> np.dtype:
        return self.ids.dtype

    def _prepared(self, text: str) -> str:
        if not self.words:
            return text
        try:
            return split_latin(text.lower().encode("latin-1")).decode("latin-1")
        except UnicodeEncodeError:
            lowered = "".join(map(str.lower, unicodedata.normalize("NFC", text))) if "Σ" in text else unicodedata.normalize("NFC", text).lower()
            return "".join(word + "\n" for word in self.split(lowered))

    def encode(self, text: str | None) -> np.ndarray:
        return self.ids[np.array(self.tokenizer.encode_ordinary(self._prepared(text or "")), np.int64)]


@lru_cache(maxsize=1)
def load(path: str) -> FastTokenizer:
    return FastTokenizer(path)


def token_ids(text: Column, path: str, end_id: int) -> Column:
    """The ids of each whole text and ``end_id`` behind them, in the vocabulary's smallest integer type (little-endian).

    A missing text counts as an empty one. ``path`` must be readable on every executor.
    """

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        tokenizer = load(path)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        return pd.Series([tokenizer.encode(t).tobytes() + end for t in texts], dtype=object)

    return ids(text)
