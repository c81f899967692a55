"""Fill-in-the-middle: documents rearranged so that a model learns to write what stands between two given parts.

A document is cut at two random ranks in its sequence of tokens (a word with the white space before it). A skip list
over the tokens finds the characters at a rank: each lane's links say how many tokens and how many characters they
pass over, so going down from the highest lane adds up to both exactly, without counting through the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of a lane that one link of the lane above passes over.
STRIDE = 16


def token_widths(text: str) -> np.ndarray:
    """Code points of each token: white space (ASCII) and the word after it, or white space at the end."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.diff(ends, prepend=0, append=len(codes)) if len(codes) else np.empty(0, np.int64)


class SkipList:
    """Tokens in order, with express lanes. ``lanes[0]`` links each token to the next."""

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > STRIDE:
            starts = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(w, starts) for w in self.lanes[-1]))

    def characters_before(self, rank: int) -> int:
        """Code points before the token with this rank; the rank after the last token gives all."""
        at = units = characters = 0
        for unit_width, character_width in reversed(self.lanes):
            at *= STRIDE
            while at < len(unit_width) and units + unit_width[at] <= rank:
                units, characters, at = units + int(unit_width[at]), characters + int(character_width[at]), at + 1
        return characters


@dataclass(frozen=True)
class Infilling:
    """What share of documents is rearranged, in percent, and what share of those starts with the suffix."""

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80


def _rearranged(text: str | None, numbers: tuple[int, ...], how: Infilling) -> tuple:
    text = text or ""
    widths = token_widths(text)
    n, (h1, h2, h3, h4) = len(widths), numbers
    if not text or h3 % 100 >= how.percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    tokens = SkipList(widths)
    a, b = (tokens.characters_before(rank) for rank in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < how.suffix_first_percent:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def rearrange(docs: DataFrame, how: Infilling = Infilling(), id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``; columns of these names are replaced.

    The seed and a document's id alone decide its cuts and form, so a rerun gives the same. ``form`` is
    ``psm`` or ``spm`` after the order of the parts, or ``plain`` for a text left as it is: an empty or missing one, or
    one that holds a mark itself. A missing id counts as an empty one. Repeated rows repeat their result.
    """
    digest = F.sha2(F.concat(F.lit(f"{how.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def parts(texts: pd.Series, h1: pd.Series, h2: pd.Series, h3: pd.Series, h4: pd.Series) -> pd.DataFrame:
        rows = [_rearranged(t, h, how) for t, h in zip(texts, zip(h1.tolist(), h2.tolist(), h3.tolist(), h4.tolist()))]
        return pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"]).astype(
            {"prefix_chars": "Int64", "middle_chars": "Int64"})

    found = docs.withColumn("_parts", parts(F.col(text), *numbers))
    return found.withColumns({c: F.col(f"_parts.{c}") for c in ("n", "form", "prefix_chars", "middle_chars", "output")}).drop("_parts")


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` was given, from its ``output`` and ``form``."""
    def between(mark: str, end: str | None = None) -> Column:
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        return F.split_part(rest, F.lit(end), F.lit(1)) if end else rest

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
