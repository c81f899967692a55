"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit one binary classifier tells, from
the character n-grams of a text, the languages with a 1 there from those with a 0. A text goes to
the language whose codeword fits the classifiers' answers best. An answer counts by how surely it is
given and by how reliable that classifier has proved for the language in question, so a few
wrong bits are outvoted. The gap to the second-best codeword flags ambiguous texts.

Training reads every labelled text: n-gram counts per language, then the classifiers' hit rates,
both summed on the executors into tables whose size depends on the number of languages only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NGRAM = 3
BUCKETS = 1 << 15
#: Characters hashed at a time; texts may be of any length.
BLOCK = 1 << 20
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of the letter n-grams of a whole text, block by block; runs of other characters are one space."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")]
    letters = codes > 0
    if not letters.any():
        return
    first = np.concatenate([[True], letters[:-1]])
    codes = np.concatenate([[0], codes[letters | first], [0]]).astype(np.uint32)
    for at in range(0, len(codes) - NGRAM + 1, BLOCK):
        part = codes[at:at + BLOCK + NGRAM - 1]
        mixed = np.zeros(len(part) - NGRAM + 1, np.uint32)
        for i in range(NGRAM):
            mixed = (mixed ^ part[i:i + len(mixed)]) * np.uint32(0x9E3779B1)
        yield mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 for each of n classes.

    Up to five classes get every way to split them in two. More get 10 * log2(n) columns, the
    best of many seeded draws by the smallest distance between two rows.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:
        ones = [{0, *more} for k in range(n - 1) for more in combinations(range(1, n), k)]
        return np.array([[1.0 if i in side else -1.0 for side in ones] for i in range(n)])
    rng, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    draws = (rng.choice([-1.0, 1.0], (n, width)) for _ in range(200))
    return max((d for d in draws if np.abs(d.sum(axis=0)).max() < n),
               key=lambda d: width - (d @ d.T - 2 * width * np.eye(n)).max())


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, bit]`` are the binary classifiers; ``trust[language, bit]`` weighs their answers."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def answers(self, text: str | None) -> np.ndarray | None:
        """Each classifier's mean evidence over the n-grams of a text; None for a text without letters."""
        total, n = np.zeros(self.code.shape[1]), 0
        for grams in ngram_buckets(text):
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            n += len(grams)
        return total / n if n else None

    def decode(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest weighted loss, and how far it is ahead of the next (0 to 1)."""
        answers = self.answers(text) if self.languages else None
        if answers is None:
            return UNDETERMINED, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        loss = (self.trust * np.logaddexp(0, -4 * self.code * answers)).sum(axis=1)
        best, second = np.argsort(loss, kind="stable")[:2]
        return self.languages[best], float(np.clip(1 - loss[best] / loss[second], 0, 1)) if loss[second] else 0.0


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row with a language; texts without letters teach nothing."""
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for t, name in zip(batch["text"], batch["lang"]):
                for grams in ngram_buckets(t):
                    if name not in sums:
                        sums[name] = np.zeros(BUCKETS, np.int64)
                    sums[name] += np.bincount(grams, minlength=BUCKETS)
        for name, times in sums.items():
            found = np.flatnonzero(times)
            yield pd.DataFrame({"lang": name, "bucket": found, "times": times[found]})

    counted = (rows.mapInPandas(count, "lang string, bucket long, times long")
               .groupBy("lang", "bucket").agg(F.sum("times").alias("times")).toPandas())
    languages = sorted(counted["lang"].unique())
    code = codewords(len(languages))
    times = np.zeros((len(languages), BUCKETS))
    times[counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy("int64"),
          counted["bucket"].to_numpy("int64")] = counted["times"]
    often = (times + 0.5) / (times.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
    for bit, side in enumerate(code.T):
        if (side < 0).any():
            weights[:, bit] = np.log(often[side > 0].mean(axis=0)) - np.log(often[side < 0].mean(axis=0))
    model = LanguageModel(languages, code, weights, np.ones(code.shape))
    return LanguageModel(languages, code, weights, _trust(rows, model)) if len(languages) > 1 else model


def _trust(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """How often each classifier answers right about each language, as shares of 1 for the language."""
    index = {x: i for i, x in enumerate(model.languages)}
    n_bits = model.code.shape[1]

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        right, n = np.ones(model.code.shape), np.full(len(index), 2)
        for batch in batches:
            for t, name in zip(batch["text"], batch["lang"]):
                if name in index and (answers := model.answers(t)) is not None:
                    right[index[name]] += answers * model.code[index[name]] > 0
                    n[index[name]] += 1
        yield pd.DataFrame({"lang": np.repeat(np.arange(len(n)), n_bits), "bit": np.tile(np.arange(n_bits), len(n)),
                            "right_n": right.ravel(), "n": np.repeat(n, n_bits)})

    hits = (rows.mapInPandas(test, "lang long, bit long, right_n double, n long")
            .groupBy("lang", "bit").agg((F.sum("right_n") / F.sum("n")).alias("rate")).toPandas())
    rate = np.zeros(model.code.shape)
    rate[hits["lang"], hits["bit"]] = hits["rate"]
    return rate / rate.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", clear_from: float = 0.1) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``, from the text alone.

    A missing text or one without letters is ``und`` with score 0, and ambiguous, as is everything if
    the model has learned no language. Columns of the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decode(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.decode(t) for t in texts], columns=["lang_pred", "score"])

    found = F.pandas_udf(decode, "lang_pred string, score double")
    return (docs.withColumn("_found", found(F.col(text)))
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score"),
                          "ambiguous": F.col("_found.score") < clear_from})
            .drop("_found"))
