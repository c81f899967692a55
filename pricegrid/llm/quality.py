"""Document quality by weak supervision.

Rules look at simple counts of a text and vote "good", vote "bad" or abstain.
Nobody labels anything: expectation-maximisation finds how accurate each rule is
from the way the rules agree, and the posterior
probability of "good" replaces the usual demand that every rule passes.

The fit needs only how often each combination of votes occurs. There are at most
3 ** (number of rules) combinations however many documents there are, so the
driver sees a small table that sums up every document.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import computed

SYMBOLS = re.compile(r"[#*$%&|<>]")
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(w.encode() for w in """
a al an and are as at au aus be but by con dans das de del dem den der des die du ein eine el en er es est et
for from have he ich il in is ist it la las le les los mit nicht no not of on or par para pas por pour que qui se
sich sie sur that the they this to un una une und von was were which with you zu à
""".split())

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper_words", "n_distinct_words", "n_function_words", "n_exclamations"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    starts = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    inside = np.zeros(len(words), bool)
    for i in range(WINDOW):
        inside[i:i + len(windows)] |= starts
    return int(inside.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text; no text counts as an empty one."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        len(SYMBOLS.findall(text)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        len(set(words)),
        sum(map(FUNCTION_WORDS.__contains__, words)),
        text.count("!"),
    )


def _count_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``COUNTS``; columns of these names are replaced."""
    counts = F.pandas_udf(_count_texts, ", ".join(f"{c} long" for c in COUNTS))
    counted = docs.withColumn("_counts", counts(F.col(text)))
    return counted.withColumns({c: F.col(f"_counts.{c}") for c in COUNTS}).drop("_counts")


@dataclass(frozen=True)
class Rule:
    """A value of a document, and when it speaks for or against it. Null conditions never hold."""

    name: str
    good: Column | None
    bad: Column

    def vote(self) -> Column:
        """1: good, -1: bad, 0: abstains."""
        bad = F.when(self.bad, -1)
        return (bad if self.good is None else bad.when(self.good, 1)).otherwise(0).cast("int")


def default_rules() -> list[Rule]:
    """Fault finders speak against a document or abstain; the last three also speak for one."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    enough = F.when(F.col("n_words") >= 50, words)
    symbols, repeats, capitals = (F.col(c) / words for c in ("n_symbols", "n_repeat_words", "n_upper_words"))
    variety, familiar = F.col("n_distinct_words") / enough, F.col("n_function_words") / enough
    length = F.col("word_chars") / words
    return [
        Rule("symbols", None, symbols >= 0.1),
        Rule("repeats", None, repeats >= 0.15),
        Rule("repeated_lines", None, F.col("n_dup_lines") >= 0.4 * F.greatest(F.col("n_lines"), F.lit(5))),
        Rule("capitals", None, capitals >= 0.4),
        Rule("exclamations", None, F.col("n_exclamations") / words >= 0.3),
        Rule("variety", variety >= 0.4, variety <= 0.2),
        Rule("function_words", familiar >= 0.1, familiar <= 0.03),
        Rule("word_length", length.between(3, 7), (length < 2) | (length > 12)),
    ]


def base_failed(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Too short to judge, or mostly repetition: no vote can save such a text."""
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


@dataclass(frozen=True)
class VoteModel:
    """``praise[j]`` and ``blame[j]``: how often rule j votes good and bad, on good and on bad documents."""

    good_share: float
    praise: np.ndarray
    blame: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Log odds of "good": the prior, and what a vote of each rule for good or for bad adds."""
        return (float(np.log(self.good_share / (1 - self.good_share))),
                np.maximum(0, np.log(self.praise[:, 0] / self.praise[:, 1])),
                np.minimum(0, np.log(self.blame[:, 0] / self.blame[:, 1])))

    def p_good(self, votes: np.ndarray) -> np.ndarray:
        prior, good, bad = self.weights()
        return 1 / (1 + np.exp(-(prior + (votes > 0) @ good + (votes < 0) @ bad)))

    def accuracies(self) -> np.ndarray:
        """The share of each rule's votes that is right."""
        share = np.array([self.good_share, 1 - self.good_share])
        right = self.praise[:, 0] * share[0] + self.blame[:, 1] * share[1]
        return right / ((self.praise + self.blame) @ share)


def fit_votes(votes: np.ndarray, times: np.ndarray, rounds: int = 500) -> VoteModel:
    """Expectation-maximisation over distinct vote combinations and how often each occurs.

    At the start each vote for "bad" halves the belief that a document is good. A vote never counts
    for the opposite of what it says and an abstention counts for nothing, so the two classes
    can't swap and nothing is rejected that no rule speaks against.
    """
    sides = votes > 0, votes < 0
    p = 0.5 ** sides[1].sum(axis=1)
    for _ in range(rounds):
        weight = np.stack([times * p, times * (1 - p)], axis=1)
        # One imagined document a class and vote keeps all rates off 0 and 1.
        praise, blame = ((side.T @ weight + 1) / (weight.sum(axis=0) + 3) for side in sides)
        share = (weight[:, 0].sum() + 4) / (times.sum() + 5)
        model = VoteModel(float(share), praise, blame)
        before, p = p, model.p_good(votes)
        if np.abs(p - before).max(initial=0) < 1e-9:
            break
    return model


def judge(counted: DataFrame, rules: list[Rule] | None = None, keep_from: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept`` to documents that carry the columns ``COUNTS``.

    Every document that passes the base test takes part in the fit. ``kept`` is false where
    the base test fails, and otherwise says whether ``p_good`` reaches ``keep_from``. Empty and
    missing texts fail the base test. Repeated rows are judged alike. An empty table gives an
    empty one. The three columns, and any called ``vote_<rule>``, are replaced.
    """
    rules = rules or default_rules()
    names = [f"vote_{r.name}" for r in rules]
    voted = computed(counted.withColumns({"base_failed": base_failed(), **{n: r.vote() for n, r in zip(names, rules)}}))
    seen = voted.where(~F.col("base_failed")).groupBy(*names).count().toPandas()
    model = fit_votes(seen[names].to_numpy("int64").reshape(-1, len(rules)), seen["count"].to_numpy("float64"))
    prior, good, bad = model.weights()
    log_odds = reduce(add, (F.when(F.col(n) > 0, float(g)).when(F.col(n) < 0, float(b)).otherwise(0.0)
                            for n, g, b in zip(names, good, bad)), F.lit(prior))
    return (voted.withColumn("p_good", 1 / (1 + F.exp(-log_odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= keep_from))
            .drop(*names))
