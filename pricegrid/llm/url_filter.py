"""URL filter: host and path rules first, boosted trees on lexical features for the rest.

The trees learn from labelled URLs. They see only the URL's own text: its length, depth, digits,
entropy and parameters, and how often URLs of the same host ending were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm import quality
from pricegrid.llm.store import computed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEXICAL = ["url_length", "depth", "digit_ratio", "entropy", "n_params", "host_labels", "suffix_blocked"]

#: What a reader doesn't see of a page, or sees around every page of a site.
UNSEEN = r"(?is)<!--.*?-->|<(script|style|head|nav|footer)\b.*?</\1\s*>"
SPAM = r"(?i)\b(casino|jackpot|slots|betting|bets|viagra|cialis|porn|xxx|payday loans?|free money|click here|buy now)\b"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


def with_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path``; both empty where there is no ``://``."""
    found = [F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return urls.withColumns({"host": F.translate(found[0], UPPER, LOWER), "path": found[1]})


def with_rule(urls: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.text), r.text)):
        rule = F.when(r.fits(), r.text).otherwise(rule)
        verdict = F.when(r.fits(), r.verdict).otherwise(verdict)
    return urls.withColumns({"rule": rule, "rule_verdict": verdict})


def with_lexical(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features, but for the suffix statistics; a missing URL counts as an empty one."""
    text = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    return urls.withColumns({
        "url_length": F.length(text).cast("double"),
        "depth": F.size(F.split("path", "/")).cast("double"),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / size,
        "entropy": F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                               lambda sum_, c: sum_ - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c)))),
        "n_params": F.regexp_count(text, F.lit("[?&][^=&#]*=")).cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "suffix": F.regexp_extract("host", r"([^.]*)$", 1),
    })


def with_content_label(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``blocked`` in place of their html: whether what a page says is of bad quality or spam; null for pages without text.

    These labels don't depend on the URL, so they cover every host. The columns of the quality counts are replaced.
    """
    seen = F.regexp_replace(F.regexp_replace(html, UNSEEN, " "), r"(?i)<(br|/?p|/?div|/?li|/?h[1-6])\b[^>]*>", "\n")
    read = pages.withColumn("_seen", F.trim(F.regexp_replace(seen, "<[^>]*>", "")))
    # The judge stores its rows, so the texts stay out of them.
    counted = quality.with_counts(read, "_seen").withColumn("_spam", F.regexp_count("_seen", F.lit(SPAM))).drop("_seen", html)
    label = F.when(F.col("n_words") > 0, ~F.col("kept") | (F.col("_spam") * 100 >= F.col("n_words")))
    return quality.judge(counted).withColumn("blocked", label).select(*(c for c in pages.columns if c != html), "blocked")


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, how often each host ending was blocked, and the answer if there was nothing to tell apart."""

    trees: PipelineModel | None
    suffixes: DataFrame | None
    blocked_share: float


def train(labelled: DataFrame, url: str = "url", blocked: str = "blocked", max_rows: int = 50_000,
          seed: int = 7) -> UrlModel:
    """Fit on up to about ``max_rows`` labelled URLs, chosen by a hash of the URL; null labels are left out.

    How often a host ending was blocked is counted over all labelled URLs.

    With labels of only one kind, or none, every URL gets that label, or passes.
    """
    rows = labelled.where(F.col(blocked).isNotNull() & F.col(url).isNotNull()).select(
        F.col(url).alias("url"), F.col(blocked).cast("double").alias("label"))
    known = with_lexical(with_parts(rows)).withColumn("half", F.pmod(F.xxhash64("url", F.lit(seed + 1)), F.lit(2)))
    counts = computed(known.groupBy("suffix", "half").agg(F.sum("label").alias("bad"), F.count("*").alias("n")))
    smoothed = ((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("suffix_blocked")
    suffixes = computed(counts.groupBy("suffix").agg(smoothed))
    n, share = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad") / F.sum("n"), F.lit(0.0))).first()
    if share in (0.0, 1.0):
        return UrlModel(None, None, share)
    if n > max_rows:
        known = known.where(F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1 << 20)) < int(max_rows / n * (1 << 20)))
    # A row's own label must not be in its suffix statistics: each half of the URLs gets those of the other.
    others = counts.withColumn("half", 1 - F.col("half")).groupBy("suffix", "half").agg(smoothed)
    steps = [VectorAssembler(inputCols=LEXICAL, outputCol="_features"),
             GBTClassifier(featuresCol="_features", predictionCol="_blocked", maxIter=10, maxDepth=4, seed=seed)]
    # A sample of this size is one task's work; more would only add waiting to each of the many short passes.
    sample = computed(known.join(others, ["suffix", "half"], "left").fillna(0.5, ["suffix_blocked"]).coalesce(1))
    return UrlModel(Pipeline(stages=steps).fit(sample), suffixes, share)


def judge(urls: DataFrame, rules: list[UrlRule], model: UrlModel, url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides, and the model where none fits, also for missing or broken URLs.
    Repeated rows stay. Columns named like a result or a feature are replaced.
    """
    own = [c for c in urls.columns if c not in {"host", "path", "rule", "verdict"}]
    ruled = with_rule(with_parts(urls, url), rules)
    if model.trees is None:
        guess = F.lit(1.0 if model.blocked_share == 1 else 0.0)
        scored = ruled
    else:
        seen = with_lexical(ruled.select(F.struct(*own).alias("_row"), F.col(url).alias("url"),
                                         "host", "path", "rule", "rule_verdict"))
        scored = model.trees.transform(seen.join(model.suffixes, "suffix", "left").fillna(0.5, ["suffix_blocked"]))
        guess = F.col("_blocked")
        own = [F.col("_row")[c].alias(c) for c in own]
    verdict = F.coalesce("rule_verdict", F.when(guess == 1, "block").otherwise("allow"))
    return scored.select(*own, "host", "path", "rule", verdict.alias("verdict"))
