"""Scan for leaked keys, with a random forest that removes false positives.

Any long run of key characters that holds a digit or changes case is a candidate, a dotted token as a whole, and so is whatever
is assigned to a credential's name, however short. Most are order numbers, file names or identifiers. The forest tells them from secrets by length, how often the kind of character changes, how much of it
is made of ordinary words, whether it lies in a path or address, and the words before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import computed

NAMES = r"(?i:key|token|secret|passw(?:or)?d|pwd|credentials?|bearer|auth(?:orization)?)"
SCHEME = r"(?i:bearer|basic)"
#: A value after a credential's name and an equals sign or colon. The first condition is cheap and spares most places the second.
NAMED = (rf"""(?<=[\s=:"'])(?<={NAMES}["']?\s{{0,3}}[=:]\s{{0,3}}["']?(?:{SCHEME}\s{{1,3}})?)(?!{SCHEME}\s|[=:])"""
         r"""[^\s"'<>]*[^\s"'<>.,;:)\]}]""")
LONG = (r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/-]*?(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9_+/-]{16,}(?:\.[A-Za-z0-9_+/-]{6,})*"
        r"(?:={1,2}(?![A-Za-z0-9_+/=\"'-]))?")
CANDIDATE = f"{NAMED}|{LONG}"
#: Ordinary words inside identifiers, file names and placeholders.
WORDS = ("admin|article|backup|build|class|client|config|content|data|default|document|download|dummy|example|file|folder|"
         "group|home|image|index|invoice|item|list|login|mail|name|number|order|page|photo|placeholder|product|project|"
         "report|sample|script|server|session|static|style|table|test|title|update|upload|user|value|version|video|your")
CREDENTIAL = rf"{NAMES}\W{{0,8}}(?:{SCHEME}\s+)?$"
ASSIGNED = rf"""[=:]\s*["']?(?:{SCHEME}\s+)?$"""
FEATURES = ["length", "transitions", "dictionary", "digits", "slashes", "in_path", "credential", "assigned"]
#: From this length on a secret is hidden wherever its text has it, a shorter one only where it was found.
DISTINCT = 16
CONTEXT = 40


def candidates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, start, candidate, *FEATURES): every candidate of every whole text; ``start`` counts from 0."""
    found = (docs.select(F.col(id_col), F.col(text).alias("_text"))
             .withColumn("hits", F.regexp_extract_all("_text", F.lit(CANDIDATE), F.lit(0)))
             .where(F.size("hits") > 0)
             .withColumn("gaps", F.split("_text", CANDIDATE, -1)))
    # Where each candidate starts: the lengths of all gaps and candidates before it.
    starts = F.expr("""
        aggregate(zip_with(gaps, hits, (gap, hit) -> named_struct('gap', length(gap), 'hit', coalesce(length(hit), 0))),
                  named_struct('at', 0, 'starts', cast(array() as array<int>)),
                  (done, x) -> named_struct('at', done.at + x.gap + x.hit, 'starts', array_append(done.starts, done.at + x.gap)),
                  done -> done.starts)""")
    each = found.select(id_col, F.sha2("_text", 256).alias("text_hash"), "gaps", "hits", starts.alias("starts"),
                        F.posexplode("hits").alias("i", "candidate"))
    # A credential's name may itself be the candidate before.
    last = F.when(F.col("i") > 0, F.get("hits", F.col("i") - 1)).otherwise("")
    before, after = F.right(F.concat(last, F.col("gaps")[F.col("i")]), F.lit(CONTEXT)), F.left(F.col("gaps")[F.col("i") + 1], F.lit(CONTEXT))
    near = each.select(id_col, "text_hash", F.col("starts")[F.col("i")].alias("start"), "candidate",
                       before.alias("before"), after.alias("after"))
    size, text_ = F.length("candidate").cast("double"), F.col("candidate")
    return near.select(
        id_col, "text_hash", "start", "candidate",
        size.alias("length"),
        (F.regexp_count(text_, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / size).alias("transitions"),
        (1 - F.length(F.regexp_replace(F.lower(text_), WORDS, "")) / size).alias("dictionary"),
        (F.regexp_count(text_, F.lit("[0-9]")) / size).alias("digits"),
        (F.regexp_count(text_, F.lit("/")) / size).alias("slashes"),
        (F.col("before").rlike(r"[/.@\\]$") | F.col("after").rlike(r"^[.@][A-Za-z]")).cast("double").alias("in_path"),
        F.col("before").rlike(CREDENTIAL).cast("double").alias("credential"),
        F.col("before").rlike(ASSIGNED).cast("double").alias("assigned"))


def clear_cases(found: DataFrame) -> DataFrame:
    """``found`` with ``secret``: true or false for candidates that leave no doubt, null for the rest.

    For corpora without findings that people have labelled: a mixed string assigned to a
    credential's name is a secret, also with slashes or dots. A run of ordinary words is none, nor is a plain number, a path
    or a part of an address without such a name, nor a plain word after a name, as in "the key: patience".
    """
    named = (F.col("credential") == 1) & (F.col("assigned") == 1)
    mixed = (F.col("length") >= 8) & (F.col("transitions") >= 0.2) & (F.col("digits") < 1)
    apart = (F.col("digits") == 1) | (F.col("in_path") == 1) | ((F.col("slashes") > 0) & (F.col("transitions") < 0.5))
    word = F.col("candidate").rlike("^[A-Z]?[a-z]+$")
    return found.withColumn("secret", F.when(F.col("dictionary") >= 0.4, False).when(named & mixed & ~word, True)
                            .when((~named & apart) | word, False))


@dataclass(frozen=True)
class SecretModel:
    """The forest, or the share of secrets if all labels were alike."""

    forest: PipelineModel | None
    share: float


def train(labelled: DataFrame, max_rows: int = 50_000, seed: int = 7) -> SecretModel:
    """Fit on up to about ``max_rows`` labelled findings (``FEATURES`` and ``secret``), chosen by a hash of the candidate.

    Null labels are left out. With labels of one kind only, that is the answer for everything; with none, nothing is a secret.
    """
    rows = labelled.where("secret is not null").select("candidate", F.col("secret").cast("double").alias("label"), *FEATURES)
    n, share = rows.agg(F.count("*"), F.avg("label")).first()
    if share in (None, 0.0, 1.0):
        return SecretModel(None, share or 0.0)
    if n > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("candidate", F.lit(seed)), F.lit(1 << 20)) < int(max_rows / n * (1 << 20)))
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="_features"),
             RandomForestClassifier(featuresCol="_features", numTrees=20, maxDepth=6, seed=seed, probabilityCol="_probability",
                                    rawPredictionCol="_raw", predictionCol="_class")]
    return SecretModel(Pipeline(stages=steps).fit(rows), share)


def score(found: DataFrame, model: SecretModel, secret_from: float = 0.5) -> DataFrame:
    """``found`` with ``p_secret`` and ``is_secret``."""
    if model.forest is None:
        scored = found.withColumn("p_secret", F.lit(float(model.share)))
    else:
        scored = (model.forest.transform(found).withColumn("p_secret", vector_to_array("_probability")[1])
                  .drop("_features", "_raw", "_probability", "_class"))
    return scored.withColumn("is_secret", F.col("p_secret") >= secret_from)


def scan(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate in the documents with ``p_secret`` and ``is_secret``.

    Without ``labelled`` findings the corpus's own clear cases train the forest. Missing and empty texts
    have no candidates; repeated rows repeat theirs; other columns don't matter.
    """
    found = computed(candidates(docs, id_col, text))
    return score(found, train(clear_cases(found) if labelled is None else labelled))


def redact(docs: DataFrame, scanned: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in their texts replaced by ``mask``; all rows and columns stay, whatever their names.

    Only texts that hold a candidate are matched with the findings, by their hash.
    """
    secrets = (scanned.where("is_secret").groupBy(F.col("text_hash").alias("_hash"))
               .agg(F.sort_array(F.collect_set(F.struct("start", "candidate")), asc=False).alias("_secrets")))
    # Searching the texts is the costly part, so what it finds is stored.
    marked = computed(docs.select(F.struct("*").alias("_row"), F.when(F.col(text).rlike(CANDIDATE), F.sha2(text, 256)).alias("_hash")))
    whole = F.col("_row")[text]
    # From the last to the first, so that the places of those still to come stay right.
    placed = F.aggregate("_secrets", whole, lambda t, s: F.concat(
        F.left(t, s["start"]), F.lit(mask), F.substring(t, s["start"] + F.length(s["candidate"]) + 1, F.length(t))))
    distinct = F.array_distinct(F.transform(F.filter("_secrets", lambda s: F.length(s["candidate"]) >= DISTINCT), lambda s: s["candidate"]))
    hidden = F.aggregate(distinct, placed, lambda t, s: F.replace(t, s, F.lit(mask)))
    columns = [(F.coalesce(hidden, whole) if c == text else F.col("_row")[c]).alias(c) for c in docs.columns]
    suspect = marked.where("_hash is not null").join(secrets, "_hash", "left").select(*columns)
    return marked.where("_hash is null").select("_row.*").union(suspect)
