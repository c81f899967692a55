"""From raw documents to packed training sequences, in stages that each read what the one before has written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm import languages, packing, quality, secrets, simhash
from pricegrid.session import fresh_path


def _apart(docs: DataFrame) -> DataFrame:
    """Whole rows beside their texts, so that no column of theirs can clash with a stage's own."""
    return docs.select(F.struct("*").alias("_row"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.judge(quality.with_counts(_apart(docs))).where("kept").select("_row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language that the corpus names; where a language is missing, fill in the one found."""
    found = languages.identify(_apart(docs), languages.train(docs)).where(F.col("lang_pred") != languages.UNDETERMINED)
    return found.select(*((F.coalesce("_row.lang", "lang_pred") if c == "lang" else F.col("_row")[c]).alias(c) for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that are near copies of each other, keep the one with the smallest id.

    Documents that share an id, or have none, are told apart by their texts.
    """
    named = docs.select(F.struct("*").alias("_row"), "text", F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text")).alias("_key"))
    found = simhash.near_duplicates(named, distance=2, shingle=3, id_col="_key")
    first = found.where(F.col("_key").eqNullSafe(F.col("component_id"))).select("_key")
    return named.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace leaked keys in the texts."""
    return secrets.redact(docs, secrets.scan(docs))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences for training, related documents side by side."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` below ``root``, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
