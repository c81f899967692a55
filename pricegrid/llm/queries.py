"""The operations of this package applied to a folder of ``<table>.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm import best_fit, byte_bpe, chat, infill, languages, packing, quality, secrets, sharding, simhash, url_filter

N_SHARDS = 8
URL_RULES = [url_filter.UrlRule("allow", "com"), url_filter.UrlRule("block", "example.com", "/en/"),
             url_filter.UrlRule("allow", "www.example.com", "/en/"), url_filter.UrlRule("block", "net", "/es/"),
             url_filter.UrlRule("block", "net", "/fr/")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, posterior quality and verdict of every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    judged = quality.judge(quality.with_counts(docs).drop("text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "p_good")


def maximal_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations without snapshots of longer ones, in a chat template."""
    return chat.render(_table(spark, root, "conversations"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    model = languages.train(docs.where(~F.col("held_out")))
    return languages.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), distance=2, shingle=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to, as hashes."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(docs, _tokenizer("byte_bpe_50k.tiktoken")).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page; what the pages say teaches the model that judges URLs without a rule."""
    pages = _table(spark, root, "pages")
    model = url_filter.train(url_filter.with_content_label(pages.select("url", "html")))
    pages = pages.select("page_id", "url")
    return url_filter.judge(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def mixed_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in shards that each hold the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens next to related ones."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold strings that look like keys, and how likely each is a secret."""
    found = secrets.scan(_table(spark, root, "documents"))
    return found.select("doc_id", "start", F.col("length").cast("int").alias("length"), "p_secret", "is_secret")


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with hashes of the result and of the text rebuilt from it."""
    done = infill.rearrange(_table(spark, root, "documents").select("doc_id", "text"))
    back = infill.restored(F.col("output"), F.col("form"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(back, 256).alias("restored_sha256"))


def tightly_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few sequences of 1024 tokens as possible, only longer ones cut."""
    pieces = best_fit.pack_documents(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
