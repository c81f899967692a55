"""The feature catalog and model importances.

The catalog holds feature registrations: a name may be registered several
times and the latest registration is the current one. Importances come from
per-band split gains of wavelet models (or a single band ``all``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALID_STATUS = ["OK", "PENDING", "DROPPED"]


def current_catalog(catalog: DataFrame) -> DataFrame:
    """Latest registration per trimmed name (ties: greater reg_id), status and category cleaned."""
    named = catalog.withColumn("name", F.trim("name"))
    w = Window.partitionBy("name").orderBy(F.desc("registered_at"), F.desc("reg_id"))
    latest = named.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    status = F.upper(F.trim("status"))
    return latest.select(
        "name", F.lower(F.trim("category")).alias("category"),
        F.when(status.isin(*VALID_STATUS), status).otherwise(F.lit("INVALID")).alias("status"),
        "description", "dtype", "version", "registered_at")


def active_names(catalog: DataFrame, category: str | None = None) -> list[str]:
    """Names whose current status is OK (optionally of one category); the catalog is small."""
    cur = current_catalog(catalog).filter(F.col("status") == "OK")
    if category:
        cur = cur.filter(F.col("category") == category.strip().lower())
    return [r["name"] for r in cur.select("name").collect()]


def band_importance(gains: DataFrame, model_version: str | None = None, aggregate: str = "mean") -> DataFrame:
    """One importance per (model_version, feature): gains summed over bands, absent = 0.

    With ``mean`` the total is divided by the number of bands of the version.
    """
    g = gains.dropDuplicates(["model_version", "band", "feature"])
    if model_version is not None:
        g = g.filter(F.col("model_version") == model_version)
    bands = g.groupBy("model_version").agg(F.count_distinct("band").alias("_bands"))
    totals = g.groupBy("model_version", "feature").agg(F.sum("gain").alias("_total"))
    out = totals.join(bands, "model_version")
    imp = F.col("_total") / F.col("_bands") if aggregate == "mean" else F.col("_total")
    return out.select("model_version", "feature", imp.cast("double").alias("importance")) \
        .orderBy("model_version", F.desc("importance"), "feature")


def latest_version(gains: DataFrame) -> DataFrame:
    return gains.agg(F.max("model_version").alias("model_version"))


def top_features(importance: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy("model_version").orderBy(F.desc("importance"), "feature")
    return (importance.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n).select("rank", "feature", "importance"))


def catalog_with_importance(catalog: DataFrame, importance: DataFrame) -> DataFrame:
    cur = current_catalog(catalog)
    imp = importance.select(F.col("feature").alias("name"), "importance")
    return cur.join(imp, "name", "left").select(
        "name", "category", "status", "dtype", "version", "registered_at", "importance")
