"""Persisted tables: date-partitioned writes with dynamic overwrite, and upserts.

A rerun replaces exactly the partitions it writes; other partitions stay.
Upserts merge incoming rows with the stored rows of the touched partitions
only, cut the lineage with ``checkpoint()`` and then overwrite those partitions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import work_path


def source_tag(root: str) -> str:
    """A short stable tag of a source folder, naming the tables derived from it."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def derived_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the table ``name`` derived from the source folder ``root`` lives."""
    return work_path(spark, "tables", source_tag(root), name)


def _hadoop_path(spark: SparkSession, path: str):
    """(file system, path) as Hadoop knows them."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, as Spark names files below it."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.makeQualified(hpath).toString()


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The stored table, or None where there is none yet. One that can't be read is an error, not an absent one."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet",
                     cluster: tuple[str, ...] = (), **options) -> None:
    """Write ``df`` partitioned, replacing only the partitions present in ``df``.

    With ``cluster`` the rows are first range-partitioned by the partition
    columns and then those columns: each task writes a contiguous run of days
    and series (few files per folder), and a day holding most rows is still
    spread over many tasks.
    """
    if cluster:
        df = df.repartitionByRange(*partition_cols, *cluster)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**options).partitionBy(*partition_cols).format(fmt).save(path))


def touched_partitions(rows: DataFrame, partition_col: str) -> list:
    """The distinct partition values (days) of ``rows``.

    The list is bounded by the days a batch spans, not by its rows; as literal
    values it lets the scan of the stored table skip every other partition.
    """
    return [r[0] for r in rows.select(partition_col).distinct().collect()]


def upsert_partitions(spark: SparkSession, incoming: DataFrame, path: str, partition_col: str,
                      merge) -> DataFrame:
    """Merge ``incoming`` into the table at ``path`` and return the stored table.

    ``merge`` reduces the union of stored and incoming rows to one row per key;
    it must be idempotent, so replaying a batch changes nothing. Only the
    partitions that ``incoming`` touches are read and rewritten.
    """
    existing = read_if_exists(spark, path, incoming.schema)
    rows = incoming
    if existing is not None:
        touched = touched_partitions(incoming, partition_col)
        old = existing.filter(F.col(partition_col).isin(touched)).select(*incoming.columns)
        rows = incoming.unionByName(old)
    merged = merge(rows).checkpoint()
    cluster = ("series_id",) if "series_id" in merged.columns else ()
    write_partitions(merged, path, [partition_col], cluster=cluster)
    return spark.read.schema(merged.schema).parquet(path)


# Columns of the stored forecast table, partitioned by target_date.
FORECAST_COLUMNS = ["series_id", "target_date", "ts", "predicted", "model_version", "issued_at"]


def write_forecasts(spark: SparkSession, forecasts: DataFrame, path: str) -> DataFrame:
    """Store forecast rows partitioned by target_date; a rerun of a day replaces that day only.

    Rows are range-partitioned by (target_date, series_id, ts) before the write,
    so each task writes few day folders and no day lands in one task. Returns the
    stored table with its declared schema.
    """
    rows = forecasts.select(*[F.col(c) for c in FORECAST_COLUMNS if c in forecasts.columns])
    write_partitions(rows, path, ["target_date"], cluster=("series_id", "ts"))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
