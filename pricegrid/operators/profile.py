"""Per-file profiles of day-per-row sheet lines: size, missing cells, date span, a value sample.

Each distinct ``file_path`` is one source file. The counts are plain
aggregates (partial aggregation before the shuffle, one small row per file
leaves each task). The value sample needs the first few non-null values of
the first slot column in file order; those come from a row-number window over
a two-column projection of the non-null lines, so no file's lines are ever
collected into one array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from ..sources.tables import SLOT_COLUMNS

# Columns that identify a line rather than describe it; a profile leaves them out.
ID_COLUMNS = ("sheet_row_id", "file_path")
SAMPLE_SIZE = 3


def described_columns(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c not in ID_COLUMNS]


def _file_parts() -> list:
    path = F.col("file_path")
    return [F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("folder"),
            F.element_at(F.split(path, "/"), -1).alias("name")]


def file_summary(lines: DataFrame) -> DataFrame:
    """One row per file: folder, name, line count, column counts, null cells, first and last date."""
    cols = described_columns(lines)
    numeric = [c for c in cols if c in SLOT_COLUMNS]
    nulls = sum(F.col(c).isNull().cast("long") for c in cols)
    per_file = (lines.select("file_path", "trade_date", nulls.alias("_nulls"))
                .groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.sum("_nulls").cast("long").alias("missing_cells"),
                     F.min("trade_date").alias("first_date"),
                     F.max("trade_date").alias("last_date")))
    return per_file.select("file_path", *_file_parts(), "n_rows",
                           F.lit(len(cols)).cast("int").alias("n_columns"),
                           F.lit(len(numeric)).cast("int").alias("n_numeric"),
                           "missing_cells", "first_date", "last_date")


def first_values(lines: DataFrame, column: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """(file_path, sample): the first ``n`` non-null values of ``column`` by line_no, 4 decimals, comma-joined."""
    w = Window.partitionBy("file_path").orderBy("line_no", "sheet_row_id")
    head = (lines.filter(nan_to_null(F.col(column)).isNotNull())
            .select("file_path", "line_no", "sheet_row_id", column)
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= n))
    return (head.groupBy("file_path")
            .agg(F.sort_array(F.collect_list(F.struct("_rank", F.format_string("%.4f", column).alias("v"))))
                 .alias("_vals"))
            .select("file_path", F.array_join(F.transform("_vals", lambda s: s["v"]), ", ").alias("sample")))


def file_profile(lines: DataFrame, sample_column: str = "slot_0000") -> DataFrame:
    """The summary plus the profiled column names and a sample of the first slot column."""
    names = F.array(*[F.lit(c) for c in described_columns(lines)])
    summary = file_summary(lines)
    sample = first_values(lines, sample_column)
    return (summary.join(sample, "file_path", "left")
            .select("folder", "name", "n_rows", "missing_cells", "first_date", "last_date",
                    names.alias("column_names"), F.coalesce("sample", F.lit("")).alias("sample"),
                    F.lit(None).cast("string").alias("error")))
