"""Folders of day-per-row CSV files as a source.

Every file is read whole by one task and described by its own header, so files with and without the 24:00 column, or
with other metadata, may lie side by side. A file that can't be read gives an error entry and no lines; the
others don't notice. A file holds one quantity of one series, about 400 KB a year.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .day_sheets import slot_minutes
from .sinks import qualified
from .tables import SCHEMAS, SLOT_COLUMNS

_SHEET = SCHEMAS["day_sheets"]
_META = [f.name for f in _SHEET if f.name not in ("sheet_row_id", "file_path", "line_no", *SLOT_COLUMNS)]


def parse_sheet(content: bytes) -> tuple[pd.DataFrame, int]:
    """The lines of one file in the columns of ``day_sheets``, and how many slot columns its header has.

    Raises ``ValueError`` for a file without a header or ``trade_date``, and for one with a date or number that can't be read:
    leaving out such a line would pass for a day that was never published.
    """
    header = pd.read_csv(io.BytesIO(content), nrows=0).columns
    slots = {c: f"slot_{m // 60:02d}{m % 60:02d}" for c, m in slot_minutes(list(header)).items()}
    if "trade_date" not in header:
        raise ValueError("no column trade_date")
    lines = pd.read_csv(io.BytesIO(content), index_col=False, keep_default_na=False, na_values={c: ["", "NaN", "nan", "null"] for c in slots},
                        dtype={c: "float64" if c in slots else "string" for c in header}).rename(columns=slots)
    dates = pd.to_datetime(lines["trade_date"], format="ISO8601", errors="coerce")
    if dates.isna().any():
        at = int(dates.isna().to_numpy().argmax())
        raise ValueError(f"line {at + 1}: no date: {lines['trade_date'].iloc[at]!r}")
    lines["trade_date"] = dates.dt.date
    return lines, len(slots)


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file below ``folder``: a row with no ``line_no`` for the file itself, then its lines as in ``day_sheets``.

    ``n_slots`` counts the slot columns of the file's header, ``n_values`` a line's cells with a value. ``error`` says why a
    file can't be read, on its own row.
    """
    base = qualified(spark, folder)
    # The source files' order of columns, but for the numbers that Spark gives the lines.
    columns = [*(f.name for f in _SHEET if f.name != "sheet_row_id"), "n_slots", "n_values", "error"]
    nothing = dict.fromkeys(columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                own = {"file_path": path.removeprefix(base).lstrip("/")}
                try:
                    lines, n_slots = parse_sheet(content)
                except (ValueError, UnicodeDecodeError) as e:
                    yield pd.DataFrame([{**nothing, **own, "error": str(e) or type(e).__name__}])
                    continue
                yield pd.DataFrame([{**nothing, **own, "n_slots": n_slots}])
                found = lines.reindex(columns=columns)
                text = [c for c in _META if c != "trade_date"]
                found[text] = found[text].astype(object).where(found[text].notna() & (found[text] != ""), None)
                yield found.assign(**own, line_no=range(1, len(lines) + 1), n_slots=n_slots, error=None,
                                       n_values=found[SLOT_COLUMNS].notna().sum(axis=1))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    # Spark lists files without a byte, but doesn't read them.
    listed = spark.createDataFrame([(unquote(f),) for f in files.inputFiles()], "path string")
    empty = listed.select(F.regexp_replace("path", "^file:/+", "file:/").alias("path")).join(files.select("path"), "path", "left_anti")
    files = files.select("path", "content").union(empty.select("path", F.lit(b"").alias("content")))
    types = {f.name: f.dataType.simpleString() for f in _SHEET} | {"n_slots": "int", "n_values": "long", "error": "string"}
    return files.mapInPandas(parse, ", ".join(f"{c} {types[c]}" for c in columns))


def sheet_lines(files: DataFrame) -> DataFrame:
    """The lines of all readable files, in the shape of the ``day_sheets`` table."""
    lines = files.where("line_no is not null").withColumn("sheet_row_id", F.xxhash64("file_path", "line_no"))
    return lines.select(*_SHEET.fieldNames())


def file_report(files: DataFrame) -> DataFrame:
    """One row per file: whether it could be read, its lines, days and slots, and the values of each date's last line."""
    days = (files.groupBy("file_path", "trade_date")
            .agg(F.count("line_no").alias("n_lines"), F.max_by("n_values", "line_no").alias("n_values"),
                 F.max("n_slots").alias("n_slots"), F.max("error").alias("error")))
    ok = lambda c: F.when(F.max("error").isNull(), c)
    return days.groupBy("file_path").agg(
        F.when(F.max("error").isNull(), "ok").otherwise("error").alias("status"), ok(F.sum("n_lines")).alias("n_lines"),
        ok(F.count("trade_date")).alias("n_days"), ok(F.max("n_slots")).alias("n_slots"),
        ok(F.coalesce(F.sum("n_values"), F.lit(0))).alias("n_values"), F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"), F.max("error").alias("error"))
