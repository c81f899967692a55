"""Day-wide CSV sheets read back into the same canonical long series, midnight included."""

from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F
from pricegrid.sources.csv_sheets import read_sheet_files, sheet_lines
from pricegrid.sources.day_sheets import ingest_day_sheets
from pricegrid.sources.tables import SLOT_COLUMNS, read_table
from tests.compare import mismatches

META = ["record_id", "parent_id", "data_type", "data_region", "data_menu", "data_origin", "description",
        "trade_date", "updated_at"]


def _label(col: str) -> str:
    return f"{col[5:7]}:{col[7:9]}"


def _write_csv_tree(lines: pd.DataFrame, out: Path) -> None:
    """One CSV per source file, lines in file order, under the same sheets/<market>/<series>/ folders."""
    for path, part in lines.sort_values("line_no").groupby("file_path"):
        target = out / path
        target.parent.mkdir(parents=True, exist_ok=True)
        frame = part[META + SLOT_COLUMNS].rename(columns={c: _label(c) for c in SLOT_COLUMNS})
        frame.to_csv(target, index=False)


def test_csv_sheets_ingest_like_the_table(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    table = read_table(spark, root, "day_sheets")
    _write_csv_tree(table.toPandas(), tmp_path)
    csv_lines = sheet_lines(read_sheet_files(spark, str(tmp_path)))
    assert csv_lines.count() == table.count()
    got = ingest_day_sheets(csv_lines).toPandas()
    want = ingest_day_sheets(table).toPandas()
    assert len(got) == len(want)
    assert mismatches(got, want) == []
    kept = csv_lines.groupBy("file_path").agg(F.max("line_no").alias("n"), F.count("*").alias("c"))
    assert kept.filter(F.col("n") != F.col("c")).count() == 0
