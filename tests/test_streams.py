"""Streams equal their batch jobs, across a stop and restart from the checkpoint.

Each feed is cut into files in arrival order. A first run sees only the first
files; the rest are added and a second run resumes from the checkpoint. The
final table must equal the batch result over the whole table, with no day or
message counted twice.
"""

import datetime as dt
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pricegrid.sources.day_sheets import ingest_day_sheets
from pricegrid.streaming import monitor
from tests.compare import mismatches

SQL = Path(__file__).resolve().parents[1] / "pricegrid" / "plans" / "sql"


def _chunks(src_root: str, name: str, order: list[str], n: int, out: Path) -> list[Path]:
    t = pq.read_table(f"{src_root}/{name}.parquet").sort_by([(c, "ascending") for c in order])
    size = -(-t.num_rows // n)
    files = []
    for i in range(n):
        p = out / f"part-{i:03d}.{name}.parquet"
        pq.write_table(t.slice(i * size, size), p)
        files.append(p)
    return files


DAILY_EVALUATED = """
SELECT series_id, target_date, n_samples, mae, rmse, mape, smape, r2, direction_accuracy, spike_capture_rate
FROM ({daily}) d WHERE evaluated
"""


DECISIONS = """
SELECT r.series_id, r.eval_date, a.alerts, r.retrain, r.reasons
FROM ({retrain}) r JOIN ({alerts}) a USING (series_id, eval_date)
"""


def test_a_late_record_changes_the_decisions_of_six_records_at_most(spark):
    # Made-up records on every other day, one of them delivered again with a far lower error.
    day = dt.date(2026, 3, 1)
    days = [day + dt.timedelta(days=2 * i) for i in range(14)]
    history = lambda late: spark.createDataFrame(
        [(s, d, 1.0 if (s, d) == ("A", late) else 30.0, 60.0) for s in "AB" for d in days],
        "series_id string, eval_date date, mape double, direction_accuracy double")
    for at in (0, 2, 6, 13):
        before, after = (monitor.decisions(history(late)).toPandas() for late in (None, days[at]))
        changed = spark.createDataFrame([("A", days[at])], "series_id string, eval_date date")
        got = monitor.changed_decisions(history(days[at]), changed).toPandas()
        assert sorted(got.eval_date) == days[at:at + 6] and set(got.series_id) == {"A"}
        named = lambda t: t[[s == "A" and d in set(got.eval_date) for s, d in zip(t.series_id, t.eval_date)]]
        assert mismatches(got, named(after)) == []
        assert mismatches(before.drop(named(before).index), after.drop(named(after).index)) == []
