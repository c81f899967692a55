"""Long series are worked on in blocks of days, with the results that the whole series would give."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricegrid.operators import features as ft
from pricegrid.operators import panel as pn
from pricegrid.operators import quality as q

START, SLOTS = dt.datetime(2026, 1, 1), 120 * 96


@pytest.fixture(scope="module")
def long(spark):
    """Four months of one series: value i at slot i, known at every 4,000th slot only."""
    ts = F.timestamp_add("MINUTE", (F.col("id") * 15).cast("int"), F.lit(START).cast("timestamp_ntz"))
    rows = spark.range(SLOTS).select(F.lit("A").alias("series_id"), F.lit("target_price").alias("field_name"), ts.alias("ts"),
                                     F.when(F.col("id") % 4000 == 1000, F.col("id").cast("double")).alias("value"), "id")
    # Without the empty rows in between, but for the first and the last.
    return rows.filter(F.col("value").isNotNull() | F.col("id").isin(0, SLOTS - 1)).drop("id").localCheckpoint()


def filled(long, strategy):
    rows = pn.fill_long(long, strategy).withColumn("task", F.spark_partition_id()).toPandas().sort_values("ts")
    assert len(rows) == SLOTS
    assert rows["task"].nunique() > 1
    return rows["value"].tolist()


def test_lines_reach_over_blocks(long):
    assert filled(long, "linear") == pytest.approx([min(max(i, 1000), 9000) for i in range(SLOTS)])


def test_last_known_values_reach_over_blocks(long):
    assert filled(long, "ffill") == [1000 if i < 5000 else 5000 if i < 9000 else 9000 for i in range(SLOTS)]


def test_the_mean_is_that_of_all_blocks(long):
    assert filled(long, "mean") == pytest.approx([i if i % 4000 == 1000 else 5000 for i in range(SLOTS)])


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanged(df):
    return [x.split("hashpartitioning", 1)[1] for x in plan(df).splitlines() if "hashpartitioning" in x]


def test_wide_rows_are_not_shuffled_by_timestamp(long):
    made = exchanged(pn.merge_panel(long))
    assert made and not [x for x in made if "ts#" in x]


@pytest.mark.parametrize("count", [q.time_continuity, q.duplicate_timestamps, q.timestamp_alignment])
def test_timestamps_are_counted_without_a_shuffle_by_timestamp(long, count):
    assert not [x for x in exchanged(count(long)) if "ts#" in x]


@pytest.mark.parametrize("report", [q.approx_outlier_fences, q.validation_report])
def test_fences_are_broadcast(long, report):
    made = plan(report(long))
    assert "BroadcastHashJoin" in made or "BroadcastNestedLoopJoin" in made
    assert "SortMergeJoin" not in made and "Window" not in made


def test_rolling_prices_reach_back_over_blocks(spark):
    ts = F.timestamp_add("MINUTE", (F.col("id") * 15).cast("int"), F.lit(START).cast("timestamp_ntz"))
    price = F.when(F.col("id") % 7 != 3, (F.col("id") * 37 % 101).cast("double"))
    panel = pn.with_day(spark.range(40 * 96).select(F.lit("A").alias("series_id"), ts.alias("ts"), price.alias("target")))
    got = ft.rolling_price_stats(panel)
    assert "specifiedwindowframe" not in plan(got)
    want = panel.select("series_id", "ts", *(c.alias(n) for n, c in ft.rolling_price_columns().items()))
    got, want = (x.toPandas().sort_values("ts", ignore_index=True) for x in (got, want))
    for c in want.columns[2:]:
        assert got[c].tolist() == pytest.approx(want[c].tolist(), nan_ok=True)
