"""Hand-computed edge cases of single operators on small frames built here."""

import datetime as dt
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pricegrid.functions.numeric import normal_quantile
from pricegrid.operators import metrics as mt
from pricegrid.operators import panel as pn
from pricegrid.operators import quality as q
from pricegrid.operators import scaling as sc
from pricegrid.operators import splits as sp
from pricegrid.operators.features import rolling_price_columns
from pricegrid.operators.weights import with_weights
from pricegrid.sources import day_sheets as ds
from pricegrid.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def ts(i):
    return T0 + dt.timedelta(minutes=15 * i)


def long_frame(spark, values, series=("a", "b"), field="x"):
    rows = [(s, field, ts(i), v if s == series[0] else (None if v is None else v * 10))
            for s in series for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, field_name string, ts timestamp_ntz, value double")


def values_of(df, series="a", col="value"):
    return [r[col] for r in df.filter(F.col("series_id") == series).orderBy("ts").collect()]


@pytest.mark.parametrize("strategy,expected", [
    ("ffill", [2, 2, 2, 2, 8, 8]),
    ("linear", [2, 2, 4, 6, 8, 8]),
    ("mean", [5, 2, 5, 5, 8, 5]),
    ("forward_only", [None, 2, 2, 2, 8, 8]),
])
def test_fills(spark, strategy, expected):
    df = long_frame(spark, [None, 2.0, None, None, 8.0, None])
    out = pn.fill_long(df, strategy)
    assert values_of(out) == expected
    assert values_of(out, "b") == [None if v is None else v * 10 for v in expected]


def test_fill_is_idempotent(spark):
    df = long_frame(spark, [None, 2.0, None, None, 8.0, None])
    once = pn.fill_long(df, "ffill")
    twice = pn.fill_long(once, "ffill")
    assert values_of(once) == values_of(twice)


def test_grid_completion_inserts_missing_slots(spark):
    rows = [("a", "x", ts(0), 1.0), ("a", "x", ts(3), 4.0)]
    df = spark.createDataFrame(rows, "series_id string, field_name string, ts timestamp_ntz, value double")
    assert values_of(pn.fill_long(df, "linear")) == [1.0, 2.0, 3.0, 4.0]


def sheet_row(spark_row_id, path, line, day, slots, s2400=None, updated="2026-01-01 00:00:00"):
    base = {c: None for c in SCHEMAS["day_sheets"].fieldNames()}
    base.update(sheet_row_id=spark_row_id, file_path=path, line_no=line, trade_date=day,
                updated_at=updated, data_type="t", data_region="r", data_menu="m", data_origin="o")
    for k, v in slots.items():
        base[k] = v
    base["slot_2400"] = s2400
    return base


def test_sheet_dedup_keeps_last_line_and_midnight_takes_larger(spark):
    path = "sheets/m/s1/target_price.csv"
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = [
        sheet_row(1, path, 1, d1, {"slot_0015": 1.0}, s2400=7.0, updated="2026-01-05 00:00:00"),
        sheet_row(2, path, 2, d1, {"slot_0015": 2.0}, s2400=7.0, updated="2026-01-01 00:00:00"),
        sheet_row(3, path, 3, d2, {"slot_0000": 5.0}),
    ]
    lines = spark.createDataFrame([Row(**r) for r in rows], SCHEMAS["day_sheets"])
    long = ds.ingest_day_sheets(lines)
    got = {r["ts"]: r["value"] for r in long.collect()}
    assert got[dt.datetime(2026, 1, 1, 0, 15)] == 2.0
    assert got[dt.datetime(2026, 1, 2, 0, 0)] == 7.0
    assert long.count() == 96 * 2
    rows[2] = sheet_row(3, path, 3, d2, {})
    lines = spark.createDataFrame([Row(**r) for r in rows], SCHEMAS["day_sheets"])
    mid = {r["ts"]: r["value"] for r in ds.resolve_midnight(lines).collect()}
    assert mid[dt.datetime(2026, 1, 2)] == 7.0
    mid = {r["ts"]: r["value"] for r in ds.resolve_midnight(lines, null_wins=True).collect()}
    assert mid[dt.datetime(2026, 1, 2)] is None


def test_outlier_fences_and_clip(spark):
    df = long_frame(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None], series=("a",))
    r = q.outlier_count(df).collect()[0]
    assert (r["lower_fence"], r["upper_fence"], r["outlier_count"]) == (-4.0, 10.0, 1)
    clipped = values_of(sc.clip_outliers_iqr(df))
    assert clipped == [1.0, 2.0, 3.0, 4.0, 10.0, None]


def test_continuity_and_duplicates(spark):
    rows = [("a", "x", ts(0), 1.0), ("a", "x", ts(0), 2.0), ("a", "x", ts(2), 3.0)]
    df = spark.createDataFrame(rows, "series_id string, field_name string, ts timestamp_ntz, value double")
    r = q.time_continuity(df).collect()[0]
    assert (r["expected_periods"], r["missing_periods"], r["true_gaps"]) == (3, 0, 1)
    assert q.duplicate_timestamps(df).collect()[0]["duplicates"] == 1


def test_scaling(spark):
    rows = [("a", ts(0), 1.0), ("a", ts(1), 3.0)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, x double")
    period = (None, None)
    assert values_of(sc.scale_standard(df, ["x"], period, period), col="x") == [-1.0, 1.0]
    assert values_of(sc.scale_minmax(df, ["x"], period, period), col="x") == [0.0, 1.0]


def test_sum_series_outer(spark):
    rows = [("a", "actual_wind", ts(0), 3.0), ("a", "actual_solar", ts(0), None),
            ("a", "actual_wind", ts(1), None), ("a", "actual_solar", ts(1), None),
            ("a", "actual_wind", ts(2), None)]
    df = spark.createDataFrame(rows, "series_id string, field_name string, ts timestamp_ntz, value double")
    assert values_of(pn.sum_series_outer(df), col="actual_wind_solar") == [3.0, 0.0, 0.0]


def test_rolling_stats_exclude_current_row(spark):
    rows = [("a", ts(i), v) for i, v in enumerate([1.0, 3.0, 5.0])]
    df = pn.with_day(spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, target double"))
    cols = rolling_price_columns((2,))
    out = df.select("series_id", "ts", cols["user_price_ma_2"].alias("m"), cols["user_price_std_2"].alias("s"))
    assert values_of(out, col="m") == [None, 1.0, 2.0]
    s = values_of(out, col="s")
    assert s[:2] == [None, None] and math.isclose(s[2], math.sqrt(2))


def test_rolling_origin_folds(spark):
    rows = [("a", ts(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz")
    folds = sp.rolling_origin_splits(df, test_days=1, n_splits=5, slots_per_day=3)
    train = {r["fold"]: r["n"] for r in folds.filter("role = 'train'").groupBy("fold")
             .agg(F.count("*").alias("n")).collect()}
    assert train == {2: 1, 3: 4, 4: 7}


def test_weights(spark):
    vals = [1.0, 2, 3, 4, 5, 6, 7, 8, 9, 100]
    rows = [("a", ts(i), float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, target double")
    got = {m: values_of(with_weights(df, m), col="weight")
           for m in ("price_level", "spike", "combined", "quantile", "none")}
    assert got["price_level"][-2:] == [2.0, 2.0] and set(got["price_level"][:-2]) == {1.0}
    assert got["spike"][-2:] == [1.0, 3.0]
    assert got["combined"][-2:] == [2.0, 4.0]
    assert [round(w, 6) for w in got["quantile"]] == [round(1 + 2 * r / 10, 6) for r in range(1, 11)]
    assert set(got["none"]) == {1.0}


def pairs_frame(spark, ys, ps):
    rows = [("a", ts(i), float(y), float(p)) for i, (y, p) in enumerate(zip(ys, ps))]
    return spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, actual double, predicted double")


def test_metric_bundle_example(spark):
    r = mt.metric_bundle(pairs_frame(spark, [0, 100, 200], [10, 110, 190]), ["series_id"]).collect()[0]
    assert math.isclose(r["mae"], 10) and math.isclose(r["rmse"], 10)
    assert math.isclose(r["mape"], 7.5, rel_tol=1e-6)
    assert math.isclose(r["smape"], 71.5507, rel_tol=1e-5)
    assert math.isclose(r["r2"], 0.985)


def test_direction_accuracy_and_spikes(spark):
    r = mt.metric_bundle(pairs_frame(spark, [100, 110, 105, 120], [100, 112, 103, 121]), ["series_id"]).collect()[0]
    assert r["direction_accuracy"] == 100.0
    ys = [100.0] * 100 + [500.0]
    r = mt.spike_metrics(pairs_frame(spark, ys, ys), ["series_id"]).collect()[0]
    assert math.isclose(r["spike_threshold"], 183.1683, rel_tol=1e-6)
    assert (r["spike_capture_rate"], r["spike_miss_rate"], r["spike_false_alarm_rate"]) == (1.0, 0.0, 0.0)


def test_metric_edge_cases(spark):
    zero = mt.metric_bundle(pairs_frame(spark, [0, 0], [1, 2]), ["series_id"]).collect()[0]
    assert zero["mape"] is None
    const = mt.metric_bundle(pairs_frame(spark, [5, 5, 5], [1, 2, 3]), ["series_id"]).collect()[0]
    assert const["r2"] == 0.0
    single = mt.metric_bundle(pairs_frame(spark, [5], [1]), ["series_id"]).collect()[0]
    assert single["direction_accuracy"] is None


def history_frame(spark, mapes, das):
    rows = [("a", dt.date(2026, 1, 1) + dt.timedelta(days=i), float(m), float(d))
            for i, (m, d) in enumerate(zip(mapes, das))]
    return spark.createDataFrame(rows, "series_id string, eval_date date, mape double, direction_accuracy double")


def test_normal_quantile_matches_reference_algorithm(spark):
    ps = [1e-10, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile("p")).collect()]
    want = [statistics.NormalDist().inv_cdf(p) for p in ps]
    assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got, want))


def test_features_never_see_a_later_price(spark):
    from pricegrid.operators.features import feature_matrix
    from pricegrid.spec import ACTUALS, KNOWN_AHEAD
    rows = spark.range(4 * 96).select(
        F.lit("s").alias("series_id"), F.expr("timestamp_ntz '2026-03-02' + make_dt_interval(0, 0, 15 * id)").alias("ts"),
        F.when(F.col("id") < 192, 900.0).otherwise(F.col("id").cast("double")).alias("target"),
        (F.col("id") >= 192).alias("target_observed"), *(F.lit(1.0).alias(c) for c in [*KNOWN_AHEAD, *ACTUALS, "actual_wind_solar"]))
    day = F.dayofmonth("ts")
    got = feature_matrix(rows).groupBy(day.alias("d")).agg(
        F.count("user_price_lag_1d").alias("lags"), F.count("user_price_ma_96").alias("means"), F.min("target").alias("low"))
    assert {r.d: (r.lags, r.means) for r in got.collect()} == {2: (0, 0), 3: (0, 0), 4: (0, 0), 5: (96, 96)}


def test_time_bounds_ignore_the_local_time_zone(spark, monkeypatch):
    import datetime as dt
    import time
    from pricegrid.operators.quality import time_range
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    try:
        rows = spark.range(96).select(F.expr("timestamp_ntz '2026-03-02' + make_dt_interval(0, 0, 15 * id)").alias("ts"))
        assert time_range(rows, dt.datetime(2026, 3, 2, 12)).count() == 48
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_series_with_only_the_target_is_aligned_with_every_quantity(spark):
    from pricegrid.operators.quality import timestamp_alignment
    long = spark.sql("select 's' series_id, 'target_price' field_name, timestamp_ntz '2026-03-02' ts, 1.0D value")
    assert {(r.in_both, r.only_target) for r in timestamp_alignment(long).collect()} == {(0, 1)}
    assert timestamp_alignment(long).count() == 13


def test_upsert_starts_from_a_batch_without_rows(spark, tmp_path):
    from pricegrid.sources.sinks import upsert_partitions
    rows = spark.sql("select 's' series_id, 1 v, date '2026-03-02' day")
    same = lambda df: df.distinct()
    assert upsert_partitions(spark, rows.limit(0), f"{tmp_path}/t", "day", same).count() == 0
    assert upsert_partitions(spark, rows, f"{tmp_path}/t", "day", same).count() == 1


@pytest.mark.parametrize("scale", [sc.scale_standard, sc.scale_minmax])
def test_scaling_computes_its_rows_once(spark, scale):
    day = F.expr("timestamp_ntz'2026-06-01' + make_dt_interval(cast(id as int))")
    rows = spark.range(10).select(F.lit("a").alias("series_id"), day.alias("ts"), F.col("id").cast("double").alias("x"))
    scaled = scale(rows, ["x"], (None, "2026-06-05"), ("2026-06-06", None))
    assert scaled.count() == 5
    assert scaled._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 10") == 1
