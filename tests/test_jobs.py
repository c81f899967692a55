"""Model jobs and stores: laws that hold whatever the data, on the small tables."""

import datetime as dt
import shutil
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricegrid.functions.numeric import round_doubles
from pricegrid.operators import models as md
from pricegrid.operators import profile as pf
from pricegrid.operators.features import FEATURES, MATRIX_COLUMNS
from pricegrid.operators.weights import with_weights
from pricegrid.plans import common, jobs
from pricegrid.sources.tables import SCHEMAS, SLOT_COLUMNS
from pricegrid.spec import TARGET_FIELD
from tests.compare import mismatches


def _sheet_rows(spark, rows):
    """Day-sheet lines built for the test: (sheet_row_id, file_path, line_no, trade_date, slot_0000)."""
    schema = SCHEMAS["day_sheets"]
    full = []
    for rid, path, line, day, first in rows:
        rec = {f.name: None for f in schema.fields}
        rec.update(sheet_row_id=rid, file_path=path, line_no=line, trade_date=day, slot_0000=first,
                   data_type="t", data_region="r", data_menu="m", data_origin="o")
        for c in SLOT_COLUMNS[1:10]:
            rec[c] = 1.0
        full.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_file_profile_samples_first_non_null_values_in_file_order(spark):
    d = dt.date(2026, 1, 1)
    lines = _sheet_rows(spark, [
        (1, "sheets/a/S1/target_price.csv", 3, d + dt.timedelta(days=2), 3.0),
        (2, "sheets/a/S1/target_price.csv", 1, d, None),
        (3, "sheets/a/S1/target_price.csv", 2, d + dt.timedelta(days=1), 2.5),
        (4, "sheets/a/S1/target_price.csv", 5, d + dt.timedelta(days=3), -1.23456),
        (5, "sheets/a/S1/target_price.csv", 4, d + dt.timedelta(days=1), 7.0),
        (6, "sheets/b/S2/wind_power_pred.csv", 1, d, None),
    ])
    got = {r["name"] + r["folder"]: r for r in pf.file_profile(lines).collect()}
    s1 = got["target_price.csvsheets/a/S1"]
    assert s1["sample"] == "2.5000, 3.0000, 7.0000"
    assert s1["n_rows"] == 5
    assert s1["first_date"] == d and s1["last_date"] == d + dt.timedelta(days=3)
    assert s1["column_names"][0] == "line_no" and len(s1["column_names"]) == 107
    assert s1["error"] is None
    s2 = got["wind_power_pred.csvsheets/b/S2"]
    assert s2["sample"] == ""
    # 107 described columns; each line fills line_no, trade_date, four metadata columns and 9 slots.
    assert s2["missing_cells"] == 107 - 15
    assert s1["missing_cells"] == 5 * (107 - 15) - 4


def test_feature_snapshots_round_trip_and_latest_version_wins(spark, sf001):
    manifest = jobs.feature_store_write(spark, sf001, "2026-a").first()
    jobs.feature_store_write(spark, sf001, "2026-b")
    matrix = common.matrix(spark, sf001).select(*MATRIX_COLUMNS)
    assert manifest["n_rows"] == matrix.count()
    assert manifest["feature_names"] == FEATURES
    assert manifest["columns"] == MATRIX_COLUMNS
    latest = jobs.feature_store_read(spark, sf001)
    assert {r[0] for r in latest.select("version").distinct().collect()} == {"2026-b"}
    got = round_doubles(latest.drop("version")).toPandas()
    want = round_doubles(matrix).toPandas()
    assert mismatches(got, want) == []


def test_day_slice_equals_whole_history_features_of_that_day(spark, sf001):
    day = common.newest_target_day(spark, sf001) - dt.timedelta(days=1)
    got = jobs.forecast_day_slice(spark, sf001, day).toPandas()
    whole = round_doubles(common.matrix(spark, sf001).filter(F.to_date("ts") == F.lit(day))
                          .select(*MATRIX_COLUMNS)).toPandas()
    assert len(got) > 0
    assert mismatches(got, whole) == []


def test_empty_day_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        jobs.forecast_day_slice(spark, sf001, "1990-01-01")


@pytest.fixture(scope="module")
def folds(spark, sf001):
    rows = jobs.observed_complete_rows(spark, sf001)
    return jobs.run_folds(rows, test_days=1, n_splits=3, kind="gbt", params={"maxIter": 10})


def test_folds_beat_same_slot_yesterday(spark, data_dir):
    # The 0.01 tables span two weeks, too short to learn from; the 0.1 tables span months.
    rows = jobs.observed_complete_rows(spark, f"{data_dir}/sf0.1")
    _, preds, counts = jobs.run_folds(rows, test_days=7, n_splits=3, kind="gbt", params={"maxIter": 10})
    model = jobs.fold_pooled_metrics(preds, counts).toPandas().set_index("fold")
    naive = jobs.fold_pooled_metrics(preds, counts, p="user_price_lag_1d").toPandas().set_index("fold")
    assert len(model) == 3
    assert (model["mae"] < naive["mae"]).all()


def test_every_kept_fold_is_scored(folds):
    _, preds, counts = folds
    assert preds.select("fold").distinct().count() == counts.select("fold").distinct().count()


def test_fold_counts_follow_rolling_origin(spark, sf001, folds):
    _, preds, counts = folds
    c = counts.toPandas()
    assert (c["n_test"] == 96).all()
    per_fold = c.groupby("series_id")["n_train"].apply(lambda s: sorted(s.diff().dropna().unique()))
    assert all(v == [96.0] for v in per_fold if v)
    tested = preds.groupBy("fold", "series_id").count().toPandas()
    assert (tested["count"] == 96).all()


def test_backtest_days_equal_single_day_forecasts(spark, sf001, folds, tmp_path):
    model, _, _ = folds
    path = str(tmp_path / "model")
    md.save_model(spark, model, path, FEATURES, {"kind": "gbt"})
    end = common.newest_target_day(spark, sf001)
    start = end - dt.timedelta(days=1)
    bt = jobs.backtest_range(spark, sf001, path, start, end).toPandas()
    stored = spark.read.parquet(jobs.forecast_table_path(spark, sf001))
    both = (stored.filter(F.col("target_date").between(F.lit(start), F.lit(end)))
            .select("series_id", "target_date", "ts", "predicted").toPandas())
    singles = pd.concat([jobs.day_ahead_forecast(spark, sf001, path, d).toPandas()
                         for d in (start, end)])
    assert len(singles) == len(both) > 0
    assert mismatches(round_doubles(spark.createDataFrame(both)).toPandas(), singles) == []
    pooled = bt[bt["target_date"].isna()]
    daily = bt[bt["target_date"].notna()]
    assert set(pooled["series_id"]) == set(daily.loc[daily["evaluated"], "series_id"])
    assert pooled["series_id"].is_unique
    assert (bt.loc[bt["evaluated"], "n_samples"] > 0).all()


def test_changed_plans_move_only_what_rests_on_them(spark, sf001, folds, tmp_path):
    path = str(tmp_path / "model")
    md.save_model(spark, folds[0], path, FEATURES, {"kind": "gbt"})
    day = common.newest_target_day(spark, sf001)
    got = jobs.price_sensitivity(spark, sf001, path, day, factors=(1.0, 1.5)).toPandas()
    base = jobs.day_ahead_forecast(spark, sf001, path, day).toPandas()
    assert len(got) == 20 * len(base) and not got.duplicated(["series_id", "ts", "field_name", "factor"]).any()
    one = got[(got.field_name == "sys_load_pred") & (got.factor == 1.0)]
    assert mismatches(one[["series_id", "ts", "base"]].rename(columns={"base": "predicted"}), base) == []
    assert (got.change[got.factor == 1.0] == 0).all() and (got.change[got.factor == 1.5] != 0).any()
    # The same change made in the published sheets gives the same forecast, apart from slots that a neighbouring day fills.
    sheets = spark.read.parquet(f"{sf001}/day_sheets.parquet")
    hit = (F.col("trade_date") == F.lit(day)) & F.col("file_path").endswith("/sys_load_pred.csv")
    sheets.select(*[F.when(hit, F.col(c) * 1.5).otherwise(F.col(c)).alias(c) if c in SLOT_COLUMNS and c != "slot_2400" else F.col(c)
                    for c in sheets.columns]).write.parquet(f"{tmp_path}/day_sheets.parquet")
    for name in ("readings", "rest_days"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    want = jobs.day_ahead_forecast(spark, str(tmp_path), path, day).toPandas()
    more = got[(got.field_name == "sys_load_pred") & (got.factor == 1.5)].merge(want, on=["series_id", "ts"])
    assert len(more) == len(want) and np.isclose(more.predicted_x, more.predicted_y, atol=1e-5).mean() > 0.95


def test_ended_series_does_not_shorten_training_of_others(spark):
    # Made-up periods: B ends before the others are tested, C overlaps A.
    day = dt.datetime(2026, 3, 1)
    tests = {"A": (20, 22), "B": (5, 7), "C": (21, 23), "D": (22.5, 24)}
    rows = [(k, day + dt.timedelta(days=d)) for k, ends in tests.items() for d in ends]
    groups = [((first - day).days, {r[0] for r in series.collect()})
              for first, series in jobs.overlapping_tests(spark.createDataFrame(rows, "series_id string, ts timestamp_ntz"))]
    assert groups == [(5, {"B"}), (20, {"A", "C"}), (22, {"D"})]


def test_booster_stops_by_its_validation_rows(spark):
    # Made-up rows: noise around a step, which few trees learn.
    rng = np.random.default_rng(1)
    x = rng.random(600)
    rows = [(float(a), float((a > 0.5) * 10 + e), i % 4 == 0) for i, (a, e) in enumerate(zip(x, rng.normal(0, 3, 600)))]
    train = spark.createDataFrame(rows, "x double, target double, is_validation boolean")
    model = md.fit_gbt(train, ["x"], {"maxIter": 200, "maxDepth": 4, "stepSize": 0.5, "seed": 1})
    assert 1 <= model.stages[-1].getNumTrees < 200


def test_validation_curve_ends_after_patience(spark):
    rng = np.random.default_rng(2)
    rows = spark.createDataFrame([(float(a), float((a > 0.5) * 10 + e), i >= 300) for i, (a, e) in enumerate(zip(rng.random(400), rng.normal(0, 3, 400)))],
                                 "x double, target double, is_validation boolean")
    params = {"maxIter": 100, "maxDepth": 4, "stepSize": 0.5, "seed": 1}
    rmse, best = md.validation_curve(rows, ["x"], params, patience=4)
    assert len(rmse) == best + 4 and rmse[best - 1] == min(rmse)


def test_weights_follow_the_label(spark):
    rows = spark.createDataFrame([("a", i, float(i), float(-i)) for i in range(10)], "series_id string, ts int, target double, low double")
    heavy = lambda c: {r.ts for r in with_weights(rows, "price_level", target=c).collect() if r.weight == 2}
    assert heavy("target") == {8, 9} and heavy("low") == {0, 1}


def test_forecast_features_ignore_prices_of_the_day_and_the_range(spark, sf001, tmp_path):
    day = common.newest_target_day(spark, sf001) - dt.timedelta(days=1)
    # Made-up prices from that day on.
    sheets = spark.read.parquet(f"{sf001}/day_sheets.parquet")
    later = (F.col("trade_date") >= F.lit(day)) & F.col("file_path").contains(TARGET_FIELD)
    changed = sheets.select(*[F.when(later, F.lit(900.0)).otherwise(F.col(c)).alias(c)
                              if c in SLOT_COLUMNS and c != "slot_0000" else F.col(c) for c in sheets.columns])
    changed.write.parquet(f"{tmp_path}/day_sheets.parquet")
    for name in ("readings", "rest_days"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    want = jobs.range_features(spark, sf001, day, day, 5, before_prices=True).toPandas()
    got = jobs.range_features(spark, str(tmp_path), day, day, 5, before_prices=True).toPandas()
    assert len(want) > 0 and mismatches(got, want) == []
    longer = jobs.range_features(spark, sf001, day - dt.timedelta(days=2), day, 5, before_prices=True)
    assert mismatches(longer.filter(F.to_date("ts") == F.lit(day)).toPandas(), want) == []


def test_rows_of_one_series_are_dealt_over_all_partitions_for_a_fit(spark):
    rows = spark.range(4000).selectExpr("'a' AS series_id", "CAST(id AS DOUBLE) AS x", "2.0 * id AS target", "id >= 3200 AS is_validation")
    with md.booster_rows(rows.repartition(4, "series_id"), ["x"]) as (_, prepared):
        sizes = [r["count"] for r in prepared.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == spark.sparkContext.defaultParallelism and min(sizes) > 500
        assert sorted((r._features[0], r.target) for r in prepared.collect()) == [(float(i), 2.0 * i) for i in range(4000)]


def _fit_rows(spark, n=400):
    """Made-up rows of one series whose target follows its only feature; the last fifth is for validation."""
    return spark.range(n).selectExpr("'S' series_id", "timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(0, 0, 15 * int(id)) ts",
                                     "double(id % 7) f0", "double(id % 7) * 2 target", f"id >= {n * 4 // 5} is_validation")


def test_a_weighted_fit_is_ended_by_validation_rows_that_have_no_weight(spark):
    params = {"maxIter": 3, "maxDepth": 2, "stepSize": 0.5, "seed": 1}
    model = md.fit_gbt(_fit_rows(spark), ["f0"], params, weight_method="combined")
    assert model.stages[-1].getNumTrees == 3


def test_training_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        computed.add(1)
        return x

    with md.booster_rows(_fit_rows(spark).withColumn("f0", counted("f0")), ["f0"]) as (_, rows):
        assert rows.count() == 400
    assert computed.value == 400


def test_periods_of_different_folds_share_a_model_where_they_overlap(spark):
    # Made-up test periods: B ends a day before A, so its last fold tests the day of A's first.
    rows = [(0, "A", "2026-03-09"), (1, "A", "2026-03-10"), (0, "B", "2026-03-08"), (1, "B", "2026-03-09")]
    test = spark.createDataFrame(rows, "fold int, series_id string, day string").selectExpr("fold", "series_id", "CAST(day AS timestamp_ntz) ts")
    got = [(str(first)[:10], sorted(map(tuple, group.collect()))) for first, group in jobs.overlapping_tests(test)]
    assert got == [("2026-03-08", [(0, "B")]), ("2026-03-09", [(0, "A"), (1, "B")]), ("2026-03-10", [(1, "A")])]


def test_models_of_periods_that_do_not_overlap_are_fitted_at_the_same_time(spark, monkeypatch):
    ends = spark.createDataFrame([("a", 0), ("b", 10)], "series_id string, later int")
    slot = F.explode(F.sequence(F.lit(0), F.lit(3 * 96 - 1)))
    rows = ends.select("*", slot.alias("slot")).select(
        "series_id", F.expr("timestamp_ntz'2026-06-01' + make_dt_interval(later, 0, 15 * slot)").alias("ts"),
        F.lit(1.0).alias("target"), F.lit(1.0).alias("user_price_lag_1d"))
    both = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(jobs, "fit_model", lambda train, *_: (both.wait(), train.count())[1])
    monkeypatch.setattr(jobs, "predict_rows", lambda model, test: test.withColumn("prediction", F.lit(float(model))))
    last, preds, _ = jobs.run_folds(rows, test_days=1, n_splits=1)
    # The model of the later period also learns from all of the series that ended before.
    assert last == 5 * 96
    assert {tuple(r) for r in preds.select("series_id", "prediction").distinct().collect()} == {("a", 2 * 96.0), ("b", 5 * 96.0)}
