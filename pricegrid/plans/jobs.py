"""End-to-end model jobs: rolling-origin validation, training, day-ahead forecasts,
range backtests and the daily cycle.

Plan shape:

- Training reads the feature snapshot it has just stored, so the k fold fits
  scan Parquet instead of recomputing the panel, and every fold is one
  distributed fit over all series.
- A forecast of days [start, end] reads only the data of these days and the
  ``history_days`` before them: the cut is pushed to the scans (``trade_date`` of
  the sheets, ``ts`` of the readings). Each day gets features from its own history.
- Scores use the published, unfilled clearing price; pooled figures are
  aggregated from per-series windows, so no fold, day or series is ever
  sorted or collected in one task as a whole.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_doubles
from ..operators import metrics as mt
from ..operators import models as md
from ..operators import monitor as mn
from ..operators import quality as q
from ..operators import scoring as sc
from ..operators import splits as sp
from ..operators.features import FEATURES, MATRIX_COLUMNS, feature_matrix
from ..operators.panel import build_panel
from ..operators.point_in_time import RUN_LEAD_HOURS, SEEN_FEATURES, with_seen_actuals
from ..operators.sarima import sarima_by_day
from ..sources import feature_store as fs
from ..sources.day_sheets import ingest_day_sheets
from ..sources.readings import current_actuals
from ..sources.sinks import derived_path, path_exists, upsert_partitions, write_forecasts
from ..spec import KEY, KNOWN_AHEAD, TARGET, TARGET_FIELD
from . import common
from .prep import N_SPLITS, TEST_DAYS
from .quality import candidate_rows

HISTORY_DAYS = 30
DEFAULT_MODEL = "wavelet_gbt"
#: Models of one validation that are fitted at the same time; each keeps its rows stored while it is fitted.
FITS_AT_ONCE = 3


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d)[:10])


def _ntz(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


# --- the data a forecast may see --------------------------------------------------------

def cut_long(spark: SparkSession, root: str, lo: dt.datetime, hi: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Sheet and actuals long rows with ts in [lo, hi]; the scans read only the days around it."""
    lines = common.table(spark, root, "day_sheets").filter(
        F.col("trade_date").between(F.lit(lo.date() - dt.timedelta(days=1)), F.lit(hi.date())))
    sheets = ingest_day_sheets(lines).filter(F.col("ts").between(_ntz(lo), _ntz(hi)))
    readings = common.table(spark, root, "readings").filter(
        F.col("ts").between(_ntz(lo - dt.timedelta(days=1)), _ntz(hi + dt.timedelta(days=1))))
    actuals = (current_actuals(readings).select(KEY, "field_name", "ts", "value")
               .filter(F.col("ts").between(_ntz(lo), _ntz(hi))))
    return sheets, actuals


def range_panel(spark: SparkSession, root: str, start: dt.date, end: dt.date, history_days: int = HISTORY_DAYS,
                before_prices: bool = False) -> DataFrame:
    """A panel of its own for every series and day of [start, end], keyed by both: the day and the ``history_days`` before it."""
    lo = dt.datetime.combine(start - dt.timedelta(days=history_days), dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    # A day's midnight also closes the day before.
    first = F.greatest(F.to_date(F.col("ts") - F.expr("INTERVAL 1 SECOND")), F.lit(start))
    last = F.least(F.date_add(F.to_date("ts"), history_days), F.lit(end))

    def by_day(rows: DataFrame) -> DataFrame:
        dealt = rows.filter(first <= last).withColumn("_for", F.explode(F.sequence(first, last)))
        hidden = F.lit(before_prices) & (F.col("field_name") == TARGET_FIELD) & (F.to_date("ts") >= F.col("_for"))
        return dealt.select(F.struct(KEY, F.col("_for").alias("day")).alias(KEY), "field_name", "ts",
                            F.when(~hidden, F.col("value")).alias("value"))

    return build_panel(*map(by_day, cut_long(spark, root, lo, hi)), keep_day=True)


def range_features(spark: SparkSession, root: str, start, end, history_days: int = HISTORY_DAYS,
                   before_prices: bool = False) -> DataFrame:
    """Feature rows of the days [start, end], each built only from its own cut of the data.

    The cut of day D holds D and the ``history_days`` before it, so a day has the same features in any range.
    Every row is copied to the days that it is history of, and each series and day is then a
    series of its own: long ranges spread over many tasks. With ``before_prices``, prices of D and later are
    taken as missing, as they are when D is forecast.
    """
    panel = range_panel(spark, root, as_date(start), as_date(end), history_days, before_prices)
    m = feature_matrix(panel, common.table(spark, root, "rest_days"), day_ahead=True)
    return (m.filter(F.to_date("ts") == F.col(f"{KEY}.day")).withColumn(KEY, F.col(f"{KEY}.{KEY}"))
            .select(*MATRIX_COLUMNS))


def _require_rows(rows: DataFrame, what: str) -> DataFrame:
    rows = rows.checkpoint()
    if rows.isEmpty():
        raise ValueError(f"no panel rows for {what}")
    return rows


def forecast_day_slice(spark: SparkSession, root: str, day=None, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Feature rows of one day D from the history a one-day forecast needs; D defaults to the newest price day."""
    d = as_date(day) if day is not None else common.newest_target_day(spark, root)
    return round_doubles(_require_rows(range_features(spark, root, d, d, history_days), f"day {d}"))


# --- feature snapshots --------------------------------------------------------------------

def feature_store_path(spark: SparkSession, root: str) -> str:
    return derived_path(spark, root, "feature_store")


def feature_store_write(spark: SparkSession, root: str, version: str = "v1") -> DataFrame:
    """Store the feature matrix as snapshot ``version``; returns its manifest."""
    m = common.matrix(spark, root).select(*MATRIX_COLUMNS)
    return fs.write_snapshot(spark, m, feature_store_path(spark, root), version)


def feature_store_read(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The stored rows of ``version`` (default: the greatest version), with a version column."""
    return fs.read_snapshot(spark, feature_store_path(spark, root), version)


def point_in_time_store(spark: SparkSession, root: str) -> str:
    """The feature store whose actuals are those that each day's forecast run saw."""
    return derived_path(spark, root, "feature_store_point_in_time")


def point_in_time_features(spark: SparkSession, root: str, version: str = "v1", lead_hours: int = RUN_LEAD_HOURS) -> DataFrame:
    """The features of measured actuals as each day's run saw them, ``lead_hours`` before the day.

    Stores the whole matrix with them as snapshot ``version`` of a store of its own, which ``train_job`` can train on.
    """
    lines, readings = (common.table(spark, root, t) for t in ("day_sheets", "readings"))
    rows = with_seen_actuals(common.matrix(spark, root).select(*MATRIX_COLUMNS), readings, lines, lead_hours)
    store = point_in_time_store(spark, root)
    fs.write_snapshot(spark, rows, store, version)
    return round_doubles(fs.read_snapshot(spark, store, version).select(KEY, "ts", *SEEN_FEATURES))


# --- fitting and rolling-origin validation --------------------------------------------------

def fit_model(train: DataFrame, kind: str = DEFAULT_MODEL, params: dict | None = None,
              weight_method: str = "none", features: list[str] = FEATURES):
    """Fit the wavelet-band booster (default), a single booster or one of shallower trees on all series' rows.

    The last fifth of each series' rows doesn't train: its error ends the fit.
    """
    train = sp.validation_tail_split(train)
    params = {**(md.BASELINE_PARAMS if kind == "gbt_baseline" else md.GBT_PARAMS), **(params or {})}
    if kind == "wavelet_gbt":
        return md.fit_wavelet_gbt(train, features, params, weight_method)
    if kind in ("gbt", "gbt_baseline"):
        return md.fit_gbt(train, features, params, weight_method=weight_method)
    raise ValueError(f"unknown model kind {kind!r}")


def predict_rows(model, rows: DataFrame) -> DataFrame:
    if isinstance(model, md.WaveletGBTModel):
        return model.transform(rows)
    return md.predict(model, rows, FEATURES)


def overlapping_tests(test: DataFrame) -> Iterator[tuple[dt.datetime, DataFrame]]:
    """(first test ts, its series, and folds if ``test`` has any) of groups of test periods that all overlap, the earliest group first.

    A series that ended long ago is tested long before the others. Each group gets a model of its own,
    so it can't shorten their training. Where one series ends a day after another, its test period may overlap that of
    the other's next fold, and both are in one group. The number of groups grows with the time that the table spans,
    not with its series.
    """
    keys = [c for c in ("fold", KEY) if c in test.columns]
    left = test.groupBy(*keys).agg(F.min("ts").alias("first"), F.max("ts").alias("last")).checkpoint()
    while True:
        first, ends = left.agg(F.min("first"), F.min("last")).first()
        if first is None:
            return
        yield first, left.filter(F.col("first") <= _ntz(ends)).select(*keys)
        left = left.filter(F.col("first") > _ntz(ends))


def run_folds(rows: DataFrame, test_days: int, n_splits: int, kind: str = DEFAULT_MODEL,
              params: dict | None = None, weight_method: str = "none", at_once: int = FITS_AT_ONCE):
    """Fit and predict every kept rolling-origin fold; returns (last model, predictions, counts).

    Test periods that overlap share a model, whatever their series and fold, trained on all rows of any series before the
    first of these periods. The last model is the one trained on the latest rows. Rows that are
    numbered already are taken as they are. Predictions carry fold, series_id, ts, target, prediction and the same-slot-yesterday price.
    """
    numbered = rows if "_j" in rows.columns else sp.numbered_rows(rows).checkpoint()
    tests = [sp.fold_rows(numbered, fold, test_days, n_splits).filter(F.col("role") == "test").withColumn("fold", F.lit(fold))
             for fold in range(n_splits)]
    test = reduce(DataFrame.unionByName, tests)

    def fit(first_test: dt.datetime, group: DataFrame) -> tuple:
        train = numbered.filter(F.col("ts") < _ntz(first_test)).drop("_j", "_n")
        model = fit_model(train, kind, params, weight_method)
        pred = predict_rows(model, test.join(group, ["fold", KEY], "left_semi"))
        return model, pred.select("fold", KEY, "ts", TARGET, "prediction", "user_price_lag_1d").checkpoint()

    # A fit runs many short jobs, which leave executors idle between them.
    with ThreadPoolExecutor(at_once) as pool:
        fits = [pool.submit(inheritable_thread_target(rows.sparkSession)(fit), *period) for period in overlapping_tests(test)]
        done = [f.result() for f in fits]
    if not done:
        raise ValueError("no rolling-origin fold fits the data")
    return done[-1][0], reduce(DataFrame.unionByName, [pred for _, pred in done]), sp.fold_counts(numbered, test_days, n_splits)


def observed_complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with every feature present and an observed target."""
    return sp.complete_rows(common.matrix(spark, root)).filter(F.col("target_observed"))


def fold_series_metrics(preds: DataFrame, counts: DataFrame) -> DataFrame:
    b = mt.metric_bundle(preds, ["fold", KEY], y=TARGET, p="prediction", periods=False)
    return counts.join(b, ["fold", KEY]).select("fold", KEY, "n_train", "n_test", "mae", "rmse", "mape", "r2")


def fold_pooled_metrics(preds: DataFrame, counts: DataFrame, p: str = "prediction") -> DataFrame:
    """Metrics of all test rows of each fold as one sample; steps stay within a series."""
    prepared = mt.prepare_pairs(preds, ["fold", KEY], y=TARGET, p=p)
    aggs = [a for a in mt.bundle_aggs(periods=False)]
    b = prepared.groupBy("fold").agg(*aggs)
    n = counts.groupBy("fold").agg(F.sum("n_train").cast("long").alias("n_train"),
                                   F.sum("n_test").cast("long").alias("n_test"))
    return n.join(b, "fold").select("fold", "n_train", "n_test", "mae", "rmse", "mape", "smape", "r2",
                                    "direction_accuracy")


def cross_validate(spark: SparkSession, root: str, test_days: int = TEST_DAYS, n_splits: int = N_SPLITS,
                   kind: str = DEFAULT_MODEL, params: dict | None = None) -> DataFrame:
    """Per fold and series: row counts and error metrics of the fold's model on its test rows.

    Keeps the last fold's model below the folder of stored data.
    """
    model, preds, counts = run_folds(observed_complete_rows(spark, root), test_days, n_splits, kind, params)
    md.save_model(spark, model, validated_model_path(spark, root, kind), FEATURES,
                  {**md.GBT_PARAMS, **(params or {}), "kind": kind})
    return round_doubles(fold_series_metrics(preds, counts))


# --- training --------------------------------------------------------------------------------

def model_path(spark: SparkSession, root: str, kind: str = DEFAULT_MODEL) -> str:
    return derived_path(spark, root, f"models/{kind}")


def validated_model_path(spark: SparkSession, root: str, kind: str = DEFAULT_MODEL) -> str:
    """Where cross-validation keeps its last model."""
    return derived_path(spark, root, f"models/cross_validated/{kind}")


def store_tuned_params(spark: SparkSession, root: str, params: dict) -> None:
    """Keep booster settings for later training on this source folder."""
    spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.mode("overwrite").text(derived_path(spark, root, "tuned"))


def tuned_params(spark: SparkSession, root: str) -> dict:
    """The settings that tuning has stored; none if it never ran."""
    path = derived_path(spark, root, "tuned")
    return json.loads(spark.read.text(path).first()[0]) if path_exists(spark, f"{path}/_SUCCESS") else {}


def importance_table(spark: SparkSession, model) -> DataFrame:
    """(band, feature, importance) of every booster of a fitted model."""
    if isinstance(model, md.WaveletGBTModel):
        parts = [md.feature_importance(m, FEATURES, spark).withColumn("band", F.lit(b))
                 for b, m in model.models.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("band", "feature", "importance")
    return md.feature_importance(model, FEATURES, spark).select(F.lit("all").alias("band"), "feature",
                                                                 "importance")


def train_job(spark: SparkSession, root: str, test_days: int = TEST_DAYS, n_splits: int = N_SPLITS,
              weight_method: str = "combined", kind: str = DEFAULT_MODEL, version: str | None = None,
              params: dict | None = None, path: str | None = None, store: str | None = None) -> DataFrame:
    """Validate, build features, snapshot, cross-validate, save the last fold's model and report.

    Writes the validation report, the feature snapshot, the model (with its
    configuration and feature names) and its feature importances below the
    folder of stored data; ``path`` names another place for the model. The default model takes the settings
    that tuning has found best, if any; ``params`` change settings of the booster. With ``store``, training takes the
    snapshot ``version`` (default: the latest) of that feature store instead of a new one. Returns one row per fold with its pooled test metrics.
    """
    out = derived_path(spark, root, "train")
    q.validation_report(candidate_rows(spark, root)).write.mode("overwrite").parquet(f"{out}/validation_report")
    if store is None:
        rows = observed_complete_rows(spark, root).select(*MATRIX_COLUMNS)
        version, store = version or "train-" + fs._new_commit_id(), feature_store_path(spark, root)
        fs.write_snapshot(spark, rows, store, version)
    stored = sp.complete_rows(fs.read_snapshot(spark, store, version).drop("version")).filter("target_observed")
    params = {**md.GBT_PARAMS, **(tuned_params(spark, root) if kind == DEFAULT_MODEL else {}), **(params or {})}
    model, preds, counts = run_folds(stored, test_days, n_splits, kind, params, weight_method)
    path = path or model_path(spark, root, kind)
    md.save_model(spark, model, path, FEATURES, {**params, "kind": kind, "weight_method": weight_method,
                                                 "store": store, "snapshot": version})
    importance_table(spark, model).write.mode("overwrite").parquet(f"{path}/importance")
    return round_doubles(fold_pooled_metrics(preds, counts))


def ensure_model(spark: SparkSession, root: str, kind: str = DEFAULT_MODEL, **training) -> str:
    """The saved model of this source folder; where none is stored, ``train_job`` first makes it with ``training``."""
    path = model_path(spark, root, kind)
    if not path_exists(spark, f"{path}/meta"):
        train_job(spark, root, kind=kind, **training)
    return path


# --- forecasting and backtests -----------------------------------------------------------------

def forecast_table_path(spark: SparkSession, root: str) -> str:
    return derived_path(spark, root, "model_forecasts")


def forecast_range(spark: SparkSession, root: str, path: str, start, end,
                   history_days: int = HISTORY_DAYS) -> DataFrame:
    """Model forecasts of every slot of the days [start, end] for every series with panel rows."""
    rows = _require_rows(range_features(spark, root, start, end, history_days, before_prices=True),
                         f"days {start}..{end}")
    scored = md.score_saved(spark, path, rows)
    return scored.select(KEY, F.to_date("ts").alias("target_date"), "ts",
                         F.col("prediction").alias("predicted"))


def day_ahead_forecast(spark: SparkSession, root: str, path: str, day=None,
                       history_days: int = HISTORY_DAYS) -> DataFrame:
    """Forecast the 96 slots of day D (default: the newest day whose plans are out); stores that day."""
    d = as_date(day) if day is not None else common.newest_plan_day(spark, root)
    pred = forecast_range(spark, root, path, d, d, history_days)
    stored = write_forecasts(spark, pred, forecast_table_path(spark, root))
    return round_doubles(stored.filter(F.col("target_date") == F.lit(d))
                         .select(KEY, "target_date", "ts", "predicted"))


def price_sensitivity(spark: SparkSession, root: str, path: str, day=None, factors: tuple[float, ...] = (0.9, 1.1),
                      history_days: int = HISTORY_DAYS) -> DataFrame:
    """How day D's forecast moves when one published plan is multiplied by a factor, for every plan and factor.

    Each case is a copy of the panel with that plan changed on D, so everything that rests on it follows: net load, shares, ramps.
    """
    d = as_date(day) if day is not None else common.newest_plan_day(spark, root)
    panel = _require_rows(range_panel(spark, root, d, d, history_days, before_prices=True), f"day {d}")
    cases = [("", 1.0), *((field, float(factor)) for field in KNOWN_AHEAD for factor in factors)]
    case = F.explode(F.array(*(F.struct(F.lit(f).alias("field_name"), F.lit(x).alias("factor")) for f, x in cases)))
    changed = F.to_date("ts") == F.lit(d)
    copies = panel.withColumn("_case", case).withColumns({
        KEY: F.struct(F.col(f"{KEY}.{KEY}").alias(KEY), "_case.field_name", "_case.factor"),
        **{f: F.when(changed & (F.col("_case.field_name") == f), F.col(f) * F.col("_case.factor")).otherwise(F.col(f)) for f in KNOWN_AHEAD}})
    rows = feature_matrix(copies.drop("_case"), common.table(spark, root, "rest_days")).filter(changed)
    scored = md.score_saved(spark, path, rows.select(*MATRIX_COLUMNS)).select(f"{KEY}.*", "ts", F.col("prediction").alias("predicted"))
    published = F.max(F.when(F.col("field_name") == "", F.col("predicted"))).over(Window.partitionBy(KEY, "ts"))
    return round_doubles(scored.withColumn("base", published).filter("field_name != ''")
                         .select(KEY, "ts", "field_name", "factor", "base", "predicted", (F.col("predicted") - F.col("base")).alias("change")))


BACKTEST_COLUMNS = [KEY, "target_date", "n_samples", "evaluated", "mae", "rmse", "mape", "direction_accuracy"]


def backtest_range(spark: SparkSession, root: str, path: str, start, end,
                   history_days: int = HISTORY_DAYS) -> DataFrame:
    """Forecast and score every day of [start, end] with one saved model: per day, plus pooled per series.

    Stores the forecasts by day and exports a per-day CSV and a pooled JSON summary.
    """
    start, end = as_date(start), as_date(end)
    pred = forecast_range(spark, root, path, start, end, history_days).checkpoint()
    write_forecasts(spark, pred, forecast_table_path(spark, root))
    attached = sc.attach_actuals(pred, common.unfilled_target(spark, root)).checkpoint()
    return _export_backtest(round_doubles(_backtest_scores(attached)), derived_path(spark, root, f"backtest/{start}_{end}"))


def _backtest_scores(attached: DataFrame) -> DataFrame:
    """Scores per series and day, and pooled per series with no date."""
    daily = sc.daily_scorecard(attached).select(*BACKTEST_COLUMNS)
    pooled = sc.pooled_scorecard(attached).select(
        KEY, F.lit(None).cast("date").alias("target_date"), "n_samples",
        (F.col("n_samples") > 0).alias("evaluated"), "mae", "rmse", "mape", "direction_accuracy")
    return daily.unionByName(pooled)


def _export_backtest(result: DataFrame, out: str) -> DataFrame:
    (result.filter(F.col("target_date").isNotNull()).write.mode("overwrite").option("header", True)
     .csv(f"{out}/per_day_csv"))
    result.filter(F.col("target_date").isNull()).write.mode("overwrite").json(f"{out}/pooled_json")
    return result


def sarima_backtest(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Forecast and score every day of [start, end] with a seasonal ARIMA model per series.

    Every series that has price lines gets a row for each day and a pooled one, without scores where
    nothing could be forecast or compared. Stores and exports as ``backtest_range`` does.
    """
    start, end = as_date(start), as_date(end)
    prices = common.unfilled_target(spark, root).checkpoint()
    pred = sarima_by_day(prices, start, end).checkpoint()
    write_forecasts(spark, pred, derived_path(spark, root, "sarima_forecasts"))
    scores = _backtest_scores(sc.attach_actuals(pred, prices))
    days = F.sequence(F.lit(start), F.lit(end))
    wanted = prices.select(KEY).distinct().select(KEY, F.explode(F.concat(days, F.array(F.lit(None).cast("date")))).alias("_day"))
    rows = (wanted.join(scores.withColumnRenamed(KEY, "_series"),
                        (F.col(KEY) == F.col("_series")) & F.col("target_date").eqNullSafe(F.col("_day")), "left")
            .withColumns({"target_date": F.col("_day"), "n_samples": F.coalesce("n_samples", F.lit(0).cast("long")),
                          "evaluated": F.coalesce("evaluated", F.lit(False))}))
    return _export_backtest(round_doubles(rows.select(*BACKTEST_COLUMNS)),
                            derived_path(spark, root, f"sarima_backtest/{start}_{end}"))


# --- the daily cycle -------------------------------------------------------------------------

CYCLE_COLUMNS = [KEY, "forecast_date", "n_forecast", "last_eval_date", "mape", "direction_accuracy",
                 "alerts", "retrain", "reasons"]


def _latest_scores(scores: DataFrame) -> DataFrame:
    """The scores recorded last of each series and day."""
    latest = scores.groupBy(KEY, "eval_date").agg(F.max_by(F.struct(*scores.columns), "recorded_at").alias("_s"))
    return latest.select("_s.*")


def daily_cycle(spark: SparkSession, root: str, path: str, day=None, **training) -> DataFrame:
    """Forecast day D, score issued forecasts whose prices exist, update the history, alert, decide, retrain.

    New scores replace the recorded metrics of their (series, day); later cycles find them in the
    stored history. If the decision for any series says so, ``train_job`` replaces the model at
    ``path`` for the following days, with the options ``training``. Returns one
    status row per series: the day forecast and its slot count, the latest
    evaluated day with its MAPE and direction accuracy, its alerts and the
    retraining decision from the last five records.
    """
    d = as_date(day) if day is not None else common.newest_plan_day(spark, root)
    forecast = day_ahead_forecast(spark, root, path, d)
    run = sc.current_run(common.table(spark, root, "forecasts"))
    scores = sc.daily_scorecard(sc.attach_actuals(run, common.unfilled_target(spark, root)))
    new = scores.filter(F.col("evaluated")).select(
        KEY, F.col("target_date").alias("eval_date"), "mape", "direction_accuracy", "mae", "rmse",
        F.col("n_samples").cast("int").alias("n_samples"), F.localtimestamp().alias("recorded_at"))
    logged = mn.metric_history(common.table(spark, root, "metric_log")).select(*mn.HISTORY_COLUMNS)
    kept = upsert_partitions(spark, new, derived_path(spark, root, "cycle_history"), "eval_date", _latest_scores)
    history = (logged.join(kept, [KEY, "eval_date"], "left_anti")
               .unionByName(kept.select(*mn.HISTORY_COLUMNS)).checkpoint())
    decided = (mn.retrain_decision(history)
               .join(history.select(KEY, "eval_date", mn.alert_column().alias("alerts")), [KEY, "eval_date"]))
    latest = decided.groupBy(KEY).agg(F.max_by(F.struct("eval_date", "mape", "direction_accuracy", "alerts",
                                                        "retrain", "reasons"), "eval_date").alias("s"))
    made = forecast.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_forecast"))
    status = (latest.join(made, KEY, "full")
              .select(KEY, F.lit(d).alias("forecast_date"), F.coalesce("n_forecast", F.lit(0)).alias("n_forecast"),
                      F.col("s.eval_date").alias("last_eval_date"), F.col("s.mape").alias("mape"),
                      F.col("s.direction_accuracy").alias("direction_accuracy"), F.col("s.alerts").alias("alerts"),
                      F.coalesce(F.col("s.retrain"), F.lit(False)).alias("retrain"),
                      F.col("s.reasons").alias("reasons")))
    status = status.select(*CYCLE_COLUMNS).checkpoint()
    if not status.filter("retrain").isEmpty():
        train_job(spark, root, path=path, **training)
    return round_doubles(status)
