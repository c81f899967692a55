"""Boosted-tree forecasters on the feature matrix, trained across all series.

Each model is an MLlib ``Pipeline``: an ``Imputer`` (prediction rows may miss
inputs that training rows never miss), a ``VectorAssembler`` and a
``GBTRegressor``. The wavelet model trains one booster per stationary wavelet
band of the target on the same features and inverts the predicted bands per
(series_id, day) block; bands are inverted, never summed.

A fit adds trees until those rows that are marked as validation are no longer
predicted better, and keeps the best round.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import KEY, TARGET
from . import wavelet as wv
from .boosting import PATIENCE, add_trees, best_round, first_trees
from .weights import with_weights

# Settings of the main booster (learning rate, depth, rows per leaf, row and
# feature sampling) and of the shallower baseline booster.
GBT_PARAMS = {"stepSize": 0.05, "maxDepth": 12, "minInstancesPerNode": 20, "subsamplingRate": 0.8,
              "featureSubsetStrategy": "0.8", "maxIter": 5000, "seed": 42}
BASELINE_PARAMS = {"stepSize": 0.05, "maxDepth": 8, "subsamplingRate": 0.8, "maxIter": 5000, "seed": 42}
BANDS = ["low", "high_1", "high_2"]
#: Marks training rows that only serve to end the fit.
VALIDATION = "is_validation"
#: Training rows that a partition holds at most, on average.
ROWS_PER_PARTITION = 1_000_000


def as_double(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in features else F.col(c) for c in df.columns])


def _input_stages(features: list[str]) -> list:
    imputed = [f"_imp_{c}" for c in features]
    return [Imputer(strategy="mean", inputCols=features, outputCols=imputed),
            VectorAssembler(inputCols=imputed, outputCol="_features", handleInvalid="keep")]


def _booster(params: dict | None, label: str, weight_col: str | None, prediction_col: str) -> GBTRegressor:
    gbt = GBTRegressor(featuresCol="_features", labelCol=label, predictionCol=prediction_col, **(params or GBT_PARAMS))
    return gbt.setWeightCol(weight_col) if weight_col else gbt


def gbt_pipeline(features: list[str], params: dict | None = None, label: str = TARGET,
                 weight_col: str | None = None, prediction_col: str = "prediction") -> Pipeline:
    return Pipeline(stages=[*_input_stages(features), _booster(params, label, weight_col, prediction_col)])


@contextmanager
def booster_rows(train: DataFrame, features: list[str]) -> Iterator[tuple[PipelineModel, DataFrame]]:
    """(fitted input stages, ``train`` with one vector in place of the features), stored until the block ends.

    A fit passes over its rows for every level of every tree. So they are prepared once, for all boosters that share
    them, and dealt evenly: by series, the longest one would keep a single core busy in each pass. Partitions are few,
    as each sends the statistics of all nodes of a level. ``train`` itself is computed once: the means of the inputs, the
    row count and the vectors all come from stored rows.
    """
    df = as_double(train, features).persist(StorageLevel.DISK_ONLY)
    rows = None
    try:
        parts = max(train.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_PARTITION + 1)
        inputs = Pipeline(stages=_input_stages(features)).fit(df.filter(~F.col(VALIDATION)))
        rows = inputs.transform(df).drop(*features, *[f"_imp_{c}" for c in features])
        rows = rows.repartition(parts, "_features").persist(StorageLevel.MEMORY_AND_DISK)
        rows.count()
        yield inputs, rows
    finally:
        if rows is not None:
            rows.unpersist()
        df.unpersist()


def fit_gbt(train: DataFrame, features: list[str], params: dict | None = None, label: str = TARGET,
            weight_method: str = "none", prediction_col: str = "prediction") -> PipelineModel:
    """Fit one booster on all series' training rows, optionally weighted by the label's level.

    With a column ``is_validation``, the rows it marks don't train: their error picks the best round,
    and the fit ends ``PATIENCE`` rounds after it. Otherwise it ends after ``maxIter`` rounds.
    """
    if VALIDATION in train.columns:
        with booster_rows(train, features) as (inputs, rows):
            return _fit_best(inputs, rows, params, label, weight_method, prediction_col)
    df, weight_col = _weighted(as_double(train, features), label, weight_method)
    return gbt_pipeline(features, params, label, weight_col, prediction_col).fit(df)


def _weighted(df: DataFrame, label: str, weight_method: str) -> tuple[DataFrame, str | None]:
    return (df, None) if weight_method == "none" else (with_weights(df, weight_method, target=label), "weight")


def _fit_best(inputs: PipelineModel, rows: DataFrame, params: dict | None, label: str, weight_method: str,
              prediction_col: str) -> PipelineModel:
    model, _, best = _fit_until_patience(inputs, rows, params or GBT_PARAMS, label, weight_method, prediction_col, PATIENCE)
    return first_trees(model, best)


def _fit_until_patience(inputs: PipelineModel, rows: DataFrame, params: dict, label: str, weight_method: str, prediction_col: str,
                        patience: int) -> tuple[PipelineModel, list[float], int]:
    """(model, validation RMSE of its rounds, best round) once ``patience`` rounds have brought no better one."""
    # Validation rows neither train nor change the weights of those that do.
    train, weight_col = _weighted(rows.filter(~F.col(VALIDATION)), label, weight_method)
    valid = rows.filter(VALIDATION)
    if weight_col:
        valid = valid.withColumn(weight_col, F.lit(1.0))
    rounds = min(3 * patience, params["maxIter"])
    booster = _booster({**params, "maxIter": rounds}, label, weight_col, prediction_col).fit(train)
    model = PipelineModel([*inputs.stages, booster])
    if valid.isEmpty():
        return model, [], booster.getNumTrees
    rmse = _round_errors(booster, valid)
    best, stopped = best_round(rmse, patience)
    if stopped - best < patience and rounds < params["maxIter"]:
        model, more = add_trees(model, train.unionByName(valid), label, VALIDATION, params, params["maxIter"] - rounds, patience, len(rmse) - best, rmse[best - 1], weight_col)
        rmse += more
        best, stopped = best_round(rmse, patience)
    return model, rmse[:stopped], best


def predict(model: PipelineModel, rows: DataFrame, features: list[str]) -> DataFrame:
    out = model.transform(as_double(rows, features))
    return out.drop(*[c for c in out.columns if c.startswith("_imp_") or c == "_features"])


def feature_importance(model: PipelineModel, features: list[str], spark: SparkSession) -> DataFrame:
    """(feature, importance) of the booster, summing to 1, descending."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    # The vector may end at the last feature that any tree uses.
    rows = [(f, float(v)) for f, v in zip(features, imp + [0.0] * (len(features) - len(imp)))]
    return spark.createDataFrame(rows, "feature string, importance double") \
        .orderBy(F.desc("importance"), "feature")


def iteration_losses(model: PipelineModel, valid: DataFrame, features: list[str]) -> list[float]:
    """Unweighted validation RMSE after each boosting round."""
    return _round_errors(model.stages[-1], PipelineModel(model.stages[:-1]).transform(as_double(valid, features)))


def _round_errors(booster: GBTRegressionModel, valid: DataFrame) -> list[float]:
    return [float(v) ** 0.5 for v in booster.evaluateEachIteration(valid, "squared")]


def validation_curve(rows: DataFrame, features: list[str], params: dict, patience: int = PATIENCE) -> tuple[list[float], int]:
    """(validation RMSE of every round run, best round): ends ``patience`` rounds after the best one."""
    with booster_rows(rows, features) as (inputs, prepared):
        _, rmse, best = _fit_until_patience(inputs, prepared, params, TARGET, "none", "prediction", patience)
    return rmse, best


class WaveletGBTModel:
    """One fitted booster per wavelet band plus the feature names."""

    def __init__(self, models: dict[str, PipelineModel], features: list[str]):
        self.models, self.features = models, features

    def transform(self, rows: DataFrame) -> DataFrame:
        out = as_double(rows, self.features)
        for band, m in self.models.items():
            out = predict(m, out, self.features)
        # The band predictions feed both the inversion and the join back; store them once.
        out = out.checkpoint()
        blocks = out.withColumn("date", F.to_date("ts"))
        bands = blocks.select(KEY, "date", "ts", *[F.col(f"pred_{b}").alias(b) for b in BANDS])
        rec = wv.swt_reconstruct(bands, out="prediction")
        return out.join(rec, [KEY, "ts"])

    def save(self, path: str) -> None:
        for band, m in self.models.items():
            m.write().overwrite().save(f"{path}/{band}")

    @classmethod
    def load(cls, path: str, features: list[str]) -> "WaveletGBTModel":
        return cls({b: PipelineModel.load(f"{path}/{b}") for b in BANDS}, features)


def fit_wavelet_gbt(train: DataFrame, features: list[str], params: dict | None = None,
                    weight_method: str = "none") -> WaveletGBTModel:
    """Decompose the training target per (series_id, day) block, then fit one booster per band.

    The bands are fitted at the same time: a booster runs many short jobs, which leave executors idle between them.
    """
    blocks = train.select(KEY, "ts", TARGET).withColumn("date", F.to_date("ts"))
    bands = wv.swt_decompose(blocks)
    data = train.join(bands, [KEY, "ts"])
    if VALIDATION not in data.columns:
        data = data.withColumn(VALIDATION, F.lit(False))
    with booster_rows(data, features) as (inputs, rows), ThreadPoolExecutor(len(BANDS)) as pool:
        def fit(band: str) -> PipelineModel:
            return _fit_best(inputs, rows, params, band, weight_method, f"pred_{band}")

        fits = {b: pool.submit(inheritable_thread_target(train.sparkSession)(fit), b) for b in BANDS}
        models = {b: f.result() for b, f in fits.items()}
    return WaveletGBTModel(models, features)


def save_model(spark: SparkSession, model, path: str, features: list[str], config: dict) -> None:
    """Persist a fitted model with its configuration and feature names."""
    if isinstance(model, WaveletGBTModel):
        model.save(f"{path}/bands")
        kind = "wavelet_gbt"
    else:
        model.write().overwrite().save(f"{path}/model")
        kind = "gbt"
    meta = {"kind": kind, "features": features, "config": config}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/meta")


def load_model(spark: SparkSession, path: str):
    """Reload a saved model; returns (model, feature names, config)."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    feats = meta["features"]
    if meta["kind"] == "wavelet_gbt":
        return WaveletGBTModel.load(f"{path}/bands", feats), feats, meta["config"]
    return PipelineModel.load(f"{path}/model"), feats, meta["config"]


def score_saved(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Score rows with a saved model; inputs lacking any stored feature are rejected."""
    model, feats, _ = load_model(spark, path)
    missing = [c for c in feats if c not in rows.columns]
    if missing:
        raise ValueError(f"input lacks the model's features: {missing}")
    if isinstance(model, WaveletGBTModel):
        return model.transform(rows)
    return predict(model, rows, feats)
