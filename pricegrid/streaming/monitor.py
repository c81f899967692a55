"""Metric history carried across runs of a stream of metric records, with alerts and retrain flags.

The stored history table (one record per series and day, the latest recording
winning) is the state. Each micro-batch is merged into it. A decision looks back
five records, so a record can change its own day's decision and those of the five
records after it, and no other. Only these are recomputed and merged into the decision
table by (series_id, eval_date), the decision of the later batch winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import monitor as mn
from ..sources.sinks import upsert_partitions
from ..spec import KEY
from .runner import run_foreach_batch

LOG_COLUMNS = ["record_id", KEY, "eval_date", "mape", "direction_accuracy", "mae", "rmse", "n_samples",
               "recorded_at"]
DECISION_COLUMNS = [KEY, "eval_date", "alerts", "retrain", "reasons"]
#: Records before its own that a decision looks at.
LOOK_BACK = 5


def _latest_record(rows: DataFrame) -> DataFrame:
    best = F.max_by(F.struct(*[c for c in LOG_COLUMNS if c not in (KEY, "eval_date")]),
                    F.struct("recorded_at", "record_id"))
    return (rows.groupBy(KEY, "eval_date").agg(best.alias("_w"))
            .select(KEY, "eval_date", "_w.*").select(*LOG_COLUMNS))


def merge_records(spark: SparkSession, records: DataFrame, history_path: str) -> DataFrame:
    """Merge metric records into the history table (partitioned by eval_date); returns the table."""
    return upsert_partitions(spark, records.select(*LOG_COLUMNS), history_path, "eval_date", _latest_record)


def decisions(history: DataFrame) -> DataFrame:
    """Alerts of each day's record plus the retrain flag and reasons from the last five records."""
    alerts = history.select(KEY, "eval_date", mn.alert_column().alias("alerts"))
    retrain = mn.retrain_decision(history).select(KEY, "eval_date", "retrain", "reasons")
    return alerts.join(retrain, [KEY, "eval_date"]).select(*DECISION_COLUMNS)


def changed_decisions(history: DataFrame, changed: DataFrame) -> DataFrame:
    """The decisions that records of the days ``changed`` (series_id, eval_date) can have altered."""
    marks = changed.select(KEY, "eval_date").distinct().withColumn("_new", F.lit(True))
    in_order = Window.partitionBy(KEY).orderBy("eval_date")
    near = (history.join(marks.select(KEY).distinct(), KEY, "left_semi").join(marks, [KEY, "eval_date"], "left")
            .withColumn("_due", F.max("_new").over(in_order.rowsBetween(-LOOK_BACK, 0)))
            .withColumn("_seen", F.max("_new").over(in_order.rowsBetween(-LOOK_BACK, LOOK_BACK)))
            .filter("_seen").checkpoint())
    return decisions(near).join(near.filter("_due").select(KEY, "eval_date"), [KEY, "eval_date"], "left_semi")


def _latest_decision(rows: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("alerts", "retrain", "reasons", "batch_id"), F.col("batch_id"))
    return (rows.groupBy(KEY, "eval_date").agg(best.alias("_w"))
            .select(KEY, "eval_date", "_w.*"))


def monitor_metric_stream(records: DataFrame, history_path: str, decisions_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the history and decision tables current as metric records stream in."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        history = merge_records(spark, batch, history_path)
        fresh = changed_decisions(history, batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        upsert_partitions(spark, fresh, decisions_path, "eval_date", _latest_decision)
        batch.unpersist()

    return run_foreach_batch(records, on_batch, checkpoint, "retrain_monitor", available_now)


def read_decisions(spark: SparkSession, decisions_path: str) -> DataFrame:
    return spark.read.parquet(decisions_path).select(*DECISION_COLUMNS)
