"""Declared schemas of the source tables and a reader for a folder of them.

Reads always declare their schema, so a changed file layout fails loudly
instead of silently changing types, and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Slot columns of a day sheet: slot_HHMM starts at HH:MM; slot_2400 is the next
# day's midnight value.
SLOT_MINUTES = list(range(0, 24 * 60 + 1, 15))
SLOT_COLUMNS = [f"slot_{m // 60:02d}{m % 60:02d}" for m in SLOT_MINUTES]

_SHEET_META = [
    ("sheet_row_id", T.LongType()),
    ("file_path", T.StringType()),
    ("line_no", T.IntegerType()),
    ("record_id", T.StringType()),
    ("parent_id", T.StringType()),
    ("data_type", T.StringType()),
    ("data_region", T.StringType()),
    ("data_menu", T.StringType()),
    ("data_origin", T.StringType()),
    ("description", T.StringType()),
    ("trade_date", T.DateType()),
    ("updated_at", T.StringType()),
]


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "day_sheets": _schema(_SHEET_META + [(c, T.DoubleType()) for c in SLOT_COLUMNS]),
    "readings": _schema([
        ("reading_id", T.LongType()), ("series_id", T.StringType()), ("market", T.StringType()),
        ("field_name", T.StringType()), ("ts", T.TimestampNTZType()), ("value", T.DoubleType()),
        ("status", T.StringType()), ("received_at", T.TimestampNTZType()),
    ]),
    "forecasts": _schema([
        ("forecast_id", T.LongType()), ("series_id", T.StringType()), ("target_date", T.DateType()),
        ("ts", T.TimestampNTZType()), ("predicted", T.DoubleType()), ("model_version", T.StringType()),
        ("issued_at", T.TimestampNTZType()),
    ]),
    "metric_log": _schema([
        ("record_id", T.LongType()), ("series_id", T.StringType()), ("eval_date", T.DateType()),
        ("mape", T.DoubleType()), ("direction_accuracy", T.DoubleType()), ("mae", T.DoubleType()),
        ("rmse", T.DoubleType()), ("n_samples", T.IntegerType()), ("recorded_at", T.TimestampNTZType()),
    ]),
    "series_info": _schema([
        ("series_id", T.StringType()), ("market", T.StringType()), ("node_name", T.StringType()),
        ("slot_minutes", T.IntegerType()), ("onboarded_on", T.DateType()),
        ("peak_load_mw", T.DoubleType()), ("operator_note", T.StringType()),
    ]),
    "source_catalog": _schema([
        ("field_name", T.StringType()), ("kind", T.StringType()), ("unit", T.StringType()),
        ("feed", T.StringType()), ("model_input_without_lag", T.BooleanType()),
    ]),
    "rest_days": _schema([
        ("cal_date", T.DateType()), ("is_rest_day", T.BooleanType()), ("label", T.StringType()),
    ]),
    "feature_catalog": _schema([
        ("reg_id", T.LongType()), ("name", T.StringType()), ("category", T.StringType()),
        ("status", T.StringType()), ("description", T.StringType()), ("dtype", T.StringType()),
        ("version", T.StringType()), ("registered_at", T.TimestampNTZType()),
    ]),
    "band_gains": _schema([
        ("model_version", T.StringType()), ("band", T.StringType()), ("feature", T.StringType()),
        ("gain", T.DoubleType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from a folder of ``<name>.parquet`` files, schema declared."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
