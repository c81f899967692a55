"""Aligned panels: grid completion, the wide merge of all quantities and gap fills.

Plan shape: the long rows of every quantity plus the generated grid rows are
hash-partitioned once by ``series_id``. The pivot into one wide row per
(series_id, ts), the fills and all feature windows then run inside that
partitioning; Spark keeps it through the union and shares one sort by
(series_id, day, ts) across the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.blocks import dealt_by_block
from ..spec import (ACTUALS, BLOCK, CONSTANT_FILL_FIELDS, KEY, KNOWN_AHEAD, PANEL_FIELDS,
                    STEP_MINUTES, TARGET, TARGET_FIELD, panel_column)

DAY = "_day"


def with_day(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the day number used to order windows by (day, ts)."""
    return df.withColumn(DAY, F.unix_date(F.to_date(ts)))


def series_window(keys=(KEY,)) -> Window:
    """Rows of one series in time order (ordered by day, then ts)."""
    return Window.partitionBy(*keys).orderBy(DAY, "ts")


def long_union(*frames: DataFrame) -> DataFrame:
    """Union long frames on the canonical columns (series_id, field_name, ts, value)."""
    cols = [KEY, "field_name", "ts", "value"]
    out = frames[0].select(*cols)
    for f in frames[1:]:
        out = out.unionByName(f.select(*cols))
    return out


def _pivot_aggs(fields: list[str]) -> list[Column]:
    aggs = []
    for f in fields:
        aggs.append(F.max(F.when(F.col("field_name") == f, F.col("value"))).alias(panel_column(f)))
    return aggs


def merge_panel(long: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One wide row per (series_id, ts) present in any quantity; no grid, no fill."""
    fields = fields or PANEL_FIELDS
    return dealt_by_block(long).groupBy(KEY, BLOCK, "ts").agg(*_pivot_aggs(fields)).drop(BLOCK)


def sum_series_outer(long: DataFrame, left: str = "actual_wind", right: str = "actual_solar",
                     name: str = "actual_wind_solar") -> DataFrame:
    """Sum two quantities over the timestamps of either; missing counts as 0."""
    both = long.filter(F.col("field_name").isin(left, right))
    return both.groupBy(KEY, "ts").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias(name))


def fill_forward_backward(col: str, w: Window, forward_only: bool = False) -> Column:
    """Last known value; leading gaps take the first known value unless forward only."""
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.last(F.col(col), ignorenulls=True).over(running)
    if not forward_only:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        filled = F.coalesce(filled, F.first(F.col(col), ignorenulls=True).over(whole))
    return F.coalesce(F.col(col), filled)


def fill_mean(col: str, keys=(KEY,)) -> Column:
    """Mean of the key's known values; an all-missing key stays missing."""
    return F.coalesce(F.col(col), F.avg(col).over(Window.partitionBy(*keys)))


def fill_linear_frame(df: DataFrame, cols: list[str], keys=(KEY,)) -> DataFrame:
    """Straight lines between known neighbours by grid position; ends held flat.

    The previous known point comes from a running ``last`` in time order, the
    next one from a running ``last`` in reverse order (a frame to the end of the
    series would cost quadratic time).
    """
    fwd = Window.partitionBy(*keys).orderBy(DAY, "ts")
    rev = Window.partitionBy(*keys).orderBy(F.desc(DAY), F.desc("ts"))
    run_f = fwd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_r = rev.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumn("_pos", F.row_number().over(fwd))
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("i"), F.col(c).alias("v")))
        out = out.withColumn(f"_prev_{c}", F.last(known, ignorenulls=True).over(run_f))
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("i"), F.col(c).alias("v")))
        out = out.withColumn(f"_next_{c}", F.last(known, ignorenulls=True).over(run_r))
    for c in cols:
        p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        interp = p["v"] + (n["v"] - p["v"]) * (F.col("_pos") - p["i"]) / (n["i"] - p["i"])
        value = (F.when(F.col(c).isNotNull(), F.col(c))
                 .when(p.isNotNull() & n.isNotNull(), interp)
                 .when(p.isNotNull(), p["v"])
                 .otherwise(n["v"]))
        out = out.withColumn(c, value).drop(f"_prev_{c}", f"_next_{c}")
    return out.drop("_pos")


def _around_blocks(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """What the rows of each key and block need to know of the key's other blocks; a row per block.

    The next block's first ts, the last known value before the block and the first one after it with their
    timestamps, and the first known value and the mean of the whole key.
    """
    known = F.when(F.col("value").isNotNull(), F.col("ts"))
    blocks = rows.groupBy(*keys, BLOCK).agg(
        F.min("ts").alias("_start"), F.min(known).alias("_t0"), F.min_by("value", known).alias("_v0"),
        F.max(known).alias("_t1"), F.max_by("value", known).alias("_v1"), F.sum("value").alias("_sum"), F.count("value").alias("_n"))
    each = Window.partitionBy(*keys)
    back = each.orderBy(F.desc(BLOCK)).rowsBetween(Window.unboundedPreceding, -1)
    before = each.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        *keys, BLOCK, F.lead("_start").over(each.orderBy(BLOCK)).alias("_next_start"),
        *(F.last(c, ignorenulls=True).over(before).alias(f"_before{c}") for c in ("_t1", "_v1")),
        *(F.last(c, ignorenulls=True).over(back).alias(f"_after{c}") for c in ("_t0", "_v0")),
        F.min_by("_v0", "_t0").over(each).alias("_first"),
        F.try_divide(F.sum("_sum").over(each), F.sum("_n").over(each)).alias("_mean"))


def fill_long(long: DataFrame, strategy: str = "ffill", keys=(KEY, "field_name"),
              step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Fill the long series per (series_id, field_name) on the grid between its first and last ts.

    ``strategy``: ``ffill`` (forward, leading gaps backward), ``forward_only``,
    ``linear`` or ``mean``. Each block of days is filled on its own, with what ``_around_blocks``
    tells of the others: tasks don't grow with the length of a series.
    """
    if strategy not in ("ffill", "forward_only", "linear", "mean"):
        raise ValueError(f"unknown fill strategy {strategy!r}")
    rows = dealt_by_block(long).groupBy(*keys, BLOCK, "ts").agg(F.max("value").alias("value"))
    rows = rows.join(_around_blocks(rows, tuple(keys)), [*keys, BLOCK], "left")
    step = F.expr(f"INTERVAL {int(step_minutes)} MINUTES")
    w = Window.partitionBy(*keys, BLOCK).orderBy("ts")
    known = F.when(F.col("value").isNotNull(), F.col("ts"))

    def last_known(c: Column, w: Window, outside: str) -> Column:
        return F.coalesce(F.last(c, ignorenulls=True).over(w), F.col(outside))

    until = F.coalesce(F.lead("ts").over(w), F.col("_next_start")) - step
    rows = rows.withColumn("_until", F.greatest(until, F.col("ts")))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    if strategy != "mean":
        rows = rows.withColumn("_p", last_known(F.col("value"), upto, "_before_v1"))
    if strategy == "linear":
        later = Window.partitionBy(*keys, BLOCK).orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
        rows = (rows.withColumn("_tp", last_known(known, upto, "_before_t1"))
                .withColumn("_n", last_known(F.col("value"), later, "_after_v0")).withColumn("_tn", last_known(known, later, "_after_t0")))
    # A row also stands for the empty slots up to the next one: the same known values lie around them.
    slots = rows.withColumn("_ts", F.explode(F.sequence("ts", "_until", step)))

    def slots_since_known(ts: str) -> Column:
        return F.timestamp_diff("MINUTE", F.col("_tp"), F.col(ts)) / F.lit(step_minutes)

    fill = {"ffill": lambda: F.coalesce("_p", "_first"), "forward_only": lambda: F.col("_p"), "mean": lambda: F.col("_mean"),
            "linear": lambda: F.coalesce(F.col("_p") + (F.col("_n") - F.col("_p")) * slots_since_known("_ts") / slots_since_known("_tn"), "_p", "_n")}
    value = F.coalesce(F.when(F.col("_ts") == F.col("ts"), F.col("value")), fill[strategy]())
    return slots.select(*keys, F.col("_ts").alias("ts"), value.alias("value"))


def fill_constant(long: DataFrame, fields=tuple(CONSTANT_FILL_FIELDS), value: float = 0.0) -> DataFrame:
    """Rows of the given quantities with a null value replaced by a constant."""
    sel = long.filter(F.col("field_name").isin(*fields))
    return sel.withColumn("value", F.coalesce(F.col("value"), F.lit(float(value))))


PANEL_VALUE_COLUMNS = [panel_column(f) for f in PANEL_FIELDS] + ["actual_wind_solar"]


def complete_grid_in_place(wide: DataFrame, value_cols: list[str], keys=(KEY,),
                           step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Insert the missing grid rows of each key between its present timestamps.

    Each present row emits itself and the empty grid points up to the next
    present ts (``lead`` inside the existing partitioning), so the grid needs no
    second pass over the data and no join.
    """
    step = F.expr(f"INTERVAL {int(step_minutes)} MINUTES")
    w = Window.partitionBy(*keys).orderBy("ts")
    nxt = F.lead("ts").over(w)
    stop = F.coalesce(nxt - step, F.col("ts"))
    out = wide.withColumn("_stop", F.greatest(stop, F.col("ts")))
    out = out.select("*", F.posexplode(F.sequence("ts", "_stop", step)).alias("_pos", "_ts"))
    cols = []
    for c in wide.columns:
        if c == "ts":
            cols.append(F.col("_ts").alias("ts"))
        elif c in value_cols:
            cols.append(F.when(F.col("_pos") == 0, F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def wide_panel(sheets_long: DataFrame, actuals_long: DataFrame,
               step_minutes: int = STEP_MINUTES) -> DataFrame:
    """The unfilled panel on a complete grid, hash-partitioned by series_id.

    Columns: the 14 quantities (target_price as ``target``), ``actual_wind_solar``
    (wind + solar where either has a row, a missing side counting 0) and
    ``target_observed``. Carries the window day column.
    """
    rows = long_union(sheets_long, actuals_long).repartition(KEY)
    has = [F.max(F.when(F.col("field_name") == f, F.lit(True))).alias(f"_has_{f}")
           for f in ("actual_wind", "actual_solar")]
    wide = rows.groupBy(KEY, "ts").agg(*_pivot_aggs(PANEL_FIELDS), *has)
    either = F.col("_has_actual_wind").isNotNull() | F.col("_has_actual_solar").isNotNull()
    wind_solar = F.coalesce(F.col("actual_wind"), F.lit(0.0)) + F.coalesce(F.col("actual_solar"), F.lit(0.0))
    wide = (wide.withColumn("actual_wind_solar", F.when(either, wind_solar))
            .drop("_has_actual_wind", "_has_actual_solar"))
    values = [panel_column(f) for f in PANEL_FIELDS] + ["actual_wind_solar"]
    wide = complete_grid_in_place(wide, values, (KEY,), step_minutes)
    wide = wide.withColumn("target_observed", F.col(TARGET).isNotNull())
    return with_day(wide)


def fill_panel(wide: DataFrame, strategy: str = "ffill", constant_fields=tuple(CONSTANT_FILL_FIELDS),
               constant: float = 0.0) -> DataFrame:
    """Constant fill of wind and solar forecasts, then one fill of every other value column."""
    out = wide
    for c in constant_fields:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(float(constant))))
    others = [c for c in PANEL_VALUE_COLUMNS if c not in constant_fields]
    w = series_window()
    if strategy in ("ffill", "forward_only"):
        out = out.select(*[fill_forward_backward(c, w, strategy == "forward_only").alias(c)
                           if c in others else F.col(c) for c in out.columns])
    elif strategy == "linear":
        out = fill_linear_frame(out, others)
    elif strategy == "mean":
        out = out.select(*[fill_mean(c).alias(c) if c in others else F.col(c) for c in out.columns])
    elif strategy != "none":
        raise ValueError(f"unknown fill strategy {strategy!r}")
    return out


PANEL_COLUMNS = ([KEY, "ts", TARGET, "target_observed"] + KNOWN_AHEAD + ACTUALS
                 + ["actual_wind_solar"])


def build_panel(sheets_long: DataFrame, actuals_long: DataFrame, strategy: str = "ffill",
                align_to_target: bool = False, step_minutes: int = STEP_MINUTES,
                keep_day: bool = False) -> DataFrame:
    """The model panel: complete grid, all quantities, constant then per-series fill.

    ``align_to_target`` keeps only rows whose unfilled target was observed.
    ``keep_day`` keeps the window day column for feature building.
    """
    panel = fill_panel(wide_panel(sheets_long, actuals_long, step_minutes), strategy)
    if align_to_target:
        panel = panel.filter(F.col("target_observed"))
    cols = PANEL_COLUMNS + ([DAY] if keep_day else [])
    return panel.select(*cols)


def align_to_target(panel: DataFrame) -> DataFrame:
    """Panel rows whose unfilled target was observed."""
    return panel.filter(F.col("target_observed"))


def fields_of(kind_fields: list[str]) -> list[str]:
    return [panel_column(f) for f in kind_fields]


__all__ = [
    "DAY", "with_day", "series_window", "long_union", "merge_panel",
    "sum_series_outer", "fill_forward_backward", "fill_mean", "fill_linear_frame",
    "fill_long", "fill_constant", "wide_panel", "fill_panel",
    "build_panel", "align_to_target", "PANEL_COLUMNS", "PANEL_VALUE_COLUMNS", "TARGET_FIELD",
]
