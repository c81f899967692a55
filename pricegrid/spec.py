"""Names and grid constants shared by every module.

A series is keyed by ``series_id``; its time column is ``ts`` (timestamp
without zone, market wall-clock time) on a regular grid of ``STEP_MINUTES``.
"""

KEY = "series_id"
TS = "ts"
STEP_MINUTES = 15
SLOTS_PER_DAY = 96

# Long histories are dealt to tasks by series and block of days, so that no task holds a whole series.
BLOCK = "_block"
BLOCK_DAYS = 28

# The quantity forecast by the models; it is called ``target`` in the panel.
TARGET_FIELD = "target_price"
TARGET = "target"

# The ten quantities published before the day they describe (model inputs
# without a lag), in catalog order.
KNOWN_AHEAD = [
    "sys_load_pred",
    "wind_power_pred",
    "solar_power_pred",
    "power_import_plan",
    "coal_gen_plan",
    "gas_gen_plan",
    "storage_plan",
    "reserve_pos",
    "reserve_neg",
    "renewable_capacity",
]

# The three quantities measured after the fact (readings feed).
ACTUALS = ["actual_sys_load", "actual_wind", "actual_solar"]

# Forecasts of wind and solar output: a gap means no output, filled by a constant.
CONSTANT_FILL_FIELDS = ["wind_power_pred", "solar_power_pred"]

# All quantities of a panel, in panel column order (target first).
PANEL_FIELDS = [TARGET_FIELD] + KNOWN_AHEAD + ACTUALS


def panel_column(field_name: str) -> str:
    """Column name of a quantity in the wide panel."""
    return TARGET if field_name == TARGET_FIELD else field_name


def points_per_day(step_minutes: int) -> int:
    """Slots per day for the common grid steps; other steps count as 15 minutes."""
    return {5: 288, 15: 96, 30: 48, 60: 24}.get(step_minutes, 96)
