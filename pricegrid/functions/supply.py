"""Supply-and-demand arithmetic on the known-ahead quantities of a panel row.

Any null input gives null; a zero load gives a null ratio (``try_divide``),
never an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOAD, WIND, SOLAR = "sys_load_pred", "wind_power_pred", "solar_power_pred"
IMP, COAL, GAS, STORAGE = "power_import_plan", "coal_gen_plan", "gas_gen_plan", "storage_plan"
RES_POS, RES_NEG = "reserve_pos", "reserve_neg"


def _c(name: str) -> Column:
    return F.col(name)


def bidding_space() -> Column:
    """Room left for bids; imports are added to demand."""
    return _c(LOAD) + _c(IMP) - _c(COAL) - _c(GAS) - _c(STORAGE) - _c(WIND) - _c(SOLAR)


def net_load() -> Column:
    """Demand not met by renewables."""
    return _c(LOAD) - _c(WIND) - _c(SOLAR)


def share_of_load(numerator: Column) -> Column:
    return F.try_divide(numerator, _c(LOAD))


def supply_demand_columns() -> dict[str, Column]:
    return {
        "bidding_space": bidding_space(),
        "net_load": net_load(),
        "import_ratio": share_of_load(_c(IMP)),
        "renewable_penetration": share_of_load(_c(WIND) + _c(SOLAR)),
        "thermal_ratio": share_of_load(_c(COAL) + _c(GAS)),
        "reserve_margin": share_of_load(_c(RES_POS)),
        "negative_reserve_margin": share_of_load(_c(RES_NEG)),
        "total_reserve_margin": share_of_load(_c(RES_POS) + _c(RES_NEG)),
    }
