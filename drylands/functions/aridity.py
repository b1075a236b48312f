"""De Martonne aridity index, its zones, and the rain-fed wheat signal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aridity zones of the monthly De Martonne index: (name, lower bound inclusive,
# upper bound exclusive), dry to wet.
ZONES = [
    ("Hyper-arid", None, 5.0),
    ("Arid", 5.0, 10.0),
    ("Semi-arid", 10.0, 20.0),
    ("Sub-humid", 20.0, 30.0),
    ("Humid", 30.0, None),
]
ZONE_NAMES = [name for name, _, _ in ZONES]

# Rain-fed wheat signal: (lower bound of the index, status, label, note).
# Anything below the last bound, or a missing index, is the red signal.
VIABILITY = [
    (20.0, "green", "Viable", "Rain-fed wheat is climatically viable."),
    (10.0, "yellow", "Marginal", "Rain-fed wheat is marginal; irrigation strongly advised."),
]
NON_VIABLE = ("red", "Non-viable", "Rain-fed wheat not climatically viable; irrigation required.")

# The temperature floor that keeps the denominator away from zero.
TEMP_FLOOR = -9.5


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so one missing marker flows through every operator."""
    return F.nanvl(c, F.lit(None).cast("double"))


def de_martonne(precip: Column, temp: Column) -> Column:
    """Monthly De Martonne index ``(12 * P) / (max(T, -9.5) + 10)``.

    The clamp uses ``when`` rather than ``greatest`` so a NULL temperature
    stays NULL instead of becoming the floor.
    """
    t_safe = F.when(temp < F.lit(TEMP_FLOOR), F.lit(TEMP_FLOOR)).otherwise(temp)
    return (F.lit(12.0) * precip) / (t_safe + F.lit(10.0))


def aridity_zone(dm: Column) -> Column:
    """Zone name from the unrounded index; NULL, NaN and infinities get none."""
    expr = None
    for name, lo, hi in ZONES:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (dm >= F.lit(lo))
        if hi is not None:
            cond = cond & (dm < F.lit(hi))
        else:
            cond = cond & (dm < F.lit(float("inf")))
        cond = cond & ~F.isnan(dm)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def zone_rank(zone: Column) -> Column:
    """1 for Hyper-arid through 5 for Humid, dry to wet."""
    expr = None
    for i, name in enumerate(ZONE_NAMES, start=1):
        expr = F.when(zone == name, F.lit(i)) if expr is None else expr.when(zone == name, F.lit(i))
    return expr


def _signal(status: str, label: str, note: str) -> Column:
    return F.struct(F.lit(status).alias("status"), F.lit(label).alias("label"),
                    F.lit(note).alias("note"))


def crop_viability(dm: Column) -> Column:
    """Traffic-light struct ``<status, label, note>``; a missing index is red."""
    expr = None
    for lo, status, label, note in VIABILITY:
        cond = (dm >= F.lit(lo)) & ~F.isnan(dm)
        sig = _signal(status, label, note)
        expr = F.when(cond, sig) if expr is None else expr.when(cond, sig)
    return expr.otherwise(_signal(*NON_VIABLE))
