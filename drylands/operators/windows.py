"""Per-station time windows: lags, past-only means and rolling totals.

Frames count panel rows, not calendar months, so a skipped month is stepped
over rather than filled.  All windows share ``partitionBy('station')``
ordered by (year, month), which Spark plans as one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAG_SPECS = [("dm_lag1", "de_martonne", 1), ("dm_lag2", "de_martonne", 2),
             ("dm_lag3", "de_martonne", 3), ("precip_lag1", "precip_sum", 1),
             ("temp_lag1", "temp_avg", 1)]
TRAILING_SPECS = [("precip_roll3", "precip_sum", 3), ("precip_roll6", "precip_sum", 6),
                  ("precip_roll12", "precip_sum", 12), ("dm_roll3", "de_martonne", 3),
                  ("dm_roll6", "de_martonne", 6), ("temp_roll3", "temp_avg", 3)]
TOTAL_WINDOWS = [3, 6, 12]


def by_station(df: DataFrame) -> DataFrame:
    """Hash-partition by station into ``spark.sql.shuffle.partitions`` parts.

    Every later per-station window reuses this partitioning.  The explicit
    count keeps adaptive execution from merging the partitions of a small
    panel into one or two, which would leave the Python step of the drought
    index to one or two tasks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "station")


def station_order() -> Window:
    return Window.partitionBy("station").orderBy("year", "month")


def lag_features(df: DataFrame) -> DataFrame:
    w = station_order()
    return df.withColumns({name: F.lag(src, n).over(w) for name, src, n in LAG_SPECS})


def trailing_means(df: DataFrame) -> DataFrame:
    """Mean of the non-NULL values over the previous n rows, current row excluded."""
    w = station_order()
    return df.withColumns({name: F.avg(src).over(w.rowsBetween(-n, -1))
                           for name, src, n in TRAILING_SPECS})


def rolling_totals(df: DataFrame, windows: list[int] = TOTAL_WINDOWS,
                   src: str = "precip_sum") -> DataFrame:
    """``precip_total<n>``: sum over the current and previous n-1 rows, NULL unless
    all n rows exist and none is NULL."""
    w = station_order()
    cols = {}
    for n in windows:
        frame = w.rowsBetween(1 - n, 0)
        cols[f"precip_total{n}"] = F.when(F.count(src).over(frame) == n, F.sum(src).over(frame))
    return df.withColumns(cols)
