"""Climatic water balance after Thornthwaite, and the drought index built on it (SPEI)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drylands.functions.special import norm_ppf
from drylands.operators.drought import CDF_CLAMP
from drylands.operators.windows import TOTAL_WINDOWS, by_station, rolling_totals

SPEI_SCHEMA = "station string, year int, month int, spei3 double, spei6 double, spei12 double"


def water_balance(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Potential evapotranspiration ``pet_mm`` and ``balance_mm``, rain minus it, per station month.

    NULL where the station has no usable latitude or lacks one of the twelve
    calendar months, and where a measure that enters is NULL.
    """
    latitude = stations.groupBy("station").agg(F.max("latitude").alias("latitude"))
    t = F.when(F.col("temp_avg") < 0, F.lit(0.0)).otherwise(F.col("temp_avg"))
    station, calendar = Window.partitionBy("station"), Window.partitionBy("station", "month")
    df = by_station(clean).withColumn("t", t).withColumns(
        {"month_mean": F.avg("t").over(calendar), "month_rows": F.count(F.lit(1)).over(calendar)})
    # Each calendar month counts once, spread over its rows.
    heat = F.sum(F.pow(F.col("month_mean") / 5, F.lit(1.514)) / F.col("month_rows")).over(station)
    months = F.size(F.collect_set(F.when(F.col("month_mean").isNotNull(), F.col("month"))).over(station))
    df = df.withColumn("heat", F.when(months == 12, heat)).join(latitude, "station", "left")

    i = F.col("heat")
    exponent = 6.75e-7 * i * i * i - 7.71e-5 * i * i + 0.01792 * i + 0.49239
    tilt = 0.409 * F.sin(2 * math.pi * (30.4 * F.col("month") - 15) / 365 - 1.39)
    phi = F.radians(F.when(F.col("latitude").between(-90, 90), F.col("latitude")))
    angle = -F.tan(phi) * F.tan(tilt)
    daylight = 24 / math.pi * F.acos(F.when(angle > 1, 1.0).when(angle < -1, -1.0).otherwise(angle))
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    pet = 16 * (daylight / 12) * (days / 30) * F.when(F.col("t") == 0, 0.0).otherwise(
        F.pow(10 * F.col("t") / F.nullif(i, F.lit(0.0)), exponent))
    pet = F.when(i.isNotNull(), pet)
    return df.withColumn("pet_mm", pet).select(
        "station", "year", "month", "pet_mm", (F.col("precip_sum") - F.col("pet_mm")).alias("balance_mm"))


def log_logistic_index(sums: np.ndarray, window: int) -> np.ndarray:
    """Standard normal scores of one station's sums under a log-logistic fit by L-moments."""
    out = np.full(len(sums), np.nan)
    known = ~np.isnan(sums)
    x = np.sort(sums[known])
    n = len(x)
    if n < window + 1 or x[0] == x[-1]:
        return out
    i = np.arange(n)
    b0, b1 = x.mean(), (i / (n - 1) * x).mean()
    b2 = (i * (i - 1) / ((n - 1) * (n - 2)) * x).mean()
    l2 = 2 * b1 - b0
    k = -(6 * b2 - 6 * b1 + b0) / l2
    if abs(k) >= 1:
        return out
    a = l2 * np.sinc(k)
    # 1/k - pi/sin(pi k), by its series where the difference would cancel.
    shift = 1 / k - math.pi / math.sin(math.pi * k) if abs(k) > 1e-3 else -math.pi**2 / 6 * k
    z = (sums[known] - (b0 - a * shift)) / a
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        power = np.exp(np.log1p(np.maximum(-k * z, -1.0)) / k) if k else np.exp(-z)
    out[known] = norm_ppf(np.clip(1 / (1 + power), CDF_CLAMP, 1 - CDF_CLAMP))
    return out


def add_spei(balance: DataFrame) -> DataFrame:
    """SPEI over 3, 6 and 12 rows of the water balance.  A station's months, a bounded group, are fitted together."""
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[["station", "year", "month"]].assign(**{
            f"spei{n}": log_logistic_index(pdf[f"precip_total{n}"].to_numpy(float), n) for n in TOTAL_WINDOWS})
    scored = rolling_totals(balance, src="balance_mm").groupBy("station").applyInPandas(score, SPEI_SCHEMA)
    return scored.withColumns({f"spei{n}": F.nanvl(f"spei{n}", F.lit(None).cast("double")) for n in TOTAL_WINDOWS})
