"""The per-station monthly feature table and the views models train on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drylands.operators.drought import add_spi
from drylands.operators.indices import with_aridity, with_month_encoding
from drylands.operators.windows import by_station, lag_features, rolling_totals, trailing_means
from drylands.sources.tables import CANONICAL_MEASURES

# Inputs of the one-step forecast model, in vector order.
FORECAST_FEATURES = ["month_sin", "month_cos", "dm_lag1", "dm_lag2", "dm_lag3", "precip_lag1",
                     "temp_lag1", "precip_roll3", "precip_roll6", "precip_roll12", "dm_roll3",
                     "dm_roll6", "temp_roll3", "spi3_lag1", "spi6_lag1"]
# Inputs of the zone nowcast model, in vector order (the station's digits follow).
NOWCAST_FEATURES = ["month_sin", "month_cos", "precip_sum", "temp_avg", "temp_max", "temp_min",
                    "de_martonne", "dm_lag1", "dm_lag2", "dm_lag3", "precip_lag1", "temp_lag1",
                    "precip_roll3", "precip_roll6", "precip_roll12", "dm_roll3", "dm_roll6",
                    "temp_roll3", "spi3", "spi6", "spi12"]
FEATURE_COLUMNS = ["station", "year", "month", *CANONICAL_MEASURES, "de_martonne",
                   "aridity_zone", "month_sin", "month_cos", "dm_lag1", "dm_lag2", "dm_lag3",
                   "precip_lag1", "temp_lag1", "precip_roll3", "precip_roll6", "precip_roll12",
                   "dm_roll3", "dm_roll6", "temp_roll3", "spi3", "spi6", "spi12", "spi3_lag1",
                   "spi6_lag1"]

# Hashed digits that stand for a station in the zone models, and their values.
STATION_DIGITS = 3
STATION_BASE = 16

TRAIN_END = dt.date(2021, 12, 31)
VAL_END = dt.date(2022, 12, 31)


def build_features(panel: DataFrame, fit_rows: F.Column | None = None) -> DataFrame:
    """Aridity, seasonality, lags, past-only means and SPI for every panel row.

    Every window is partitioned by station and ordered by month, so the
    whole table is one shuffle of the panel; the row count is unchanged and
    a later row never changes an earlier row's lags or means.  The drought
    index learns its distribution from ``fit_rows``, or from all rows.
    """
    return (by_station(panel).transform(with_aridity)
            .transform(with_month_encoding)
            .transform(lag_features)
            .transform(trailing_means)
            .transform(rolling_totals)
            .transform(lambda d: add_spi(d, fit_rows=fit_rows))
            .select(*FEATURE_COLUMNS))


def all_present(cols: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def trainable(features: DataFrame) -> DataFrame:
    """Rows with a target and the minimum history: ``dm_lag1`` and ``precip_roll3``."""
    return features.filter(all_present(["de_martonne", "dm_lag1", "precip_roll3"]))


def complete_rows(features: DataFrame) -> DataFrame:
    return trainable(features).select(
        "station", "year", "month", F.lit(True).alias("trainable"),
        all_present(FORECAST_FEATURES).alias("complete_forecast"),
        all_present(NOWCAST_FEATURES).alias("complete_nowcast"))


def vector_of(cols: list[str]) -> F.Column:
    """An ordered ``array<double>`` with NULL features read as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])


def station_codes(station: F.Column) -> F.Column:
    """A station as a few hashed digits, which tell stations apart without a list of them.

    Models ask "is this digit x?", so one or a few splits single out any station,
    known or not, and the number of inputs stays the same for any number of stations.
    """
    return F.transform(F.sequence(F.lit(1), F.lit(STATION_DIGITS)), lambda i: F.pmod(
        F.xxhash64(i, station), F.lit(STATION_BASE)).cast("double"))


def station_indicators(station: F.Column) -> F.Column:
    """``station_codes`` with one 0/1 input per digit and value."""
    digits = [F.pmod(F.xxhash64(F.lit(i), station), F.lit(STATION_BASE)) for i in range(1, STATION_DIGITS + 1)]
    return F.array(*[(digit == v).cast("double") for digit in digits for v in range(STATION_BASE)])


def feature_matrix(features: DataFrame) -> DataFrame:
    return trainable(features).select(
        "station", "year", "month",
        vector_of(FORECAST_FEATURES).alias("forecast"),
        vector_of(NOWCAST_FEATURES).alias("nowcast"),
        F.col("de_martonne").alias("label"), F.col("aridity_zone").alias("zone"))


def month_until(last: dt.date) -> F.Column:
    """True for rows whose month begins on or before ``last``."""
    return F.make_date(F.col("year"), F.col("month"), F.lit(1)) <= F.lit(last)


def split_column(train_end: dt.date = TRAIN_END, val_end: dt.date = VAL_END) -> F.Column:
    date = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return (F.when(date <= F.lit(train_end), F.lit("train"))
            .when(date <= F.lit(val_end), F.lit("validation"))
            .otherwise(F.lit("test")))


def temporal_split(rows: DataFrame, train_end: dt.date = TRAIN_END,
                   val_end: dt.date = VAL_END) -> DataFrame:
    return rows.withColumn("split", split_column(train_end, val_end))


def leakage_check(split_rows: DataFrame) -> DataFrame:
    """One row: latest train month, earliest test month, and whether they are ordered."""
    date = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    agg = split_rows.agg(F.max(F.when(F.col("split") == "train", date)).alias("train_max"),
                         F.min(F.when(F.col("split") == "test", date)).alias("test_min"))
    return agg.withColumn("passed", F.col("train_max").isNull() | F.col("test_min").isNull()
                          | (F.col("train_max") < F.col("test_min")))
