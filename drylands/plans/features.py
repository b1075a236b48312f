"""Jobs: cleaning, time windows, drought index, the feature table and its views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drylands.operators import cleaning, drought, features as feat, windows
from drylands.operators.indices import with_aridity
from drylands.operators.summaries import annual_means, target_correlations, trend_test
from drylands.plans.observations import PANEL_SQL, panel
from drylands.session import table_dir

MEASURES = ["temp_avg", "temp_max", "temp_min", "precip_sum"]


def _median_fill_sql() -> str:
    s1 = ",\n  ".join(f"coalesce({c}, median({c}) OVER (PARTITION BY station, month)) AS {c}_1"
                      for c in MEASURES)
    s2 = ",\n  ".join(f"coalesce({c}_1, median({c}_1) OVER (PARTITION BY station)) AS {c}_2"
                      for c in MEASURES)
    g = ", ".join(f"median({c}_2) AS {c}_g" for c in MEASURES)
    return f"""
, f1 AS (SELECT *, {s1} FROM p)
, f2 AS (SELECT *, {s2} FROM f1)
, g AS (SELECT {g} FROM f2)
, filled AS (
  SELECT station, year, month,
         {", ".join(f"coalesce({c}_2, g.{c}_g) AS {c}" for c in MEASURES)},
         {", ".join(f"{c} IS NULL AS imputed_{c}" for c in MEASURES)}
  FROM f2, g)
"""


IMPUTE_CLIMATOLOGY_SQL = PANEL_SQL + _median_fill_sql() + """
SELECT * FROM filled"""

FLAG_OUTLIERS_SQL = PANEL_SQL + """
, q AS (SELECT *,
  quantile_cont(precip_sum, 0.25) OVER (PARTITION BY station) AS p1,
  quantile_cont(precip_sum, 0.75) OVER (PARTITION BY station) AS p3,
  quantile_cont(temp_avg, 0.25) OVER (PARTITION BY station) AS t1,
  quantile_cont(temp_avg, 0.75) OVER (PARTITION BY station) AS t3 FROM p)
SELECT station, year, month,
  coalesce(precip_sum < p1 - 3 * (p3 - p1) OR precip_sum > p3 + 3 * (p3 - p1), false) AS outlier_precip_sum,
  coalesce(temp_avg < t1 - 3 * (t3 - t1) OR temp_avg > t3 + 3 * (t3 - t1), false) AS outlier_temp_avg
FROM q"""

CLEAN_OBSERVATIONS_SQL = PANEL_SQL + _median_fill_sql() + """
, clipped AS (
  SELECT station, year, month,
    CASE WHEN temp_avg < -15 THEN -15 WHEN temp_avg > 40 THEN 40 ELSE temp_avg END AS temp_avg,
    CASE WHEN temp_max < -10 THEN -10 WHEN temp_max > 50 THEN 50 ELSE temp_max END AS temp_max,
    CASE WHEN temp_min < -25 THEN -25 WHEN temp_min > 35 THEN 35 ELSE temp_min END AS temp_min,
    CASE WHEN precip_sum < 0 THEN 0 WHEN precip_sum > 500 THEN 500 ELSE precip_sum END AS precip_sum,
    imputed_temp_avg, imputed_temp_max, imputed_temp_min, imputed_precip_sum
  FROM filled)
, q AS (SELECT *,
  quantile_cont(precip_sum, 0.25) OVER (PARTITION BY station) AS p1,
  quantile_cont(precip_sum, 0.75) OVER (PARTITION BY station) AS p3,
  quantile_cont(temp_avg, 0.25) OVER (PARTITION BY station) AS t1,
  quantile_cont(temp_avg, 0.75) OVER (PARTITION BY station) AS t3 FROM clipped)
SELECT station, year, month, temp_avg, temp_max, temp_min, precip_sum,
  imputed_temp_avg, imputed_temp_max, imputed_temp_min, imputed_precip_sum,
  coalesce(precip_sum < p1 - 3 * (p3 - p1) OR precip_sum > p3 + 3 * (p3 - p1), false) AS outlier_precip_sum,
  coalesce(temp_avg < t1 - 3 * (t3 - t1) OR temp_avg > t3 + 3 * (t3 - t1), false) AS outlier_temp_avg
FROM q"""

_W = "OVER (PARTITION BY station ORDER BY year, month"

LAG_FEATURES_SQL = PANEL_SQL + f"""
SELECT station, year, month,
  lag(de_martonne, 1) {_W}) AS dm_lag1, lag(de_martonne, 2) {_W}) AS dm_lag2,
  lag(de_martonne, 3) {_W}) AS dm_lag3, lag(precip_sum, 1) {_W}) AS precip_lag1,
  lag(temp_avg, 1) {_W}) AS temp_lag1
FROM z"""

TRAILING_MEANS_SQL = PANEL_SQL + f"""
SELECT station, year, month,
  avg(precip_sum) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS precip_roll3,
  avg(precip_sum) {_W} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS precip_roll6,
  avg(precip_sum) {_W} ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS precip_roll12,
  avg(de_martonne) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS dm_roll3,
  avg(de_martonne) {_W} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS dm_roll6,
  avg(temp_avg) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS temp_roll3
FROM z"""

_TOTALS = ",\n  ".join(
    f"CASE WHEN count(precip_sum) {_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) = {n} "
    f"THEN sum(precip_sum) {_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) END AS precip_total{n}"
    for n in (3, 6, 12))

ROLLING_PRECIP_TOTAL_SQL = PANEL_SQL + f"""
SELECT station, year, month,
  {_TOTALS}
FROM z"""

# Which SPI values exist: a total, at least n + 1 totals at the station, and
# a gamma fit (five or more equal positive totals have none).
_SPI_PRESENCE = PANEL_SQL + f"""
, t AS (SELECT *, {_TOTALS} FROM z)
, s AS (SELECT *,
  {", ".join(f'''count(precip_total{n}) OVER (PARTITION BY station) AS nt{n},
  count(CASE WHEN precip_total{n} > 0 THEN 1 END) OVER (PARTITION BY station) AS np{n},
  min(CASE WHEN precip_total{n} > 0 THEN precip_total{n} END) OVER (PARTITION BY station) AS mn{n},
  max(CASE WHEN precip_total{n} > 0 THEN precip_total{n} END) OVER (PARTITION BY station) AS mx{n}'''
            for n in (3, 6, 12))}
  FROM t)
, h AS (SELECT *,
  {", ".join(f"precip_total{n} IS NOT NULL AND nt{n} >= {n + 1} AND NOT (np{n} >= 5 AND mn{n} = mx{n}) AS has{n}"
             for n in (3, 6, 12))}
  FROM s)
, f AS (SELECT station, year, month, de_martonne, aridity_zone, precip_sum, temp_avg, temp_max, temp_min,
  lag(de_martonne, 1) {_W}) AS dm_lag1, lag(de_martonne, 2) {_W}) AS dm_lag2,
  lag(de_martonne, 3) {_W}) AS dm_lag3, lag(precip_sum, 1) {_W}) AS precip_lag1,
  lag(temp_avg, 1) {_W}) AS temp_lag1,
  avg(precip_sum) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS precip_roll3,
  avg(precip_sum) {_W} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS precip_roll6,
  avg(precip_sum) {_W} ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS precip_roll12,
  avg(de_martonne) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS dm_roll3,
  avg(de_martonne) {_W} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS dm_roll6,
  avg(temp_avg) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS temp_roll3,
  has3, has6, has12,
  coalesce(lag(has3, 1) {_W}), false) AS has3_lag1, coalesce(lag(has6, 1) {_W}), false) AS has6_lag1
  FROM h)
, r AS (SELECT * FROM f WHERE de_martonne IS NOT NULL AND dm_lag1 IS NOT NULL AND precip_roll3 IS NOT NULL)
"""

COMPLETE_ROWS_SQL = _SPI_PRESENCE + """
SELECT station, year, month, true AS trainable,
  dm_lag2 IS NOT NULL AND dm_lag3 IS NOT NULL AND precip_lag1 IS NOT NULL AND temp_lag1 IS NOT NULL
  AND precip_roll6 IS NOT NULL AND precip_roll12 IS NOT NULL AND dm_roll3 IS NOT NULL
  AND dm_roll6 IS NOT NULL AND temp_roll3 IS NOT NULL AND has3_lag1 AND has6_lag1 AS complete_forecast,
  precip_sum IS NOT NULL AND temp_avg IS NOT NULL AND temp_max IS NOT NULL AND temp_min IS NOT NULL
  AND dm_lag2 IS NOT NULL AND dm_lag3 IS NOT NULL AND precip_lag1 IS NOT NULL AND temp_lag1 IS NOT NULL
  AND precip_roll6 IS NOT NULL AND precip_roll12 IS NOT NULL AND dm_roll3 IS NOT NULL
  AND dm_roll6 IS NOT NULL AND temp_roll3 IS NOT NULL AND has3 AND has6 AND has12 AS complete_nowcast
FROM r"""

TEMPORAL_SPLIT_SQL = _SPI_PRESENCE + """
SELECT station, year, month,
  CASE WHEN make_date(year, month, 1) <= DATE '2021-12-31' THEN 'train'
       WHEN make_date(year, month, 1) <= DATE '2022-12-31' THEN 'validation' ELSE 'test' END AS split
FROM r"""

LEAKAGE_CHECK_SQL = TEMPORAL_SPLIT_SQL.replace("SELECT station, year, month,\n  CASE", ", sp AS (SELECT station, year, month,\n  CASE", 1) + """)
SELECT max(CASE WHEN split = 'train' THEN make_date(year, month, 1) END) AS train_max,
       min(CASE WHEN split = 'test' THEN make_date(year, month, 1) END) AS test_min,
       coalesce(max(CASE WHEN split = 'train' THEN make_date(year, month, 1) END)
                < min(CASE WHEN split = 'test' THEN make_date(year, month, 1) END), true) AS passed
FROM sp"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table computed lazily from the panel."""
    return feat.build_features(panel(spark, data_dir))


def impute_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing measures filled from station-month, station, then all-rows medians."""
    p = cleaning.add_imputation_flags(panel(spark, data_dir))
    return cleaning.impute_climatology(p).select(
        "station", "year", "month", *MEASURES, *[f"imputed_{c}" for c in MEASURES])


def flag_outliers_iqr(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Station IQR outlier flags for precipitation and mean temperature."""
    return cleaning.flag_outliers_iqr(panel(spark, data_dir), k=k).select(
        "station", "year", "month", "outlier_precip_sum", "outlier_temp_avg")


def _write_and_read(spark: SparkSession, df: DataFrame, data_dir: str, name: str) -> DataFrame:
    path = table_dir(spark, data_dir, name)
    df.sortWithinPartitions("station", "year", "month").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel, written as the cleaned canonical table and read back."""
    return _write_and_read(spark, cleaning.clean_pipeline(panel(spark, data_dir)), data_dir, "cleaned")


def approx_clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with approximate medians and quartiles (bounded-memory sketches)."""
    return cleaning.clean_pipeline(panel(spark, data_dir), exact=False)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = windows.lag_features(with_aridity(panel(spark, data_dir)))
    return df.select("station", "year", "month", *[n for n, _, _ in windows.LAG_SPECS])


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    df = windows.trailing_means(with_aridity(panel(spark, data_dir)))
    return df.select("station", "year", "month", *[n for n, _, _ in windows.TRAILING_SPECS])


def rolling_precip_total(spark: SparkSession, data_dir: str) -> DataFrame:
    df = windows.rolling_totals(panel(spark, data_dir))
    return df.select("station", "year", "month", "precip_total3", "precip_total6", "precip_total12")


def gamma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamma shape and scale of positive precipitation totals per station and window."""
    return drought.gamma_fit(windows.rolling_totals(panel(spark, data_dir)))


def spi(spark: SparkSession, data_dir: str) -> DataFrame:
    """SPI at 3, 6 and 12 months and last month's 3- and 6-month values."""
    df = drought.add_spi(windows.rolling_totals(windows.by_station(panel(spark, data_dir))))
    return df.select("station", "year", "month", "spi3", "spi6", "spi12", "spi3_lag1", "spi6_lag1")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, store it clustered by station, and read it back."""
    return _write_and_read(spark, feature_table(spark, data_dir), data_dir, "features")


def leak_free_features(spark: SparkSession, data_dir: str, fit_until: dt.date = feat.TRAIN_END) -> DataFrame:
    """The feature table of the cleaned readings, with every fitted statistic (fill
    medians and drought-index fits) learned only from months up to ``fit_until``."""
    fit_rows = feat.month_until(fit_until)
    filled = cleaning.clip_bounds(cleaning.impute_climatology(panel(spark, data_dir), fit_rows=fit_rows))
    return _write_and_read(spark, feat.build_features(filled, fit_rows), data_dir, "leak_free_features")


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.complete_rows(feature_table(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_matrix(feature_table(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.trainable(feature_table(spark, data_dir))
    return feat.temporal_split(rows).select("station", "year", "month", "split")


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest train month before earliest test month; raises when not."""
    result = feat.leakage_check(temporal_split(spark, data_dir))
    row = result.first()
    if row is not None and row["passed"] is False:
        raise ValueError(f"training month {row['train_max']} is not before test month {row['test_min']}")
    return result


def target_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_correlations(feature_table(spark, data_dir))


def trend_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_test(annual_means(with_aridity(panel(spark, data_dir))))
