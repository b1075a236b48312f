"""Jobs over the monthly readings: the panel, aridity columns, station status."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drylands.operators import indices, panel as panel_ops
from drylands.operators.summaries import annual_means, zone_distribution
from drylands.session import table_dir
from drylands.sources.canonical import (load_canonical_csv, scan_canonical, merge_into_store, read_current,
                                        write_canonical_csv)
from drylands.sources.tables import read_table

# The panel in SQL: months 1-12, NaN as NULL, latest load per key with ties
# to the greatest measures (NULL lowest).  Shared by the SQL checks below.
PANEL_SQL = """
WITH obs AS (
  SELECT station, year, month,
         CASE WHEN isnan(temp_avg) THEN NULL ELSE temp_avg END AS temp_avg,
         CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max,
         CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
         CASE WHEN isnan(precip_sum) THEN NULL ELSE precip_sum END AS precip_sum,
         sensor, source, ingested_at
  FROM monthly_obs WHERE month BETWEEN 1 AND 12
), p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station, year, month
      ORDER BY ingested_at DESC, temp_avg DESC NULLS LAST, temp_max DESC NULLS LAST,
               temp_min DESC NULLS LAST, precip_sum DESC NULLS LAST,
               sensor DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM obs) WHERE rn = 1
), a AS (
  SELECT *, (12.0 * precip_sum) / (CASE WHEN temp_avg < -9.5 THEN -9.5 ELSE temp_avg END + 10.0)
            AS de_martonne
  FROM p
), z AS (
  SELECT *, CASE WHEN de_martonne < 5 THEN 'Hyper-arid' WHEN de_martonne < 10 THEN 'Arid'
                 WHEN de_martonne < 20 THEN 'Semi-arid' WHEN de_martonne < 30 THEN 'Sub-humid'
                 WHEN de_martonne >= 30 THEN 'Humid' END AS aridity_zone
  FROM a
)
"""

ARIDITY_INDEX_SQL = PANEL_SQL + "SELECT station, year, month, de_martonne FROM z"

ARIDITY_ZONE_SQL = PANEL_SQL + "SELECT station, year, month, de_martonne, aridity_zone FROM z"

VIABILITY_SQL_EXPR = """CASE
  WHEN {dm} >= 20 THEN {{'status': 'green', 'label': 'Viable',
                         'note': 'Rain-fed wheat is climatically viable.'}}
  WHEN {dm} >= 10 THEN {{'status': 'yellow', 'label': 'Marginal',
                         'note': 'Rain-fed wheat is marginal; irrigation strongly advised.'}}
  ELSE {{'status': 'red', 'label': 'Non-viable',
         'note': 'Rain-fed wheat not climatically viable; irrigation required.'}} END"""

CROP_VIABILITY_SQL = PANEL_SQL + (
    "SELECT station, year, month, de_martonne, "
    + VIABILITY_SQL_EXPR.format(dm="de_martonne") + " AS viability FROM z")

MONTH_ENCODING_SQL = PANEL_SQL + """
SELECT station, year, month, sin(2 * pi() * month / 12) AS month_sin,
       cos(2 * pi() * month / 12) AS month_cos FROM p"""

LATEST_STATUS_SQL = PANEL_SQL + """
SELECT station, year AS latest_year, month AS latest_month, precip_sum AS latest_precip_mm,
       temp_avg AS latest_temp_c, de_martonne AS latest_de_martonne, aridity_zone AS current_zone,
       """ + VIABILITY_SQL_EXPR.format(dm="de_martonne") + """ AS crop_viability
FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY year DESC, month DESC) AS r FROM z)
WHERE r = 1"""

STATION_RECORD_SPAN_SQL = PANEL_SQL + """
, s AS (SELECT station, min(year * 12 + month - 1) AS f, max(year * 12 + month - 1) AS l,
               count(*) AS observed FROM p GROUP BY station)
SELECT station,
       printf('%04d-%02d', f // 12, f % 12 + 1) AS first_month,
       printf('%04d-%02d', l // 12, l % 12 + 1) AS latest_month,
       CAST(l - f + 1 AS INTEGER) AS span_months, observed,
       l - f + 1 - observed AS missing_months,
       printf('%04d-%02d', (l + 1) // 12, (l + 1) % 12 + 1) AS next_month
FROM s"""

STATION_ONE_HOT_SQL = PANEL_SQL + """
, d AS (SELECT DISTINCT station FROM p)
SELECT station, CAST(row_number() OVER (ORDER BY station COLLATE "C") - 1 AS INTEGER) AS position,
       'stn_' || station AS "column", CAST(count(*) OVER () AS INTEGER) AS width
FROM d"""

LABEL_ENCODING_SQL = PANEL_SQL + """
SELECT aridity_zone, CAST(row_number() OVER (ORDER BY aridity_zone COLLATE "C") - 1 AS INTEGER)
       AS label_index, months
FROM (SELECT aridity_zone, count(*) AS months FROM z WHERE aridity_zone IS NOT NULL GROUP BY 1)"""

ANNUAL_MEANS_SQL = PANEL_SQL + """
SELECT station, year, avg(de_martonne) AS dm_mean, count(de_martonne) AS months
FROM z GROUP BY station, year"""

ZONE_DISTRIBUTION_SQL = PANEL_SQL + """
, zones(aridity_zone, rank) AS (VALUES ('Hyper-arid', 1), ('Arid', 2), ('Semi-arid', 3),
                                       ('Sub-humid', 4), ('Humid', 5))
, st AS (SELECT DISTINCT station FROM z WHERE aridity_zone IS NOT NULL)
, c AS (SELECT station, aridity_zone, count(*) AS n FROM z WHERE aridity_zone IS NOT NULL GROUP BY 1, 2)
SELECT st.station, zones.aridity_zone, CAST(zones.rank AS INTEGER) AS rank, coalesce(c.n, 0) AS months
FROM st CROSS JOIN zones LEFT JOIN c ON c.station = st.station AND c.aridity_zone = zones.aridity_zone"""

SCAN_CANONICAL_SQL = """
SELECT station, year, month,
       CASE WHEN isnan(temp_avg) THEN NULL ELSE temp_avg END AS temp_avg,
       CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max,
       CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
       CASE WHEN isnan(precip_sum) THEN NULL ELSE precip_sum END AS precip_sum,
       make_date(year, month, 1) AS date
FROM monthly_obs WHERE month BETWEEN 1 AND 12"""

QUARANTINE_SQL = """
WITH obs AS (
  SELECT station, year, month,
         CASE WHEN isnan(temp_avg) THEN NULL ELSE temp_avg END AS temp_avg,
         CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max,
         CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
         CASE WHEN isnan(precip_sum) THEN NULL ELSE precip_sum END AS precip_sum,
         sensor, source, ingested_at
  FROM monthly_obs
), tagged AS (
  SELECT o.*, CASE WHEN o.month IS NULL OR o.month NOT BETWEEN 1 AND 12 THEN 'bad_month'
                   WHEN s.station IS NULL THEN 'unknown_station' END AS early
  FROM obs o LEFT JOIN (SELECT DISTINCT station FROM stations) s ON o.station = s.station
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY station, year, month, temp_avg, temp_max, temp_min, precip_sum,
                       sensor, source, ingested_at) AS copy_no,
    dense_rank() OVER (PARTITION BY station, year, month
      ORDER BY ingested_at DESC, temp_avg DESC NULLS LAST, temp_max DESC NULLS LAST,
               temp_min DESC NULLS LAST, precip_sum DESC NULLS LAST,
               sensor DESC NULLS LAST, source DESC NULLS LAST) AS version_rank
  FROM tagged WHERE early IS NULL
)
SELECT station, year, month, ingested_at, early AS reason FROM tagged WHERE early IS NOT NULL
UNION ALL
SELECT station, year, month, ingested_at,
       CASE WHEN copy_no > 1 THEN 'repeat' ELSE 'superseded' END AS reason
FROM ranked WHERE copy_no > 1 OR version_rank > 1"""

UPSERT_SQL = PANEL_SQL + """
SELECT station, year, month, temp_avg, temp_max, temp_min, precip_sum, sensor, source, ingested_at
FROM p"""


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.monthly_panel(read_table(spark, data_dir, "monthly_obs"))


def aridity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return indices.with_aridity(panel(spark, data_dir))


def aridity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """De Martonne index for every station month of the panel."""
    return aridity_panel(spark, data_dir).select("station", "year", "month", "de_martonne")


def aridity_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aridity zone of every station month."""
    return aridity_panel(spark, data_dir).select("station", "year", "month", "de_martonne",
                                                 "aridity_zone")


def crop_viability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain-fed wheat traffic light of every station month."""
    return (indices.with_viability(aridity_panel(spark, data_dir))
            .select("station", "year", "month", "de_martonne", "viability"))


def month_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal (sin, cos) encoding of every station month."""
    return (indices.with_month_encoding(panel(spark, data_dir))
            .select("station", "year", "month", "month_sin", "month_cos"))


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's latest month, its measures, aridity index, zone and wheat signal."""
    return indices.latest_status(panel(spark, data_dir))


def station_record_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's observed period and the months missing inside it."""
    return indices.record_span(panel(spark, data_dir))


def station_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station vocabulary used to one-hot encode stations in pooled models."""
    return indices.station_vocabulary(panel(spark, data_dir))


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical class indices of the aridity zones present, with month counts."""
    return indices.zone_vocabulary(aridity_panel(spark, data_dir))


def annual_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean aridity index per station and year."""
    return annual_means(aridity_panel(spark, data_dir))


def zone_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months per aridity zone and station, all five zones shown."""
    return zone_distribution(aridity_panel(spark, data_dir))


def scan_canonical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the canonical table with its declared schema, in station and calendar order.

    Rows with an impossible month are written aside, next to the job's output.
    """
    rejects = table_dir(spark, data_dir, "rejected_months")
    return scan_canonical(spark.read.parquet(f"{data_dir.rstrip('/')}/monthly_obs.parquet"),
                          rejects_path=rejects)


def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected readings and why, written to the table ``quarantine``; the others are written to ``accepted``."""
    obs = read_table(spark, data_dir, "monthly_obs")
    stations = read_table(spark, data_dir, "stations")
    path = table_dir(spark, data_dir, "quarantine")
    panel_ops.quarantine(obs, stations).write.mode("overwrite").parquet(path)
    panel_ops.accepted(obs, stations).write.mode("overwrite").parquet(table_dir(spark, data_dir, "accepted"))
    return spark.read.parquet(path)


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the readings into the stored canonical table, batch by batch as they were loaded."""
    obs = read_table(spark, data_dir, "monthly_obs")
    store = table_dir(spark, data_dir, "canonical_store")
    year = F.year("ingested_at")
    for batch in (year < 2012, (year >= 2012) & (year < 2020), (year >= 2020) | year.isNull()):
        merge_into_store(spark, store, obs.filter(batch))
    return read_current(spark, store)


def canonical_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical monthly table stored as CSV files and loaded back by column name."""
    path = table_dir(spark, data_dir, "canonical_csv")
    write_canonical_csv(scan_canonical(read_table(spark, data_dir, "monthly_obs")), path)
    return load_canonical_csv(spark, path)
