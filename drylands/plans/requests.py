"""Jobs over the API request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drylands.operators.requests import validate_requests as validate
from drylands.sources.tables import read_table

VALIDATE_REQUESTS_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS k FROM requests)
           WHERE k = 1)
, j AS (SELECT r.*, s.station IS NOT NULL AS known,
          coalesce(r.horizon_months, 12) AS h, coalesce(r.alpha, 0.1) AS a, coalesce(r.top_k, 8) AS tk,
          r.target_month IS NOT NULL AND r.target_month <> '' AS has_t,
          regexp_matches(r.target_month, '^[0-9]+-[0-9]+$') AS parsed
        FROM r LEFT JOIN (SELECT DISTINCT station FROM stations) s ON r.station = s.station)
, p AS (SELECT *,
          CASE WHEN has_t AND parsed THEN TRY_CAST(regexp_extract(target_month, '^([0-9]+)-([0-9]+)$', 1) AS INTEGER) END AS ty,
          CASE WHEN has_t AND parsed THEN TRY_CAST(regexp_extract(target_month, '^([0-9]+)-([0-9]+)$', 2) AS INTEGER) END AS tm
        FROM j)
, c AS (SELECT *,
    CASE
      WHEN NOT (endpoint = 'stations' OR known) THEN 'station'
      WHEN endpoint = 'predict' AND NOT (h BETWEEN 1 AND 60) THEN 'horizon_months'
      WHEN endpoint = 'predict' AND (isnan(a) OR NOT (a BETWEEN 0.01 AND 0.5)) THEN 'alpha'
      WHEN endpoint = 'classify' AND NOT coalesce(year BETWEEN 1990 AND 2100, false) THEN 'year'
      WHEN endpoint = 'classify' AND NOT coalesce(month BETWEEN 1 AND 12, false) THEN 'month'
      WHEN endpoint = 'explain' AND NOT (tk BETWEEN 1 AND 20) THEN 'top_k'
      WHEN endpoint = 'viability' AND has_t
           AND NOT coalesce(parsed AND ty IS NOT NULL AND tm BETWEEN 1 AND 12, false) THEN 'target_month'
    END AS reason
  FROM p)
SELECT request_id, endpoint, CASE WHEN endpoint <> 'stations' THEN station END AS station,
  CASE WHEN endpoint = 'predict' THEN h END AS horizon_months,
  CASE WHEN endpoint = 'predict' THEN a END AS alpha,
  CASE WHEN endpoint = 'classify' THEN year END AS year,
  CASE WHEN endpoint = 'classify' THEN month END AS month,
  CASE WHEN endpoint = 'explain' THEN tk END AS top_k,
  CASE WHEN endpoint = 'viability' THEN ty END AS target_year,
  CASE WHEN endpoint = 'viability' THEN tm END AS target_mon,
  reason IS NULL AS valid, reason
FROM c"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct logged request with defaults, validity and the first failing rule."""
    return validate(read_table(spark, data_dir, "requests"), read_table(spark, data_dir, "stations"))
