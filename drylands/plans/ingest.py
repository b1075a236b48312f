"""Ingest jobs: delivered station files to the canonical table, then cleaning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession


from drylands.operators.cleaning import clean_pipeline
from drylands.session import checkpoint_dir, table_dir
from drylands.sources import station_files as sf
from drylands.sources.canonical import write_canonical
from drylands.sources.tables import CANONICAL_COLUMNS, read_table
from drylands.sources.workbooks import decode_files, read_folder

log = logging.getLogger(__name__)

_ALIAS_VALUES = ",\n    ".join(f"('{c}', '{a}', {i})" for c, names in sf.ALIASES.items()
                               for i, a in enumerate(names))
_CANON_VALUES = ", ".join(f"('{c}', {i})" for i, c in enumerate(sf.CANONICAL_FIELDS))

_MAPPING_SQL = f"""
WITH aliases(canonical, alias, priority) AS (VALUES
    {_ALIAS_VALUES}),
canon(canonical, o) AS (VALUES {_CANON_VALUES}),
cells AS (SELECT file_id, unnest(header) AS raw, generate_subscripts(header, 1) AS pos
          FROM station_files),
normed AS (SELECT *, replace(lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS n
           FROM cells),
matched AS (SELECT file_id, canonical, raw, pos,
                   row_number() OVER (PARTITION BY file_id, canonical ORDER BY priority, pos) AS r
            FROM normed JOIN aliases ON n = alias),
mapping AS (SELECT f.file_id, canon.canonical, canon.o, m.raw AS source_header,
                   CAST(m.pos AS INTEGER) AS position
            FROM station_files f CROSS JOIN canon
            LEFT JOIN matched m ON m.file_id = f.file_id AND m.canonical = canon.canonical AND m.r = 1),
codes AS (SELECT DISTINCT station FROM stations),
owners AS (SELECT f.file_id, f.file_name, c.station FROM station_files f
           JOIN codes c ON starts_with(f.file_name, c.station)),
picks AS (SELECT station,
            arg_min(file_id, (file_name, file_id)) FILTER (WHERE contains(file_name, '.xls')) AS x,
            arg_min(file_id, (file_name, file_id)) FILTER (WHERE ends_with(file_name, '.csv')) AS c
          FROM owners GROUP BY station),
chosen AS (SELECT station, coalesce(x, c) AS file_id FROM picks WHERE coalesce(x, c) IS NOT NULL),
absent AS (SELECT file_id, string_agg(canonical, ',' ORDER BY o) FILTER (WHERE position IS NULL) AS missing
           FROM mapping GROUP BY file_id)
"""

HARMONIZE_COLUMNS_SQL = _MAPPING_SQL + """
SELECT file_id, canonical, source_header, position FROM mapping"""

REJECT_STATION_FILES_SQL = _MAPPING_SQL + """
, longest AS (SELECT file_id, arg_max(station, length(station)) AS station FROM owners GROUP BY file_id)
, st AS (
  SELECT f.file_id, f.file_name, l.station,
    CASE WHEN l.station IS NULL THEN 'no_station'
         WHEN NOT contains(f.file_name, '.xls') AND NOT ends_with(f.file_name, '.csv') THEN 'unsupported'
         WHEN ch.file_id IS NULL OR ch.file_id <> f.file_id THEN 'not_chosen'
         WHEN a.missing IS NOT NULL THEN 'missing_columns'
         ELSE 'loaded' END AS status,
    a.missing
  FROM station_files f LEFT JOIN longest l ON f.file_id = l.file_id
  LEFT JOIN chosen ch ON ch.station = l.station
  LEFT JOIN absent a ON a.file_id = f.file_id)
SELECT file_id, file_name, station, status, CASE WHEN status = 'missing_columns' THEN missing END AS missing
FROM st"""

INGEST_STATION_FILES_SQL = _MAPPING_SQL + """
, pos AS (SELECT file_id,
    max(CASE WHEN canonical = 'year' THEN position END) AS py,
    max(CASE WHEN canonical = 'month' THEN position END) AS pm,
    max(CASE WHEN canonical = 'temp_avg' THEN position END) AS pa,
    max(CASE WHEN canonical = 'temp_max' THEN position END) AS px,
    max(CASE WHEN canonical = 'temp_min' THEN position END) AS pn,
    max(CASE WHEN canonical = 'precip_sum' THEN position END) AS pp
  FROM mapping GROUP BY file_id)
, plan AS (SELECT ch.station, pos.* FROM chosen ch JOIN pos ON ch.file_id = pos.file_id
           WHERE py IS NOT NULL AND pm IS NOT NULL AND pa IS NOT NULL AND px IS NOT NULL
             AND pn IS NOT NULL AND pp IS NOT NULL)
, cellv AS (SELECT plan.station, trim(cells[py]) AS y, trim(cells[pm]) AS m,
                   trim(cells[pa]) AS a, trim(cells[px]) AS x, trim(cells[pn]) AS n, trim(cells[pp]) AS p
            FROM sheet_rows r JOIN plan ON r.file_id = plan.file_id)
SELECT station, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
  CASE WHEN isnan(TRY_CAST(a AS DOUBLE)) THEN NULL ELSE TRY_CAST(a AS DOUBLE) END AS temp_avg,
  CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END AS temp_max,
  CASE WHEN isnan(TRY_CAST(n AS DOUBLE)) THEN NULL ELSE TRY_CAST(n AS DOUBLE) END AS temp_min,
  CASE WHEN isnan(TRY_CAST(p AS DOUBLE)) THEN NULL ELSE TRY_CAST(p AS DOUBLE) END AS precip_sum
FROM cellv WHERE regexp_matches(y, '^[0-9]+$') AND regexp_matches(m, '^[0-9]+$')"""


def harmonize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw header feeds each canonical column of every delivered file."""
    return sf.harmonize_columns(read_table(spark, data_dir, "station_files"))


def reject_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each delivered file was read, and if not, why."""
    return sf.file_status(read_table(spark, data_dir, "station_files"),
                          read_table(spark, data_dir, "stations"))


def store_ingested(spark: SparkSession, rows: DataFrame, skipped: DataFrame, canonical_path: str) -> DataFrame:
    """Write the uncleaned canonical table and read it back.

    Files that were skipped are logged and written beside the table; the job
    fails when no station yields a row.
    """
    report = canonical_path.rstrip("/") + "_skipped_files"
    skipped.write.mode("overwrite").parquet(report)
    n_skipped = spark.read.parquet(report).count()
    if n_skipped:
        log.warning("%d station files skipped, see %s", n_skipped, report)
    write_canonical(rows.select(*CANONICAL_COLUMNS), canonical_path)
    stored = spark.read.parquet(canonical_path)
    if stored.isEmpty():
        raise ValueError("no station file yielded canonical rows")
    return stored


def ingest_files(spark: SparkSession, data_dir: str, canonical_path: str) -> DataFrame:
    """The uncleaned canonical table from the delivered files' decoded rows."""
    rows, skipped = sf.ingest_rows(read_table(spark, data_dir, "station_files"),
                                   read_table(spark, data_dir, "stations"),
                                   read_table(spark, data_dir, "sheet_rows"))
    return store_ingested(spark, rows, skipped, canonical_path)


def decode_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and cell texts of every delivered file, or why it can't be decoded."""
    files = read_table(spark, data_dir, "raw_files")
    return decode_files(files).join(files.select("file_id", "file_name"), "file_id")


def ingest_raw_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Whole files, from the table ``raw_files`` or from ``folder``, to the uncleaned canonical table."""
    files = read_folder(spark, folder) if folder else read_table(spark, data_dir, "raw_files")
    rows, skipped = sf.ingest_contents(files, read_table(spark, data_dir, "stations"))
    path = table_dir(spark, data_dir, "canonical")
    return store_ingested(spark, rows, skipped, path).orderBy("station", "year", "month")


def stitch_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All files of each station's sensors as one gapless monthly series, written and read back."""
    series = sf.stitch_files(*(read_table(spark, data_dir, t) for t in ("station_files", "stations", "sheet_rows")))
    path = table_dir(spark, data_dir, "stitched")
    series.sortWithinPartitions("station", "year", "month").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files to the uncleaned canonical table, sorted by station and month."""
    path = table_dir(spark, data_dir, "canonical")
    return ingest_files(spark, data_dir, path).orderBy("station", "year", "month")


def ingest_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ingest job: files to canonical rows, then impute, clip and flag, and
    overwrite the canonical table with the cleaned rows."""
    path = table_dir(spark, data_dir, "canonical")
    raw = ingest_files(spark, data_dir, path)
    checkpoint_dir(spark)
    # The cleaned rows are materialised in the checkpoint folder first, so
    # overwriting the table they were computed from is safe.
    cleaned = clean_pipeline(raw).checkpoint(eager=True)
    write_canonical(cleaned, path)
    return spark.read.parquet(path)



