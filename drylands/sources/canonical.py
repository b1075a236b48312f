"""The canonical monthly table on storage: scan, write, and a versioned store.

The store keeps its rows in buckets of stations.  A merge writes only the
buckets it changes, and a list of finished merges says which folder holds each
bucket's current rows, so a half-written merge is never read and can be rerun.
"""

from __future__ import annotations

import csv
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from drylands.functions.aridity import nan_to_null
from drylands.functions.calendar import month_date
from drylands.operators.panel import (KEY, PANEL_COLUMNS, VERSION_ORDER, merge_versions, monthly_panel,
                                      valid_month)
from drylands.session import checkpoint_dir
from drylands.sources.tables import CANONICAL_COLUMNS, CANONICAL_MEASURES, SCHEMAS, conform

# Parts of a store that are written as a whole; the list of merges has a row for each part written.
BUCKETS = 64
MERGES = "merge long, bucket int, folder string"

SCAN_COLUMNS = [*CANONICAL_COLUMNS, "date"]


def scan_canonical(raw: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """Canonical rows with a declared schema, NaN as NULL, a month ``date``,
    sorted by station and date.

    Fails when any of the seven canonical columns is absent.  Rows whose
    month is not 1 to 12 are set aside (written to ``rejects_path`` when
    given) rather than returned; repeated rows and keys stay.
    """
    missing = [c for c in CANONICAL_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"canonical table lacks columns: {', '.join(missing)}")
    typed = raw.select(
        F.col("station").cast("string").alias("station"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in CANONICAL_MEASURES])
    if rejects_path is not None:
        typed.filter(~valid_month(F.col("month"))).write.mode("overwrite").parquet(rejects_path)
    good = typed.filter(valid_month(F.col("month")))
    return (good.withColumn("date", month_date(F.col("year"), F.col("month")))
            .orderBy("station", "date"))


def write_canonical(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a canonical table, clustered by station and sorted by month.

    Range partitioning by station keeps each station's rows together in a
    few files, so per-station readers prune row groups by min/max statistics.
    """
    (df.repartitionByRange("station")
     .sortWithinPartitions("station", "year", "month")
     .write.mode("overwrite").format(fmt).option("header", "true").save(path))


# Text that survives a round trip: NULL is an empty field, an empty text a quoted one,
# quotes are doubled, and spaces and line breaks stay.
CSV_OPTIONS = {"quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE = {**CSV_OPTIONS, "header": "true", "nullValue": "", "emptyValue": '""'}
# The reader marks an empty field with its null text, which no real field may equal.
CSV_READ = {**CSV_OPTIONS, "header": "true", "multiLine": "true", "nullValue": "\0", "emptyValue": ""}
CSV_ROWS_PER_FILE = 1_000_000


def write_canonical_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV file set with a header in each file.

    A file whose fields may hold line breaks is read by one task, so files are kept small.
    """
    (df.select(*CANONICAL_COLUMNS).write.mode("overwrite").options(**CSV_WRITE)
     .option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path))


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a CSV file set by their header; an empty file has an empty one."""
    text = spark.read.text(path)
    lines = text.select("value", F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"))
    first = lines.filter(F.col("start") == 0).groupBy("file").agg(F.min_by("value", "line").alias("header"))
    files: dict[tuple[str, ...], list[str]] = {}
    for r in first.collect():
        header = next(csv.reader([r.header.removeprefix("\ufeff")]))
        if r.header.count('"') % 2:  # a name with a line break in it
            header = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(unquote(r.file)).first()
        files.setdefault(tuple(header), []).append(unquote(r.file))
    place = lambda uri: re.sub(r"^file:/+", "/", unquote(uri))  # both forms of a local file's address occur
    empty = {place(f) for f in text.inputFiles()} - {place(f) for own in files.values() for f in own}
    return files | ({(): sorted(empty)} if empty else {})


def load_canonical_csv(spark: SparkSession, path: str) -> DataFrame:
    """Canonical rows of a CSV file set with their month ``date``, by station and date.

    Columns are found by name in each file, whatever their order and whatever
    else the file holds.  A file without one of the canonical columns fails the job.
    """
    types = {f.name: f.dataType for f in SCHEMAS["monthly_obs"].fields}
    loaded = spark.createDataFrame([], T.StructType([T.StructField(c, types[c]) for c in CANONICAL_COLUMNS]))
    for header, files in csv_headers(spark, path).items():
        missing = [c for c in CANONICAL_COLUMNS if c not in header]
        if missing:
            raise ValueError(f"{files[0]} lacks columns: {', '.join(missing)}")
        at = {c: header.index(c) for c in CANONICAL_COLUMNS}
        schema = T.StructType([T.StructField(f"c{i}", types[c] if at.get(c) == i else T.StringType())
                               for i, c in enumerate(header)])
        rows = (spark.read.schema(schema).options(**CSV_READ).csv(files))
        loaded = loaded.unionByName(rows.select(*[F.col(f"c{i}").alias(c) for c, i in at.items()]))
    return loaded.withColumn("date", month_date(F.col("year"), F.col("month"))).orderBy("station", "date")


def station_bucket() -> Column:
    return F.pmod(F.xxhash64("station"), F.lit(BUCKETS)).cast("int")


def current_parts(spark: SparkSession, store: str) -> dict[int, str]:
    """The folder of each bucket's current rows: the one that the last finished merge named."""
    try:
        merges = spark.read.schema(MERGES).parquet(f"{store.rstrip('/')}/merges")
        last = merges.groupBy("bucket").agg(F.max_by("folder", "merge").alias("folder")).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = []
    return {r.bucket: r.folder for r in last}


def read_current(spark: SparkSession, store: str, buckets: list[int] | None = None) -> DataFrame:
    """The current canonical table of a store, or only some of its buckets."""
    folders = [f for b, f in current_parts(spark, store).items() if buckets is None or b in buckets]
    schema = T.StructType([f for c in PANEL_COLUMNS for f in SCHEMAS["monthly_obs"].fields if f.name == c])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{store.rstrip('/')}/{f}" for f in folders])


def merge_into_store(spark: SparkSession, store: str, batch: DataFrame) -> list[int]:
    """Merge a batch of readings into the store; return the buckets that were written anew.

    One row per (station, year, month) survives: the latest ``ingested_at``, ties
    to the greatest measures.  Stations are dealt to buckets by a hash, and only
    buckets in which the batch adds or changes a row are written, each to a new
    folder.  One small file then names the new folders, so readers see all of a
    merge or nothing, and a merge that broke off can be run again.  Merging the
    same batch twice writes nothing.  One merge runs at a time.
    """
    checkpoint_dir(spark)
    incoming = monthly_panel(conform(batch, SCHEMAS["monthly_obs"])).withColumn("bucket", station_bucket()).checkpoint()
    version = F.struct(*VERSION_ORDER)
    reached = [r.bucket for r in incoming.select("bucket").distinct().collect()]  # BUCKETS at most
    stored = read_current(spark, store, reached)
    news = incoming.select(*KEY, "bucket", version.alias("new")).join(stored.select(*KEY, version.alias("old")), KEY, "left")
    changed = sorted(r.bucket for r in news.filter(
        F.col("old").isNull() | (F.col("new") > F.col("old"))).select("bucket").distinct().collect())
    if not changed:
        return []
    merged = merge_versions(read_current(spark, store, changed), incoming.filter(F.col("bucket").isin(changed))).withColumn("bucket", station_bucket())
    folder = f"rows/{uuid.uuid4().hex}"
    (merged.repartitionByRange("bucket", "station").sortWithinPartitions("bucket", "station", "year", "month")
     .write.partitionBy("bucket").parquet(f"{store.rstrip('/')}/{folder}"))
    last = spark.read.schema(MERGES).parquet(f"{store.rstrip('/')}/merges").agg(F.max("merge")).first()[0] if current_parts(
        spark, store) else 0
    spark.createDataFrame([(last + 1, b, f"{folder}/bucket={b}") for b in changed], MERGES).coalesce(1).write.mode(
        "append").parquet(f"{store.rstrip('/')}/merges")
    return changed
