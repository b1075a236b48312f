"""Streaming upsert, latest status and request validation.

Each job keeps its state in Structured Streaming's state store and its
progress in a checkpoint folder.  Sinks are idempotent per micro-batch
(a replayed batch overwrites its own output), so a stop and restart at any
point neither loses nor double counts rows.  No watermark is used: a
correction loaded years late must still replace the older version, so
state holds one row per key (bounded by the number of keys, not of rows).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drylands.functions.aridity import aridity_zone, crop_viability, de_martonne
from drylands.operators.panel import KEY, PANEL_COLUMNS, VERSION_ORDER, latest_versions, \
    normalize_measures, valid_month
from drylands.operators.requests import OUTPUT_COLUMNS, validation_columns
from drylands.session import local_path, output_dir
from drylands.sources.tables import SCHEMAS, read_table, table_path

STATUS_COLUMNS = ["station", "latest_year", "latest_month", "latest_precip_mm", "latest_temp_c",
                  "latest_de_martonne", "current_zone", "crop_viability"]


def _batch_writer(root: str):
    """A foreachBatch sink writing each micro-batch to its own partition.

    A replayed batch id overwrites the same partition, which makes the sink
    idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")
    return write


def _run_available(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_reader(spark: SparkSession, source: str, schema, max_files: int | None):
    """A streaming Parquet reader over a folder, or over one file of a folder.

    A file source watches folders; a single-file table is read by watching
    its folder with a file-name filter.
    """
    import os
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = local_path(source)
    if local is not None and os.path.isfile(local):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def read_changes(spark: SparkSession, root: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- upsert

def upsert_stream(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the streaming upsert of readings in ``source`` into ``root``.

    The winning version per key is a streaming ``max`` aggregate in update
    mode: each micro-batch emits only keys whose winner changed, and the
    current table is the latest change per key.  Rows with an impossible
    month are set aside in their own folder.
    """
    rows = stream_reader(spark, source, SCHEMAS["monthly_obs"], max_files)
    rejects = rows.filter(~valid_month(F.col("month")))
    _run_available(rejects.writeStream.foreachBatch(_batch_writer(root + "/rejected")),
                   root + "/_checkpoints/rejected")
    good = normalize_measures(rows.filter(valid_month(F.col("month"))))
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    winners = good.groupBy(*KEY).agg(F.max(version).alias("v"))
    changes = winners.select(*KEY, *[F.col("v")[c].alias(c) for c in VERSION_ORDER])
    _run_available(changes.writeStream.outputMode("update").foreachBatch(_batch_writer(root + "/changes")),
                   root + "/_checkpoints/changes")
    return current_upserted(spark, root)


def current_upserted(spark: SparkSession, root: str) -> DataFrame:
    schema = SCHEMAS["monthly_obs"]
    changes = read_changes(spark, root + "/changes", schema)
    return latest_versions(changes.select(*PANEL_COLUMNS))


def stream_upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into a fresh canonical table, then restart the stream
    from its checkpoint to show that nothing is lost or counted twice."""
    root = output_dir(spark, "stream_upsert", uuid.uuid4().hex)
    source = table_path(data_dir, "monthly_obs")
    upsert_stream(spark, source, root)
    return upsert_stream(spark, source, root)


# ---------------------------------------------------------------- latest status

def status_stream(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Each station's latest month after corrections, kept by a streaming ``max``.

    The struct compares (year, month) first, then the version order, so a
    late row for an older month never displaces a newer month while a
    correction of the latest month replaces it.
    """
    rows = normalize_measures(stream_reader(spark, source, SCHEMAS["monthly_obs"], max_files)
                              .filter(valid_month(F.col("month"))))
    order = F.struct("year", "month", *[F.col(c) for c in VERSION_ORDER])
    latest = rows.groupBy("station").agg(F.max(order).alias("v"))
    changes = latest.select("station", *[F.col("v")[c].alias(c) for c in ["year", "month", *VERSION_ORDER]])
    _run_available(changes.writeStream.outputMode("update").foreachBatch(_batch_writer(root + "/changes")),
                   root + "/_checkpoints/changes")
    return current_status(spark, root)


def current_status(spark: SparkSession, root: str) -> DataFrame:
    changes = read_changes(spark, root + "/changes", SCHEMAS["monthly_obs"])
    order = F.struct("year", "month", *[F.col(c) for c in VERSION_ORDER])
    best = changes.groupBy("station").agg(F.max(order).alias("v"))
    dm = de_martonne(F.col("v.precip_sum"), F.col("v.temp_avg"))
    return best.select(
        "station", F.col("v.year").alias("latest_year"), F.col("v.month").alias("latest_month"),
        F.col("v.precip_sum").alias("latest_precip_mm"), F.col("v.temp_avg").alias("latest_temp_c"),
        dm.alias("latest_de_martonne"), aridity_zone(dm).alias("current_zone"),
        crop_viability(dm).alias("crop_viability"))


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest aridity status per station from the streamed readings (run, then resumed)."""
    root = output_dir(spark, "stream_status", uuid.uuid4().hex)
    source = table_path(data_dir, "monthly_obs")
    status_stream(spark, source, root)
    return status_stream(spark, source, root)


# ---------------------------------------------------------------- requests

def validation_stream(spark: SparkSession, source: str, stations: DataFrame, root: str,
                      max_files: int | None = None) -> DataFrame:
    """Validate streamed request lines; a repeated request id, however late, is dropped.

    The set of seen ids is the stream's deduplication state; the registry
    is a static table joined to every micro-batch.  The file sink commits
    each batch exactly once through its log.
    """
    lines = stream_reader(spark, source, SCHEMAS["requests"], max_files).dropDuplicates(["request_id"])
    codes = stations.select(F.col("station").alias("_code")).distinct()
    joined = lines.join(codes, lines["station"] == codes["_code"], "left")
    checked = validation_columns(joined, F.col("_code").isNotNull())
    _run_available(checked.writeStream.format("parquet").option("path", root + "/validated"),
                   root + "/_checkpoints/validated")
    return spark.read.parquet(root + "/validated").select(*OUTPUT_COLUMNS)


def stream_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated requests from the streamed log (run, then resumed from its checkpoint)."""
    root = output_dir(spark, "stream_requests", uuid.uuid4().hex)
    source = table_path(data_dir, "requests")
    stations = read_table(spark, data_dir, "stations")
    validation_stream(spark, source, stations, root)
    return validation_stream(spark, source, stations, root)
