"""Declared schemas of the input tables and a reader that enforces them.

Columns are resolved by name and cast to the declared type, so a file with
extra columns or another column order still reads the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CANONICAL_MEASURES = ["temp_avg", "temp_max", "temp_min", "precip_sum"]
CANONICAL_COLUMNS = ["station", "year", "month", *CANONICAL_MEASURES]

SCHEMAS: dict[str, T.StructType] = {
    "stations": T.StructType([
        T.StructField("station", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("basin", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]),
    "monthly_obs": T.StructType([
        T.StructField("station", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("temp_avg", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("precip_sum", T.DoubleType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "station_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]),
    "sheet_rows": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]),
    "raw_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("horizon_months", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("top_k", T.IntegerType()),
        T.StructField("target_month", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]),
    "forecast_log": T.StructType([
        T.StructField("forecast_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("pred_dm", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("pred_label", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A text that changes when the table's files do: their number, sizes and times of change."""
    files = spark.read.parquet(table_path(data_dir, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("h")).first()
    return f"{row.n}:{row.h}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    Raises ValueError naming every declared column the input lacks.
    """
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])
