"""Per-month aridity columns and per-station status tables built on the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drylands.functions.aridity import ZONE_NAMES, aridity_zone, crop_viability, de_martonne
from drylands.functions.calendar import (format_year_month, index_month, index_year,
                                         month_cos, month_index, month_sin)
from drylands.operators.common import ordered_index


def with_aridity(panel: DataFrame) -> DataFrame:
    """Add ``de_martonne`` and ``aridity_zone`` (values are not cleaned first)."""
    return (panel.withColumn("de_martonne", de_martonne(F.col("precip_sum"), F.col("temp_avg")))
            .withColumn("aridity_zone", aridity_zone(F.col("de_martonne"))))


def with_viability(df: DataFrame, dm: str = "de_martonne", out: str = "viability") -> DataFrame:
    return df.withColumn(out, crop_viability(F.col(dm)))


def with_month_encoding(df: DataFrame) -> DataFrame:
    return df.withColumns({"month_sin": month_sin(F.col("month")),
                           "month_cos": month_cos(F.col("month"))})


def latest_status(panel: DataFrame) -> DataFrame:
    """Per station, the row with the greatest (year, month) and its aridity status.

    ``max_by`` is a partial aggregate, so no station's history is sorted or
    gathered in one place.
    """
    latest = (panel.groupBy("station")
              .agg(F.max_by(F.struct("year", "month", "precip_sum", "temp_avg"),
                            F.struct("year", "month")).alias("r")))
    dm = de_martonne(F.col("r.precip_sum"), F.col("r.temp_avg"))
    return (latest.select(
        "station",
        F.col("r.year").alias("latest_year"),
        F.col("r.month").alias("latest_month"),
        F.col("r.precip_sum").alias("latest_precip_mm"),
        F.col("r.temp_avg").alias("latest_temp_c"),
        dm.alias("latest_de_martonne"))
        .withColumn("current_zone", aridity_zone(F.col("latest_de_martonne")))
        .withColumn("crop_viability", crop_viability(F.col("latest_de_martonne"))))


def record_span(panel: DataFrame) -> DataFrame:
    """Each station's first and latest month, span, observed and missing months."""
    idx = month_index(F.col("year"), F.col("month"))
    agg = panel.groupBy("station").agg(F.min(idx).alias("first_i"), F.max(idx).alias("last_i"),
                                       F.count(F.lit(1)).alias("observed"))
    span = (F.col("last_i") - F.col("first_i") + 1)
    nxt = F.col("last_i") + 1
    return agg.select(
        "station",
        format_year_month(index_year(F.col("first_i")), index_month(F.col("first_i"))).alias("first_month"),
        format_year_month(index_year(F.col("last_i")), index_month(F.col("last_i"))).alias("latest_month"),
        span.cast("int").alias("span_months"),
        F.col("observed"),
        (span - F.col("observed")).cast("long").alias("missing_months"),
        format_year_month(index_year(nxt), index_month(nxt)).alias("next_month"))


def station_vocabulary(panel: DataFrame) -> DataFrame:
    """One-hot vocabulary: every station keeps a position; none is dropped."""
    codes = panel.select("station").distinct()
    # Spark orders strings by their UTF-8 bytes, which is code-point order.
    ranked = ordered_index(codes, ["station"], "position")
    width = codes.agg(F.count(F.lit(1)).cast("int").alias("width"))
    return (ranked.crossJoin(F.broadcast(width))
            .select("station", F.col("position").cast("int").alias("position"), F.concat(F.lit("stn_"), F.col("station")).alias("column"),
                    "width"))


def zone_vocabulary(zoned: DataFrame) -> DataFrame:
    """Class indices for zones, alphabetical (code-point) order, with month counts."""
    counts = (zoned.filter(F.col("aridity_zone").isNotNull())
              .groupBy("aridity_zone").agg(F.count(F.lit(1)).alias("months")))
    return counts.select(
        "aridity_zone",
        # At most five rows reach this window.
        (F.row_number().over(Window.orderBy("aridity_zone")) - 1).cast("int").alias("label_index"),
        "months")


__all__ = ["ZONE_NAMES", "with_aridity", "with_viability", "with_month_encoding", "latest_status",
           "record_span", "station_vocabulary", "zone_vocabulary"]
