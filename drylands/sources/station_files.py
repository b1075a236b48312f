"""Raw files delivered by field stations: ownership, header mapping, rows.

A file's header is mapped onto the canonical columns through alias lists;
one file per registered station is read; its sheet rows become canonical
monthly rows.  Everything is a join or an aggregate keyed by file or
station, so ingestion scales with the number of files and rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drylands.functions.aridity import nan_to_null
from drylands.session import checkpoint_dir
from drylands.sources.workbooks import decode_files

CANONICAL_FIELDS = ["year", "month", "temp_avg", "temp_max", "temp_min", "precip_sum"]
# Accepted header names per canonical column, in priority order (the
# canonical name first); headers are compared after normalisation.
ALIASES = {
    "year": ["year", "yr"],
    "month": ["month", "mo", "mon"],
    "temp_avg": ["temp_avg", "t_avg", "tavg", "mean_temp", "temperature_avg"],
    "temp_max": ["temp_max", "t_max", "tmax", "max_temp"],
    "temp_min": ["temp_min", "t_min", "tmin", "min_temp"],
    "precip_sum": ["precip_sum", "precipitation", "precip", "rain", "rainfall"],
}
INTEGER_TEXT = r"^[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def normalize_header(c: Column) -> Column:
    """Trim surrounding whitespace, lower-case, and turn spaces into underscores."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), " ", "_")


def alias_table(spark) -> DataFrame:
    rows = [(canon, alias, prio) for canon, names in ALIASES.items()
            for prio, alias in enumerate(names)]
    return spark.createDataFrame(rows, "canonical string, alias string, priority int")


def harmonize_columns(files: DataFrame) -> DataFrame:
    """Per file and canonical column, the raw header feeding it and its 1-based position.

    Headers are exploded with their positions and joined to the (fixed,
    broadcast) alias list; the first alias in priority order wins, and the
    first position if that alias occurs twice.
    """
    spark = files.sparkSession
    cells = files.select("file_id", F.posexplode("header").alias("pos", "raw")).withColumn(
        "norm", normalize_header(F.col("raw")))
    matched = cells.join(F.broadcast(alias_table(spark)), F.col("norm") == F.col("alias"))
    best = matched.groupBy("file_id", "canonical").agg(
        F.min(F.struct("priority", "pos", "raw")).alias("b"))
    grid = files.select("file_id", F.explode(F.array(*[F.lit(c) for c in CANONICAL_FIELDS]))
                        .alias("canonical"))
    return (grid.join(best, ["file_id", "canonical"], "left")
            .select("file_id", "canonical", F.col("b.raw").alias("source_header"),
                    (F.col("b.pos") + 1).cast("int").alias("position")))


def file_prefixes(files: DataFrame) -> DataFrame:
    """Every leading substring of each file name, for an equi-join on station codes.

    A file name is short, so this expands each file into a few dozen rows
    and turns 'code begins the name' into a plain hash join.
    """
    n = F.length("file_name")
    return files.select("file_id", "file_name",
                        F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).alias("len")) \
        .withColumn("prefix", F.expr("substring(file_name, 1, len)"))


def file_owners(files: DataFrame, stations: DataFrame) -> DataFrame:
    """(file, station) for every registered code that begins the file name (case matters)."""
    codes = stations.select(F.col("station")).distinct()
    return (file_prefixes(files).join(codes, F.col("prefix") == F.col("station"))
            .select("file_id", "file_name", "station"))


def is_workbook(name: Column) -> Column:
    return name.contains(".xls")


def is_csv(name: Column) -> Column:
    return name.endswith(".csv")


def chosen_files(owners: DataFrame) -> DataFrame:
    """Per station, the file that is read: the smallest workbook name, else the smallest CSV.

    Of files with equal names the latest counts if ``received_at`` is given,
    then the largest id; else the smallest id.
    """
    latest = []
    if "received_at" in owners.columns:
        latest = [(-F.unix_micros("received_at")).alias("age"), (-F.col("file_id")).alias("newest")]
    named = F.struct("file_name", *latest, "file_id")
    per = owners.groupBy("station").agg(F.min(F.when(is_workbook(F.col("file_name")), named)).alias("x"),
                                        F.min(F.when(is_csv(F.col("file_name")), named)).alias("c"))
    pick = F.coalesce(F.col("x"), F.col("c"))
    return (per.filter(pick.isNotNull())
            .select("station", pick["file_id"].alias("file_id"), pick["file_name"].alias("file_name")))


def missing_columns(mapping: DataFrame) -> DataFrame:
    """Per file, the canonical columns absent after alias mapping, in canonical order."""
    order = F.array_position(F.array(*[F.lit(c) for c in CANONICAL_FIELDS]), F.col("canonical"))
    return mapping.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("position").isNull(),
                                           F.struct(order.alias("o"), F.col("canonical")))))
        .alias("absent")).select("file_id", F.col("absent.canonical").alias("absent"))


def parse_measure(cell: Column) -> Column:
    """Decimal text to double; empty, NaN or unparsable text gives NULL."""
    text = F.trim(cell)
    return F.when(text.rlike(DECIMAL_TEXT), nan_to_null(text.try_cast("double")))


def column_positions(mapping: DataFrame) -> DataFrame:
    """Per file, the position ``p_<column>`` of each canonical column (NULL: absent)."""
    return mapping.groupBy("file_id").agg(
        *[F.max(F.when(F.col("canonical") == c, F.col("position"))).alias(f"p_{c}") for c in CANONICAL_FIELDS])


def has_all_columns() -> Column:
    return reduce(Column.__and__, [F.col(f"p_{c}").isNotNull() for c in CANONICAL_FIELDS])


def canonical_cells(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Typed canonical columns of sheet rows that carry their file's column positions.

    Rows whose year or month is no integer text drop; a row shorter than its
    header lacks the cells it does not have.
    """
    def cell(c: str) -> Column:
        return F.try_element_at(F.col("cells"), F.col(f"p_{c}"))

    y, m = F.trim(cell("year")), F.trim(cell("month"))
    return (rows.filter(y.rlike(INTEGER_TEXT) & m.rlike(INTEGER_TEXT))
            .select(*keep, y.try_cast("int").alias("year"), m.try_cast("int").alias("month"),
                    *[parse_measure(cell(c)).alias(c) for c in CANONICAL_FIELDS[2:]])
            .filter(F.col("year").isNotNull() & F.col("month").isNotNull()))


def skipped_files(chosen: DataFrame, positions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Chosen files that lack a canonical column, with the columns they lack."""
    return (chosen.join(positions.filter(~has_all_columns()), "file_id").join(missing_columns(mapping), "file_id")
            .select("station", "file_id", "file_name", F.array_join("absent", ",").alias("missing")))


def ingest_rows(files: DataFrame, stations: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical rows from the chosen file of every station, and the files skipped
    because a canonical column is missing.

    Each sheet row is joined to its file's column positions (one row per
    read file), so a cell lookup is an array access, not a per-file scan.
    """
    chosen = chosen_files(file_owners(files, stations))
    mapping = harmonize_columns(files.join(chosen.select("file_id").distinct(), "file_id", "left_semi"))
    positions = column_positions(mapping)
    plan = chosen.join(positions.filter(has_all_columns()), "file_id")
    return canonical_cells(rows.join(plan, "file_id"), ["station"]), skipped_files(chosen, positions, mapping)


def plain_number(cell: Column) -> Column:
    """A number's text without zeros behind the point, so that 3.0 and 3 read alike."""
    return F.regexp_replace(F.trim(cell), r"^([0-9]+)\.0*$", "$1")


def ingest_contents(files: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical rows and skipped files from whole files (file_id, file_name, received_at, content).

    The files are chosen by name first, so only chosen ones are read and decoded.
    ``missing`` of a skipped file holds the absent columns or why it can't be decoded.
    """
    owners = file_owners(files, stations).join(files.select("file_id", "received_at"), "file_id")
    checkpoint_dir(files.sparkSession)
    chosen = chosen_files(owners).checkpoint(eager=True)
    decoded = decode_files(files.join(chosen.select("file_id").distinct(), "file_id", "left_semi")).checkpoint(eager=True)
    headers = decoded.filter(F.col("header").isNotNull()).groupBy("file_id").agg(F.first("header").alias("header"))
    mapping = harmonize_columns(headers)
    positions = column_positions(mapping)
    rows = (decoded.filter(F.col("cells").isNotNull())
            .select("file_id", F.transform("cells", plain_number).alias("cells"))
            .join(chosen.join(positions.filter(has_all_columns()), "file_id"), "file_id"))
    broken = chosen.join(decoded.filter(F.col("error").isNotNull()), "file_id").select(
        "station", "file_id", "file_name", F.col("error").alias("missing"))
    return canonical_cells(rows, ["station"]), skipped_files(chosen, positions, mapping).unionByName(broken)


def stitch_files(files: DataFrame, stations: DataFrame, rows: DataFrame) -> DataFrame:
    """One continuous monthly series per station from all of its files.

    Each measure of a month comes from the latest file that holds it; what no
    file holds is filled with the station's median of that calendar month.
    """
    measures = CANONICAL_FIELDS[2:]
    owned = file_owners(files, stations).filter(is_workbook(F.col("file_name")) | is_csv(F.col("file_name")))
    plan = (owned.select("file_id", "station").join(files.select("file_id", "received_at"), "file_id")
            .join(column_positions(harmonize_columns(files)).filter(has_all_columns()), "file_id"))
    cells = canonical_cells(rows.join(plan, "file_id"), ["station", "received_at", "file_id", "row_no"]).filter(
        F.col("month").between(1, 12) & F.col("year").between(1, 9999))
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("received_at", "file_id", "row_no", c)))[c].alias(c)
              for c in measures]
    held = (cells.withColumn("at", F.col("year") * 12 + F.col("month") - 1)
            .groupBy("station", "at").agg(*latest).withColumn("observed", F.lit(True)))
    months = held.groupBy("station").agg(F.explode(F.sequence(F.min("at"), F.max("at"))).alias("at"))
    series = months.join(held, ["station", "at"], "left").withColumns(
        {"year": F.floor(F.col("at") / 12).cast("int"), "month": (F.col("at") % 12 + 1).cast("int")})
    same_month = Window.partitionBy("station", "month")
    return series.select(
        "station", "year", "month",
        *[F.coalesce(F.col(c), F.percentile(c, 0.5).over(same_month)).alias(c) for c in measures],
        F.coalesce("observed", F.lit(False)).alias("observed"), *[F.col(c).isNull().alias(f"imputed_{c}") for c in measures])


def file_status(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Whether each delivered file was used and, if not, the first reason why."""
    owners = file_owners(files, stations)
    longest = owners.groupBy("file_id").agg(
        F.max_by("station", F.length("station")).alias("station"))
    chosen = chosen_files(owners).select("station", F.col("file_id").alias("chosen_id"))
    mapping = harmonize_columns(files)
    absent = missing_columns(mapping)
    df = (files.select("file_id", "file_name")
          .join(longest, "file_id", "left")
          .join(chosen, "station", "left")
          .join(absent, "file_id", "left"))
    name = F.col("file_name")
    status = (F.when(F.col("station").isNull(), F.lit("no_station"))
              .when(~is_workbook(name) & ~is_csv(name), F.lit("unsupported"))
              .when(F.col("chosen_id").isNull() | (F.col("chosen_id") != F.col("file_id")),
                    F.lit("not_chosen"))
              .when(F.size("absent") > 0, F.lit("missing_columns"))
              .otherwise(F.lit("loaded")))
    return df.select("file_id", "file_name", "station", status.alias("status"),
                     F.when(status == "missing_columns", F.array_join("absent", ",")).alias("missing"))
