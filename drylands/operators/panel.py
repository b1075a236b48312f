"""The monthly panel: one trusted row per (station, year, month).

Loaded readings can repeat, be corrected later, carry impossible months or
name unknown stations.  The panel keeps, per key, the latest loaded version;
the quarantine says why every other row was left out; the upsert merges new
batches into a stored table with the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drylands.functions.aridity import nan_to_null
from drylands.sources.tables import CANONICAL_MEASURES

KEY = ["station", "year", "month"]
# Order that picks the surviving version of a key: latest load first, then the
# greatest measures (NULL lowest), then the remaining columns for determinism.
VERSION_ORDER = ["ingested_at", *CANONICAL_MEASURES, "sensor", "source"]
PANEL_COLUMNS = [*KEY, *CANONICAL_MEASURES, "sensor", "source", "ingested_at"]


def valid_month(month) -> F.Column:
    return month.isNotNull() & month.between(1, 12)


def normalize_measures(obs: DataFrame) -> DataFrame:
    """Read NaN as NULL in the four measures."""
    return obs.withColumns({c: nan_to_null(F.col(c)) for c in CANONICAL_MEASURES})


def latest_versions(obs: DataFrame) -> DataFrame:
    """Keep one row per key: the latest ``ingested_at``, ties to the greatest measures.

    Written as ``max(struct(...))`` so the choice is a partial (map-side)
    aggregate: a key repeated millions of times is reduced before the
    shuffle, and no key needs a sort of all its rows.  Struct comparison
    orders NULL below any value, which is the tie rule.
    """
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return (obs.groupBy(*KEY).agg(F.max(version).alias("v"))
            .select(*KEY, *[F.col("v")[c].alias(c) for c in VERSION_ORDER])
            .select(*PANEL_COLUMNS))


def monthly_panel(obs: DataFrame) -> DataFrame:
    """Panel P: months 1-12, NaN as NULL, one row per key (latest version wins)."""
    rows = normalize_measures(obs.filter(valid_month(F.col("month"))))
    return latest_versions(rows)


def quarantine(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per rejected reading with the first reason that applies.

    Reasons, in order: ``bad_month``, ``unknown_station``, ``repeat`` (each
    extra copy of an identical row) and ``superseded`` (another version of
    the key wins).  Accepted rows produce nothing.
    """
    obs = normalize_measures(obs).select(*PANEL_COLUMNS)
    codes = stations.select(F.col("station").alias("_code")).distinct()
    tagged = obs.join(codes, obs["station"] == codes["_code"], "left")
    bad_month = ~valid_month(F.col("month"))
    unknown = F.col("_code").isNull()
    first = tagged.withColumn(
        "reason",
        F.when(bad_month, F.lit("bad_month")).when(unknown, F.lit("unknown_station")))
    rejected_early = first.filter(F.col("reason").isNotNull())
    # Rows that reach the key rules: count identical copies, then find the
    # winning version per key.  Both are aggregates, so a hot key is
    # pre-reduced before it is shuffled.
    rest = first.filter(F.col("reason").isNull()).drop("reason", "_code")
    copies = rest.groupBy(*PANEL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    winners = (copies.groupBy(*KEY).agg(F.max(version).alias("_win")))
    marked = (copies.join(winners, KEY)
              .withColumn("_is_win", version.eqNullSafe(F.col("_win"))))
    # Every extra copy of an identical row is a repeat; the remaining copy of
    # a losing version is superseded; that of the winner is accepted.
    repeats = (marked.filter(F.col("copies") > 1)
               .withColumn("n", F.col("copies") - 1)
               .withColumn("reason", F.lit("repeat")))
    superseded = (marked.filter(~F.col("_is_win"))
                  .withColumn("n", F.lit(1))
                  .withColumn("reason", F.lit("superseded")))
    expanded = replicate_rows(repeats.unionByName(superseded), "n").select(
        *KEY, "ingested_at", "reason")
    return (rejected_early.select(*KEY, "ingested_at", "reason")
            .unionByName(expanded))


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 65536) -> DataFrame:
    """Repeat each row ``count_col`` times without one task doing all the copies.

    Rows are first split into chunks of at most ``chunk`` copies and the
    chunks are spread over partitions, so a key repeated a billion times is
    generated by many tasks.
    """
    starts = df.withColumn("_start", F.explode(
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk))))
    spread = starts.repartition("_start", *[c for c in df.columns if c != count_col][:3])
    return (spread.withColumn("_i", F.explode(F.sequence(
        F.col("_start"), F.least(F.col("_start") + F.lit(chunk), F.col(count_col)) - 1)))
        .drop("_start", "_i"))


def accepted(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """The readings that ``quarantine`` lets through, exactly as they came: one row per key of a known station."""
    codes = stations.select("station").distinct()
    version = F.struct(*[nan_to_null(F.col(c)) if c in CANONICAL_MEASURES else F.col(c) for c in VERSION_ORDER])
    rows = obs.filter(valid_month(F.col("month"))).join(codes, "station", "left_semi")
    kept = rows.groupBy(*KEY).agg(F.max_by(F.struct(*[F.col(c) for c in obs.columns]), version).alias("row"))
    return kept.select("row.*")


def merge_versions(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert: the stored table plus a batch, one row per key by the version rule.

    Merging a batch twice changes nothing, because the rule is a maximum.
    """
    incoming = monthly_panel(batch)
    if stored is None:
        return incoming
    return latest_versions(stored.select(*PANEL_COLUMNS).unionByName(incoming))
