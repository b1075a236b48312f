"""Station summaries: annual means, zone counts, correlations and trend tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drylands.functions.aridity import ZONE_NAMES, zone_rank
from drylands.functions.numeric import normal_tails, round_half_even


def annual_means(aridity: DataFrame) -> DataFrame:
    """Mean of the non-NULL index per station and year; partial years count like full ones."""
    return aridity.groupBy("station", "year").agg(
        F.avg("de_martonne").alias("dm_mean"), F.count("de_martonne").alias("months"))


def zone_distribution(aridity: DataFrame) -> DataFrame:
    """Months per zone for every station with a zone, zero-filled, ranked dry to wet.

    The five-row zone list is a fixed-size broadcast; the counts are a plain
    partial aggregate joined back by key.
    """
    zoned = aridity.filter(F.col("aridity_zone").isNotNull())
    counts = zoned.groupBy("station", "aridity_zone").agg(F.count(F.lit(1)).alias("months"))
    spark = aridity.sparkSession
    zones = spark.createDataFrame([(z,) for z in ZONE_NAMES], "aridity_zone string") \
        .withColumn("rank", zone_rank(F.col("aridity_zone")).cast("int"))
    station_list = zoned.select("station").distinct()
    grid = station_list.crossJoin(F.broadcast(zones))
    return (grid.join(counts, ["station", "aridity_zone"], "left")
            .select("station", "aridity_zone", "rank",
                    F.coalesce(F.col("months"), F.lit(0)).cast("long").alias("months")))


def pearson(x: str, y: str) -> F.Column:
    """Pearson r over rows where both sides are non-NULL; NULL when undefined."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x))
    ys = F.when(both, F.col(y))
    sxy = F.regr_sxy(ys, xs)
    sxx = F.regr_sxx(ys, xs)
    syy = F.regr_syy(ys, xs)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


TARGET_CORRELATION_FEATURES = ["precip_sum", "temp_avg", "temp_max", "temp_min", "precip_roll3",
                               "precip_roll6", "dm_lag1", "dm_lag2", "dm_lag3", "dm_roll3", "spi3"]


def target_correlations(features: DataFrame, target: str = "de_martonne",
                        columns: list[str] = TARGET_CORRELATION_FEATURES) -> DataFrame:
    """Pearson r of the target with each feature, in one pass over the table."""
    aggs = []
    for c in columns:
        both = F.col(c).isNotNull() & F.col(target).isNotNull()
        aggs.append(pearson(target, c).alias(f"r_{c}"))
        aggs.append(F.count(F.when(both, F.lit(1))).alias(f"n_{c}"))
    wide = features.agg(*aggs)
    stack = ", ".join(f"'{c}', r_{c}, n_{c}" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {stack}) as (feature, r, n)")
    return long.select("feature", F.col("r").cast("double"), F.col("n").cast("long"))


# ---------------------------------------------------------------- trend test

LONGEST_EXACT = 33  # up to this many values without ties, p comes from counting orderings


def _ordering_tails() -> list[tuple[int, int, float]]:
    """Two-sided p for every length and smaller number of discordant pairs, if all orderings are equally likely."""
    rows, orderings, total = [], [1], 1
    for n in range(2, LONGEST_EXACT + 1):
        # A further value can be put in n places, which adds 0 to n - 1 discordant pairs.
        orderings = [sum(orderings[max(0, k - n + 1):k + 1]) for k in range(len(orderings) + n - 1)]
        total *= n
        tail = 0
        for pairs in range(n * (n - 1) // 4 + 1):
            tail += orderings[pairs]
            rows.append((n, pairs, min(1.0, 2 * tail / total)))
    return rows


def kendall(series: DataFrame) -> DataFrame:
    """Add Kendall's ``tau`` (tau-b) and its two-sided ``p_value`` to rows with an array ``values`` in time order.

    p is exact without ties and either at most 33 values or at most one pair
    against the trend, else from the tie-corrected normal approximation.
    Both are NaN for equal values.  Everything stays in column expressions;
    the exact tails are a table of some 3,000 rows, whatever the data.
    """
    values, n = F.col("values"), F.size("values").cast("double")

    def against_later(v: F.Column, i: F.Column) -> F.Column:
        return F.aggregate(F.slice(values, i + 2, F.size(values)), F.lit(0), lambda total, w: total + F.when(
            w > v, 1).when(w < v, -1).otherwise(0))

    def total_of(numbers: F.Column) -> F.Column:
        return F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x)

    t = F.col("_equal")  # for each value, how many equal it, itself included
    df = (series.withColumn("_score", total_of(F.transform(values, lambda v, i: against_later(v, i).cast("double"))))
          .withColumn("_equal", F.transform(values, lambda v: F.size(F.filter(values, lambda w: w == v)).cast("double")))
          .withColumn("_pairs", n * (n - 1) / 2)
          .withColumn("_tied", total_of(F.transform(t, lambda x: (x - 1) / 2)))
          .withColumn("_n", F.size("values"))
          .withColumn("_against", ((F.col("_pairs") - F.abs("_score")) / 2).cast("int")))
    tails = series.sparkSession.createDataFrame(_ordering_tails(), "_n int, _against int, _exact double")
    df = df.join(F.broadcast(tails), ["_n", "_against"], "left")
    # Orderings with at most one discordant pair: one, or as many as there are values, of n!.
    log_orderings = total_of(F.transform(F.sequence(F.lit(1), F.col("_n")), lambda k: F.log(k.cast("double"))))
    near_perfect = 2 * F.exp(F.when(F.col("_against") == 0, 0.0).otherwise(F.log(n)) - log_orderings)
    variance = (n * (n - 1) * (2 * n + 5) - total_of(F.transform(t, lambda x: (x - 1) * (2 * x + 5)))) / 18
    p = (F.when(F.col("_tied") > 0, normal_tails(F.col("_score") / F.sqrt(variance)))
         .when(F.col("_exact").isNotNull(), F.col("_exact"))
         .when(F.col("_against") <= 1, near_perfect)
         .otherwise(normal_tails(F.col("_score") / F.sqrt(variance))))
    varied = F.col("_tied") < F.col("_pairs")
    return df.select(*series.columns, F.when(varied, F.col("_score") / F.sqrt(
        F.col("_pairs") * (F.col("_pairs") - F.col("_tied")))).otherwise(F.lit(float("nan"))).alias("tau"),
        F.when(varied, p).otherwise(F.lit(float("nan"))).alias("p_value"))


def trend_test(annual: DataFrame, min_years: int = 4) -> DataFrame:
    """Mann-Kendall trend test and least-squares slope on each station's annual means.

    ``annual`` has one row per station and year.  One shuffle gathers each
    station's means, one value per year, into an array.
    """
    series = (annual.filter(F.col("dm_mean").isNotNull()).groupBy("station").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("dm_mean", "year").alias("slope_raw"),
        F.sort_array(F.collect_list(F.struct("year", "dm_mean")))["dm_mean"].alias("values"))
        .filter(F.col("n_years") >= min_years))
    return kendall(series).select(
        "station", "n_years",
        round_half_even(F.col("tau"), 3).alias("tau"),
        round_half_even(F.col("p_value"), 3).alias("p_value"),
        round_half_even(F.col("slope_raw"), 3).alias("slope"),
        F.when(F.col("slope_raw") > 0, F.lit("INCREASING")).otherwise(F.lit("DECLINING")).alias("direction"))
