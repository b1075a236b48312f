"""Pooled models: forests and boosting for the index and for zones.

Models train on a materialised feature matrix (lineage cut), so every
pass over them re-reads stored rows instead of recomputing the feature windows.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drylands.operators import class_forests, forests
from drylands.operators.boosting import BoostedTrees, Growth, fit
from drylands.operators.features import FORECAST_FEATURES, NOWCAST_FEATURES, STATION_BASE

# Forest regressor settings: trees, depth, rows per leaf, seed.
FOREST_TREES = 400
FOREST_DEPTH = 10
FOREST_MIN_LEAF = 4
SEED = 42
# Boosted regressor settings.
BOOST_MAX_ROUNDS = 600
BOOST_DEPTH = 5
BOOST_RATE = 0.05
BOOST_SAMPLING = 0.85
BOOST_PATIENCE = 30
BOOST_L1 = 0.1
BOOST_L2 = 2.0
# Zone classifier settings.
ZONE_FOREST_TREES = 400
ZONE_FOREST_DEPTH = 14
ZONE_BOOST_ROUNDS = 400
ZONE_BOOST_DEPTH = 6


class NothingToLearn(ValueError):
    """There is no row that a model could be fitted on."""


def with_vector(df: DataFrame, array_col: str, out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def fit_forest_regressor(train: DataFrame, num_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH,
                         min_leaf: int = FOREST_MIN_LEAF, seed: int = SEED) -> forests.Forest:
    """Random forest on the ``forecast`` vector: bootstrap rows, all features per split."""
    if train.isEmpty():
        raise NothingToLearn("no station has a complete month to train on")
    return forests.Forest(forests.fit(train, F.col("forecast"), F.col("label"), num_trees, max_depth, min_leaf, seed),
                          "forecast")


def fit_boosted_regressor(rows: DataFrame, max_rounds: int = BOOST_MAX_ROUNDS) -> BoostedTrees:
    """Squared-error boosting on the 'train' rows of ``forecast`` vectors, ended by the loss on the 'validation' rows."""
    growth = Growth(max_rounds, BOOST_DEPTH, BOOST_RATE, BOOST_SAMPLING, l1=BOOST_L1, l2=BOOST_L2,
                    patience=BOOST_PATIENCE, seed=SEED)
    return fit(rows.filter(F.col("split").isin("train", "validation")), F.col("forecast"), F.col("label"), growth,
               ordered=len(FORECAST_FEATURES), held=F.col("split") == "validation")


# ------------------------------------------------------------ zone models

def fit_zone_forest(train: DataFrame, weights: dict[str, float], num_trees: int = ZONE_FOREST_TREES,
                    depth: int = ZONE_FOREST_DEPTH, seed: int = SEED) -> class_forests.ClassForest:
    """Random forest on rows (inputs, zone) whose zones have these weights; it reads the column ``features``."""
    return class_forests.ClassForest(class_forests.fit(
        train, F.col("inputs"), F.col("zone"), len(NOWCAST_FEATURES), STATION_BASE, list(weights), list(weights.values()),
        num_trees, depth, seed), "features")


def fit_zone_boosted(rows: DataFrame, labels: list[str], rounds: int = ZONE_BOOST_ROUNDS) -> BoostedTrees:
    """Softmax boosting on rows (inputs, cls): the nowcast vector and the station's digits, and the zone."""
    growth = Growth(rounds, ZONE_BOOST_DEPTH, BOOST_RATE, BOOST_SAMPLING, seed=SEED)
    return fit(rows, F.col("inputs"), F.col("cls"), growth, ordered=len(NOWCAST_FEATURES), labels=labels)


def zone_probabilities(scored: DataFrame, labels: list[str], probs: Column) -> DataFrame:
    """Add ``predicted_zone`` and ``probabilities`` sorted by probability, then name.

    ``probs`` is an array with one probability per label.
    """
    names = F.array(*[F.lit(z) for z in labels])
    pairs = F.arrays_zip(names.alias("zone"), probs.alias("probability"))
    ordered = F.array_sort(pairs, lambda a, b: F.when(a["probability"] > b["probability"], -1)
                           .when(a["probability"] < b["probability"], 1)
                           .when(a["zone"] < b["zone"], -1).when(a["zone"] > b["zone"], 1)
                           .otherwise(0))
    typed = F.transform(ordered, lambda s: F.struct(s["zone"].alias("zone"),
                                                    s["probability"].cast("double").alias("probability")))
    return (scored.withColumn("probabilities", typed)
            .withColumn("predicted_zone", F.col("probabilities")[0]["zone"]))


def class_weight_table(train: DataFrame, label: str = "zone") -> DataFrame:
    """Balanced weights N / (K * n) per class."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("n_classes"))
    return (counts.crossJoin(F.broadcast(totals))
            .select(label, "n", (F.col("total_rows") / (F.col("n_classes") * F.col("n")))
                    .cast("double").alias("weight")))
