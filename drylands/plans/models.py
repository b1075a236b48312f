"""Model jobs: forests and boosting, interval spreads, SHAP, classifiers.

Fitting jobs always fit and store their model; serving jobs load the
stored model for the same input folder and settings, fitting it first
when none is stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drylands.operators import features as feat
from drylands.operators import forecast as fc
from drylands.operators import models as mdl
from drylands.operators import trees
from drylands.operators.boosting import BoostedTrees
from drylands.operators.forests import Forest
from drylands.operators.scoring import conformal_half_width
from drylands.plans.features import feature_table
from drylands.session import checkpoint_dir, setting, table_dir
from drylands.sources import model_store

FORECAST_FEATURES = feat.FORECAST_FEATURES


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature matrix with its default split, materialised in the checkpoint folder."""
    checkpoint_dir(spark)
    fm = feat.feature_matrix(feature_table(spark, data_dir))
    parts = max(spark.sparkContext.defaultParallelism, 1)
    # Round-robin rows over the cluster's cores: the feature table's
    # station partitioning is coalesced for small inputs, and tree
    # fitting parallelises over the partitions of its input.
    return (fm.withColumn("split", feat.split_column()).repartition(parts)
            .checkpoint(eager=True))


def _part(frame: DataFrame, split: str, vector: str = "forecast") -> DataFrame:
    return mdl.with_vector(frame.filter(F.col("split") == split), vector)


# ---------------------------------------------------------------- forest

@dataclass
class ServedForest:
    model: Forest
    path: str

    @property
    def ensemble(self) -> trees.Ensemble:
        return self.model.ensemble


def forest_trees(spark: SparkSession) -> int:
    return setting(spark, "forest.trees", mdl.FOREST_TREES)


def fit_forest(spark: SparkSession, data_dir: str, num_trees: int | None = None,
               frame: DataFrame | None = None, name: str = "forest") -> ServedForest:
    """Fit the pooled forest, store it under ``name`` with its feature list and validation residuals."""
    num_trees = num_trees or forest_trees(spark)
    frame = frame if frame is not None else training_frame(spark, data_dir)
    model = mdl.fit_forest_regressor(_part(frame, "train"), num_trees=num_trees)
    val = model.transform(_part(frame, "validation"))
    resid = val.select(F.lit("forest").alias("model"),
                       F.abs(F.col("label") - F.col("prediction")).alias("r"))
    path = model_store.store_path(spark, name, data_dir, num_trees)
    model_store.save(spark, path, model, FORECAST_FEATURES, {"trees": num_trees}, resid)
    return ServedForest(model, path)


def served_forest(spark: SparkSession, data_dir: str, num_trees: int | None = None,
                  frame: DataFrame | None = None) -> ServedForest:
    """The stored forest for this input, fitted and stored first if absent."""
    num_trees = num_trees or forest_trees(spark)
    path = model_store.store_path(spark, "forest", data_dir, num_trees)
    if model_store.is_complete(spark, path):
        model, features, _ = model_store.load(spark, path, Forest)
        if features != FORECAST_FEATURES:
            raise ValueError("stored forest was fitted on other features")
        return ServedForest(model, path)
    return fit_forest(spark, data_dir, num_trees, frame)


def forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the pooled forest; actual and predicted index of every test month."""
    frame = training_frame(spark, data_dir)
    served = fit_forest(spark, data_dir, frame=frame)
    return served.model.transform(_part(frame, "test")).select(
        "station", "year", "month", F.col("label").alias("actual"), "prediction")


def conformal_width(spark: SparkSession, served: ServedForest, alpha: float = 0.1) -> DataFrame:
    """One row: the forest's conformal half-width on its validation residuals."""
    return conformal_half_width(model_store.residuals(spark, served.path), alpha)


def _matrix(pdf: pd.DataFrame, col: str) -> np.ndarray:
    return np.array(pdf[col].tolist(), dtype=float).reshape(len(pdf), -1)


SPREAD_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType())])


def tree_spread(rows: DataFrame, ens: trees.Ensemble, alpha: float = 0.1) -> DataFrame:
    """Mean and alpha/2, 1 - alpha/2 quantiles of the per-tree predictions per row."""
    bc = rows.sparkSession.sparkContext.broadcast(ens)

    def run(batches):
        e = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            per_tree = trees.tree_predictions(e, _matrix(pdf, "forecast")) * e.weights
            yield pd.DataFrame({
                "station": pdf["station"], "year": pdf["year"], "month": pdf["month"],
                "prediction": per_tree.mean(axis=1),
                "lower": trees.interpolated_quantile(per_tree, alpha / 2.0),
                "upper": trees.interpolated_quantile(per_tree, 1.0 - alpha / 2.0)})
    return rows.select("station", "year", "month", "forecast").mapInPandas(run, SPREAD_SCHEMA)


def tree_spread_interval(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Uncalibrated forest intervals from the spread of its trees, for the test months."""
    served = served_forest(spark, data_dir)
    frame = training_frame(spark, data_dir)
    return tree_spread(frame.filter(F.col("split") == "test"), served.ensemble, alpha)


SHAP_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("shap", T.DoubleType()),
    T.StructField("base_value", T.DoubleType()), T.StructField("rank", T.IntegerType())])


def shap_table(rows: DataFrame, ens: trees.Ensemble) -> DataFrame:
    """Exact tree SHAP per row and forecast feature, ranked by absolute value.

    The leaf paths are built once on the driver (their size depends on the
    model only) and broadcast; executors work through Arrow batches.
    """
    paths = trees.leaf_paths(ens)
    base = trees.expected_value(paths)
    bc = rows.sparkSession.sparkContext.broadcast(paths)
    names = np.array(FORECAST_FEATURES)
    n_feat = len(FORECAST_FEATURES)

    def run(batches):
        p = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = _matrix(pdf, "forecast")
            phi = trees.shap_values(p, x, n_feat)
            # Rank by |shap| descending; stable sort keeps feature order on ties.
            order = np.argsort(-np.abs(phi), axis=1, kind="stable")
            rank = np.empty_like(order)
            rank[np.arange(len(x))[:, None], order] = np.arange(1, n_feat + 1)
            k = len(x)
            yield pd.DataFrame({
                "station": np.repeat(pdf["station"].to_numpy(), n_feat),
                "year": np.repeat(pdf["year"].to_numpy(), n_feat).astype("int32"),
                "month": np.repeat(pdf["month"].to_numpy(), n_feat).astype("int32"),
                "feature": np.tile(names, k), "value": x.ravel(), "shap": phi.ravel(),
                "base_value": np.full(k * n_feat, base), "rank": rank.ravel().astype("int32")})
    spread = rows.select("station", "year", "month", "forecast").repartition(
        max(rows.sparkSession.sparkContext.defaultParallelism, 1))
    return spread.mapInPandas(run, SHAP_SCHEMA)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact SHAP attributions of the forest for every validation month."""
    served = served_forest(spark, data_dir)
    frame = training_frame(spark, data_dir)
    return shap_table(frame.filter(F.col("split") == "validation"), served.ensemble)


def importance_from(shap: DataFrame) -> DataFrame:
    order = {f: i for i, f in enumerate(FORECAST_FEATURES)}
    pos = F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))])
    agg = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    # Fifteen rows: a global window is the plain way to rank them.
    w = Window.orderBy(F.col("mean_abs_shap").desc(), pos[F.col("feature")])
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute SHAP per forecast feature, ranked; stored as a results table."""
    from drylands.sources.results import read_result, write_result
    table = importance_from(shap_values(spark, data_dir))
    root = table_dir(spark, data_dir, "results")
    write_result(table, root, "shap_importance")
    return read_result(spark, root, "shap_importance")


# ---------------------------------------------------------------- boosting

def boosted_output(spark: SparkSession, model: BoostedTrees, inputs: Column) -> Column:
    """The model's prediction for an array of inputs, or its class probabilities."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>" if model.labels else "double")
    def output(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        x = np.array(vectors.tolist(), dtype=float)
        return pd.Series(list(shared.value.probabilities(x) if model.labels else shared.value.predictions(x)))

    return output(inputs)


def boosted_predict(rows: DataFrame, model: BoostedTrees) -> DataFrame:
    """Actual and predicted index of each row, and the number of rounds kept."""
    return rows.select("station", "year", "month", F.col("label").alias("actual"),
                       boosted_output(rows.sparkSession, model, F.col("forecast")).alias("prediction"),
                       F.lit(len(model.feature)).cast("int").alias("rounds"))


def boosted_rounds(spark: SparkSession) -> int:
    return setting(spark, "boosted.max_rounds", mdl.BOOST_MAX_ROUNDS)


def boosted_path(spark: SparkSession, data_dir: str) -> str:
    return model_store.store_path(spark, "boosted", data_dir, boosted_rounds(spark))


def fit_boosted(spark: SparkSession, data_dir: str, frame: DataFrame) -> BoostedTrees:
    """Fit the boosted regressor and store it with its feature list."""
    model = mdl.fit_boosted_regressor(frame, max_rounds=boosted_rounds(spark))
    model_store.save(spark, boosted_path(spark, data_dir), model, FORECAST_FEATURES, {"rounds": len(model.feature)})
    return model


def served_boosted(spark: SparkSession, data_dir: str, frame: DataFrame) -> BoostedTrees:
    """The stored boosted regressor for this input, fitted and stored first if absent."""
    path = boosted_path(spark, data_dir)
    if model_store.is_complete(spark, path):
        return model_store.load(spark, path, BoostedTrees)[0]
    return fit_boosted(spark, data_dir, frame)


def boosted_regressor(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Boosted regressor with patience early stopping; test predictions and kept rounds."""
    frame = frame if frame is not None else training_frame(spark, data_dir)
    return boosted_predict(frame.filter(F.col("split") == "test"), fit_boosted(spark, data_dir, frame))


# ---------------------------------------------------------------- rollouts

def linear_model(spark: SparkSession, data_dir: str):
    """A least-squares linear model on the forecast vector (weights, intercept,
    conformal half-width on the validation months)."""
    frame = training_frame(spark, data_dir)
    lr = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0)
    model = lr.fit(_part(frame, "train"))
    val = model.transform(_part(frame, "validation")).select(
        F.lit("linear").alias("model"), F.abs(F.col("label") - F.col("prediction")).alias("r"))
    hw_row = conformal_half_width(val, 0.1).first()
    hw = 0.0 if hw_row is None else float(hw_row["half_width"])
    return [float(w) for w in model.coefficients], float(model.intercept), hw


def seeds(spark: SparkSession, data_dir: str, steps: int) -> DataFrame:
    return fc.latest_rows(feature_table(spark, data_dir)).withColumn("steps", F.lit(steps))


def recursive_forecast(spark: SparkSession, data_dir: str, horizon: int = 12,
                       weights: list[float] | None = None, intercept: float | None = None,
                       half_width: float | None = None) -> DataFrame:
    """Roll every station forward with a linear model (fitted on the training
    months when none is given), with widening bounds and zones."""
    if weights is None or intercept is None or half_width is None:
        weights, intercept, half_width = linear_model(spark, data_dir)
    out = fc.rollout(seeds(spark, data_dir, horizon), fc.linear_predictor(weights, intercept))
    return fc.with_bounds(out, F.lit(half_width)).select(
        "station", "horizon", "year", "month", "de_martonne_pred", "lower", "upper", "aridity_zone")


def forest_predictor(spark: SparkSession, ens: trees.Ensemble):
    bc = spark.sparkContext.broadcast(ens)

    def factory():
        e = bc.value
        return lambda x: trees.ensemble_predict(e, x)
    return factory


def forest_rollout(spark: SparkSession, data_dir: str, seed_rows: DataFrame,
                   served: ServedForest | None = None) -> DataFrame:
    served = served or served_forest(spark, data_dir)
    return fc.rollout(seed_rows, forest_predictor(spark, served.ensemble))


def forecast_all_stations(spark: SparkSession, data_dir: str, horizon: int = 12,
                          alpha: float = 0.1) -> DataFrame:
    """Forest rollout for every station with conformal bounds; stored as a results table."""
    from drylands.sources.results import read_result, write_result
    served = served_forest(spark, data_dir)
    hw = conformal_width(spark, served, alpha).select("half_width")
    out = forest_rollout(spark, data_dir, seeds(spark, data_dir, horizon), served)
    table = fc.with_bounds(out.crossJoin(F.broadcast(hw)), F.col("half_width")).select(
        "station", "horizon", "year", "month", "de_martonne_pred", "lower", "upper", "aridity_zone")
    root = table_dir(spark, data_dir, "results")
    write_result(table, root, "forecasts")
    return read_result(spark, root, "forecasts")

