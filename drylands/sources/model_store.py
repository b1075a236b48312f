"""Fitted models on storage, with their ordered feature lists and calibration.

A stored model is a folder: the MLlib model or a table of trees, a ``features`` table (name and
position), a ``meta`` table of named numbers and, optionally, the
``residuals`` a calibration is computed from.  ``_complete`` is written
last, so a half-written folder is never loaded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from drylands.operators.boosting import BoostedTrees
from drylands.operators.class_forests import ClassForest
from drylands.operators.forests import Forest
from drylands.operators.trees import joined_trees, separate_trees
from drylands.session import output_dir
from drylands.sources.tables import table_version

TREES = ("tree int, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
         "value array<double>, cover array<double>")
# A leaf of a classifier holds one share per class.
CLASS_TREES = TREES.replace("value array<double>", "value array<array<double>>")


def store_path(spark: SparkSession, kind: str, data_dir: str, *settings: object) -> str:
    """The folder of a model fitted on the readings in ``data_dir`` with these settings.

    Changed readings lead to another folder, so they are never answered by a
    model of the old ones.
    """
    version = table_version(spark, data_dir, "monthly_obs")
    digest = hashlib.sha1(repr((kind, data_dir, version, *settings)).encode()).hexdigest()[:16]
    return output_dir(spark, "models", f"{kind}-{digest}")


def is_complete(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.json(path.rstrip("/") + "/_complete").count() > 0
    except AnalysisException:
        return False


def save(spark: SparkSession, path: str, model, features: list[str], meta: dict[str, float],
         residuals: DataFrame | None = None, labels: Sequence[str] = ()) -> None:
    root = path.rstrip("/")
    if isinstance(model, BoostedTrees):
        meta = meta | {"start": model.start, "ordered": model.ordered}
        trees = pd.DataFrame({"tree": np.arange(len(model.feature)), "feature": model.feature.tolist(),
                              "threshold": model.threshold.tolist(), "value": model.value.tolist()})
        spark.createDataFrame(trees, "tree int, feature array<int>, threshold array<double>, value array<double>") \
            .coalesce(1).write.mode("overwrite").parquet(root + "/model")
    elif isinstance(model, Forest):
        nodes = CLASS_TREES if isinstance(model, ClassForest) else TREES
        spark.createDataFrame(separate_trees(model.ensemble), nodes).coalesce(1).write.mode("overwrite").parquet(root + "/model")
        spark.createDataFrame([(model.inputs,)], "inputs string").coalesce(1).write.mode("overwrite").parquet(root + "/inputs")
    else:
        model.write().overwrite().save(root + "/model")
    spark.createDataFrame(list(enumerate(labels)), "position int, label string") \
        .coalesce(1).write.mode("overwrite").parquet(root + "/labels")
    spark.createDataFrame(list(enumerate(features)), "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(root + "/features")
    spark.createDataFrame([(k, float(v)) for k, v in meta.items()], "name string, value double") \
        .coalesce(1).write.mode("overwrite").parquet(root + "/meta")
    if residuals is not None:
        residuals.write.mode("overwrite").parquet(root + "/residuals")
    spark.createDataFrame([(1,)], "done int").coalesce(1).write.mode("overwrite").json(root + "/_complete")


def load(spark: SparkSession, path: str, model_class):
    """(model, ordered feature names, meta dict) of a stored model."""
    root = path.rstrip("/")
    features = [r.feature for r in spark.read.parquet(root + "/features").orderBy("position").collect()]
    meta = {r.name: r.value for r in spark.read.parquet(root + "/meta").collect()}
    if model_class is BoostedTrees:
        trees = spark.read.parquet(root + "/model").toPandas().sort_values("tree")
        model = BoostedTrees(labels(spark, path), meta["start"], int(meta["ordered"]),
                             *(np.array(trees[c].tolist()) for c in ("feature", "threshold", "value")))
    elif issubclass(model_class, Forest):
        trees = spark.read.parquet(root + "/model").orderBy("tree").collect()
        model = model_class(joined_trees(trees, len(features)), spark.read.parquet(root + "/inputs").first().inputs)
    else:
        model = model_class.load(root + "/model")
    return model, features, meta


def labels(spark: SparkSession, path: str) -> list[str]:
    """The classes of a stored classifier, in the model's order."""
    return [r.label for r in spark.read.parquet(path.rstrip("/") + "/labels").orderBy("position").collect()]


def residuals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path.rstrip("/") + "/residuals")
