"""Scoring: regression errors, classification reports, residuals, intervals.

All scores are aggregates grouped by model (and horizon, year or station),
so they combine partially on each executor before one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drylands.functions.aridity import aridity_zone, nan_to_null
from drylands.operators.common import ordered_index

REGRESSORS = ["forest", "boosted", "linear_trend", "sarima"]
INTERVAL_MODELS = ["forest", "boosted"]
ZONE_CLASSIFIERS = ["zone_forest", "zone_boosted"]
RULE_MODEL = "dry_rule"
BASELINES = ["linear_trend", "sarima", "dry_rule"]
DRY = "drier-than-normal"
WET = "normal-or-wetter"
DRY_THRESHOLD = 10.0


def with_actual(outputs: DataFrame, aridity: DataFrame) -> DataFrame:
    """Attach the observed index of each output's target month as ``actual``."""
    actual = aridity.select("station", "year", "month", F.col("de_martonne").alias("actual"))
    return outputs.join(actual, ["station", "year", "month"], "left")


def regression_rows(scored: DataFrame, models: list[str] = REGRESSORS) -> DataFrame:
    """Regressor outputs with a prediction and an observed value; re-issues all count."""
    return (scored.filter(F.col("model").isin(models))
            .withColumn("pred_dm", nan_to_null(F.col("pred_dm")))
            .filter(F.col("pred_dm").isNotNull() & F.col("actual").isNotNull()))


def regression_aggs(pred: str = "pred_dm", actual: str = "actual") -> list[Column]:
    err = F.col(pred) - F.col(actual)
    ss_res = F.sum(err * err)
    ss_tot = F.var_pop(F.col(actual)) * F.count(F.lit(1))
    r2 = (F.when(ss_tot > 0, F.lit(1.0) - ss_res / ss_tot)
          .when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return [F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.abs(err)).alias("mae"),
            r2.alias("r2"),
            F.avg(err).alias("bias")]


def regression_metrics(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.groupBy(*by).agg(*regression_aggs())


def residual_summary(rows: DataFrame, by: list[str]) -> DataFrame:
    resid = F.col("actual") - F.col("pred_dm")
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(resid).alias("mean"),
                                 F.stddev_samp(resid).alias("std"),
                                 F.avg(F.abs(resid)).alias("mae"))


def classification_rows(scored: DataFrame) -> DataFrame:
    """Classifier and rule outputs with a label and an observed value, with their truth."""
    rows = scored.filter(F.col("model").isin(*ZONE_CLASSIFIERS, RULE_MODEL)
                         & F.col("pred_label").isNotNull() & F.col("actual").isNotNull())
    truth = (F.when(F.col("model") == RULE_MODEL,
                    F.when(F.col("actual") < DRY_THRESHOLD, F.lit(DRY)).otherwise(F.lit(WET)))
             .otherwise(aridity_zone(F.col("actual"))))
    return rows.select("model", truth.alias("truth"), F.col("pred_label").alias("predicted"))


def label_counts(labelled: DataFrame) -> DataFrame:
    """(model, truth, predicted) counts: the only pass over the classified rows."""
    return labelled.groupBy("model", "truth", "predicted").agg(F.count(F.lit(1)).alias("count"))


def model_labels(counts: DataFrame) -> DataFrame:
    """Per model, the union of true and predicted labels."""
    return (counts.select("model", F.col("truth").alias("label"))
            .unionByName(counts.select("model", F.col("predicted").alias("label")))
            .filter(F.col("label").isNotNull()).distinct())


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Dense matrix per model over its labels; pairs never seen count 0.

    The label grid is an equi-join on model of two label lists, so it holds
    labels squared rows per model, independent of the number of outputs.
    """
    labels = model_labels(counts)
    grid = (labels.withColumnRenamed("label", "actual_label")
            .join(labels.withColumnRenamed("label", "predicted_label"), "model"))
    c = counts.select("model", F.col("truth").alias("actual_label"),
                      F.col("predicted").alias("predicted_label"), "count")
    return (grid.join(c, ["model", "actual_label", "predicted_label"], "left")
            .select("model", "actual_label", "predicted_label",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def class_report(counts: DataFrame) -> DataFrame:
    """Per label precision, recall, F1 and support, then accuracy, macro and weighted rows.

    A chain of two aggregates over the pair counts.  A model's labels, a fixed
    vocabulary, meet in one row, to which its three summary rows are added.
    """
    n, none = F.col("count"), F.lit(0).cast("long")
    hit = F.when(F.col("truth") == F.col("predicted"), n).otherwise(none)
    sides = F.array(F.struct(F.col("truth").alias("label"), n.alias("support"), none.alias("predicted_n"),
                             hit.alias("hits")),
                    F.struct(F.col("predicted").alias("label"), none.alias("support"), n.alias("predicted_n"),
                             none.alias("hits")))
    per = (counts.select("model", F.explode(sides).alias("s")).select("model", "s.*")
           .filter(F.col("label").isNotNull()).groupBy("model", "label")
           .agg(*[F.sum(c).alias(c) for c in ("support", "predicted_n", "hits")])
           .withColumn("precision", _safe_div(F.col("hits"), F.col("predicted_n")))
           .withColumn("recall", _safe_div(F.col("hits"), F.col("support")))
           .withColumn("f1", _safe_div(2.0 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall"))))
    scores = ["precision", "recall", "f1"]
    total = F.sum("support")

    def summary(label: str, values: list[Column]) -> Column:
        return F.struct(F.lit(label).alias("label"), *[v.alias(c) for c, v in zip(scores, values)],
                        total.alias("support"))

    rows = per.groupBy("model").agg(
        F.collect_list(F.struct("label", *scores, "support")).alias("labels"),
        F.array(summary("accuracy", [_safe_div(F.sum("hits"), total)] * 3),
                summary("macro avg", [F.avg(c) for c in scores]),
                summary("weighted avg", [_safe_div(F.sum(F.col(c) * F.col("support")), total) for c in scores])
                ).alias("summaries"))
    return rows.select("model", F.explode(F.concat("labels", "summaries")).alias("r")).select("model", "r.*")


def interval_rows(scored: DataFrame) -> DataFrame:
    return (scored.filter(F.col("model").isin(INTERVAL_MODELS) & F.col("actual").isNotNull())
            .withColumn("lower", nan_to_null(F.col("lower")))
            .withColumn("upper", nan_to_null(F.col("upper"))))


def interval_coverage(rows: DataFrame, by: list[str]) -> DataFrame:
    covered = F.coalesce((F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper")),
                         F.lit(False))
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(covered.cast("double")).alias("coverage"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))


def conformal_level(n: Column, alpha) -> Column:
    """``min(1, ceil((n + 1) * (1 - alpha)) / n)`` in double precision."""
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    return F.least(F.lit(1.0), F.ceil((n.cast("double") + 1.0) * (F.lit(1.0) - a)).cast("double")
                   / n.cast("double"))


def exact_quantile_by_group(values: DataFrame, group: str, value: str,
                            level: DataFrame) -> DataFrame:
    """Linearly interpolated quantile of ``value`` per group at a per-group level.

    ``level`` has one row per group with ``n`` and ``level``.  The values are
    ranked with a distributed sort (no group is gathered in one task), then
    only the two order statistics around ``level * (n - 1)`` are joined back.
    """
    ranked = ordered_index(values.select(group, value), [group, value], "_pos")
    first = ranked.groupBy(group).agg(F.min("_pos").alias("_start"))
    ranked = ranked.join(first, group).withColumn("_rank", F.col("_pos") - F.col("_start"))
    target = level.withColumn("_p", F.col("level") * (F.col("n") - 1))
    target = (target.withColumn("_lo", F.floor("_p").cast("long"))
              .withColumn("_hi", F.ceil("_p").cast("long")))
    picks = (ranked.join(target.select(group, "_lo", "_hi"), group)
             .filter((F.col("_rank") == F.col("_lo")) | (F.col("_rank") == F.col("_hi")))
             .groupBy(group).agg(F.min(F.when(F.col("_rank") == F.col("_lo"), F.col(value))).alias("_vlo"),
                                 F.min(F.when(F.col("_rank") == F.col("_hi"), F.col(value))).alias("_vhi")))
    return (target.join(picks, group)
            .withColumn("half_width", F.col("_vlo") + (F.col("_p") - F.col("_lo"))
                        * (F.col("_vhi") - F.col("_vlo")))
            .select(group, "n", "level", "half_width"))


def conformal_half_width(residuals: DataFrame, alpha: float = 0.1, group: str = "model",
                         exact: bool = True) -> DataFrame:
    """Split-conformal half-width per group from absolute residuals ``r``."""
    counts = residuals.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    level = counts.withColumn("level", conformal_level(F.col("n"), alpha))
    if exact:
        return exact_quantile_by_group(residuals, group, "r", level)
    # Approximate: one sketch per group at that group's level.  The levels
    # are scalars (one per group), so they are read first and passed as the
    # literal levels the sketch needs.
    levels = {r[group]: (r["n"], r["level"]) for r in level.collect()}
    if not levels:
        return level.withColumn("half_width", F.lit(None).cast("double"))
    accuracy = 10000
    aggs = [F.percentile_approx(F.when(F.col(group) == g, F.col("r")), lv, accuracy).alias(f"q{i}")
            for i, (g, (_, lv)) in enumerate(levels.items())]
    wide = residuals.agg(*aggs)
    keys = list(levels)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias(group), F.col(f"q{i}").alias("half_width"))
        for i, k in enumerate(keys)])).alias("s")).select("s.*")
    return level.join(long, group).select(group, "n", "level", "half_width")


def quantiles_at_levels(values: DataFrame, value: str, levels: DataFrame, key: str) -> DataFrame:
    """Interpolated quantiles of one value column at many levels.

    ``levels`` holds ``key`` and ``level``.  The values are ranked once with
    a distributed sort; each level needs only the two order statistics
    around ``level * (n - 1)``, fetched with equi-joins on the rank.
    """
    n = values.agg(F.count(F.lit(1)).alias("n"))
    ranked = ordered_index(values.select(value), [value], "_rank")
    target = (levels.crossJoin(F.broadcast(n))
              .withColumn("_p", F.col("level") * (F.col("n") - 1))
              .withColumn("_lo", F.floor("_p").cast("long"))
              .withColumn("_hi", F.ceil("_p").cast("long")))
    lo = ranked.select(F.col("_rank").alias("_lo"), F.col(value).alias("_vlo"))
    hi = ranked.select(F.col("_rank").alias("_hi"), F.col(value).alias("_vhi"))
    return (target.join(lo, "_lo", "left").join(hi, "_hi", "left")
            .withColumn("quantile", F.col("_vlo") + (F.col("_p") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
            .select(key, "n", "level", "quantile"))


def conformal_widths_at(residuals: DataFrame, alphas: DataFrame) -> DataFrame:
    """Conformal half-width for every requested miscoverage ``alpha``."""
    n = residuals.agg(F.count(F.lit(1)).alias("n_cal"))
    levels = (alphas.crossJoin(F.broadcast(n))
              .withColumn("level", conformal_level(F.col("n_cal"), F.col("alpha")))
              .select("alpha", "level"))
    return (quantiles_at_levels(residuals, "r", levels, "alpha")
            .select("alpha", F.col("quantile").alias("half_width")))
