"""Jobs that score the stored model outputs against the observed aridity index."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drylands.functions.numeric import round_half_even

from drylands.functions.aridity import nan_to_null
from drylands.operators import scoring
from drylands.plans.observations import PANEL_SQL, aridity_panel
from drylands.session import checkpoint_dir, table_dir
from drylands.sources.results import read_result, write_result
from drylands.sources.tables import read_table

# Stored outputs with the observed index of their target month.
SCORED_SQL = PANEL_SQL + """
, scored AS (
  SELECT f.*, CASE WHEN isnan(f.pred_dm) THEN NULL ELSE f.pred_dm END AS pred,
         CASE WHEN isnan(f.lower) THEN NULL ELSE f.lower END AS lo,
         CASE WHEN isnan(f.upper) THEN NULL ELSE f.upper END AS hi,
         z.de_martonne AS actual
  FROM forecast_log f LEFT JOIN z ON f.station = z.station AND f.year = z.year AND f.month = z.month)
, reg AS (SELECT * FROM scored
          WHERE model IN ('forest', 'boosted', 'linear_trend', 'sarima')
            AND pred IS NOT NULL AND actual IS NOT NULL)
"""

REGRESSION_METRICS_SQL = SCORED_SQL + """
SELECT model, horizon, count(*) AS n, sqrt(avg((pred - actual) ^ 2)) AS rmse,
       avg(abs(pred - actual)) AS mae,
       CASE WHEN var_pop(actual) * count(*) > 0
            THEN 1 - sum((pred - actual) ^ 2) / (var_pop(actual) * count(*))
            WHEN sum((pred - actual) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2,
       avg(pred - actual) AS bias
FROM reg GROUP BY model, horizon"""

RESIDUALS_BY_YEAR_SQL = SCORED_SQL + """
SELECT model, year, count(*) AS n, avg(actual - pred) AS mean, stddev_samp(actual - pred) AS std,
       avg(abs(actual - pred)) AS mae
FROM reg GROUP BY model, year"""

RESIDUALS_BY_STATION_SQL = SCORED_SQL + """
SELECT model, station, count(*) AS n, avg(actual - pred) AS mean, stddev_samp(actual - pred) AS std,
       avg(abs(actual - pred)) AS mae
FROM reg GROUP BY model, station"""

INTERVAL_COVERAGE_SQL = SCORED_SQL + """
SELECT model, horizon, count(*) AS n,
       avg(CASE WHEN lo <= actual AND actual <= hi THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(hi - lo) AS mean_width
FROM scored WHERE model IN ('forest', 'boosted') AND actual IS NOT NULL
GROUP BY model, horizon"""

CONFORMAL_INTERVAL_SQL = SCORED_SQL + """
, cal AS (SELECT model, abs(actual - pred) AS r FROM reg
          WHERE model IN ('forest', 'boosted') AND horizon = 1 AND year = 2024)
, lv AS (SELECT model, count(*) AS n,
                least(1.0, ceil((count(*) + 1) * 0.9) / count(*)) AS level FROM cal GROUP BY model)
, ranked AS (SELECT model, r, row_number() OVER (PARTITION BY model ORDER BY r) - 1 AS k FROM cal)
SELECT lv.model, lv.n, lv.level,
       min(CASE WHEN k = floor(level * (n - 1)) THEN r END)
       + (level * (n - 1) - floor(level * (n - 1)))
       * (min(CASE WHEN k = ceil(level * (n - 1)) THEN r END)
          - min(CASE WHEN k = floor(level * (n - 1)) THEN r END)) AS half_width
FROM lv JOIN ranked USING (model)
GROUP BY lv.model, lv.n, lv.level"""

_CLASSIFIED_SQL = SCORED_SQL + """
, cls AS (
  SELECT model,
         CASE WHEN model = 'dry_rule' THEN
                CASE WHEN actual < 10 THEN 'drier-than-normal' ELSE 'normal-or-wetter' END
              WHEN actual < 5 THEN 'Hyper-arid' WHEN actual < 10 THEN 'Arid'
              WHEN actual < 20 THEN 'Semi-arid' WHEN actual < 30 THEN 'Sub-humid'
              WHEN actual >= 30 THEN 'Humid' END AS truth,
         pred_label AS predicted
  FROM scored
  WHERE model IN ('zone_forest', 'zone_boosted', 'dry_rule')
    AND pred_label IS NOT NULL AND actual IS NOT NULL)
, labels AS (SELECT DISTINCT model, truth AS label FROM cls
             UNION SELECT DISTINCT model, predicted FROM cls)
"""

CONFUSION_MATRIX_SQL = _CLASSIFIED_SQL + """
SELECT a.model, a.label AS actual_label, p.label AS predicted_label,
       (SELECT count(*) FROM cls WHERE cls.model = a.model AND cls.truth = a.label
                                   AND cls.predicted = p.label) AS count
FROM labels a JOIN labels p ON a.model = p.model"""

_PER_LABEL_SQL = _CLASSIFIED_SQL + """
, per AS (
  SELECT l.model, l.label,
    (SELECT count(*) FROM cls WHERE cls.model = l.model AND truth = l.label) AS support,
    (SELECT count(*) FROM cls WHERE cls.model = l.model AND predicted = l.label) AS pn,
    (SELECT count(*) FROM cls WHERE cls.model = l.model AND truth = l.label AND predicted = l.label) AS hits
  FROM labels l)
, pr AS (SELECT model, label, support,
           CASE WHEN pn = 0 THEN 0.0 ELSE hits / pn END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE hits / support END AS recall FROM per)
, f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                       ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr)
, report AS (
  SELECT model, label, precision, recall, f1, support FROM f
  UNION ALL
  SELECT model, 'accuracy', avg(CASE WHEN truth = predicted THEN 1.0 ELSE 0.0 END),
         avg(CASE WHEN truth = predicted THEN 1.0 ELSE 0.0 END),
         avg(CASE WHEN truth = predicted THEN 1.0 ELSE 0.0 END), count(*) FROM cls GROUP BY model
  UNION ALL
  SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f GROUP BY model
  UNION ALL
  SELECT model, 'weighted avg', sum(precision * support) / sum(support),
         sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
  FROM f GROUP BY model)
"""

CLASS_REPORT_SQL = _PER_LABEL_SQL + "SELECT * FROM report"

_LEADERBOARD_SQL = _PER_LABEL_SQL + """
, regm AS (
  SELECT model, count(*) AS n, sqrt(avg((pred - actual) ^ 2)) AS rmse, avg(abs(pred - actual)) AS mae,
         CASE WHEN var_pop(actual) * count(*) > 0
              THEN 1 - sum((pred - actual) ^ 2) / (var_pop(actual) * count(*))
              WHEN sum((pred - actual) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2,
         avg(pred - actual) AS bias
  FROM reg GROUP BY model)
, cov AS (SELECT model, avg(CASE WHEN lo <= actual AND actual <= hi THEN 1.0 ELSE 0.0 END) AS c
          FROM scored WHERE model IN ('forest', 'boosted') AND actual IS NOT NULL GROUP BY model)
, clsm AS (SELECT r.model, count_n.n,
                  max(CASE WHEN label = 'weighted avg' THEN f1 END) AS f1w,
                  max(CASE WHEN label = 'macro avg' THEN f1 END) AS f1m
           FROM report r JOIN (SELECT model, count(*) AS n FROM cls GROUP BY model) count_n
             ON r.model = count_n.model
           GROUP BY r.model, count_n.n)
, lb AS (
  SELECT regm.model, 'regression' AS task, regm.n, rmse, mae, r2, bias,
         CAST(NULL AS DOUBLE) AS f1_weighted, cov.c AS interval_coverage_90,
         CAST(NULL AS DOUBLE) AS f1_macro
  FROM regm LEFT JOIN cov ON regm.model = cov.model
  UNION ALL
  SELECT model, CASE WHEN model = 'dry_rule' THEN 'binary-classification' ELSE 'classification' END,
         n, NULL, NULL, NULL, NULL, f1w, NULL, CASE WHEN model = 'dry_rule' THEN NULL ELSE f1m END
  FROM clsm)
, leaderboard AS (
  SELECT *, model IN ('linear_trend', 'sarima', 'dry_rule') AS baseline,
         coalesce(interval_coverage_90 < 0.88, false) AS low_coverage FROM lb)
, best AS (
  SELECT model, f1_macro FROM (
    SELECT model, f1_macro,
           row_number() OVER (ORDER BY f1_macro DESC, CASE WHEN model = 'zone_forest' THEN 0 ELSE 1 END) AS r
    FROM leaderboard WHERE model IN ('zone_forest', 'zone_boosted') AND f1_macro IS NOT NULL)
  WHERE r = 1)
, chosen AS (SELECT coalesce((SELECT model FROM best), 'zone_forest') AS model)
, gates AS (
  SELECT m.model,
         coalesce(CASE WHEN m.model IN ('forest', 'boosted') THEN l.r2 >= 0.85 AND l.rmse < 8
                       ELSE l.f1_weighted >= 0.85 END, false) AS passed
  FROM (SELECT 'forest' AS model UNION ALL SELECT 'boosted' UNION ALL SELECT model FROM chosen) m
  LEFT JOIN leaderboard l ON l.model = m.model)
"""

LEADERBOARD_SQL = _LEADERBOARD_SQL + "SELECT * FROM leaderboard"
BEST_CLASSIFIER_SQL = _LEADERBOARD_SQL + "SELECT * FROM best"
MODEL_HEALTH_SQL = _LEADERBOARD_SQL + """
SELECT model, passed, bool_and(passed) OVER () AS overall_pass,
       NOT bool_and(passed) OVER () AS retrain_recommended FROM gates"""

PREDICTION_TABLE_SQL = SCORED_SQL + """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model, station, year, month
                                 ORDER BY issued_at DESC, forecast_id DESC) AS r
    FROM scored WHERE model IN ('forest', 'boosted') AND horizon = 1) WHERE r = 1)
SELECT t.station, t.year, t.month, round_even(max(t.actual), 4) AS de_martonne,
       round_even(max(CASE WHEN model = 'forest' THEN pred END), 4) AS pred_rf,
       round_even(max(CASE WHEN model = 'forest' THEN lo END), 4) AS pred_rf_lo,
       round_even(max(CASE WHEN model = 'forest' THEN hi END), 4) AS pred_rf_hi,
       round_even(max(CASE WHEN model = 'boosted' THEN pred END), 4) AS pred_xgb
FROM latest t WHERE t.actual IS NOT NULL
GROUP BY t.station, t.year, t.month"""


def scored_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs = read_table(spark, data_dir, "forecast_log")
    return scoring.with_actual(outputs, aridity_panel(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, R squared and bias of every regressor per horizon."""
    rows = scoring.regression_rows(scored_outputs(spark, data_dir))
    return scoring.regression_metrics(rows, ["model", "horizon"])


def residuals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scoring.regression_rows(scored_outputs(spark, data_dir))
    return scoring.residual_summary(rows, ["model", "year"])


def residuals_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scoring.regression_rows(scored_outputs(spark, data_dir))
    return scoring.residual_summary(rows, ["model", "station"])


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scoring.interval_rows(scored_outputs(spark, data_dir))
    return scoring.interval_coverage(rows, ["model", "horizon"])


def _calibration_residuals(spark: SparkSession, data_dir: str, cal_year: int) -> DataFrame:
    rows = scoring.regression_rows(scored_outputs(spark, data_dir), scoring.INTERVAL_MODELS)
    rows = rows.filter((F.col("horizon") == 1) & (F.col("year") == cal_year))
    return rows.select("model", F.abs(F.col("actual") - F.col("pred_dm")).alias("r"))


def conformal_interval(spark: SparkSession, data_dir: str, alpha: float = 0.1,
                       cal_year: int = 2024) -> DataFrame:
    """Exact split-conformal half-width per interval model from its calibration year."""
    return scoring.conformal_half_width(_calibration_residuals(spark, data_dir, cal_year), alpha)


def approx_conformal_interval(spark: SparkSession, data_dir: str, alpha: float = 0.1,
                              cal_year: int = 2024) -> DataFrame:
    """The same half-width from a bounded-memory quantile sketch."""
    return scoring.conformal_half_width(_calibration_residuals(spark, data_dir, cal_year), alpha,
                                        exact=False)


def _label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.label_counts(scoring.classification_rows(scored_outputs(spark, data_dir)))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.class_report(_label_counts(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.confusion_matrix(_label_counts(spark, data_dir))


LEADERBOARD_COLUMNS = ["model", "task", "n", "rmse", "mae", "r2", "bias", "f1_weighted",
                       "interval_coverage_90", "f1_macro", "baseline", "low_coverage"]


def leaderboard_table(scored: DataFrame) -> DataFrame:
    """One row per model: regression, classification and coverage metrics where they apply."""
    reg = scoring.regression_metrics(scoring.regression_rows(scored), ["model"])
    cov = scoring.interval_coverage(scoring.interval_rows(scored), ["model"]).select(
        "model", F.col("coverage").alias("interval_coverage_90"))
    reg = (reg.join(cov, "model", "left")
           .withColumn("task", F.lit("regression"))
           .withColumn("f1_weighted", F.lit(None).cast("double"))
           .withColumn("f1_macro", F.lit(None).cast("double")))
    counts = scoring.label_counts(scoring.classification_rows(scored))
    report = scoring.class_report(counts)
    cls = (report.groupBy("model").agg(
        F.max(F.when(F.col("label") == "weighted avg", F.col("f1"))).alias("f1_weighted"),
        F.max(F.when(F.col("label") == "macro avg", F.col("f1"))).alias("f1_macro_all"),
        F.max(F.when(F.col("label") == "accuracy", F.col("support"))).alias("n")))
    cls = cls.select(
        "model",
        F.when(F.col("model") == scoring.RULE_MODEL, F.lit("binary-classification"))
        .otherwise(F.lit("classification")).alias("task"),
        "n", *[F.lit(None).cast("double").alias(c) for c in ["rmse", "mae", "r2", "bias"]],
        "f1_weighted", F.lit(None).cast("double").alias("interval_coverage_90"),
        F.when(F.col("model") != scoring.RULE_MODEL, F.col("f1_macro_all")).alias("f1_macro"))
    board = reg.select(*LEADERBOARD_COLUMNS[:10]).unionByName(cls.select(*LEADERBOARD_COLUMNS[:10]))
    return (board.withColumn("n", F.col("n").cast("long"))
            .withColumn("baseline", F.col("model").isin(scoring.BASELINES))
            .withColumn("low_coverage", F.coalesce(F.col("interval_coverage_90") < 0.88, F.lit(False))))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model comparison table, written as a results table and read back."""
    board = leaderboard_table(scored_outputs(spark, data_dir))
    path = table_dir(spark, data_dir, "results")
    write_result(board, path, "leaderboard")
    return read_result(spark, path, "leaderboard")


def choose_classifier(board: DataFrame) -> DataFrame:
    """Boosting is served only on strictly higher macro F1; a tie keeps the forest.

    One row (model, f1_macro), or none when neither classifier has a macro F1.
    """
    cand = board.filter(F.col("model").isin(scoring.ZONE_CLASSIFIERS) & F.col("f1_macro").isNotNull())
    keep_forest = F.when(F.col("model") == "zone_forest", F.lit(1)).otherwise(F.lit(0))
    pick = F.struct(F.col("f1_macro"), keep_forest)
    return (cand.agg(F.max_by("model", pick).alias("model"), F.max(pick).alias("k"))
            .filter(F.col("model").isNotNull())
            .select("model", F.col("k.f1_macro").alias("f1_macro")))


def best_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return choose_classifier(leaderboard_table(scored_outputs(spark, data_dir)))


# Baselines that predict the index itself.
STATISTICAL = ["linear_trend", "sarima"]
HEALTH_R2 = 0.85
HEALTH_RMSE = 8.0
HEALTH_F1 = 0.85


def health_table(board: DataFrame) -> DataFrame:
    """Quality gates for the two regressors and the chosen classifier."""
    spark = board.sparkSession
    checkpoint_dir(spark)
    # One row per model, read four times below.
    board = board.checkpoint()
    chosen = choose_classifier(board).agg(F.coalesce(F.max("model"), F.lit("zone_forest")).alias("model"))
    models = spark.createDataFrame([("forest",), ("boosted",)], "model string").unionByName(chosen)
    gated = models.join(board, "model", "left")
    passed = F.coalesce(
        F.when(F.col("model").isin(scoring.INTERVAL_MODELS),
               (F.col("r2") >= HEALTH_R2) & (F.col("rmse") < HEALTH_RMSE))
        .otherwise(F.col("f1_weighted") >= HEALTH_F1), F.lit(False))
    gated = gated.select("model", passed.alias("passed"))
    overall = gated.agg(F.bool_and("passed").alias("overall_pass"))
    return (gated.crossJoin(F.broadcast(overall))
            .withColumn("retrain_recommended", ~F.col("overall_pass")))


def model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_table(leaderboard_table(scored_outputs(spark, data_dir)))


def prediction_table_from(scored: DataFrame) -> DataFrame:
    """Per observed target month, the latest one-step forest and boosted outputs."""
    rows = scored.filter(F.col("model").isin(scoring.INTERVAL_MODELS) & (F.col("horizon") == 1))
    order = F.struct("issued_at", "forecast_id")
    vals = F.struct(nan_to_null(F.col("pred_dm")).alias("p"), nan_to_null(F.col("lower")).alias("lo"),
                    nan_to_null(F.col("upper")).alias("hi"))

    def latest(model: str):
        return F.max_by(F.when(F.col("model") == model, vals),
                        F.when(F.col("model") == model, order))

    agg = rows.groupBy("station", "year", "month").agg(
        F.max("actual").alias("actual"), latest("forest").alias("rf"), latest("boosted").alias("xgb"))
    return agg.filter(F.col("actual").isNotNull()).select(
        "station", "year", "month",
        round_half_even(F.col("actual"), 4).alias("de_martonne"),
        round_half_even(F.col("rf.p"), 4).alias("pred_rf"),
        round_half_even(F.col("rf.lo"), 4).alias("pred_rf_lo"),
        round_half_even(F.col("rf.hi"), 4).alias("pred_rf_hi"),
        round_half_even(F.col("xgb.p"), 4).alias("pred_xgb"))


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_table_from(scored_outputs(spark, data_dir))


def compare_with_baselines(rows: DataFrame) -> DataFrame:
    """Each learned regressor beside each statistical baseline on the targets both predicted.

    A target's outputs meet in one row per (station, month, horizon), so the
    outputs are shuffled once for all pairs.
    """
    value = F.struct("issued_at", "forecast_id", F.col("pred_dm").alias("pred"),
                     F.coalesce(F.col("actual").between(F.col("lower"), F.col("upper")), F.lit(False)).alias("covered"))
    names = [*scoring.INTERVAL_MODELS, *STATISTICAL]
    targets = rows.groupBy("station", "year", "month", "horizon").agg(
        F.max("actual").alias("actual"), *[F.max(F.when(F.col("model") == m, value)).alias(m) for m in names])
    pairs = [F.struct(F.lit(m).alias("model"), F.lit(b).alias("baseline"), F.col(f"{m}.pred").alias("m_pred"),
                      F.col(f"{m}.covered").alias("covered"), F.col(f"{b}.pred").alias("b_pred"))
             for m in scoring.INTERVAL_MODELS for b in STATISTICAL]
    both = targets.select("actual", F.explode(F.array(*pairs)).alias("p")).select("actual", "p.*").filter(
        F.col("m_pred").isNotNull() & F.col("b_pred").isNotNull())
    n, m_rmse, _, m_r2, _ = scoring.regression_aggs("m_pred")
    _, b_rmse, _, b_r2, _ = scoring.regression_aggs("b_pred")
    out = both.groupBy("model", "baseline").agg(
        n, m_rmse.alias("model_rmse"), b_rmse.alias("baseline_rmse"), m_r2.alias("model_r2"),
        b_r2.alias("baseline_r2"), F.avg(F.col("covered").cast("double")).alias("coverage"))
    return out.withColumn("clear_improvement", (F.col("model_rmse") < F.col("baseline_rmse"))
                          & (F.col("model_r2") > F.col("baseline_r2")) & F.col("coverage").between(0.85, 0.95))


def baseline_comparison(spark: SparkSession, data_dir: str, first_year: int = 2023) -> DataFrame:
    """Whether each learned regressor clearly beats each baseline on the same targets; stored as a results table."""
    rows = scoring.regression_rows(scored_outputs(spark, data_dir)).filter(F.col("year") >= first_year)
    rows = rows.withColumns({c: nan_to_null(F.col(c)) for c in ("lower", "upper")})
    path = table_dir(spark, data_dir, "results")
    write_result(compare_with_baselines(rows), path, "baseline_comparison")
    return read_result(spark, path, "baseline_comparison")
