import pytest

from drylands.plans import evaluation as ev
from tests.conftest import assert_same

SQL_CHECKED = [
    (ev.regression_metrics, ev.REGRESSION_METRICS_SQL),
    (ev.residuals_by_year, ev.RESIDUALS_BY_YEAR_SQL),
    (ev.residuals_by_station, ev.RESIDUALS_BY_STATION_SQL),
    (ev.interval_coverage, ev.INTERVAL_COVERAGE_SQL),
    (ev.conformal_interval, ev.CONFORMAL_INTERVAL_SQL),
    (ev.class_report, ev.CLASS_REPORT_SQL),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (ev.leaderboard, ev.LEADERBOARD_SQL),
    (ev.best_classifier, ev.BEST_CLASSIFIER_SQL),
    (ev.model_health, ev.MODEL_HEALTH_SQL),
    (ev.prediction_table, ev.PREDICTION_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql, digits=6)


def test_approx_conformal_within_rank_band(spark, odd_dir):
    exact = {r.model: r for r in ev.conformal_interval(spark, odd_dir).collect()}
    approx = {r.model: r for r in ev.approx_conformal_interval(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    res = ev._calibration_residuals(spark, odd_dir, 2024).toPandas()
    for m, e in exact.items():
        a = approx[m]
        assert a.n == e.n and a.level == e.level
        r = sorted(res.loc[res.model == m, "r"])
        pos = e.level * (e.n - 1)
        band = max(1, int(0.001 * e.n))
        lo = r[max(0, int(pos) - band)]
        hi = r[min(len(r) - 1, int(pos) + 1 + band)]
        assert lo <= a.half_width <= hi


def test_conformal_fixture(spark):
    from drylands.operators.scoring import conformal_half_width
    df = spark.createDataFrame([("m", float(i)) for i in range(1, 49)], "model string, r double")
    row = conformal_half_width(df, 0.1).first()
    assert row.half_width == pytest.approx(45.0625)
