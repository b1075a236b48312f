import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from drylands.functions.special import digamma, gamma_cdf
from drylands.plans import features as jobs
from tests.conftest import assert_same, duck

SQL_CHECKED = [
    (jobs.impute_climatology, jobs.IMPUTE_CLIMATOLOGY_SQL),
    (jobs.flag_outliers_iqr, jobs.FLAG_OUTLIERS_SQL),
    (jobs.clean_observations, jobs.CLEAN_OBSERVATIONS_SQL),
    (jobs.lag_features, jobs.LAG_FEATURES_SQL),
    (jobs.trailing_means, jobs.TRAILING_MEANS_SQL),
    (jobs.rolling_precip_total, jobs.ROLLING_PRECIP_TOTAL_SQL),
    (jobs.complete_rows, jobs.COMPLETE_ROWS_SQL),
    (jobs.temporal_split, jobs.TEMPORAL_SPLIT_SQL),
    (jobs.leakage_check, jobs.LEAKAGE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_gamma_fit_solves_likelihood_equation(spark, odd_dir):
    fits = jobs.gamma_fit(spark, odd_dir).collect()
    assert fits
    totals = jobs.rolling_precip_total(spark, odd_dir).toPandas()
    for r in fits[:40]:
        t = totals.loc[totals.station == r.station, f"precip_total{r.window}"].dropna().to_numpy()
        assert r.n_totals == len(t) and r.n_totals >= r.window + 1
        pos = t[t > 0]
        assert r.n_positive == len(pos)
        assert r.p_zero == pytest.approx((t == 0).mean())
        if len(pos) < 5:
            assert r.shape == 1.0
        elif pos.min() == pos.max():
            assert r.shape is None and r.scale is None
        else:
            s = math.log(pos.mean()) - np.log(pos).mean()
            k = r.shape
            assert math.log(k) - digamma(np.array([k]))[0] == pytest.approx(s, rel=1e-9, abs=1e-12)
            assert r.scale == pytest.approx(pos.mean() / k, rel=1e-12)


def test_spi_laws(spark, odd_dir):
    df = jobs.spi(spark, odd_dir)
    totals = jobs.rolling_precip_total(spark, odd_dir)
    j = df.join(totals, ["station", "year", "month"]).toPandas()
    for n in (3, 6, 12):
        v = j[f"spi{n}"].dropna()
        assert ((v >= -4.7536) & (v <= 4.7536)).all()
        for _, g in j[["station", f"precip_total{n}", f"spi{n}"]].dropna().groupby("station"):
            g = g.sort_values([f"precip_total{n}", f"spi{n}"])
            assert (np.diff(g[f"spi{n}"].to_numpy()) >= -1e-12).all()


def test_spi_drought_fixture(spark):
    # Sixty wet months of 40 mm then twenty dry months of 2 mm: the last
    # 3-month SPI is deep in drought.
    rows = [("X", 2000 + i // 12, i % 12 + 1, 10.0, 15.0, 5.0, 40.0 if i < 60 else 2.0)
            for i in range(80)]
    panel = spark.createDataFrame(
        rows, "station string, year int, month int, temp_avg double, temp_max double, "
              "temp_min double, precip_sum double")
    from drylands.operators import drought, windows
    out = drought.add_spi(windows.rolling_totals(panel)).orderBy("year", "month").collect()
    assert out[-1].spi3 == pytest.approx(-1.802728, abs=2e-6)


def test_feature_matrix_vectors(spark, odd_dir):
    fm = jobs.feature_matrix(spark, odd_dir)
    ft = jobs.feature_table(spark, odd_dir)
    j = fm.join(ft, ["station", "year", "month"]).limit(500).toPandas()
    from drylands.operators.features import FORECAST_FEATURES, NOWCAST_FEATURES
    for _, r in j.iterrows():
        assert len(r.forecast) == 15 and len(r.nowcast) == 21
        for i, c in enumerate(FORECAST_FEATURES):
            want = 0.0 if r[c] is None or (isinstance(r[c], float) and math.isnan(r[c])) else r[c]
            assert r.forecast[i] == pytest.approx(want)
        assert r.label == r.de_martonne


def test_target_correlations_against_numpy(spark, odd_dir):
    got = {r.feature: r for r in jobs.target_correlations_job(spark, odd_dir).collect()}
    ft = jobs.feature_table(spark, odd_dir).toPandas()
    for f, r in got.items():
        sub = ft[["de_martonne", f]].dropna()
        assert r.n == len(sub)
        if len(sub) > 1 and sub[f].std() > 0:
            assert r.r == pytest.approx(np.corrcoef(sub.de_martonne, sub[f])[0, 1], abs=1e-9)


def test_trend_test_rows(spark, odd_dir):
    df = jobs.trend_test_job(spark, odd_dir).toPandas()
    assert (df.n_years >= 4).all()
    assert set(df.direction) <= {"INCREASING", "DECLINING"}
    assert ((df.p_value >= 0) & (df.p_value <= 1)).all()


def test_gamma_cdf_is_exact_and_ends_soon():
    """Whole-number shapes have a closed form; the totals are made up."""
    rng = np.random.default_rng(3)
    shape, x = rng.integers(1, 30, 50_000), rng.uniform(0.01, 90, 50_000)
    began = time.process_time()
    found = gamma_cdf(x, shape, np.full(50_000, 2.0))
    assert time.process_time() - began < 1.0
    z, term, above = x / 2, np.ones(50_000), np.zeros(50_000)
    for n in range(30):
        above += np.where(n < shape, term, 0.0)
        term *= z / (n + 1)
    assert np.allclose(found, 1 - np.exp(-z) * above, rtol=0, atol=1e-13)
