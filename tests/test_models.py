"""Model jobs on the odd tables with small ensembles."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from drylands.plans import models as jobs


@pytest.fixture(scope="module")
def frame(spark, odd_dir):
    return jobs.training_frame(spark, odd_dir)


@pytest.fixture(scope="module")
def forest(spark, odd_dir, frame):
    return jobs.fit_forest(spark, odd_dir, num_trees=12, frame=frame)


def test_forest_store_round_trip(spark, odd_dir, forest, frame):
    loaded = jobs.served_forest(spark, odd_dir, num_trees=12)
    test = jobs._part(frame, "test")
    a = forest.model.transform(test).select("station", "year", "month", "prediction").toPandas()
    b = loaded.model.transform(test).select("station", "year", "month", "prediction").toPandas()
    assert np.allclose(a.sort_values(["station", "year", "month"]).prediction,
                       b.sort_values(["station", "year", "month"]).prediction)


def test_exported_trees_match_transform(forest, frame):
    test = jobs._part(frame, "test").limit(300)
    pdf = forest.model.transform(test).select("forecast", "prediction").toPandas()
    x = np.array(pdf.forecast.tolist())
    from drylands.operators.trees import ensemble_predict
    assert np.allclose(ensemble_predict(forest.ensemble, x), pdf.prediction, atol=1e-9)


def test_tree_spread_laws(forest, frame):
    rows = frame.filter(F.col("split") == "test")
    out = jobs.tree_spread(rows, forest.ensemble, 0.1).toPandas()
    assert (out.lower <= out.prediction + 1e-9).all() and (out.prediction <= out.upper + 1e-9).all()
    ext = jobs.tree_spread(rows, forest.ensemble, 0.0).toPandas()
    assert (ext.lower <= out.lower + 1e-12).all() and (ext.upper >= out.upper - 1e-12).all()


def test_shap_table_laws(forest, frame):
    rows = frame.filter(F.col("split") == "validation")
    shap = jobs.shap_table(rows, forest.ensemble).toPandas()
    pred = forest.model.transform(jobs._part(frame, "validation")).select(
        "station", "year", "month", "prediction").toPandas()
    g = shap.groupby(["station", "year", "month"]).agg(s=("shap", "sum"), b=("base_value", "first"),
                                                       n=("feature", "count"))
    j = g.reset_index().merge(pred, on=["station", "year", "month"])
    assert (j.n == 15).all()
    assert np.allclose(j.s + j.b, j.prediction, atol=1e-6)
    top = shap[shap["rank"] == 1].merge(
        shap.groupby(["station", "year", "month"]).shap.apply(lambda s: s.abs().max()).rename("m").reset_index())
    assert np.allclose(top.shap.abs(), top.m)


def _brute_rollout(seed, w, b, steps):
    import math
    d = [seed["dm_lag1"], seed["de_martonne"]]
    y, m = seed["year"], seed["month"]
    out = []
    for h in range(1, steps + 1):
        m += 1
        if m == 13:
            y, m = y + 1, 1
        x = [math.sin(2 * math.pi * m / 12), math.cos(2 * math.pi * m / 12), d[-1], d[-2],
             d[-3] if len(d) >= 3 else d[-1], seed["precip_sum"], seed["temp_avg"],
             (seed["precip_lag1"] + seed["precip_sum"]) / 2, (seed["precip_lag1"] + seed["precip_sum"]) / 2,
             (seed["precip_lag1"] + seed["precip_sum"]) / 2, np.mean(d[-3:]), np.mean(d[-6:]),
             seed["temp_roll3"], seed["spi3_lag1"], seed["spi6_lag1"]]
        p = b + float(np.dot(w, x))
        d.append(p)
        out.append((h, y, m, p))
    return out


def test_boosted_regressor_is_stored_with_its_rounds(spark, odd_dir, frame):
    out = jobs.boosted_regressor(spark, odd_dir, frame).toPandas()
    stored = jobs.served_boosted(spark, odd_dir, frame)
    assert (out.rounds == len(stored.feature)).all() and 1 <= len(stored.feature) <= 15
    again = jobs.boosted_predict(frame.filter(F.col("split") == "test"), stored).toPandas()
    key = ["station", "year", "month"]
    assert np.allclose(out.sort_values(key).prediction, again.sort_values(key).prediction)
