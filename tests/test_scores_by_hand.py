"""Scores, rollouts and model keys against values worked out by hand."""

import numpy as np
import pandas as pd
import pytest
from drylands.operators.scoring import class_report
from drylands.session import side_by_side
from drylands.sources.tables import table_version


def test_class_report(spark):
    # 44 dry months found, 20 missed, 6 false alarms, 74 wet months right; one model never right.
    counts = spark.createDataFrame(
        [("rule", "dry", "dry", 44), ("rule", "dry", "wet", 20), ("rule", "wet", "dry", 6), ("rule", "wet", "wet", 74),
         ("wrong", "a", "b", 3)], "model string, truth string, predicted string, count long")
    got = {(r.model, r.label): r for r in class_report(counts).collect()}
    assert len(got) == 10
    assert got["rule", "dry"].precision == pytest.approx(44 / 50)
    assert got["rule", "dry"].recall == pytest.approx(44 / 64)
    assert got["rule", "accuracy"].f1 == pytest.approx(118 / 144)
    assert got["rule", "weighted avg"].f1 == pytest.approx(0.815621429)
    assert got["rule", "weighted avg"].support == 144
    assert got["wrong", "b"].support == 0 and got["wrong", "accuracy"].f1 == 0.0


def test_changed_readings_change_the_version(spark, tmp_path):
    path = str(tmp_path / "monthly_obs.parquet")
    spark.range(5).write.parquet(path)
    before = table_version(spark, str(tmp_path), "monthly_obs")
    assert table_version(spark, str(tmp_path), "monthly_obs") == before
    spark.range(1).write.mode("append").parquet(path)
    assert table_version(spark, str(tmp_path), "monthly_obs") != before


def test_jobs_side_by_side_keep_their_order(spark):
    assert side_by_side(spark, *[lambda n=n: spark.range(n).count() for n in (3, 1, 2)]) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda: 1 // 0)
