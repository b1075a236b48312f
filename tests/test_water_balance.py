"""Water balance and drought index against values worked out independently."""

import math

import numpy as np
import pytest

from drylands.operators.water_balance import log_logistic_index, water_balance


def _readings(spark, months=range(1, 13), temp=15.0):
    return spark.createDataFrame([("A", 2001, m, temp, 40.0) for m in months],
                                 "station string, year int, month int, temp_avg double, precip_sum double")


def _stations(spark, latitude):
    return spark.createDataFrame([("A", latitude)], "station string, latitude double")


def test_equator_with_constant_warmth(spark):
    rows = {r.month: r for r in water_balance(_readings(spark), _stations(spark, 0.0)).collect()}
    heat = 12 * 3 ** 1.514
    e = 6.75e-7 * heat ** 3 - 7.71e-5 * heat ** 2 + 0.01792 * heat + 0.49239
    # The day lasts twelve hours there, so a month of 30 days has the plain formula's value.
    assert rows[4].pet_mm == pytest.approx(16 * (150 / heat) ** e)
    assert rows[2].pet_mm == pytest.approx(rows[4].pet_mm * 28 / 30)
    assert rows[4].balance_mm == pytest.approx(40 - rows[4].pet_mm)


@pytest.mark.parametrize("months,latitude", [(range(1, 12), 0.0), (range(1, 13), None), (range(1, 13), math.nan),
                                             (range(1, 13), 91.0)])
def test_unknown_without_a_full_year_or_a_latitude(spark, months, latitude):
    rows = water_balance(_readings(spark, months), _stations(spark, latitude)).collect()
    assert len(rows) == len(months) and all(r.pet_mm is None and r.balance_mm is None for r in rows)


def test_no_evaporation_in_frost(spark):
    rows = water_balance(_readings(spark, temp=-5.0), _stations(spark, 60.0)).collect()
    assert {(r.pet_mm, r.balance_mm) for r in rows} == {(0.0, 40.0)}


def test_index_rises_with_the_sum_and_is_centred():
    sums = np.array([np.nan, *np.random.default_rng(5).gamma(2, 30, 400)])
    index = log_logistic_index(sums, 3)
    assert np.isnan(index[0])
    ordered = index[1:][np.argsort(sums[1:])]
    assert (np.diff(ordered) >= 0).all() and abs(ordered.mean()) < 0.05 and abs(ordered.std() - 1) < 0.1


def test_symmetric_sums_use_the_limit_of_the_distribution():
    index = log_logistic_index(np.array([-2.0, -1.0, 0.0, 1.0, 2.0]), 3)
    assert index[2] == pytest.approx(0, abs=1e-12) and index[4] == pytest.approx(-index[0])


def test_too_few_or_equal_sums_have_no_index():
    assert np.isnan(log_logistic_index(np.array([1.0, 2.0, 3.0]), 3)).all()
    assert np.isnan(log_logistic_index(np.full(9, 4.0), 3)).all()
