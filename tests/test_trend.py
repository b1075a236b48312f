import itertools
import math

import numpy as np
import pytest

from drylands.operators.summaries import kendall, trend_test


def _brute_kendall(years, values):
    n = len(years)
    conc = disc = 0
    for i, j in itertools.combinations(range(n), 2):
        s = np.sign(years[i] - years[j]) * np.sign(values[i] - values[j])
        conc += s > 0
        disc += s < 0
    tau = (conc - disc) / (n * (n - 1) / 2)
    # Exact two-sided p by enumerating every ordering of the values.
    stats = []
    for perm in itertools.permutations(range(n)):
        d = sum(1 for i, j in itertools.combinations(range(n), 2) if perm[i] > perm[j])
        stats.append(d)
    stats = np.array(stats)
    tail = min(disc, n * (n - 1) // 2 - disc)
    p = min(1.0, 2 * (stats <= tail).mean())
    return tau, p


def kendall_of(spark, *series):
    rows = [(i, [float(v) for v in values]) for i, values in enumerate(series)]
    return [(r.tau, r.p_value) for r in kendall(
        spark.createDataFrame(rows, "id int, values array<double>")).orderBy("id").collect()]


def test_exact_p_matches_enumeration(spark):
    series = [[3.0, 1.0, 4.0, 1.5, 5.0, 9.0, 2.6], [9.0, 8.0, 7.0, 6.0, 5.0, 4.0], [1.0, 2.0, 3.0, 5.0, 4.0, 6.0, 7.0]]
    for values, found in zip(series, kendall_of(spark, *series)):
        assert found == pytest.approx(_brute_kendall(range(len(values)), values))


def test_normal_approximation_corrects_for_ties(spark):
    rng = np.random.default_rng(3)
    series = [[1, 1, 2, 2, 3, 5, 4, 6, 6, 7], *[np.round(rng.normal(size=n) * 4 + n * slope * np.linspace(0, 1, n))
                                               for n in (12, 50, 90) for slope in (0.0, 0.05, -0.3)],
              rng.permutation(60)]
    for values, (tau, p) in zip(series, kendall_of(spark, *series)):
        n = len(values)
        score = sum(np.sign(b - a) for a, b in itertools.combinations(values, 2))
        ties = np.unique(values, return_counts=True)[1]
        pairs = n * (n - 1) / 2
        variance = (n * (n - 1) * (2 * n + 5) - (ties * (ties - 1) * (2 * ties + 5)).sum()) / 18
        assert tau == pytest.approx(score / math.sqrt(pairs * (pairs - (ties * (ties - 1) / 2).sum())))
        assert p == pytest.approx(math.erfc(abs(score) / math.sqrt(2 * variance)), abs=1e-13)


def test_long_steady_series_have_a_trend(spark):
    swapped = [1, 0, *range(2, 40)]
    steady, forty, back, constant = kendall_of(spark, range(200), range(40), swapped, [5.0] * 9)
    assert steady == (1.0, 0.0)
    assert forty == (1.0, pytest.approx(2 / math.factorial(40)))
    assert back == (pytest.approx(778 / 780), pytest.approx(80 / math.factorial(40)))
    assert all(math.isnan(v) for v in constant)


def test_years_are_put_in_order(spark):
    rows = [("a", y, 2.0 * y) for y in (2003, 2001, 2004, 2002)] + [("b", y, 1.0) for y in (2001, 2002, 2003)]
    rows += [("c", 2000 + y, v) for y, v in enumerate([4.0, 3.0, None, 2.0, 2.5])]
    got = {r.station: tuple(r)[1:] for r in trend_test(
        spark.createDataFrame(rows, "station string, year int, dm_mean double")).collect()}
    assert got == {"a": (4, 1.0, 0.083, 2.0, "INCREASING"), "c": (4, -0.667, 0.333, -0.4, "DECLINING")}
