"""Standardized Precipitation Index: gamma fit per station and window, then SPI.

The fit statistics (counts, sum of totals, sum of their logs, min and max)
are JVM aggregates: over a station window when the SPI is added to the
feature table (sharing its single exchange), or grouped per station for
the fit report.  The root solve, the gamma CDF and the inverse normal run
vectorised in Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from drylands.functions.special import gamma_cdf, gamma_shape_mle, norm_ppf
from drylands.operators.windows import TOTAL_WINDOWS, station_order

MIN_POSITIVES = 5
CDF_CLAMP = 1e-6


def fit_gamma_arrays(n_pos, sum_x, sum_ln, min_x, max_x):
    """Shape and scale from positive-total statistics (NaN where no fit exists).

    Fewer than five positives: shape 1 and scale max(mean, 1e-6), or 1 with
    none.  Five or more positives that are all equal have no maximum-
    likelihood fit.
    """
    n_pos = np.asarray(n_pos, dtype=float)
    sum_x = np.asarray(sum_x, dtype=float)
    sum_ln = np.asarray(sum_ln, dtype=float)
    shape = np.full(n_pos.shape, np.nan)
    scale = np.full(n_pos.shape, np.nan)
    few = n_pos < MIN_POSITIVES
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = sum_x / n_pos
        shape[few] = 1.0
        scale[few] = np.where(n_pos[few] > 0, np.maximum(np.nan_to_num(mean[few]), 1e-6), 1.0)
        fit = ~few & (np.asarray(max_x, dtype=float) > np.asarray(min_x, dtype=float))
        if np.any(fit):
            s = np.log(mean[fit]) - sum_ln[fit] / n_pos[fit]
            s = np.maximum(s, 1e-300)
            k = gamma_shape_mle(s)
            shape[fit] = k
            scale[fit] = mean[fit] / k
    return shape, scale


def fit_distinct(*stats):
    """``fit_gamma_arrays`` solved once for each distinct set of statistics: a batch
    holds many months of few stations."""
    distinct, at = np.unique(np.column_stack([np.asarray(s, dtype=float) for s in stats]), axis=0, return_inverse=True)
    shape, scale = fit_gamma_arrays(*distinct.T)
    return shape[at], scale[at]


@pandas_udf(T.StructType([T.StructField("shape", T.DoubleType()),
                          T.StructField("scale", T.DoubleType())]))
def gamma_params(n_pos: pd.Series, sum_x: pd.Series, sum_ln: pd.Series,
                 min_x: pd.Series, max_x: pd.Series) -> pd.DataFrame:
    shape, scale = fit_gamma_arrays(n_pos.to_numpy(dtype=float), sum_x.to_numpy(dtype=float),
                                    sum_ln.to_numpy(dtype=float), min_x.to_numpy(dtype=float),
                                    max_x.to_numpy(dtype=float))
    return pd.DataFrame({"shape": shape, "scale": scale})


def spi_arrays(total, n_totals, window, n_zero, n_pos, sum_x, sum_ln, min_x, max_x) -> np.ndarray:
    """SPI of totals given their station's fit statistics (NaN where undefined)."""
    t = np.asarray(total, dtype=float)
    nt = np.asarray(n_totals, dtype=float)
    shape, scale = fit_distinct(n_pos, sum_x, sum_ln, min_x, max_x)
    ok = ~np.isnan(t) & (nt >= float(window) + 1) & ~np.isnan(shape)
    out = np.full(t.shape, np.nan)
    if np.any(ok):
        p_zero = np.asarray(n_zero, dtype=float)[ok] / nt[ok]
        g = gamma_cdf(t[ok], shape[ok], scale[ok])
        c = np.clip(p_zero + (1.0 - p_zero) * g, CDF_CLAMP, 1.0 - CDF_CLAMP)
        out[ok] = norm_ppf(c)
    return out


_STATS = ["n_totals", "n_zero", "n_pos", "sum_x", "sum_ln", "min_x", "max_x"]
SPI_OUTPUT = T.StructType([T.StructField(c, T.DoubleType()) for c in
                           ["spi3", "spi6", "spi12", "spi3_lag1", "spi6_lag1"]])


@pandas_udf(SPI_OUTPUT)
def spi_all(inputs: pd.DataFrame) -> pd.DataFrame:
    """All SPI columns of a batch in one pass: windows 3, 6, 12 and the previous
    row's 3 and 6 (the previous row's total under the same station fit)."""
    out = {}
    for n in TOTAL_WINDOWS:
        stats = [inputs[f"{k}_{n}"].to_numpy(dtype=float) for k in _STATS]
        out[f"spi{n}"] = spi_arrays(inputs[f"t_{n}"].to_numpy(dtype=float), stats[0], n, *stats[1:])
        if n in (3, 6):
            out[f"spi{n}_lag1"] = spi_arrays(inputs[f"p_{n}"].to_numpy(dtype=float), stats[0], n, *stats[1:])
    return pd.DataFrame(out)[[f.name for f in SPI_OUTPUT.fields]]


def _fit_stats(total: Column) -> dict[str, Column]:
    positive = F.when(total > 0, total)
    return {
        "n_totals": F.count(total),
        "n_zero": F.count(F.when(total == 0, F.lit(1))),
        "n_pos": F.count(positive),
        "sum_x": F.sum(positive),
        "sum_ln": F.sum(F.log(positive)),
        "min_x": F.min(positive),
        "max_x": F.max(positive),
    }


def add_spi(df: DataFrame, windows: list[int] = TOTAL_WINDOWS, fit_rows: Column | None = None) -> DataFrame:
    """Add ``spi<n>`` from ``precip_total<n>`` plus ``spi3_lag1`` and ``spi6_lag1``.

    All calendar months of a station are pooled in one fit per window.  The
    fit statistics are station-window aggregates and the previous row's
    total is a lag, so everything the Python step needs is computed on the
    station partitioning first and the five SPI columns come out of one
    Arrow pass, with no shuffle after it.  ``fit_rows`` limits the fits, not
    the index, to the rows where it holds.
    """
    if list(windows) != TOTAL_WINDOWS:
        raise ValueError("SPI is defined for windows 3, 6 and 12")
    by_station = Window.partitionBy("station")
    w = station_order()
    fields = []
    for n in windows:
        total = F.col(f"precip_total{n}")
        fields.append(total.alias(f"t_{n}"))
        fields.append(F.lag(total, 1).over(w).alias(f"p_{n}"))
        fields += [v.over(by_station).alias(f"{k}_{n}")
                   for k, v in _fit_stats(total if fit_rows is None else F.when(fit_rows, total)).items()]
    spi = spi_all(F.struct(*fields))
    return df.withColumn("_spi", spi).select(
        *df.columns, *[F.nanvl(F.col(f"_spi.{c}"), F.lit(None).cast("double")).alias(c)
                       for c in ["spi3", "spi6", "spi12", "spi3_lag1", "spi6_lag1"]])


def gamma_fit(totals: DataFrame, windows: list[int] = TOTAL_WINDOWS) -> DataFrame:
    """One row per station and window with at least window + 1 totals: counts,
    share of zero totals, and the gamma shape and scale."""
    per_window = []
    aggs = []
    for n in windows:
        stats = _fit_stats(F.col(f"precip_total{n}"))
        aggs += [v.alias(f"{k}_{n}") for k, v in stats.items()]
        per_window.append(F.struct(F.lit(n).alias("window"),
                                   *[F.col(f"{k}_{n}").alias(k) for k in stats]))
    # One aggregate pass computes every window's statistics; the windows are
    # then unstacked into rows.
    stacked = (totals.groupBy("station").agg(*aggs)
               .select("station", F.explode(F.array(*per_window)).alias("s"))
               .select("station", "s.*"))
    fitted = (stacked.filter(F.col("n_totals") >= F.col("window") + 1)
              .withColumn("g", gamma_params("n_pos", "sum_x", "sum_ln", "min_x", "max_x")))
    return fitted.select(
        "station", F.col("window").cast("int"), F.col("n_totals").cast("long"),
        F.col("n_pos").cast("long").alias("n_positive"),
        (F.col("n_zero") / F.col("n_totals")).alias("p_zero"),
        F.nanvl(F.col("g.shape"), F.lit(None).cast("double")).alias("shape"),
        F.nanvl(F.col("g.scale"), F.lit(None).cast("double")).alias("scale"))
