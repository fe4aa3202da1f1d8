"""LOWESS curve of departure delay against load factor.

Locally weighted linear regression (tricube weights over the nearest ``frac`` of the rows, then
bisquare robustness reweighting) at every row is quadratic in the rows. Here each pass is one
grouped aggregate: it sums the powers from which lines follow over narrow bins of the load factor,
so no row is copied. The bins are few and of one size for any number of rows; the driver weighs
them for each point of the curve. Within a bin the tricube weight is all but constant.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = "point int, load_factor double, dep_delay_fit double, bandwidth double, n_pairs bigint"
#: Bins of the load factor between two points of the curve.
FINE = 100


def _curve_at(x: Column, values: np.ndarray) -> Column:
    """The curve at ``x`` from 0 to 1, on straight lines between its evenly spaced ``values``."""
    curve, last = F.array(*[F.lit(float(v)) for v in values]), len(values) - 1
    i = F.least(F.floor(x * last).cast("int"), F.lit(last - 1))
    before, after = F.element_at(curve, i + 1), F.element_at(curve, i + 2)
    return before + (after - before) * (x * last - i)


def _reach(middles: np.ndarray, rows: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """The distance from each point to its k-th nearest row."""
    out = np.empty(len(at))
    for i, point in enumerate(at):
        distance = np.abs(middles - point)
        nearest = np.argsort(distance)
        out[i] = distance[nearest[np.searchsorted(np.cumsum(rows[nearest]), k)]]
    # Slightly wider, so that the k-th neighbour counts too: all nearest rows may lie at one distance.
    return out * (1 + 1e-4) + 1e-12


def _fit(sums: np.ndarray, at: np.ndarray, reach: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The weighted line around each point, at that point. Where all rows near it are outliers, the fit ``before`` stays."""
    middles = sums[:, 1] / sums[:, 0]
    near = np.minimum(np.abs(middles - at[:, None]) / reach[:, None], 1)
    w, wx, wxx, wy, wxy = ((1 - near**3) ** 3 @ sums).T
    some = w > 0
    w = np.where(some, w, 1)
    mx, my = wx / w, wy / w
    spread = wxx / w - mx * mx
    sloped = spread > 1e-12
    slope = np.where(sloped, (wxy / w - mx * my) / np.where(sloped, spread, 1), 0)
    return np.where(some, my + slope * (at - mx), before)


def lowess_grid(pairs: DataFrame, x: str, y: str, frac: float = 0.2, iterations: int = 3,
                points: int = 100, min_rows: int = 10) -> DataFrame:
    """The curve at ``points`` evenly spaced values of ``x``; no rows for ``min_rows`` complete pairs or fewer."""
    spark = pairs.sparkSession
    data = pairs.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where("x is not null and y is not null")
    s = data.agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n, lo, hi = s
    if n <= min_rows:
        return spark.createDataFrame([], SCHEMA)
    # From here on, x runs from 0 to 1.
    data = data.withColumn("x", (F.col("x") - lo) / (hi - lo) if hi > lo else F.lit(0.0))
    bin_of = F.round(F.col("x") * ((points - 1) * FINE)).cast("int")
    at, fit, robust = np.linspace(0, 1, points), np.zeros(points), F.lit(1.0)
    for step in range(iterations + 1):
        powers = [F.lit(1.0), F.col("x"), F.col("x") * F.col("x"), F.col("y"), F.col("x") * F.col("y")]
        bins = data.withColumn("r", robust).where("r > 0").groupBy(bin_of).agg(*[F.sum(F.col("r") * p) for p in powers]).collect()
        sums = np.array(bins, dtype=float).reshape(-1, 6)[:, 1:]
        if step == 0:
            reach = _reach(sums[:, 1] / sums[:, 0], sums[:, 0], at, min(n, math.ceil(frac * n)))
        fit = _fit(sums, at, reach, fit)
        if step == iterations:
            break
        residual = F.col("y") - _curve_at(F.col("x"), fit)
        middle = data.agg(F.percentile_approx(F.abs(residual), 0.5, 10_000)).first()[0]
        if not middle:
            break
        u = residual / (6.0 * middle)
        robust = F.when(F.abs(u) < 1, F.pow(1 - u * u, 2)).otherwise(0.0)
    rows = [(i + 1, lo + float(a) * (hi - lo), float(f), float(h) * (hi - lo), n) for i, (a, f, h) in enumerate(zip(at, fit, reach))]
    return spark.createDataFrame(rows, SCHEMA)


def load_delay_smooth(features: DataFrame, frac: float = 0.2, iterations: int = 3) -> DataFrame:
    """LOWESS of dep_delay_min on load_factor over complete pairs (none at ten rows or fewer)."""
    return lowess_grid(features, "load_factor", "dep_delay_min", frac, iterations)
