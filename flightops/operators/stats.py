"""Descriptive statistics of the feature table and the data behind its charts.

All statistics are aggregates: partial sums on executors, a handful of
numbers on the driver. Nulls are skipped; empty input gives nulls.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.operators.logistic import FitError, fit_logistic, information_matrix, right_sized
from flightops.operators.order_stats import approx_quantiles, exact_quantiles

def _tight():
    return F.col("turn_sched") <= F.col("turn_min")


def delay_means(features: DataFrame) -> DataFrame:
    """Mean delay, share of high delays and mean per-flight transfer-bag ratio."""
    return features.agg(
        F.avg("dep_delay_min").alias("avg_dep_delay_min"),
        F.avg(F.col("is_high_delay").cast("double")).alias("pct_high_delay"),
        F.avg("transfer_bag_ratio").alias("avg_transfer_bag_ratio"),
    )


def tight_turn_count(features: DataFrame) -> DataFrame:
    """Departures whose scheduled turn is no longer than the minimum turn."""
    return features.agg(F.count_if(_tight()).cast("bigint").alias("tight_turns"))


def tight_turns_by_day(features: DataFrame) -> DataFrame:
    """Tight turns per departure date, 0 for dates without any."""
    return features.groupBy("dep_date").agg(F.count_if(_tight()).cast("bigint").alias("tight_turns"))


def load_summary(features: DataFrame, approx: bool = False) -> DataFrame:
    """Mean, median and 95th percentile of load factor (exact, or approximate for huge tables)."""
    mean = features.agg(F.avg("load_factor").alias("load_mean"))
    qs = (approx_quantiles(features, "load_factor", [0.5, 0.95]) if approx
          else exact_quantiles(features, "load_factor", [0.5, 0.95]))
    median, p95 = qs.first()
    return mean.select(
        "load_mean",
        F.lit(median).cast("double").alias("load_median"),
        F.lit(p95).cast("double").alias("load_p95"),
    )


def _corr(x, y):
    ok = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(ok, x), F.when(ok, y)
    n = F.count_if(ok)
    c = F.corr(xs, ys)
    valid = (n >= 2) & (F.var_pop(xs) > 0) & (F.var_pop(ys) > 0)
    return F.when(valid, F.nanvl(c, F.lit(None).cast("double")))


def load_correlation(features: DataFrame) -> DataFrame:
    """Pearson correlation of load factor with delay and with the high-delay label."""
    lf = F.col("load_factor")
    return features.agg(
        _corr(lf, F.col("dep_delay_min")).alias("corr_delay"),
        _corr(lf, F.col("is_high_delay").cast("double")).alias("corr_high_delay"),
    )


def delay_histogram(features: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram of delay from min to max, empty bins kept, last bin closed."""
    spark = features.sparkSession
    vals = features.select(F.col("dep_delay_min").alias("v")).where(F.col("v").isNotNull())
    b = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin int, lower double, upper double, flights bigint"
    if b["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(b["lo"]), float(b["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    v = F.col("v")
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))

    def lower(k):
        return F.lit(lo) + (k - 1) * F.lit(width)

    adjusted = (F.when((guess > 1) & (v < lower(guess)), guess - 1)
                .when((guess < bins) & (v >= lower(guess + 1)), guess + 1).otherwise(guess))
    counts = vals.select(adjusted.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("flights"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin", lower(F.col("bin")).alias("lower"), (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("flights"), F.lit(0)).cast("bigint").alias("flights"),
    )


def ratio_density_by_class(features: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian-kernel density of transfer_bag_ratio per delay class on an even grid.

    Bandwidth ``h = s * n ** (-1/5)`` (Scott), ``s`` the sample sd. The values are
    first reduced to distinct-value counts, and each count adds its kernel to the
    100 grid points, so the work grows with the distinct values, not with pairs.
    """
    spark = features.sparkSession
    vals = features.select(F.col("is_high_delay"), F.col("transfer_bag_ratio").alias("v")).where(
        F.col("v").isNotNull() & F.col("is_high_delay").isNotNull()
    )
    stats = vals.groupBy("is_high_delay").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.min("v").alias("lo"),
        F.max("v").alias("hi"), F.stddev_samp("v").alias("s"),
    ).collect()
    schema = ("is_high_delay boolean, point int, x double, density double, "
              "class_mean double, class_min double, class_max double")
    if not stats:
        return spark.createDataFrame([], schema)
    counts = vals.groupBy("is_high_delay", "v").agg(F.count(F.lit(1)).alias("c"))
    parts = []
    for st in stats:
        n, lo, hi, s = st["n"], st["lo"], st["hi"], st["s"]
        h = s * n ** (-0.2) if (s is not None and s > 0 and n >= 2) else None
        step = (hi - lo) / (points - 1)
        k = F.col("__k")
        x = F.lit(lo) + k.cast("double") * F.lit(step) if points > 1 else F.lit(lo)
        cls = counts.where(F.col("is_high_delay") == F.lit(st["is_high_delay"]))
        if h is None:
            grid = spark.range(points).select(F.col("id").alias("__k"))
            part = grid.select(
                F.lit(st["is_high_delay"]).alias("is_high_delay"), (k + 1).cast("int").alias("point"),
                x.alias("x"), F.lit(None).cast("double").alias("density"),
            )
        else:
            norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
            kernel = F.col("c") * F.exp(-((x - F.col("v")) ** 2) / F.lit(2 * h * h))
            part = (cls.select("c", "v", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("__k"))
                    .groupBy("__k").agg(F.sum(kernel).alias("__s"))
                    .select(F.lit(st["is_high_delay"]).alias("is_high_delay"), (k + 1).cast("int").alias("point"),
                            x.alias("x"), (F.col("__s") * F.lit(norm)).alias("density")))
        parts.append(part.select(
            "is_high_delay", "point", "x", "density",
            F.lit(st["mean"]).cast("double").alias("class_mean"),
            F.lit(lo).cast("double").alias("class_min"), F.lit(hi).cast("double").alias("class_max"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def logit_effect(features: DataFrame) -> DataFrame:
    """Logistic effect of ssr_rate on high delay, controlling for load factor.

    Unscaled features, unit L2 penalty on the two slopes; the standard error
    comes from the unpenalised information matrix and the p-value is the
    two-sided Wald test ``erfc(|z| / sqrt 2)``.
    """
    spark = features.sparkSession
    cols = ["ssr_rate", "load_factor"]
    rows = features.select(
        *[F.col(c).cast("double").alias(c) for c in cols],
        F.col("is_high_delay").cast("double").alias("y"),
    ).where(F.col("ssr_rate").isNotNull() & F.col("load_factor").isNotNull() & F.col("y").isNotNull())
    schema = "coef double, std_err double, p_value double"
    shape = rows.agg(F.count_distinct("y").alias("k"), F.count(F.lit(1)).alias("n")).first()
    if not shape["k"] or shape["k"] < 2:
        return spark.createDataFrame([(None, None, None)], schema)
    rows = right_sized(rows, shape["n"])
    try:
        beta = fit_logistic(rows, cols, "y", penalty=1.0)[0]
    except FitError:
        return spark.createDataFrame([(None, None, None)], schema)
    coef = float(beta[1])
    info = information_matrix(rows, beta, cols, "y")
    try:
        if np.linalg.cond(info) > 1e15:
            raise np.linalg.LinAlgError("singular")
        cov = np.linalg.inv(info)
    except np.linalg.LinAlgError:
        return spark.createDataFrame([(coef, None, None)], schema)
    var = float(cov[1, 1])
    se = math.sqrt(var) if var >= 0 else None
    p = math.erfc(abs(coef / se) / math.sqrt(2.0)) if se else None
    return spark.createDataFrame([(coef, se, p)], schema)


def eda_metrics(features: DataFrame) -> DataFrame:
    """All descriptive statistics as one record."""
    base = features.agg(
        F.avg("dep_delay_min").alias("avg_dep_delay_min"),
        F.avg(F.col("is_high_delay").cast("double")).alias("pct_high_delay"),
        F.count_if(_tight()).cast("bigint").alias("tight_turns"),
        F.avg("transfer_bag_ratio").alias("avg_transfer_bag_ratio"),
        F.avg("load_factor").alias("load_mean"),
        _corr(F.col("load_factor"), F.col("dep_delay_min")).alias("corr_delay"),
        _corr(F.col("load_factor"), F.col("is_high_delay").cast("double")).alias("corr_high_delay"),
    )
    q = load_summary(features).select("load_median", "load_p95").first()
    e = logit_effect(features).first()
    return base.select(
        "avg_dep_delay_min", "pct_high_delay", "tight_turns", "avg_transfer_bag_ratio", "load_mean",
        F.lit(q["load_median"]).cast("double").alias("load_median"),
        F.lit(q["load_p95"]).cast("double").alias("load_p95"),
        "corr_delay", "corr_high_delay",
        F.lit(e["coef"]).cast("double").alias("ssr_coef"),
        F.lit(e["std_err"]).cast("double").alias("ssr_std_err"),
        F.lit(e["p_value"]).cast("double").alias("ssr_p_value"),
    )
