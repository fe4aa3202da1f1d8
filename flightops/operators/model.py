"""Calibrated delay model: five fold models, each with a sigmoid calibrator.

Training, expressed as Spark jobs:

1. model inputs: nine features (eight continuous, one binary) and the label;
2. preprocessing fitted once on all rows: median / most-frequent imputation,
   then centring and scaling the continuous features by mean and population sd;
3. five stratified folds; per fold an L2 logistic model (``0.5|w|^2 + C*sum
   logloss``, C = 1) on the other four folds, all five fitted together by
   ``fit_logistic`` (one aggregate per Newton step);
4. a Platt sigmoid per fold on its held-out margins with smoothed targets;
5. the score is the mean of the five calibrated probabilities.

The fitted model is a handful of numbers, so scoring is a single projection
with literal coefficients: no join, no shuffle, no Python per row.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops import schema as S
from flightops.operators.logistic import FitError, fit_logistic, fit_tasks, margin, right_sized
from flightops.operators.order_stats import rank_within
from flightops.operators.quantiles import column_quantiles

N_FOLDS = 5
DEFAULT_SEED = 17


# ---------------------------------------------------------------- inputs

def model_inputs(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nine features as doubles (binary null as 0) and the 0/1 label (null as 0)."""
    missing = [c for c in (*S.MODEL_FEATURES, S.LABEL) if c not in features.columns]
    if missing:
        raise ValueError(f"feature table lacks model columns: {missing}")
    cont = [F.col(c).cast("double").alias(c) for c in S.CONTINUOUS_FEATURES]
    binary = [
        F.least(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0)).alias(c)
        for c in S.BINARY_FEATURES
    ]
    label = F.coalesce(F.col(S.LABEL).cast("int"), F.lit(0)).alias("label")
    return features.select(*keep, *cont, *binary, label)


@dataclass
class Preprocessing:
    """Fill values, scaling and label counts."""

    fills: dict[str, float | None]
    scales: dict[str, tuple[float, float]]
    label_counts: dict[int, int]
    rows: int


def fit_preprocessing(inputs: DataFrame, approx: bool = False) -> Preprocessing:
    """Medians (exact, or approximate), the binary mode, and mean / population sd after imputation.

    The imputed column is the non-null values plus ``n0`` copies of the median,
    so its mean and variance follow from the non-null moments exactly (the
    pooled-variance formula).
    """
    aggs = [F.count(F.lit(1)).alias("__n"),
            F.count_if(F.col("label") == 1).alias("__pos"), F.count_if(F.col("label") == 0).alias("__neg")]
    for c in S.CONTINUOUS_FEATURES:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"m_{c}"), F.var_pop(c).alias(f"v_{c}")]
    if approx:
        aggs += [F.percentile_approx(c, 0.5, 10_000).alias(f"med_{c}") for c in S.CONTINUOUS_FEATURES]
    aggs += [F.mode(c, deterministic=True).alias(f"mode_{c}") for c in S.BINARY_FEATURES]
    r = inputs.agg(*aggs).first()
    if approx:
        medians = {c: r[f"med_{c}"] for c in S.CONTINUOUS_FEATURES}
    else:
        found = {m["column"]: m["value"] for m in column_quantiles(inputs, list(S.CONTINUOUS_FEATURES), [0.5]).collect()}
        medians = {c: found.get(i) for i, c in enumerate(S.CONTINUOUS_FEATURES)}
    fills = {c: None if v is None else float(v) for c, v in (medians | {c: r[f"mode_{c}"] for c in S.BINARY_FEATURES}).items()}
    n = r["__n"]
    scales = {c: pooled_scale(n, r[f"n_{c}"], r[f"m_{c}"], r[f"v_{c}"], fills[c]) for c in S.CONTINUOUS_FEATURES}
    return Preprocessing(fills, scales, {1: r["__pos"], 0: r["__neg"]}, n)


def pooled_scale(n, n1, m1, v1, fill):
    if n == 0 or n1 == 0:
        return (float(fill) if fill is not None else 0.0, 1.0)
    n0 = n - n1
    m1, v1 = float(m1), float(v1 or 0.0)
    fill = float(fill) if fill is not None else m1
    delta = fill - m1
    mean = m1 + delta * n0 / n
    var = (v1 * n1 + delta * delta * n0 * n1 / n) / n
    sd = var ** 0.5
    return (mean, sd if sd > 0 else 1.0)


def apply_impute(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in fills.items()})


def apply_scaling(df: DataFrame, scales: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in scales.items()})


# ---------------------------------------------------------------- folds

def with_folds(df: DataFrame, label: str = "label", seed: int = DEFAULT_SEED, k: int = N_FOLDS,
               content: list[str] | None = None, label_counts: dict | None = None) -> DataFrame:
    """Assign folds 0..k-1, balanced within each label, from a seeded shuffle.

    Rows are ordered within their label by a seeded hash of their content,
    numbered 1..n and dealt round-robin, so fold sizes within a label differ by at most one
    and the assignment does not depend on partitioning. A label with fewer
    than ``k`` rows fails, and so does one of 0 and 1 that no row has.
    """
    counts = {0: 0, 1: 0} | (label_counts if label_counts is not None else {
        r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()})
    small = {lab: n for lab, n in counts.items() if n < k}
    if small:
        raise FitError(f"each label needs at least {k} rows: {small}")
    cols = content or df.columns
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    hashed = df.withColumn("__h", h)
    ranked = rank_within(hashed, [label], [F.col("__h").asc()], "__r")
    return ranked.withColumn("fold", ((F.col("__r") - 1) % k).cast("int")).drop("__h", "__r")


# ---------------------------------------------------------------- the model

@dataclass
class CalibratedModel:
    """Preprocessing, five fold models and their calibrators; plain numbers only."""

    features: list[str]
    fills: dict[str, float]
    scales: dict[str, tuple[float, float]]
    coefs: list[list[float]]          # per fold: [intercept, *features] on the scaled design
    calibrators: list[tuple[float, float]]  # per fold: (A, B) of 1 / (1 + exp(A f + B))
    seed: int = DEFAULT_SEED
    meta: dict = field(default_factory=dict)

    def prepare(self, df: DataFrame) -> DataFrame:
        return apply_scaling(apply_impute(df, self.fills), self.scales)

    def prepared_columns(self) -> dict[str, Column]:
        """Each model feature of a feature row as the model sees it: input rule, fill, scale."""
        out = {}
        for c in S.CONTINUOUS_FEATURES:
            m, sd = self.scales[c]
            filled = F.coalesce(F.col(c).cast("double"), F.lit(self.fills.get(c)).cast("double"))
            out[c] = (filled - F.lit(m)) / F.lit(sd)
        for c in S.BINARY_FEATURES:
            raw = F.least(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
            out[c] = F.coalesce(raw, F.lit(self.fills.get(c)).cast("double"))
        return out

    def probability(self) -> Column:
        """Mean of the calibrated fold probabilities, straight from feature-table columns."""
        x = self.prepared_columns()
        probs = []
        for b, (a, bb) in zip(self.coefs, self.calibrators):
            f = F.lit(float(b[0]))
            for j, c in enumerate(self.features, start=1):
                f = f + F.lit(float(b[j])) * x[c]
            probs.append(F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(float(a)) * f + F.lit(float(bb)))))
        total = probs[0]
        for p in probs[1:]:
            total = total + p
        return total / F.lit(float(len(probs)))

    def score(self, features: DataFrame, keep: tuple[str, ...] = (), name: str = "score_raw") -> DataFrame:
        """Append the delay probability to feature rows (one projection, no shuffle)."""
        missing = [c for c in S.MODEL_FEATURES if c not in features.columns]
        if missing:
            raise ValueError(f"feature table lacks model columns: {missing}")
        return features.select(*keep, self.probability().alias(name))

    def importance(self) -> list[tuple[str, float | None]]:
        """|mean fold coefficient| per feature, descending."""
        names = [f"num__{c}" for c in S.CONTINUOUS_FEATURES] + [f"bin__{c}" for c in S.BINARY_FEATURES]
        if not self.coefs:
            return [(n, None) for n in names]
        mean = np.mean(np.array(self.coefs)[:, 1:], axis=0)
        pairs = list(zip(names, [abs(float(v)) for v in mean]))
        return sorted(pairs, key=lambda p: -p[1])

    # -- persistence as a table ---------------------------------------------
    def to_rows(self) -> list[tuple[str, int, str, float]]:
        rows = [("meta", 0, "features", 0.0)]
        rows += [("fill", 0, c, v if v is not None else float("nan")) for c, v in self.fills.items()]
        rows += [("center", 0, c, m) for c, (m, _) in self.scales.items()]
        rows += [("scale", 0, c, s) for c, (_, s) in self.scales.items()]
        for k, b in enumerate(self.coefs):
            rows += [("coef", k, n, float(v)) for n, v in zip(["intercept", *self.features], b)]
        for k, (a, bb) in enumerate(self.calibrators):
            rows += [("calib", k, "A", float(a)), ("calib", k, "B", float(bb))]
        rows.append(("meta", 0, json.dumps({"features": self.features, "seed": self.seed}), 0.0))
        return rows


MODEL_TABLE_SCHEMA = T.StructType([
    T.StructField("part", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def save_model(spark: SparkSession, model: CalibratedModel, path: str) -> str:
    """Write the model's parameters as a small Parquet table (replacing an earlier one)."""
    spark.createDataFrame(model.to_rows(), MODEL_TABLE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_model(spark: SparkSession, path: str) -> CalibratedModel:
    """Read a model table written by ``save_model``; a path without one fails."""
    rows = spark.read.schema(MODEL_TABLE_SCHEMA).parquet(path).collect()
    meta = [r for r in rows if r["part"] == "meta" and r["name"].startswith("{")]
    if not meta:
        raise FileNotFoundError(f"no saved model at {path}")
    info = json.loads(meta[0]["name"])
    feats = info["features"]

    def val(v):
        return None if v is None or (isinstance(v, float) and np.isnan(v)) else v

    fills = {r["name"]: val(r["value"]) for r in rows if r["part"] == "fill"}
    centers = {r["name"]: r["value"] for r in rows if r["part"] == "center"}
    scl = {r["name"]: r["value"] for r in rows if r["part"] == "scale"}
    folds = sorted({r["fold"] for r in rows if r["part"] == "coef"})
    coefs = []
    for k in folds:
        by = {r["name"]: r["value"] for r in rows if r["part"] == "coef" and r["fold"] == k}
        coefs.append([by["intercept"], *[by[c] for c in feats]])
    cal = []
    for k in folds:
        by = {r["name"]: r["value"] for r in rows if r["part"] == "calib" and r["fold"] == k}
        cal.append((by["A"], by["B"]))
    return CalibratedModel(
        features=feats,
        fills={c: fills.get(c) for c in S.MODEL_FEATURES},
        scales={c: (centers[c], scl[c]) for c in S.CONTINUOUS_FEATURES},
        coefs=coefs, calibrators=cal, seed=info.get("seed", DEFAULT_SEED),
    )


def prepared_training(features: DataFrame, seed: int = DEFAULT_SEED, approx: bool = False):
    """Model inputs given folds, imputed and scaled; returns (table, preprocessing)."""
    keep = tuple(c for c in features.columns if c not in S.MODEL_FEATURES and c != S.LABEL)
    inputs = model_inputs(features, keep)
    prep = fit_preprocessing(inputs, approx)
    if prep.rows == 0:
        raise FitError("no feature rows to train on")
    # Folds are dealt on the full row content, so equal model features on
    # different departures still get a reproducible order.
    folded = with_folds(inputs, "label", seed, label_counts=prep.label_counts)
    return apply_scaling(apply_impute(folded, prep.fills), prep.scales), prep


def train_calibrated_model(features: DataFrame, seed: int = DEFAULT_SEED, c: float = 1.0,
                           approx: bool = False) -> CalibratedModel:
    """Train the five fold models and their Platt calibrators."""
    folded, prep = prepared_training(features, seed, approx)
    fills, scales = prep.fills, prep.scales
    feats = list(S.MODEL_FEATURES)
    # Shuffled, not merged: the join that deals the folds stays in tasks of its own, each with the memory of one partition.
    table = folded.select(*feats, "label", "fold").repartition(fit_tasks(prep.rows)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        folds = list(range(N_FOLDS))
        counts = {(r["fold"], r["label"]): r["n"] for r in
                  table.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
        # Each row trains the four models whose held-out fold is not its own,
        # starting from the training rows' class log-odds.
        # 0.5|w|^2 + C * sum logloss  <=>  penalty 1/C on the unit-weight sums.
        pos = {k: sum(n for (f, lab), n in counts.items() if f != k and lab == 1) for k in folds}
        neg = {k: sum(n for (f, lab), n in counts.items() if f != k and lab == 0) for k in folds}
        init = {k: np.r_[np.log((pos[k] + 0.5) / (neg[k] + 0.5)), np.zeros(len(feats))] for k in folds}
        betas = fit_logistic(table, feats, "label", penalty=1.0 / c, group="fold", groups=folds, others=True,
                             start=init)
        held = table.withColumn("__f", margin(betas, feats, "fold"))
        target = F.lit(None).cast("double")
        for k in folds:
            n1, n0 = counts.get((k, 1), 0), counts.get((k, 0), 0)
            t1, t0 = (n1 + 1.0) / (n1 + 2.0), 1.0 / (n0 + 2.0)
            target = F.when(F.col("fold") == k, F.when(F.col("label") == 1, F.lit(t1)).otherwise(F.lit(t0))).otherwise(target)
        held = held.withColumn("__t", target)
        # Platt's starting point: slope 0, intercept from the smoothed class odds.
        start = {k: np.array([np.log((counts.get((k, 1), 0) + 1.0) / (counts.get((k, 0), 0) + 1.0)), 0.0])
                 for k in folds}
        platt = fit_logistic(held, ["__f"], "__t", penalty=0.0, group="fold", groups=folds, start=start)
    finally:
        table.unpersist()
    coefs = [list(map(float, betas[k])) for k in folds]
    # p = sigmoid(b0 + b1 f) = 1 / (1 + exp(A f + B)) with A = -b1, B = -b0.
    calib = [(-float(platt[k][1]), -float(platt[k][0])) for k in folds]
    return CalibratedModel(feats, fills, scales, coefs, calib, seed)


def fit_full_logistic(features: DataFrame, c: float = 1.0, approx: bool = False) -> tuple[np.ndarray, Preprocessing]:
    """One L2 logistic model on all rows of the preprocessed design."""
    inputs = model_inputs(features)
    prep = fit_preprocessing(inputs, approx)
    if min(prep.label_counts.values()) == 0:
        raise FitError("logistic fit needs both label values")
    scaled = right_sized(apply_scaling(apply_impute(inputs, prep.fills), prep.scales), prep.rows)
    beta = fit_logistic(scaled, list(S.MODEL_FEATURES), "label", penalty=1.0 / c)[0]
    return beta, prep


def term_names() -> list[str]:
    return ["intercept"] + [f"num__{c}" for c in S.CONTINUOUS_FEATURES] + [f"bin__{c}" for c in S.BINARY_FEATURES]
