"""Model fits against a brute-force NumPy Newton solver, folds, scoring and persistence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.operators import model as M
from flightops.operators.logistic import FitError, fit_logistic
from flightops.plans import jobs


def newton(x, y, lam, w=None, iters=100):
    """Minimise sum w*logloss + 0.5*sum(lam*b^2) by plain Newton (brute force, in memory)."""
    X = np.column_stack([np.ones(len(x)), x])
    w = np.ones(len(y)) if w is None else w
    b = np.zeros(X.shape[1])
    L = np.diag(lam)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (w * (p - y)) + L @ b
        H = (X * (w * p * (1 - p))[:, None]).T @ X + L
        step = np.linalg.solve(H, g)
        b = b - step
        if np.max(np.abs(step)) < 1e-13:
            break
    return b


def test_fit_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = (rng.random(400) < 1 / (1 + np.exp(-(x @ [1.0, -2.0, 0.5] + 0.3)))).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double")
    got = fit_logistic(df.repartition(4), ["a", "b", "c"], "y", penalty=1.0)[0]
    assert got == pytest.approx(newton(x, y, [0, 1, 1, 1]), abs=1e-8)


def test_grouped_fit_with_others_matches_separate_fits(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2))
    y = (rng.random(300) < 0.4).astype(float)
    fold = np.arange(300) % 3
    df = spark.createDataFrame([(float(a), float(b), float(t), int(f)) for (a, b), t, f in zip(x, y, fold)],
                               "a double, b double, y double, fold int")
    got = fit_logistic(df, ["a", "b"], "y", penalty=0.5, group="fold", groups=[0, 1, 2], others=True)
    for k in range(3):
        m = fold != k
        assert got[k] == pytest.approx(newton(x[m], y[m], [0, 0.5, 0.5]), abs=1e-8)


def test_logistic_fit_job_matches_numpy(spark, small_dir):
    feats = jobs.flight_day_features(spark, small_dir)
    beta, prep = M.fit_full_logistic(feats)
    pdf = M.apply_scaling(M.apply_impute(M.model_inputs(feats), prep.fills), prep.scales).toPandas()
    x = pdf[list(S.MODEL_FEATURES)].to_numpy(float)
    y = pdf["label"].to_numpy(float)
    assert beta == pytest.approx(newton(x, y, [0] + [1] * 9), abs=1e-7)


def test_preprocessing_matches_pandas(spark, odd_dir):
    inputs = M.model_inputs(jobs.flight_day_features(spark, odd_dir))
    prep = M.fit_preprocessing(inputs)
    pdf = inputs.toPandas()
    for c in S.CONTINUOUS_FEATURES:
        med = pdf[c].median()
        assert prep.fills[c] == pytest.approx(med)
        filled = pdf[c].fillna(med)
        sd = filled.std(ddof=0)
        assert prep.scales[c] == pytest.approx((filled.mean(), sd if sd > 0 else 1.0))
    counts = pdf["is_international"].value_counts()
    assert prep.fills["is_international"] == (1.0 if counts.get(1.0, 0) > counts.get(0.0, 0) else 0.0)


def test_folds_are_balanced_and_reproducible(spark, odd_dir):
    feats = jobs.flight_day_features(spark, odd_dir)
    keep = tuple(c for c in feats.columns if c not in S.MODEL_FEATURES and c != S.LABEL)
    a = M.with_folds(M.model_inputs(feats, keep)).select("company_id", "flight_number", "dep_date", "label", "fold")
    b = M.with_folds(M.model_inputs(feats.repartition(3), keep)).select(*a.columns)
    assert a.exceptAll(b).count() == 0
    sizes = a.groupBy("label", "fold").count().groupBy("label").agg(F.max("count") - F.min("count")).collect()
    assert all(r[1] <= 1 for r in sizes)
    assert a.select("label", "fold").distinct().count() == 10


@pytest.mark.parametrize("labels", [[1] * 20, [0] * 20, [1] * 4 + [0] * 20, []])
def test_folds_need_five_rows_of_both_labels(spark, labels):
    with pytest.raises(FitError):
        M.with_folds(spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "row int, label int"))


def test_model_scores_and_round_trip(spark, small_dir, tmp_path):
    feats = jobs.flight_day_features(spark, small_dir).cache()
    model = M.train_calibrated_model(feats)
    scored = model.score(feats, keep=("company_id", "flight_number", "dep_date", "is_high_delay"))
    stats = scored.agg(F.min("score_raw"), F.max("score_raw"), F.avg("score_raw"),
                       F.avg(F.col("is_high_delay").cast("double"))).first()
    assert 0 < stats[0] and stats[1] < 1 and abs(stats[2] - stats[3]) < 0.05
    path = str(tmp_path / "model")
    M.save_model(spark, model, path)
    again = M.load_model(spark, path).score(feats, keep=("company_id", "flight_number", "dep_date"))
    both = scored.select("company_id", "flight_number", "dep_date", F.col("score_raw").alias("a")).withColumn(
        "i", F.monotonically_increasing_id())
    other = again.withColumn("i", F.monotonically_increasing_id())
    diff = both.join(other, "i").agg(F.max(F.abs(F.col("a") - F.col("score_raw")))).first()[0]
    assert diff <= 1e-12
    imp = model.importance()
    assert len(imp) == 9 and all(v >= 0 for _, v in imp) and imp == sorted(imp, key=lambda p: -p[1])


def test_fit_tasks_do_not_join_the_folds_of_merged_partitions(spark, small_dir, monkeypatch):
    plans = []

    def fit(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().toString())
        return fit_logistic(df, *args, **kwargs)

    monkeypatch.setattr(M, "fit_logistic", fit)
    M.train_calibrated_model(jobs.materialized_features(spark, small_dir))
    assert len(plans) == 2
    for plan in plans:
        # Merging partitions after the join puts the join of all of them, and its memory, into one task.
        assert "Join" in plan and "Coalesce " not in plan


def test_load_without_model_fails(spark, tmp_path):
    with pytest.raises(Exception):
        M.load_model(spark, str(tmp_path / "nothing"))
