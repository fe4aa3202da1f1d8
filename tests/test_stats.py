"""Statistics against NumPy and SQL statements of their expected results."""

import math

import numpy as np
import pytest

from frames import assert_same_rows, duck
from flightops.operators import stats as ST
from flightops.operators import stats_sql as ES
from flightops.operators.smooth import load_delay_smooth
from flightops.plans import jobs

EXPECTED_SQL = {
    "delay_means": ES.DELAY_MEANS_SQL, "tight_turn_count": ES.TIGHT_TURN_COUNT_SQL,
    "tight_turns_by_day": ES.TIGHT_TURNS_BY_DAY_SQL, "load_summary": ES.LOAD_SUMMARY_SQL,
    "load_correlation": ES.LOAD_CORRELATION_SQL, "delay_histogram": ES.DELAY_HISTOGRAM_SQL,
    "model_inputs": ES.MODEL_INPUTS_SQL, "impute": ES.IMPUTE_SQL, "standardize": ES.STANDARDIZE_SQL,
}


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_expected_sql(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck(odd_dir, EXPECTED_SQL[name]))


def test_density_matches_numpy(spark, odd_dir):
    feats = jobs.flight_day_features(spark, odd_dir)
    pdf = feats.select("is_high_delay", "transfer_bag_ratio").toPandas()
    got = ST.ratio_density_by_class(feats).toPandas()
    for cls, part in pdf.groupby("is_high_delay"):
        v = part["transfer_bag_ratio"].to_numpy(float)
        h = v.std(ddof=1) * len(v) ** (-0.2)
        grid = np.linspace(v.min(), v.max(), 100)
        dens = np.exp(-((grid[:, None] - v[None, :]) ** 2) / (2 * h * h)).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
        mine = got[got["is_high_delay"] == cls].sort_values("point")
        assert mine["x"].to_numpy() == pytest.approx(grid)
        assert mine["density"].to_numpy() == pytest.approx(dens, rel=1e-9)


def test_logit_effect_matches_numpy(spark, small_dir):
    from test_model import newton

    feats = jobs.flight_day_features(spark, small_dir)
    pdf = feats.select("ssr_rate", "load_factor", "is_high_delay").toPandas().dropna()
    x = pdf[["ssr_rate", "load_factor"]].to_numpy(float)
    y = pdf["is_high_delay"].to_numpy(float)
    b = newton(x, y, [0, 1, 1])
    X = np.column_stack([np.ones(len(x)), x])
    p = 1 / (1 + np.exp(-X @ b))
    se = math.sqrt(np.linalg.inv((X * (p * (1 - p))[:, None]).T @ X)[1, 1])
    got = ST.logit_effect(feats).first()
    assert got["coef"] == pytest.approx(b[1], abs=1e-7)
    assert got["std_err"] == pytest.approx(se, rel=1e-6)
    assert got["p_value"] == pytest.approx(math.erfc(abs(b[1] / se) / math.sqrt(2)), rel=1e-6)


def test_histogram_laws(spark, odd_dir):
    feats = jobs.flight_day_features(spark, odd_dir)
    h = ST.delay_histogram(feats).collect()
    assert len(h) == 40 and sum(r["flights"] for r in h) == feats.where("dep_delay_min IS NOT NULL").count()


def lowess(x, y, frac=0.2, iterations=3):
    """Textbook LOWESS, fitted at every point."""
    k, robust = int(np.ceil(frac * len(x))), np.ones(len(x))
    for _ in range(iterations + 1):
        fit = np.empty(len(x))
        for i, at in enumerate(x):
            d = np.abs(x - at)
            w = robust * (1 - np.minimum(d / np.sort(d)[k - 1], 1) ** 3) ** 3
            fit[i] = np.polyval(np.polyfit(x, y, 1, w=np.sqrt(w)), at)
        u = (y - fit) / (6 * np.median(np.abs(y - fit)))
        robust = np.where(np.abs(u) < 1, (1 - u**2) ** 2, 0)
    return fit


def test_lowess_follows_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.sort(rng.random(300))
    y = 10 * np.sin(4 * x) + rng.normal(size=300)
    y[::25] += 40
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "load_factor double, dep_delay_min double")
    got = load_delay_smooth(df).toPandas()
    assert len(got) == 100
    assert got["dep_delay_fit"].to_numpy() == pytest.approx(np.interp(got["load_factor"], x, lowess(x, y)), abs=0.02)
    assert load_delay_smooth(df.limit(10)).count() == 0


@pytest.mark.parametrize("loads", [[0.5, 0.9], [0.7], [0.1, 0.2, 0.9]])
def test_lowess_of_a_constant_delay_is_constant(spark, loads):
    df = spark.createDataFrame([(load, 30.0) for load in loads for _ in range(20)], "load_factor double, dep_delay_min double")
    got = load_delay_smooth(df).toPandas()
    assert got["dep_delay_fit"].to_numpy() == pytest.approx(np.full(100, 30.0))


def test_eda_metrics_agree_with_parts(spark, small_dir):
    feats = jobs.flight_day_features(spark, small_dir)
    m = ST.eda_metrics(feats).first()
    assert m["tight_turns"] == ST.tight_turn_count(feats).first()[0]
    assert m["load_median"] == pytest.approx(ST.load_summary(feats).first()["load_median"])
