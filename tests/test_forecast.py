"""Day-ahead forecasts against a model fitted in memory for one date, and their reports."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_model import newton

from flightops import schema as S
from flightops.operators import forecast
from flightops.plans import jobs

FIRST = datetime.date(2026, 3, 2)


@pytest.fixture(scope="module")
def features(spark):
    """Sixteen days of made-up departures; one feature has missing values."""
    rng = np.random.default_rng(1)
    rows = []
    for day in range(16):
        for n in range(20):
            x = rng.random(len(S.MODEL_FEATURES)).tolist()
            late = bool(rng.random() < 0.2 + 0.5 * x[0])
            x[-1] = x[-1] < 0.5
            rows.append((FIRST + datetime.timedelta(day), f"C{n % 3}", n, None if n == 7 else x[0], *x[1:], late))
    kinds = [f"{c} {'boolean' if c in S.BINARY_FEATURES else 'double'}" for c in S.MODEL_FEATURES]
    table = spark.createDataFrame(rows, ", ".join(["dep_date date, company_id string, flight_number long", *kinds, f"{S.LABEL} boolean"]))
    extra = {c: F.lit("X") for c in ("scheduled_departure_station_code", "scheduled_arrival_station_code")} | {"dep_delay_min": F.lit(1.0)}
    extra |= {c: F.lit(1.0) for c in ("sched_turn_slack", "transfer_bag_ratio", "load_factor", "ssr_rate", "dep_hour") if c not in table.columns}
    return table.withColumns(extra).cache()


@pytest.fixture(scope="module")
def scored(features):
    return forecast.day_ahead_scores(features).cache()


@pytest.mark.parametrize("further", [(), ("busy", "never")])
def test_scores_match_a_fit_in_memory(features, scored, further):
    date = FIRST + datetime.timedelta(15)
    if further:
        # The second column has values on the last date only, so it must not count.
        busy = F.when(F.col("flight_number") != 3, F.col("flight_number") * F.dayofmonth("dep_date") % 7)
        features = features.withColumns({"busy": busy, "never": F.when(F.col("dep_date") == date, 5.0)}).cache()
        scored = forecast.day_ahead_scores(features, further)
    table = features.toPandas()
    past = table[(table["dep_date"] < date) & (table["dep_date"] >= date - datetime.timedelta(14))]
    now = table[table["dep_date"] == date]
    some = [*S.CONTINUOUS_FEATURES, *further[:1]]

    def design(rows):
        known = past[some].astype(float)
        filled = known.fillna(known.median())
        x = (rows[some].astype(float).fillna(known.median()) - filled.mean()) / filled.std(ddof=0)
        return np.column_stack([x, rows[list(S.BINARY_FEATURES)].astype(float)])

    x, y, new = design(past), past[S.LABEL].to_numpy(float), design(now)
    fold = np.array([(d - datetime.date(1970, 1, 1)).days % 5 for d in past["dep_date"]])
    chance = []
    for k in range(5):
        b = newton(x[fold != k], y[fold != k], [0] + [1] * x.shape[1])
        held = fold == k
        high, low = y[held].sum(), (1 - y[held]).sum()
        a = newton((b[0] + x[held] @ b[1:])[:, None], np.where(y[held] == 1, (high + 1) / (high + 2), 1 / (low + 2)), [0, 0])
        chance.append(1 / (1 + np.exp(-(a[0] + a[1] * (b[0] + new @ b[1:])))))
    got = {r["flight_number"]: r["score_raw"] for r in scored.where(F.col("dep_date") == date).collect()}
    assert [got[n] for n in now["flight_number"]] == pytest.approx(np.mean(chance, axis=0).tolist(), abs=1e-7)


def test_first_days_have_no_forecast(features, scored):
    report = {r["dep_date"]: r for r in forecast.backtest(features, scored).collect()}
    assert len(report) == 16 and report[FIRST]["brier"] is None and report[FIRST]["training_rows"] == 0
    last = report[FIRST + datetime.timedelta(15)]
    assert last["training_rows"] == 280 and last["departures"] == 20
    rows = scored.where(F.col("dep_date") == last["dep_date"]).collect()
    pairs = [(a["score_raw"] > b["score_raw"]) + 0.5 * (a["score_raw"] == b["score_raw"]) for a in rows for b in rows if a[S.LABEL] and not b[S.LABEL]]
    assert last["roc_auc"] == pytest.approx(np.mean(pairs))
    assert last["brier"] == pytest.approx(np.mean([(r["score_raw"] - r[S.LABEL]) ** 2 for r in rows]))


def test_briefing_and_routes(scored):
    briefing = forecast.triage(scored).cache()
    assert briefing.count() == scored.count()
    by_day = briefing.groupBy("dep_date").agg(F.count_if(F.col("daily_class") == "Difficult").alias("n"), F.max("daily_rank").alias("last")).collect()
    assert {(r["n"], r["last"]) for r in by_day} == {(4, 20)}
    route = forecast.difficult_routes(briefing).first()
    assert route["departures"] == briefing.count() and route["difficult"] == 4 * route["days"] == 4 * route["difficult_days"]


def test_late_records_look_back_two_weeks(spark):
    day = lambda n: FIRST + datetime.timedelta(n)
    history = spark.createDataFrame([("C", 1, day(0), 20.0), ("C", 1, day(0), 14.9), ("C", 1, day(5), 15.0), ("C", 1, day(6), None), ("C", 2, day(0), -3.0)],
                                    "mkt_unique_carrier string, flight_num long, fl_date date, dep_delay double")
    got = {(r["flight_number"], r["dep_date"]): r["late_record"] for r in forecast.late_records(history).collect()}
    want = {(1, day(n)): 1 / 2 if n < 6 else 2 / 3 if n < 15 else 1.0 for n in range(1, 20)} | {(2, day(n)): 0.0 for n in range(1, 15)}
    assert got == pytest.approx(want)


def test_trial_compares_both_forecasts(spark, odd_dir):
    got = {r["dep_date"]: r for r in jobs.signal_trial(spark, odd_dir).collect()}
    usual = {r["dep_date"]: r for r in jobs.forecast_backtest(spark, odd_dir).collect()}
    assert got.keys() == usual.keys() and any(r["with_record"] for r in got.values())
    for date, r in got.items():
        assert r["departures"] == usual[date]["departures"] >= r["with_record"]
        assert (r["brier"], r["roc_auc"]) == (pytest.approx(usual[date]["brier"]), pytest.approx(usual[date]["roc_auc"]))
        assert (r["new_brier"] is None) == (r["brier"] is None)
