"""Congestion, crew rosters, risk drivers and input drift against plain computations over the same rows."""

import collections
import datetime
import math

import numpy as np
import pytest

from flightops import schema as S
from flightops.operators import model as M
from flightops.operators import monitor
from flightops.operators.features import LEG_KEY, valid_flights, with_turn_slack
from flightops.operators.station import congestion, crew_roster
from flightops.plans import jobs
from flightops.sources.tables import conform, load_inputs

MINUTE = datetime.timedelta(minutes=1)
LEG = ("company_id string, flight_number bigint, scheduled_departure_station_code string, scheduled_arrival_station_code string, "
       "scheduled_departure_datetime_local string, actual_departure_datetime_local string, scheduled_ground_time_minutes double")


@pytest.fixture(scope="module", params=["small", "odd", "made"])
def flights(request, spark, small_dir, odd_dir):
    """Given legs, and made-up ones around midnight with ties, repeats, nulls and very late departures."""
    if request.param != "made":
        return load_inputs(spark, small_dir if request.param == "small" else odd_dir, tables=("flight_legs",), required=("flight_legs",)).flights
    rows = []
    for n in range(120):
        due = datetime.datetime(2026, 3, 8, 22) + n % 40 * 5 * MINUTE
        late = (None, -3, 0, 5, 15, 700, 4000)[n % 7]
        rows.append((None if n % 11 == 0 else "C", None if n % 13 == 0 else n % 50, None if n % 17 == 0 else "AB"[n % 2], "Z",
                     str(due), late if late is None else str(due + late * MINUTE), (None, -5.0, 0.0, 30.505, 45.0)[n % 5]))
    return conform(spark.createDataFrame(rows + rows[:9], LEG), "flight_legs")


def test_congestion_matches_pairs_of_departures(flights):
    legs = collections.defaultdict(list)
    for r in valid_flights(flights).collect():
        legs[tuple(r[c] for c in LEG_KEY)].append(r["actual_ts"])
    left = {k: max((t for t in v if t), default=None) for k, v in legs.items()}
    want = {}
    for k in left:
        others = [o for o in left if o[2] == k[2] and o != k]
        want[k] = (left[k], sum(abs(o[4] - k[4]) <= 15 * MINUTE for o in others),
                   sum(o[4] < k[4] and left[o] is not None and left[o] > k[4] for o in others))
    rows = congestion(flights).collect()
    assert len(rows) == len(want)
    assert {tuple(r[c] for c in LEG_KEY): (r["left_ts"], r["due_nearby"], r["overdue"]) for r in rows} == want


def test_rosters_need_as_many_crews_as_turns_meet(flights):
    longest = collections.defaultdict(float)
    for r in with_turn_slack(valid_flights(flights)).collect():
        key = tuple(r[c] for c in LEG_KEY)
        longest[key] = max(longest[key], r["turn_sched"])
    rows = crew_roster(flights).collect()
    starts = {(*[r[c] for c in LEG_KEY[:-1]], r["turn_end"]): r["turn_start"] for r in rows}
    assert len(rows) == len(longest)
    assert starts == {k: k[4] - datetime.timedelta(seconds=math.floor(v * 60)) for k, v in longest.items()}
    days = collections.defaultdict(list)
    for r in rows:
        days[r["scheduled_departure_station_code"], r["turn_end"].date()].append(r)
    for turns in days.values():
        held = [t for t in turns if t["turn_start"] < t["turn_end"]]
        meet = max((sum(o["turn_start"] <= t["turn_start"] < o["turn_end"] for o in held) for t in held), default=0)
        assert {t["crews"] for t in turns} == {meet} and {t["crew"] for t in held} == set(range(1, meet + 1))
        assert all(t["crew"] is None for t in turns if t not in held)
        for crew in range(1, meet + 1):
            mine = sorted((t["turn_start"], t["turn_end"]) for t in held if t["crew"] == crew)
            assert all(a[1] <= b[0] for a, b in zip(mine, mine[1:]))


def test_no_flights(spark):
    none = conform(spark.createDataFrame([], LEG), "flight_legs")
    assert congestion(none).count() == crew_roster(none).count() == 0


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    return jobs.materialized_features(spark, odd_dir)


def test_pushes_explain_the_score(features):
    model = M.train_calibrated_model(features)
    got = monitor.risk_drivers(features, model).toPandas()
    assert len(got) == features.count()
    x = got[list(S.MODEL_FEATURES)].astype(float)

    def log_odds(x):
        z = np.column_stack([(x[c] - model.scales[c][0]) / model.scales[c][1] if c in model.scales else x[c] for c in model.features])
        chance = [1 / (1 + np.exp(a * (b[0] + z @ np.array(b[1:])) + shift)) for b, (a, shift) in zip(model.coefs, model.calibrators)]
        return np.mean([np.log(p / (1 - p)) for p in chance], axis=0), np.mean(chance, axis=0)

    want, score = log_odds(x)
    assert got["log_odds"].to_numpy() == pytest.approx(want, abs=1e-9) and got["score_raw"].to_numpy() == pytest.approx(score, abs=1e-9)
    pushes = got[[f"push_{c}" for c in S.MODEL_FEATURES]]
    for c in S.MODEL_FEATURES:
        assert got[f"push_{c}"].to_numpy() == pytest.approx(want - log_odds(x.assign(**{c: x[c].mean()}))[0], abs=1e-9)
    assert pushes.sum(axis=1).to_numpy() == pytest.approx(want - want.mean(), abs=1e-9)
    top = pushes.idxmax(axis=1).str.removeprefix("push_").where(pushes.max(axis=1) > 0, None)
    assert got["top_driver"].tolist() == top.tolist()


def test_drift_is_the_greatest_gap_of_shares(spark, features):
    rows = M.model_inputs(features, ("dep_date",)).toPandas()
    rows.loc[rows.index % 10 == 0, "load_factor"] = None
    odd = spark.createDataFrame(rows.drop(columns="label").assign(is_high_delay=True).astype(object).where(lambda d: d.notna(), None),
                                "dep_date date, " + ", ".join(f"{c} double" for c in S.MODEL_FEATURES) + ", is_high_delay boolean")
    got = {(r["dep_date"], r["feature"]): r for r in monitor.input_drift(odd).collect()}
    assert len(got) == rows["dep_date"].nunique() * 9
    for date in rows["dep_date"].unique():
        now = rows[rows["dep_date"] == date]
        before = rows[(rows["dep_date"] < date) & (rows["dep_date"] >= date - datetime.timedelta(14))]
        for c in S.MODEL_FEATURES:
            r = got[date, c]
            assert (r["departures"], r["earlier_departures"]) == (len(now), len(before))
            assert r["day_mean"] == pytest.approx(now[c].astype(float).mean())
            if before.empty:
                assert r["drift"] is None and r["earlier_mean"] is None
                continue
            at = np.sort(rows[c].astype(float).dropna().unique())[:, None]
            gap = np.abs((now[c].to_numpy(float) <= at).mean(axis=1) - (before[c].to_numpy(float) <= at).mean(axis=1))
            assert r["drift"] == pytest.approx(gap.max()) and r["earlier_mean"] == pytest.approx(before[c].astype(float).mean())
