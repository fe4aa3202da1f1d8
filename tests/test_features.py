"""Feature table: the hand-worked case, laws, and SQL statements of the expected results on real tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from fixtures import worked_inputs
from frames import assert_same_rows, duck
from flightops import schema as S
from flightops.operators import features as FE
from flightops.operators import features_sql as FQ
from flightops.plans import jobs
from flightops.sources.tables import Inputs


def test_worked_feature_table(spark):
    rows = {(r["flight_number"], r["dep_date"].day): r for r in FE.flight_day_features(worked_inputs(spark)).collect()}
    assert set(rows) == {(100, 4), (100, 5), (200, 4)}  # flight 300 has no parseable schedule
    a, b, c = rows[(100, 4)], rows[(200, 4)], rows[(100, 5)]
    assert (a["dow"], a["sched_turn_slack"], a["total_pax"], a["load_factor"]) == (0, -5.0, 3, 1.0)
    assert a["pct_basic_econ"] == pytest.approx(2 / 3) and a["pct_children"] == pytest.approx(1 / 3)
    assert (a["ssr_count"], a["bags_total"], a["transfer_bag_ratio"]) == (2, 4, 0.75)
    assert a["ssr_rate"] == pytest.approx(2 / 3)
    assert (a["is_international"], a["dep_delay_min"], a["is_high_delay"]) == (True, 15.0, True)
    assert (b["dow"], b["sched_turn_slack"], b["total_pax"], b["ssr_count"], b["bags_total"]) == (0, 0.0, 0, 0, 0)
    assert (b["is_international"], b["dep_delay_min"], b["is_high_delay"]) == (False, 14.0, False)
    assert (c["dow"], c["sched_turn_slack"], c["total_pax"], c["load_factor"]) == (1, 15.0, 1, 0.0)
    assert (c["ssr_count"], c["ssr_rate"], c["is_international"], c["dep_delay_min"]) == (2, 2.0, False, 0.0)
    tight = FE.flight_day_features(worked_inputs(spark)).where(F.col("turn_sched") <= F.col("turn_min")).count()
    assert tight == 2


def test_feature_schema(spark, small_dir):
    f = jobs.flight_day_features(spark, small_dir)
    assert [(x.name, x.dataType) for x in f.schema.fields] == [(x.name, x.dataType) for x in S.FEATURE_SCHEMA.fields]


def test_feature_laws(spark, odd_dir):
    f = jobs.flight_day_features(spark, odd_dir)
    valid = jobs.valid_flights(spark, odd_dir).count()
    assert f.count() == valid
    clipped = ["load_factor", "pct_basic_econ", "pct_children", "stroller_rate", "transfer_bag_ratio"]
    bad = f.where(" OR ".join([f"{c} < 0 OR {c} > 1" for c in clipped] +
                              [f"{c} IS NULL" for c in S.FEATURE_COLUMNS if c not in ("company_id", "flight_number",
                               "scheduled_departure_station_code", "scheduled_arrival_station_code")] +
                              [f"{c} < 0" for c in S.COUNT_COLUMNS])).count()
    assert bad == 0


def test_repartitioned_inputs_change_nothing(spark, odd_dir):
    inp = jobs._inputs(spark, odd_dir)
    shuffled = Inputs(inp.flights.repartition(5), inp.bookings.repartition(7), inp.remarks.repartition(3),
                      inp.bags.repartition(4), inp.airports.repartition(2))
    a = FE.flight_day_features(inp).exceptAll(FE.flight_day_features(shuffled)).count()
    b = FE.flight_day_features(shuffled).exceptAll(FE.flight_day_features(inp)).count()
    assert a == b == 0


def test_partial_inputs_give_zero_counts(spark, small_dir):
    f = jobs.features_from_partial_inputs(spark, small_dir)
    assert f.count() == jobs.valid_flights(spark, small_dir).count()
    assert f.where(" OR ".join(f"{c} != 0" for c in S.COUNT_COLUMNS) + " OR is_international").count() == 0


EXPECTED_SQL = {
    "parse_timestamps": FQ.PARSE_TIMESTAMPS_SQL, "conformed_flight_legs": FQ.CONFORMED_FLIGHT_LEGS_SQL,
    "day_key": FQ.DAY_KEY_SQL, "coerce_indicator": FQ.COERCE_INDICATOR_SQL, "valid_flights": FQ.VALID_FLIGHTS_SQL,
    "calendar_parts": FQ.CALENDAR_PARTS_SQL, "turn_slack": FQ.TURN_SLACK_SQL,
    "departure_delay": FQ.DEPARTURE_DELAY_SQL, "passenger_rollup": FQ.PASSENGER_ROLLUP_SQL,
    "booking_days": FQ.BOOKING_DAYS_SQL, "remark_day_backfill": FQ.REMARK_DAY_BACKFILL_SQL,
    "remark_rollup": FQ.REMARK_ROLLUP_SQL, "bag_rollup": FQ.BAG_ROLLUP_SQL,
    "international_flag": FQ.INTERNATIONAL_FLAG_SQL, "airport_dedup": FQ.AIRPORT_DEDUP_SQL,
    "airport_lookup": FQ.AIRPORT_LOOKUP_SQL, "flight_rollup_join": FQ.FLIGHT_ROLLUP_JOIN_SQL,
    "default_counts": FQ.DEFAULT_COUNTS_SQL, "safe_ratios": FQ.SAFE_RATIOS_SQL,
    "flight_day_features": FQ.FLIGHT_DAY_FEATURES_SQL, "tightest_turns_daily": FQ.TIGHTEST_TURNS_DAILY_SQL,
    "features_from_partial_inputs": FQ.PARTIAL_FEATURES_SQL,
    "pad_columns": FQ.PAD_COLUMNS_SQL, "elect_day_column": FQ.ELECT_DAY_COLUMN_SQL,
    "input_quality_report": FQ.INPUT_QUALITY_REPORT_SQL, "late_created_bookings": FQ.LATE_CREATED_BOOKINGS_SQL, "resent_leg_versions": FQ.RESENT_LEG_VERSIONS_SQL,
}


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_expected_sql(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck(odd_dir, EXPECTED_SQL[name]))


def test_one_shuffle_for_child_tables(spark, small_dir):
    plan = jobs.flight_day_features(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    inp = jobs._inputs(spark, small_dir)
    rollup_plan = FE.flight_day_rollup(inp)._jdf.queryExecution().optimizedPlan().toString()
    import re

    assert len(re.findall(r"Aggregate \[company_id#\d+, flight_number#\d+L, flight_day#\d+\]", rollup_plan)) == 1


def test_elected_day_and_dates(spark, small_dir):
    rows = {r["table_name"]: r for r in jobs.elect_day_column(spark, small_dir).collect()}
    assert rows["pnr_bookings"]["elected_column"] == "scheduled_departure_date_local"
    assert rows["pnr_remarks"]["elected_column"] is None and rows["pnr_remarks"]["usable_rows"] == 0
    assert rows["flight_legs"]["elected_column"] == "scheduled_departure_datetime_local"
    assert isinstance(jobs.valid_flights(spark, small_dir).first()["flight_day"], datetime.date)


def test_resent_legs_are_found(spark, odd_dir):
    rows = jobs.resent_leg_versions(spark, odd_dir).collect()
    assert rows and all(r["versions"] >= 2 and r["copies"] >= 1 for r in rows)
