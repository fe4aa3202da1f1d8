"""SQL definition of the features and the generic delay bundle against SQL statements of their expected results."""

import pytest

from frames import assert_same_rows, duck
from flightops.operators import bundle_sql as BQ
from flightops.operators import sql_features_sql as QQ
from flightops.plans import jobs

EXPECTED_SQL = {
    "sql_passenger_rollup": QQ.SQL_PASSENGER_ROLLUP_SQL, "sql_remark_rollup": QQ.SQL_REMARK_ROLLUP_SQL,
    "sql_bag_rollup": QQ.SQL_BAG_ROLLUP_SQL, "sql_airport_flags": QQ.SQL_AIRPORT_FLAGS_SQL,
    "sql_feature_table": QQ.SQL_FEATURE_TABLE_SQL, "clock_minutes": BQ.CLOCK_MINUTES_SQL,
    "threshold_target": BQ.THRESHOLD_TARGET_SQL, "temporal_expand": BQ.TEMPORAL_EXPAND_SQL,
    "hub_on_time_by_hour": BQ.HUB_ON_TIME_BY_HOUR_SQL,
}


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_expected_sql(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck(odd_dir, EXPECTED_SQL[name]))


def test_definition_diff(spark, odd_dir):
    rows = {r["column_name"]: r for r in jobs.feature_definition_diff(spark, odd_dir).collect()}
    assert len(rows) == 21 and all(r["n_differ"] <= r["n_rows"] for r in rows.values())
    assert rows["turn_sched"]["n_differ"] > 0 or rows["ssr_count"]["n_differ"] > 0
    assert rows["dep_hour"]["n_differ"] == 0
