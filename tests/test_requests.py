"""Special service requests by code and by booking."""

from frames import assert_same_rows, duck

from flightops.operators import requests as R
from flightops.operators.requests_sql import ASSISTANCE_MANIFEST_SQL, SSR_CODE_MIX_SQL
from flightops.plans import jobs


def test_reports_match_sql(spark, odd_dir):
    assert_same_rows(jobs.ssr_code_mix(spark, odd_dir), duck(odd_dir, SSR_CODE_MIX_SQL))
    assert_same_rows(jobs.assistance_manifest(spark, odd_dir), duck(odd_dir, ASSISTANCE_MANIFEST_SQL))


def test_manifest_by_hand(spark):
    # Requests, bookings and codes are made up for the test.
    codes = spark.createDataFrame([("Wheel  chair", "WCHR", 1), ("wheel chair", "OLD1", 9), ("UMNR", "UMNR", 2)], "request_text string, ssr_code string, source_line long")
    remarks = spark.createDataFrame([("A", "XX", 1, " WHEEL\tchair : to gate"), ("A", None, 1, "umnr"), ("A", "XX", 1, None), ("B", "XX", 1, "umnr"), ("B", "XX", 1, "umnr")],
                                    "record_locator string, company_id string, flight_number long, special_service_request string")
    bookings = spark.sql("SELECT 'XX' company_id, 1L flight_number, DATE'2026-03-02' scheduled_departure_date_local, 'A' record_locator FROM range(2)"
                         " UNION ALL SELECT 'XX', 1L, NULL, 'B'")
    got = sorted(map(tuple, R.assistance_manifest(remarks, bookings, codes).drop("flight_day").collect()), key=lambda r: r[2])
    assert got == [("XX", 1, "A", 2, ["UMNR", "WCHR"], True), ("XX", 1, "B", 0, ["UMNR"], False)]
