"""Small hand-made input tables (made up for the tests)."""

from __future__ import annotations

from flightops.sources.tables import Inputs, conform

FLIGHTS = ("company_id string, flight_number bigint, scheduled_departure_date_local date, "
           "scheduled_departure_station_code string, scheduled_arrival_station_code string, "
           "scheduled_departure_datetime_local string, actual_departure_datetime_local string, "
           "total_seats double, scheduled_ground_time_minutes double, minimum_turn_minutes double")
BOOKINGS = ("company_id string, flight_number bigint, scheduled_departure_date_local date, "
            "basic_economy_flag string, is_child string, lap_child string, stroller_flag string")
REMARKS = "record_locator string, company_id string, flight_number bigint, special_service_request string"
BAGS = ("company_id string, flight_number bigint, scheduled_departure_date_local date, "
        "bag_count double, is_transfer string")
AIRPORTS = "station_code string, iso_country_code string, source_line bigint"


def d(day: int):
    import datetime

    return datetime.date(2025, 8, day)


def worked_inputs(spark) -> Inputs:
    """Four flights, their bookings, remarks, bags and airports, as worked by hand."""
    flights = spark.createDataFrame([
        ("UA", 100, d(4), "ORD", "LHR", "2025-08-04 08:00:00", "2025-08-04 08:15:00", 2.0, 40.0, 45.0),
        ("UA", 100, d(5), "ORD", "DEN", "2025-08-05 08:00:00", None, 0.0, 60.0, 45.0),
        ("UA", 200, d(4), "ORD", "ZZZ", "2025-08-04 23:50:00", "2025-08-05 00:04:00", 100.0, None, None),
        ("UA", 300, d(4), "ORD", "DEN", "bad", None, 100.0, 60.0, 45.0),
    ], FLIGHTS)
    bookings = spark.createDataFrame([
        ("UA", 100, d(4), "Y", "no", "0", None),
        ("UA", 100, d(4), " true ", "1", "0", None),
        ("UA", 100, d(4), "maybe", None, "0", None),
        ("UA", 100, d(5), "N", "N", "0", None),
    ], BOOKINGS)
    remarks = spark.createDataFrame([
        ("AAAAAA", "UA", 100, "WCHR"), ("BBBBBB", "UA", 100, "UMNR"), ("CCCCCC", "UA", 200, "WCHR"),
    ], REMARKS)
    bags = spark.createDataFrame([("UA", 100, d(4), 3.0, "Y"), ("UA", 100, d(4), 1.0, "N")], BAGS)
    airports = spark.createDataFrame([("LHR", "GB", 1), ("LHR", "US", 2), ("DEN", " usa ", 3)], AIRPORTS)
    return Inputs(
        flights=conform(flights, "flight_legs"), bookings=conform(bookings, "pnr_bookings"),
        remarks=conform(remarks, "pnr_remarks"), bags=conform(bags, "bag_tags"),
        airports=conform(airports, "airport_codes"),
    )
