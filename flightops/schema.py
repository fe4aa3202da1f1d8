"""Names, aliases and output layouts of the departure-risk tables.

Input columns are resolved by name through ordered alias lists: the first
candidate that exists as a column wins. Output layouts are fixed.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five input tables of one run, in load order.
INPUT_TABLES = ("flight_legs", "pnr_bookings", "pnr_remarks", "bag_tags", "airport_codes")

# Flight-day grain: designator plus departure day.
KEY = ("company_id", "flight_number", "flight_day")
DESIGNATOR = ("company_id", "flight_number")

# Columns that may supply a fact table's flight day, in order of preference.
DAY_CANDIDATES = (
    "flight_day",
    "scheduled_departure_datetime_local",
    "scheduled_departure_date_local",
    "dep_date",
    "departure_date",
    "flight_date",
)

# Ordered alias lists per logical field: (table, field) -> candidate columns.
ALIASES = {
    ("flight_legs", "total_seats"): (
        "total_seats", "seats_total", "seat_capacity", "seat_count",
        "available_seats", "seats_available", "capacity",
    ),
    ("flight_legs", "turn_sched"): (
        "scheduled_ground_time_minutes", "scheduled_ground_minutes",
        "scheduled_turn_time_minutes", "scheduled_turn_minutes",
    ),
    ("flight_legs", "turn_min"): (
        "minimum_turn_minutes", "minimum_turn_time_minutes", "min_turn_minutes",
    ),
    ("pnr_bookings", "basic_economy_pax"): (
        "basic_economy_pax", "basic_economy_flag", "is_basic_economy", "basic_economy_indicator",
    ),
    ("pnr_bookings", "is_child_count"): ("is_child", "child_flag", "is_child_indicator"),
    ("pnr_bookings", "lap_child_count"): ("lap_child", "lap_child_flag", "lap_infant"),
    ("pnr_bookings", "stroller_users"): (
        "stroller_users", "stroller_flag", "stroller", "stroller_indicator",
    ),
    ("bag_tags", "bags_total"): ("bag_count", "bags", "bag_quantity", "bag_total"),
    ("bag_tags", "bags_transfer"): (
        "bags_transfer", "transfer_bag_count", "transfer_bags",
        "transfer_indicator", "is_transfer", "is_transfer_bag",
    ),
    ("airport_codes", "station_code"): ("station_code", "airport_code", "iata_code", "iata", "code"),
    ("airport_codes", "country"): ("iso_country_code", "country_iso_code", "country_code", "country"),
}

# Transfer-bag aliases that hold bag counts; the other aliases are yes/no flags.
TRANSFER_COUNT_COLUMNS = ("bags_transfer", "transfer_bag_count", "transfer_bags")

# Schedule column, and the day columns that stand in for it when it is absent.
SCHEDULE_COLUMN = "scheduled_departure_datetime_local"
SCHEDULE_FALLBACKS = ("scheduled_departure_date_local", "flight_date")
ACTUAL_COLUMN = "actual_departure_datetime_local"

# Key columns every input table is expected to carry, with the type used to pad them.
EXPECTED_KEYS = (
    ("company_id", T.StringType()),
    ("flight_number", T.LongType()),
    ("scheduled_departure_date_local", T.DateType()),
    ("scheduled_departure_station_code", T.StringType()),
    ("scheduled_arrival_station_code", T.StringType()),
)

# Further flight columns the load pads when absent.
EXPECTED_FLIGHT_COLUMNS = EXPECTED_KEYS + (
    ("scheduled_departure_datetime_local", T.TimestampNTZType()),
    ("actual_departure_datetime_local", T.TimestampNTZType()),
)

# Columns the run expects per table; absent ones are reported, never fatal.
EXPECTED_COLUMNS = {
    "flight_legs": (
        "scheduled_departure_datetime_local", "actual_departure_datetime_local",
        "scheduled_departure_station_code", "scheduled_arrival_station_code",
        "scheduled_ground_time_minutes", "minimum_turn_minutes", "total_seats",
    ),
    "pnr_bookings": (
        "basic_economy_flag", "basic_economy_pax", "is_child", "child_flag",
        "lap_child", "lap_child_flag", "stroller_flag", "stroller_indicator",
    ),
    "pnr_remarks": (),
    "bag_tags": ("bag_count", "bags", "transfer_bag_count", "transfer_bags"),
    "airport_codes": ("station_code", "iso_country_code", "country_iso_code"),
}

COUNT_COLUMNS = (
    "total_pax", "basic_economy_pax", "is_child_count", "lap_child_count",
    "stroller_users", "ssr_count", "bags_total", "bags_transfer",
)

FEATURE_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("flight_number", T.LongType()),
    T.StructField("scheduled_departure_station_code", T.StringType()),
    T.StructField("scheduled_arrival_station_code", T.StringType()),
    T.StructField("dep_date", T.DateType()),
    T.StructField("dep_hour", T.LongType()),
    T.StructField("dow", T.LongType()),
    T.StructField("turn_sched", T.DoubleType()),
    T.StructField("turn_min", T.DoubleType()),
    T.StructField("sched_turn_slack", T.DoubleType()),
    T.StructField("total_pax", T.LongType()),
    T.StructField("basic_economy_pax", T.LongType()),
    T.StructField("is_child_count", T.LongType()),
    T.StructField("lap_child_count", T.LongType()),
    T.StructField("stroller_users", T.LongType()),
    T.StructField("load_factor", T.DoubleType()),
    T.StructField("pct_basic_econ", T.DoubleType()),
    T.StructField("pct_children", T.DoubleType()),
    T.StructField("stroller_rate", T.DoubleType()),
    T.StructField("ssr_count", T.LongType()),
    T.StructField("ssr_rate", T.DoubleType()),
    T.StructField("bags_total", T.LongType()),
    T.StructField("bags_transfer", T.LongType()),
    T.StructField("transfer_bag_ratio", T.DoubleType()),
    T.StructField("is_international", T.BooleanType()),
    T.StructField("dep_delay_min", T.DoubleType()),
    T.StructField("is_high_delay", T.BooleanType()),
])
FEATURE_COLUMNS = tuple(f.name for f in FEATURE_SCHEMA.fields)

RANKED_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("flight_number", T.LongType()),
    T.StructField("scheduled_departure_station_code", T.StringType()),
    T.StructField("scheduled_arrival_station_code", T.StringType()),
    T.StructField("dep_date", T.DateType()),
    T.StructField("dep_hour", T.LongType()),
    T.StructField("dow", T.LongType()),
    T.StructField("turn_sched", T.DoubleType()),
    T.StructField("turn_min", T.DoubleType()),
    T.StructField("sched_turn_slack", T.DoubleType()),
    T.StructField("transfer_bag_ratio", T.DoubleType()),
    T.StructField("load_factor", T.DoubleType()),
    T.StructField("ssr_rate", T.DoubleType()),
    T.StructField("pct_children", T.DoubleType()),
    T.StructField("pct_basic_econ", T.DoubleType()),
    T.StructField("stroller_rate", T.DoubleType()),
    T.StructField("dep_delay_min", T.DoubleType()),
    T.StructField("is_high_delay", T.BooleanType()),
    T.StructField("is_international", T.BooleanType()),
    T.StructField("score_raw", T.DoubleType()),
    T.StructField("score_z", T.DoubleType()),
    T.StructField("daily_rank", T.LongType()),
    T.StructField("daily_class", T.StringType()),
])
RANKED_COLUMNS = tuple(f.name for f in RANKED_SCHEMA.fields)
CARRIED_COLUMNS = RANKED_COLUMNS[:19]

# Model design: eight continuous features and one binary feature.
CONTINUOUS_FEATURES = (
    "sched_turn_slack", "transfer_bag_ratio", "load_factor", "ssr_rate",
    "pct_children", "pct_basic_econ", "stroller_rate", "dep_hour",
)
BINARY_FEATURES = ("is_international",)
MODEL_FEATURES = CONTINUOUS_FEATURES + BINARY_FEATURES
LABEL = "is_high_delay"

BANDS = ("Difficult", "Medium", "Easy")
