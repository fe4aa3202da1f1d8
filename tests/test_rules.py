"""Row-level rules: names, numbers, indicators, times, days, clocks, rounding."""

import datetime

import pytest
from pyspark.sql import functions as F

from flightops.functions.clock import clock_minutes
from flightops.functions.indicator import indicator
from flightops.functions.names import normalize_names, snake_case
from flightops.functions.times import day_key, from_micros, parse_time_text, to_micros, to_time
from pyspark.sql import types as T


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_snake_case_examples():
    assert snake_case("Flight Number") == "flight_number"
    assert snake_case("depTime") == "dep_time"
    assert snake_case("IATA") == "i_a_t_a"
    assert normalize_names(["a b", "a/b", "c"]) == ["a_b_0", "a_b_1", "c"]


def test_snake_case_is_idempotent():
    for name in ["Flight Number", "PNR+Flight", "a__b", "x_y_0", " lead", "ÄÖ code"]:
        once = snake_case(name)
        assert snake_case(once) == once


def test_indicator_rule(spark):
    vals = [" Yes ", "2.5", "maybe", "1f", None, "1.0", " 1", "N", "FALSE", "?", "", "t", "TRUE", "-3e1"]
    got = [r[0] for r in one_column(spark, vals).select(indicator(F.col("v"))).collect()]
    assert got == [1.0, 2.5, 0.0, 0.0, 0.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0, -30.0]


def test_indicator_passes_numbers_and_booleans(spark):
    df = spark.createDataFrame([(True, 2.0), (False, None)], "b boolean, x double")
    got = df.select(indicator(F.col("b"), T.BooleanType()), indicator(F.col("x"), T.DoubleType())).collect()
    assert [tuple(r) for r in got] == [(1.0, 2.0), (0.0, 0.0)]


def test_time_rule(spark):
    vals = ["2026-03-05T06:30:00-06:00", "2026-03-05T06:30:00Z", "2026-03-05 06:30:00", " 2026-03-05T06:30:00+01:30 ",
            "TBD", "", "0000-00-00 00:00:00", "03/07/2026 07:45", "2026-02-30 06:30:00", "2026-03-05T24:00:00", None]
    got = [r[0] for r in one_column(spark, vals).select(parse_time_text(F.col("v"))).collect()]
    dt = datetime.datetime
    assert got == [dt(2026, 3, 5, 12, 30), dt(2026, 3, 5, 6, 30), dt(2026, 3, 5, 6, 30), dt(2026, 3, 5, 5, 0),
                   None, None, None, None, None, None, None]


def test_day_key_converts_zoned_to_utc(spark):
    vals = ["2026-03-07T19:30:00-06:00", "2026-03-07 19:30:00", "2025-08-04T23:30:00-05:00"]
    got = [r[0] for r in one_column(spark, vals).select(day_key(F.col("v"), T.StringType())).collect()]
    assert got == [datetime.date(2026, 3, 8), datetime.date(2026, 3, 7), datetime.date(2025, 8, 5)]


@pytest.mark.parametrize("text,minutes", [
    ("530", 330), ("17:30", 1050), ("2400", 1440), ("12345", 1065), ("25:61", 1561), ("0810", 490),
    ("8:10", 490), (" 810 ", 490), ("17:30:00", None), ("1730.0", None), ("--", None), ("", None), (None, None),
])
def test_clock_rule(spark, text, minutes):
    assert one_column(spark, [text]).select(clock_minutes(F.col("v"))).first()[0] == minutes


def test_half_even_rounding(spark):
    got = [r[0] for r in one_column(spark, [0.5, 1.5, 2.5], "double").select(F.bround("v").cast("bigint")).collect()]
    assert got == [0, 2, 2]


def test_moments_stay_apart_when_clocks_go_back(spark):
    moments = spark.sql("SELECT explode(array(timestamp '2026-11-01 06:30:00Z', timestamp '2026-11-01 07:30:00.25Z', NULL)) AS t")
    rows = moments.select(to_time(F.col("t"), moments.schema["t"].dataType).alias("t")).select("t", from_micros(to_micros(F.col("t"))).alias("again")).collect()
    assert [r["t"] for r in rows] == [datetime.datetime(2026, 11, 1, 6, 30), datetime.datetime(2026, 11, 1, 7, 30, 0, 250000), None]
    assert all(r["t"] == r["again"] for r in rows)
