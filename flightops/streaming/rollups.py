"""Streaming versions of the flight-day passenger rollup and the daily delay board.

Both read their input folder as a file stream, so new files are picked up as
they land, and keep no watermark: a booking or flight record is counted
whatever its day or arrival time, so late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.operators import features as FE
from flightops.sources.tables import conform, normalize_headers, table_path
from flightops.streaming.keyed_table import MERGE_EVERY, KeyedTable

PAX_VALUES = ["total_pax", "basic_economy_pax", "is_child_count", "lap_child_count", "stroller_users"]
PAX_SCHEMA = ("company_id string, flight_number bigint, flight_day date, total_pax bigint, "
              "basic_economy_pax double, is_child_count double, lap_child_count double, stroller_users double")
BOARD_SCHEMA = "flight_day date, departures bigint, avg_dep_delay_min double, high_delays bigint, tight_turns bigint"


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table's files as a stream (schema taken from the files present now)."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single-file table: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def passenger_rollup_stream(bookings: DataFrame) -> DataFrame:
    """Running passenger rollup per flight-day over a stream of booking rows."""
    b = FE.booking_contribution(conform(bookings, "pnr_bookings"))
    return b.groupBy(*S.KEY).agg(
        F.count(F.lit(1)).alias("total_pax"),
        *[F.sum(c).alias(c) for c in PAX_VALUES[1:]],
    )


def delay_board_stream(flights: DataFrame) -> DataFrame:
    """Running per-day board over a stream of flight records (invalid schedules skipped)."""
    f = FE.with_turn_slack(FE.with_departure_delay(FE.valid_flights(conform(flights, "flight_legs"))))
    return f.groupBy("flight_day").agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("dep_delay_min").alias("avg_dep_delay_min"),
        F.count_if("is_high_delay").cast("bigint").alias("high_delays"),
        F.count_if("tight_turn").cast("bigint").alias("tight_turns"),
    )


def run_passenger_rollup(spark: SparkSession, data_dir: str, out_dir: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Process the bookings available now, then return the maintained table."""
    # The day column is elected from the files that are there, as a stream can't be counted first.
    present = conform(spark.read.parquet(table_path(data_dir, "pnr_bookings")), "pnr_bookings")
    day = FE.elect_day_column(present)
    bookings = normalize_headers(stream_table(spark, data_dir, "pnr_bookings"))
    bookings = bookings.drop(*[c for c in S.DAY_CANDIDATES if c != day])
    table = KeyedTable(spark, f"{out_dir}/table", list(S.KEY), PAX_SCHEMA)
    table.start(passenger_rollup_stream(bookings), f"{out_dir}/checkpoint", merge_every=merge_every).awaitTermination()
    return table.read()


def run_delay_board(spark: SparkSession, data_dir: str, out_dir: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Process the flight records available now, then return the maintained board."""
    table = KeyedTable(spark, f"{out_dir}/table", ["flight_day"], BOARD_SCHEMA)
    flights = stream_table(spark, data_dir, "flight_legs")
    table.start(delay_board_stream(flights), f"{out_dir}/checkpoint", merge_every=merge_every).awaitTermination()
    return table.read()
