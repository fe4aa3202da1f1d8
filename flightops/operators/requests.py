"""Special service requests by standard code, per flight-day and per booking.

Request texts are codes or words in several spellings and languages, some with a note after a
colon. A lookup table folds them to four-letter codes. Its first line for a text counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.operators.features import booking_days, day_of, elect_day_column, remarks_are_dated
from flightops.operators.joins import broadcast_if_small, null_safe_join


def folded(text: Column) -> Column:
    """The part of a text before its first colon, in lower case, with single blanks."""
    return F.btrim(F.regexp_replace(F.lower(F.substring_index(text, ":", 1)), r"\s+", " "))


def with_codes(remarks: DataFrame, codes: DataFrame) -> DataFrame:
    """Remarks with their standard code as ``ssr_code``, null where the lookup has no line for the text."""
    lookup = codes.groupBy(folded(F.col("request_text")).alias("request")).agg(F.min_by("ssr_code", "source_line").alias("ssr_code"))
    rows = remarks.drop("ssr_code").withColumn("request", folded(F.col("special_service_request")))
    return rows.join(broadcast_if_small(lookup), "request", "left").drop("request")


def code_mix(remarks: DataFrame, bookings: DataFrame, codes: DataFrame) -> DataFrame:
    """Requests per flight-day and code; remarks without a day count on every booking day of their designator.

    Requests are counted per designator and code before they meet the days.
    """
    coded = with_codes(remarks, codes)
    if remarks_are_dated(remarks):
        dated = coded.withColumn("flight_day", day_of(coded, "flight_day")).where("flight_day is not null")
        return dated.groupBy(*S.KEY, "ssr_code").agg(F.count("*").alias("requests"))
    counts = coded.groupBy(*S.DESIGNATOR, "ssr_code").agg(F.count("*").alias("requests"))
    return null_safe_join(booking_days(bookings), counts, S.DESIGNATOR, "inner").select(*S.KEY, "ssr_code", "requests")


def assistance_manifest(remarks: DataFrame, bookings: DataFrame, codes: DataFrame) -> DataFrame:
    """Per departure and booking with requests: its passengers, the codes asked for, and whether some text has no code.

    A request belongs to the dated booking rows with its locator and flight number. Requests
    without such rows are kept with a null day and no passengers.
    """
    booking = ["flight_number", "record_locator"]
    # Codes of one booking are few: sets hold distinct standard codes only.
    asked = with_codes(remarks, codes).groupBy("company_id", *booking).agg(
        F.collect_set("ssr_code").alias("codes"), F.bool_or(F.col("ssr_code").isNull()).alias("uncoded"))
    by_booking = asked.groupBy(*booking).agg(
        F.array_distinct(F.flatten(F.collect_set("codes"))).alias("codes"), F.bool_or("uncoded").alias("uncoded"))
    parties = (bookings.withColumn("flight_day", day_of(bookings, elect_day_column(bookings))).where("flight_day is not null")
               .groupBy(*S.KEY, "record_locator").agg(F.count("*").alias("passengers")))
    met = parties.join(by_booking, booking)
    alone = asked.join(parties.select(*booking).distinct(), booking, "left_anti").select(
        "*", F.lit(None).cast("date").alias("flight_day"), F.lit(0).cast("bigint").alias("passengers"))
    return met.unionByName(alone).select(*S.KEY, "record_locator", "passengers", F.array_sort("codes").alias("codes"), "uncoded")
