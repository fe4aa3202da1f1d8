"""The SQL variant of the feature table, and how it differs from the main one.

This definition keeps every flight row, joins with plain equality (null keys
never match), keeps nulls, does not clip ratios, counts exact-text flags and
uses 0/1 integer flags. It is a second, independent definition; comparing the
two (``definition_diff``) shows which departures the choices affect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.functions.times import seconds_between, to_time
from flightops.operators import features as FE
from flightops.sources.tables import Inputs

# Flag texts counted by the SQL definition (exact, case-sensitive).
FLAG_TEXTS = ("1", "Y", "YES", "TRUE")


def _c(df: DataFrame, name: str, dtype: str = "string") -> Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def _first(df: DataFrame, *names: str, dtype: str = "string") -> Column:
    return F.coalesce(*[_c(df, n, dtype) for n in names])


def _day(df: DataFrame) -> Column:
    return _c(df, "flight_day", "date") if "flight_day" in df.columns else _c(df, "scheduled_departure_date_local", "date")


def sql_passenger_rollup(bookings: DataFrame) -> DataFrame:
    """Rows and exact-text flag counts per (carrier, number, day), null keys kept as groups."""
    return bookings.select(
        _c(bookings, "company_id").alias("company_id"), _c(bookings, "flight_number", "bigint").alias("flight_number"),
        _day(bookings).alias("flight_day"), *[F.col(c) if c in bookings.columns else F.lit(None).cast("string").alias(c)
                                                for c in ("basic_economy_flag", "basic_economy_pax", "is_child", "child_flag",
                                                          "lap_child", "lap_child_flag", "stroller_flag", "stroller_indicator")],
    ).groupBy(*S.KEY).agg(
        F.count(F.lit(1)).alias("total_pax"),
        F.count_if(F.coalesce(F.col("basic_economy_flag").cast("string"), F.col("basic_economy_pax").cast("string")).isin(*FLAG_TEXTS)).cast("bigint").alias("basic_economy_pax"),
        F.count_if(F.coalesce(F.col("is_child").cast("string"), F.col("child_flag").cast("string")).isin(*FLAG_TEXTS)).cast("bigint").alias("is_child_count"),
        F.count_if(F.coalesce(F.col("lap_child").cast("string"), F.col("lap_child_flag").cast("string")).isin(*FLAG_TEXTS)).cast("bigint").alias("lap_child_count"),
        F.count_if(F.coalesce(F.col("stroller_flag").cast("string"), F.col("stroller_indicator").cast("string")).isin(*FLAG_TEXTS)).cast("bigint").alias("stroller_users"),
    )


def sql_remark_rollup(remarks: DataFrame) -> DataFrame:
    """Remark rows per key; without a day column every row has a null day."""
    return remarks.select(
        _c(remarks, "company_id").alias("company_id"), _c(remarks, "flight_number", "bigint").alias("flight_number"),
        _c(remarks, "flight_day", "date").alias("flight_day"),
    ).groupBy(*S.KEY).agg(F.count(F.lit(1)).alias("ssr_count"))


def sql_bag_rollup(bags: DataFrame) -> DataFrame:
    """Sums of the first present count column per key; a row without a count adds 0."""
    return bags.select(
        _c(bags, "company_id").alias("company_id"), _c(bags, "flight_number", "bigint").alias("flight_number"),
        _day(bags).alias("flight_day"),
        F.coalesce(_c(bags, "bag_count", "double"), _c(bags, "bags", "double"), F.lit(0.0)).alias("b"),
        F.coalesce(_c(bags, "transfer_bag_count", "double"), _c(bags, "transfer_bags", "double"), F.lit(0.0)).alias("t"),
    ).groupBy(*S.KEY).agg(F.sum("b").alias("bags_total"), F.sum("t").alias("bags_transfer"))


def sql_airport_flags(airports: DataFrame, order_col: str = "source_line") -> DataFrame:
    """One row per code (first by file order): 1 unless the upper-cased country (null as US) is US."""
    country = FE.resolve_alias(airports, "airport_codes", "country")
    cc = F.col(country).cast("string") if country else F.lit(None).cast("string")
    flag = F.when(F.upper(F.coalesce(cc, F.lit("US"))) != "US", 1).otherwise(0)
    code = FE.resolve_alias(airports, "airport_codes", "station_code")
    rows = airports.select(
        (F.col(code).cast("string") if code else F.lit(None).cast("string")).alias("scheduled_arrival_station_code"),
        _c(airports, order_col, "bigint").alias("__o"), flag.alias("is_international"),
    )
    return rows.groupBy("scheduled_arrival_station_code").agg(
        F.min_by("is_international", "__o").cast("int").alias("is_international")
    )


def _eq_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    r = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = reduce(lambda a, b: a & b, [left[k] == r[f"__r_{k}"] for k in keys])
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def _div(num: Column, den: Column) -> Column:
    return F.try_divide(num, F.when(den != 0, den))


SQL_FEATURE_COLUMNS = (
    "company_id", "flight_number", "flight_day", "scheduled_departure_station_code",
    "scheduled_arrival_station_code", "scheduled_departure_datetime_local", "actual_departure_datetime_local",
    "turn_sched", "turn_min", "sched_turn_slack", "total_seats", "total_pax", "basic_economy_pax",
    "is_child_count", "lap_child_count", "stroller_users", "load_factor", "pct_basic_econ", "pct_children",
    "stroller_rate", "bags_total", "bags_transfer", "transfer_bag_ratio", "ssr_count", "ssr_rate",
    "is_international", "dep_hour", "dep_delay_min", "is_high_delay",
)


def sql_feature_table(inputs: Inputs, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every flight row with the SQL definition's features (nulls kept, ratios unclipped)."""
    fl = inputs.flights
    types = {f.name: f.dataType for f in fl.schema.fields}
    sched = to_time(F.col(S.SCHEDULE_COLUMN), types[S.SCHEDULE_COLUMN])
    actual = to_time(F.col(S.ACTUAL_COLUMN), types[S.ACTUAL_COLUMN])
    base = fl.select(
        *carry,
        _c(fl, "company_id").alias("company_id"), _c(fl, "flight_number", "bigint").alias("flight_number"),
        F.to_date(sched).alias("flight_day"),
        _c(fl, "scheduled_departure_station_code").alias("scheduled_departure_station_code"),
        _c(fl, "scheduled_arrival_station_code").alias("scheduled_arrival_station_code"),
        sched.alias("scheduled_departure_datetime_local"), actual.alias("actual_departure_datetime_local"),
        _c(fl, "scheduled_ground_time_minutes", "double").alias("turn_sched"),
        _c(fl, "minimum_turn_minutes", "double").alias("turn_min"),
        _c(fl, "total_seats", "double").alias("total_seats"),
    )
    j = base
    if inputs.bookings is not None:
        j = _eq_join(j, sql_passenger_rollup(inputs.bookings), S.KEY)
    if inputs.remarks is not None:
        j = _eq_join(j, sql_remark_rollup(inputs.remarks), S.KEY)
    if inputs.bags is not None:
        j = _eq_join(j, sql_bag_rollup(inputs.bags), S.KEY)
    if inputs.airports is not None:
        j = _eq_join(j, sql_airport_flags(inputs.airports), ["scheduled_arrival_station_code"])
    for name, dtype in (("total_pax", "bigint"), ("basic_economy_pax", "bigint"), ("is_child_count", "bigint"),
                        ("lap_child_count", "bigint"), ("stroller_users", "bigint"), ("ssr_count", "bigint"),
                        ("bags_total", "double"), ("bags_transfer", "double"), ("is_international", "int")):
        if name not in j.columns:
            j = j.withColumn(name, F.lit(None).cast(dtype))
    pax = F.col("total_pax")
    delay = seconds_between(F.col("scheduled_departure_datetime_local"), F.col("actual_departure_datetime_local")) / F.lit(60.0)
    out = j.withColumns({
        "sched_turn_slack": F.coalesce(F.col("turn_sched"), F.lit(0.0)) - F.coalesce(F.col("turn_min"), F.lit(0.0)),
        "load_factor": _div(F.coalesce(pax, F.lit(0)).cast("double"), F.col("total_seats")),
        "pct_basic_econ": _div(F.coalesce(F.col("basic_economy_pax"), F.lit(0)).cast("double"), pax),
        "pct_children": _div(F.coalesce(F.col("is_child_count"), F.lit(0)).cast("double"), pax),
        "stroller_rate": _div(F.coalesce(F.col("stroller_users"), F.lit(0)).cast("double"), pax),
        "ssr_rate": _div(F.coalesce(F.col("ssr_count"), F.lit(0)).cast("double"), pax),
        "transfer_bag_ratio": _div(F.coalesce(F.col("bags_transfer"), F.lit(0.0)), F.col("bags_total")),
        "dep_hour": F.hour("scheduled_departure_datetime_local").cast("int"),
        "dep_delay_min": delay,
    }).withColumn("is_high_delay", F.when(F.col("dep_delay_min") >= 15, 1).otherwise(0))
    return out.select(*carry, *SQL_FEATURE_COLUMNS)


# Columns both definitions produce, compared by ``definition_diff``.
COMPARED_COLUMNS = (
    "turn_sched", "turn_min", "sched_turn_slack", *S.COUNT_COLUMNS, "load_factor", "pct_basic_econ",
    "pct_children", "stroller_rate", "ssr_rate", "transfer_bag_ratio", "is_international", "dep_hour",
    "dep_delay_min", "is_high_delay",
)


def definition_diff(inputs: Inputs) -> DataFrame:
    """Per shared column, distinct valid flight rows on which the two definitions disagree.

    Distinct raw flight rows get a stable id (checkpointed), both definitions
    are computed over them carrying the id, and one aggregate counts the
    differences per column.
    """
    raw = inputs.flights.distinct().withColumn("__rid", F.monotonically_increasing_id())
    from flightops.session import shared_dir

    shared_dir(raw.sparkSession)
    raw = raw.checkpoint(eager=True)
    distinct_inputs = Inputs(raw, inputs.bookings, inputs.remarks, inputs.bags, inputs.airports, inputs.absent)
    main = FE.flight_day_features(distinct_inputs, carry=("__rid",))
    other = sql_feature_table(distinct_inputs, carry=("__rid",))
    m = main.select("__rid", *[F.col(c).alias(f"m_{c}") for c in COMPARED_COLUMNS])
    o = other.select("__rid", *[F.col(c).alias(f"o_{c}") for c in COMPARED_COLUMNS])
    both = m.join(o, "__rid", "inner")

    def differs(c):
        a, b = F.col(f"m_{c}").cast("double"), F.col(f"o_{c}").cast("double")
        one_null = a.isNull() != b.isNull()
        return one_null | (a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.lit(1e-9)))

    agg = both.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(differs(c)).alias(f"d_{c}") for c in COMPARED_COLUMNS])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").cast("bigint").alias("n_differ"))
        for c in COMPARED_COLUMNS
    ]))
    return agg.select(F.col("n_rows").cast("bigint").alias("n_rows"), rows.alias("r")).select(
        "r.column_name", "n_rows", "r.n_differ"
    )
