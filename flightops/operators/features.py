"""Flight-day feature table: one row per valid departure.

The plan is written for Spark:

* child tables (bookings, bags and, when dated, remarks) are projected to a
  common layout of key plus measures, unioned, and reduced to flight-day with
  ONE grouped aggregation, so the largest inputs are shuffled once and only
  after map-side partial aggregation;
* undated remarks are first counted per designator and only then paired with
  the booking days of that designator, which gives the same counts as pairing
  every remark row without multiplying rows;
* the flight rows then meet one key-level rollup in a single left join, and
  the fixed-size airport lookup is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops import schema as S
from flightops.functions.indicator import indicator
from flightops.functions.text import strip_ws
from flightops.functions.times import day_key, seconds_between, to_time
from flightops.operators.joins import broadcast_if_small, null_safe_join
from flightops.sources.tables import Inputs


# ---------------------------------------------------------------- resolution

def resolve_alias(df: DataFrame, table: str, field: str) -> str | None:
    """The first candidate column of a logical field that exists in ``df``."""
    for c in S.ALIASES[(table, field)]:
        if c in df.columns:
            return c
    return None


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def measure(df: DataFrame, table: str, field: str, default: float = 0.0) -> Column:
    """A numeric field through its alias list and the indicator rule, else a default."""
    c = resolve_alias(df, table, field)
    if c is None:
        return F.lit(default)
    return indicator(F.col(c), _dtype(df, c))


def _col_or_null(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def elect_day_column(df: DataFrame, candidates=S.DAY_CANDIDATES) -> str | None:
    """The first candidate column holding at least one usable day.

    With a single candidate no job is needed: an all-null column gives the
    same all-null days as no column at all. Otherwise one aggregate counts
    usable days of every candidate together.
    """
    present = [c for c in candidates if c in df.columns]
    if len(present) <= 1:
        return present[0] if present else None
    counts = df.agg(*[
        F.count(day_key(F.col(c), _dtype(df, c))).alias(c) for c in present
    ]).first()
    for c in present:
        if counts[c] > 0:
            return c
    return None


def day_of(df: DataFrame, column: str | None) -> Column:
    if column is None:
        return F.lit(None).cast("date")
    return day_key(F.col(column), _dtype(df, column))


# ---------------------------------------------------------------- flights

def valid_flights(flights: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Departures with a parseable schedule, with parsed times and their flight day.

    ``carry`` names extra columns passed through unchanged (e.g. a row id).
    """
    sched_name = next(
        (c for c in (S.SCHEDULE_COLUMN, *S.SCHEDULE_FALLBACKS) if c in flights.columns), None
    )
    sched = (
        to_time(F.col(sched_name), _dtype(flights, sched_name))
        if sched_name else F.lit(None).cast("timestamp_ntz")
    )
    actual = (
        to_time(F.col(S.ACTUAL_COLUMN), _dtype(flights, S.ACTUAL_COLUMN))
        if S.ACTUAL_COLUMN in flights.columns else F.lit(None).cast("timestamp_ntz")
    )

    def numeric(field: str, name: str) -> Column:
        c = resolve_alias(flights, "flight_legs", field)
        if c is None:
            return F.lit(None).cast("double").alias(name)
        # A text column may hold anything; it is read as any other loose measure.
        text = isinstance(_dtype(flights, c), T.StringType)
        return (indicator(F.col(c), _dtype(flights, c)) if text else F.col(c).cast("double")).alias(name)

    return (
        flights.select(
            *carry,
            _col_or_null(flights, "company_id", "string").alias("company_id"),
            _col_or_null(flights, "flight_number", "bigint").alias("flight_number"),
            _col_or_null(flights, "scheduled_departure_station_code", "string")
            .alias("scheduled_departure_station_code"),
            _col_or_null(flights, "scheduled_arrival_station_code", "string")
            .alias("scheduled_arrival_station_code"),
            sched.alias("sched_ts"),
            actual.alias("actual_ts"),
            numeric("total_seats", "total_seats"),
            numeric("turn_sched", "scheduled_ground_time_minutes"),
            numeric("turn_min", "minimum_turn_minutes"),
        )
        .where(F.col("sched_ts").isNotNull())
        .withColumn("flight_day", F.to_date("sched_ts"))
        .select(
            *carry,
            "company_id", "flight_number", "scheduled_departure_station_code",
            "scheduled_arrival_station_code", "sched_ts", "actual_ts", "flight_day",
            "total_seats", "scheduled_ground_time_minutes", "minimum_turn_minutes",
        )
    )


def with_calendar(df: DataFrame, ts: str = "sched_ts") -> DataFrame:
    """dep_date, dep_hour (0-23) and dow (Monday 0) of a timestamp column."""
    return df.withColumns({
        "dep_date": F.to_date(ts),
        "dep_hour": F.hour(ts).cast("bigint"),
        "dow": F.weekday(ts).cast("bigint"),
    })


def with_turn_slack(df: DataFrame) -> DataFrame:
    """turn_sched, turn_min (missing as 0), their difference and the tight-turn flag."""
    return df.withColumns({
        "turn_sched": F.coalesce(F.col("scheduled_ground_time_minutes"), F.lit(0.0)),
        "turn_min": F.coalesce(F.col("minimum_turn_minutes"), F.lit(0.0)),
    }).withColumns({
        "sched_turn_slack": F.col("turn_sched") - F.col("turn_min"),
        "tight_turn": F.col("turn_sched") <= F.col("turn_min"),
    })


def with_departure_delay(df: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Signed delay in fractional minutes (0 without an actual time) and the high-delay flag."""
    delay = seconds_between(F.col("sched_ts"), F.col("actual_ts")) / F.lit(60.0)
    return df.withColumn("dep_delay_min", F.coalesce(delay, F.lit(0.0))).withColumn(
        "is_high_delay", F.col("dep_delay_min") >= F.lit(threshold)
    )


# ---------------------------------------------------------------- child tables

_ROLLUP_MEASURES = (
    ("total_pax", "bigint"),
    ("basic_economy_pax", "double"),
    ("is_child_count", "double"),
    ("lap_child_count", "double"),
    ("stroller_users", "double"),
    ("ssr_count", "bigint"),
    ("bags_total", "double"),
    ("bags_transfer", "double"),
)


def laid_out(df: DataFrame, measures: dict[str, Column]) -> tuple[list[Column], list[Column]]:
    """The designator of a child table and its measures in the shared layout (others null)."""
    designator = [_col_or_null(df, c, t).alias(c) for c, t in zip(S.DESIGNATOR, ("string", "bigint"))]
    return designator, [measures.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in _ROLLUP_MEASURES]


def _contribution(df: DataFrame, day: Column, measures: dict[str, Column]) -> DataFrame:
    """Project a child table to key plus the shared measure layout."""
    designator, values = laid_out(df, measures)
    return df.select(*designator, day.alias("flight_day"), *values).where(F.col("flight_day").isNotNull())


def booking_measures(bookings: DataFrame) -> dict[str, Column]:
    """What one booking adds: passenger count 1 and the four indicators."""
    named = ("basic_economy_pax", "is_child_count", "lap_child_count", "stroller_users")
    return {"total_pax": F.lit(1)} | {c: measure(bookings, "pnr_bookings", c) for c in named}


def booking_contribution(bookings: DataFrame) -> DataFrame:
    """One row per booking with a known day."""
    return _contribution(bookings, day_of(bookings, elect_day_column(bookings)), booking_measures(bookings))


def bag_measures(bags: DataFrame) -> tuple[Column, Column]:
    """(bags, transfer bags) of one bag row.

    A count column counts as written (null as 0); without one each row is one
    bag. A transfer count column is taken as is; a transfer flag multiplies the
    row's bags; with neither there are no transfer bags.
    """
    count_col = resolve_alias(bags, "bag_tags", "bags_total")
    total = measure(bags, "bag_tags", "bags_total", default=1.0)
    transfer_col = resolve_alias(bags, "bag_tags", "bags_transfer")
    if transfer_col is None:
        transfer = F.lit(0.0)
    elif transfer_col in S.TRANSFER_COUNT_COLUMNS:
        transfer = indicator(F.col(transfer_col), _dtype(bags, transfer_col))
    else:
        flag = indicator(F.col(transfer_col), _dtype(bags, transfer_col))
        transfer = flag * total if count_col else flag
    return total, transfer


def bag_contribution(bags: DataFrame) -> DataFrame:
    day = day_of(bags, elect_day_column(bags))
    total, transfer = bag_measures(bags)
    return _contribution(bags, day, {"bags_total": total, "bags_transfer": transfer})


def remarks_are_dated(remarks: DataFrame) -> bool:
    """Whether remarks carry a ``flight_day`` column with at least one usable day."""
    if "flight_day" not in remarks.columns:
        return False
    return remarks.where(day_of(remarks, "flight_day").isNotNull()).limit(1).count() > 0


def remark_contribution(remarks: DataFrame) -> DataFrame:
    return _contribution(remarks, day_of(remarks, "flight_day"), {"ssr_count": F.lit(1)})


def remark_counts_by_designator(remarks: DataFrame) -> DataFrame:
    """Remark rows per (company_id, flight_number), nulls being values."""
    return remarks.select(
        _col_or_null(remarks, "company_id", "string").alias("company_id"),
        _col_or_null(remarks, "flight_number", "bigint").alias("flight_number"),
    ).groupBy(*S.DESIGNATOR).agg(F.count(F.lit(1)).alias("remarks"))


def sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name, _ in _ROLLUP_MEASURES]


def flight_day_rollup(inputs: Inputs) -> DataFrame:
    """Key-level totals of all child tables, one row per flight-day key.

    Measures of a source with no row for a key are null. Undated remarks are
    counted once per booking day of their designator.
    """
    parts = []
    if inputs.bookings is not None:
        parts.append(booking_contribution(inputs.bookings))
    if inputs.bags is not None:
        parts.append(bag_contribution(inputs.bags))
    dated = inputs.remarks is not None and remarks_are_dated(inputs.remarks)
    if dated:
        parts.append(remark_contribution(inputs.remarks))
    if not parts:
        return _empty_rollup(inputs.flights)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    undated = remark_counts_by_designator(inputs.remarks) if inputs.remarks is not None and not dated else None
    return key_totals(union, undated)


def key_totals(contributions: DataFrame, undated: DataFrame | None) -> DataFrame:
    """Contributions summed by flight-day key; ``undated`` remark counts go to every booking day of their designator."""
    rollup = contributions.groupBy(*S.KEY).agg(*sum_measures())
    if undated is None:
        return rollup
    return null_safe_join(rollup, undated, list(S.DESIGNATOR)).withColumn(
        "ssr_count", F.when(F.col("total_pax").isNotNull(), F.col("remarks"))).drop("remarks")


def _empty_rollup(like: DataFrame) -> DataFrame:
    fields = [
        T.StructField("company_id", T.StringType()),
        T.StructField("flight_number", T.LongType()),
        T.StructField("flight_day", T.DateType()),
    ] + [
        T.StructField(n, T.LongType() if t == "bigint" else T.DoubleType())
        for n, t in _ROLLUP_MEASURES
    ]
    return like.sparkSession.createDataFrame([], T.StructType(fields))


# ---------------------------------------------------------------- airports

def international(airports: DataFrame) -> Column:
    """International unless the trimmed, upper-cased country (null as empty) is US or USA.

    With no country column every airport is domestic.
    """
    country = resolve_alias(airports, "airport_codes", "country")
    if country is None:
        return F.lit(False)
    text = F.upper(strip_ws(F.coalesce(F.col(country).cast("string"), F.lit(""))))
    return ~text.isin("US", "USA")


def airport_flags(airports: DataFrame, order_col: str = "source_line") -> DataFrame:
    """One row per station code (null is a code): the first row in file order.

    is_international: the trimmed, upper-cased country (null as empty) is
    neither US nor USA; with no country column every airport is domestic.
    """
    code = resolve_alias(airports, "airport_codes", "station_code")
    country = resolve_alias(airports, "airport_codes", "country")
    flag = international(airports)
    rows = airports.select(
        (F.col(code).cast("string") if code else F.lit(None).cast("string")).alias("station_code"),
        (F.col(order_col).cast("bigint") if order_col in airports.columns else F.lit(None).cast("bigint"))
        .alias("source_line"),
        (F.col(country).cast("string") if country else F.lit(None).cast("string")).alias("iso_country_code"),
        flag.alias("is_international"),
    )
    if order_col not in airports.columns:
        return rows.groupBy("station_code").agg(
            F.lit(None).cast("bigint").alias("source_line"),
            F.min("iso_country_code").alias("iso_country_code"),
            F.min("is_international").alias("is_international"),
        )
    first = F.min_by(F.struct("iso_country_code", "is_international"), "source_line")
    return rows.groupBy("station_code").agg(
        F.min("source_line").alias("source_line"), first.alias("first")
    ).select("station_code", "source_line", "first.iso_country_code", "first.is_international")


# ---------------------------------------------------------------- the table

def _ratio(num: str | Column, den: str | Column, clip: bool = True) -> Column:
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    r = F.coalesce(F.try_divide(num, den), F.lit(0.0))
    return F.least(F.greatest(r, F.lit(0.0)), F.lit(1.0)) if clip else r


def joined_flights(inputs: Inputs, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid departures left-joined to the key-level rollup and the airport flag."""
    return join_lookups(valid_flights(inputs.flights, carry), flight_day_rollup(inputs), inputs.airports)


def join_lookups(valid: DataFrame, rollup: DataFrame, airports: DataFrame | None) -> DataFrame:
    """Valid departures with what follows from their times, their key's totals and their airport's flag."""
    flights = with_departure_delay(with_turn_slack(with_calendar(valid)))
    joined = null_safe_join(flights, rollup, list(S.KEY))
    if airports is not None:
        lookup = broadcast_if_small(airport_flags(airports).select("station_code", "is_international"))
        joined = null_safe_join(
            joined, lookup, [("scheduled_arrival_station_code", "station_code")]
        )
    else:
        joined = joined.withColumn("is_international", F.lit(None).cast("boolean"))
    return joined


def with_default_counts(df: DataFrame) -> DataFrame:
    """Counts: null as 0, rounded half to even, as bigint; unmatched airport is domestic."""
    fixes = {c: F.bround(F.coalesce(F.col(c), F.lit(0))).cast("bigint") for c in S.COUNT_COLUMNS}
    fixes["is_international"] = F.coalesce(F.col("is_international"), F.lit(False))
    return df.withColumns(fixes)


def with_ratios(df: DataFrame) -> DataFrame:
    """The six per-flight ratios; a zero or null denominator gives 0."""
    seats = F.greatest(F.coalesce(F.col("total_seats"), F.lit(0.0)), F.lit(0.0))
    return df.withColumns({
        "load_factor": _ratio("total_pax", seats),
        "pct_basic_econ": _ratio("basic_economy_pax", "total_pax"),
        "pct_children": _ratio("is_child_count", "total_pax"),
        "stroller_rate": _ratio("stroller_users", "total_pax"),
        "ssr_rate": _ratio("ssr_count", "total_pax", clip=False),
        "transfer_bag_ratio": _ratio("bags_transfer", "bags_total"),
    })


def flight_day_features(inputs: Inputs, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 27-column feature table, one row per valid departure (repeats kept)."""
    return feature_columns(joined_flights(inputs, carry), carry)


def feature_columns(joined: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Joined departures as rows of the feature table."""
    return with_ratios(with_default_counts(joined)).select(*carry, *S.FEATURE_COLUMNS)


# ---------------------------------------------------------------- standalone rollups

def passenger_rollup(bookings: DataFrame) -> DataFrame:
    """Bookings per flight-day: row count and sums of the four coerced indicators."""
    b = booking_contribution(bookings)
    return b.groupBy(*S.KEY).agg(
        F.count(F.lit(1)).alias("total_pax"),
        *[F.sum(c).alias(c) for c in ("basic_economy_pax", "is_child_count", "lap_child_count", "stroller_users")],
    )


def bag_rollup(bags: DataFrame) -> DataFrame:
    """Bag tags per flight-day: total bags and transfer bags."""
    return bag_contribution(bags).groupBy(*S.KEY).agg(
        F.sum("bags_total").alias("bags_total"), F.sum("bags_transfer").alias("bags_transfer")
    )


def booking_days(bookings: DataFrame) -> DataFrame:
    """Distinct flight-day keys that have bookings with a known day."""
    return booking_contribution(bookings).select(*S.KEY).distinct()


def remark_day_backfill(remarks: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each remark row paired with every booking day of its designator (unmatched: null day)."""
    cols = ["record_locator", "company_id", "flight_number", "special_service_request"]
    r = remarks.select(*[_col_or_null(remarks, c, "bigint" if c == "flight_number" else "string").alias(c) for c in cols])
    return null_safe_join(r, booking_days(bookings), list(S.DESIGNATOR)).select(*cols, "flight_day")


def remark_rollup(remarks: DataFrame, bookings: DataFrame | None) -> DataFrame:
    """Remarks per flight-day key.

    Dated remarks are counted per key. Undated remarks are counted per
    designator first, then given every booking day of that designator.
    """
    if remarks_are_dated(remarks):
        return remark_contribution(remarks).groupBy(*S.KEY).agg(F.count(F.lit(1)).alias("ssr_count"))
    counts = remark_counts_by_designator(remarks)
    if bookings is None:
        return counts.select(*S.DESIGNATOR, F.lit(None).cast("date").alias("flight_day"),
                             F.col("remarks").alias("ssr_count")).where(F.lit(False))
    return booking_days(bookings).join(
        counts.withColumnsRenamed({"company_id": "__c", "flight_number": "__n"}),
        F.col("company_id").eqNullSafe(F.col("__c")) & F.col("flight_number").eqNullSafe(F.col("__n")),
        "inner",
    ).select(*S.KEY, F.col("remarks").alias("ssr_count"))


def flight_rollup_join(inputs: Inputs) -> DataFrame:
    """Valid departures with the key-level rollup columns (null where no key matched)."""
    flights = valid_flights(inputs.flights).select(*S.KEY)
    return null_safe_join(flights, flight_day_rollup(inputs), list(S.KEY)).select(
        *S.KEY, "total_pax", "basic_economy_pax", "is_child_count", "lap_child_count",
        "stroller_users", "ssr_count", "bags_total", "bags_transfer",
    )


def airport_lookup(inputs: Inputs) -> DataFrame:
    """Valid departures with the international flag of their arrival station (null if unknown)."""
    flights = valid_flights(inputs.flights).select(
        "company_id", "flight_number", "scheduled_arrival_station_code"
    )
    lookup = broadcast_if_small(airport_flags(inputs.airports).select("station_code", "is_international"))
    return null_safe_join(flights, lookup, [("scheduled_arrival_station_code", "station_code")])


def tightest_turns(features: DataFrame, per_day: int = 5) -> DataFrame:
    """Per departure date, the departures with the least turn slack (fullest first on ties)."""
    from pyspark.sql import Window

    w = Window.partitionBy("dep_date").orderBy(
        F.col("sched_turn_slack").asc_nulls_last(), F.col("load_factor").desc_nulls_last(),
        F.col("company_id").asc_nulls_last(), F.col("flight_number").asc_nulls_last(),
    )
    return features.withColumn("turn_rank", F.row_number().over(w)).where(
        F.col("turn_rank") <= per_day
    ).select(
        "dep_date", "turn_rank", "company_id", "flight_number", "sched_turn_slack", "load_factor", "total_pax"
    )


# ---------------------------------------------------------------- re-sent legs

LEG_KEY = ("company_id", "flight_number", "scheduled_departure_station_code",
           "scheduled_arrival_station_code", "sched_ts")


def resent_leg_versions(flights: DataFrame) -> DataFrame:
    """Legs sent more than once with different actual times, one row per version.

    A leg is a designator, route and parsed schedule; its versions are its
    distinct actual times (a missing actual time is a version too). Versions
    are first reduced to one row each with their copy count, so the window
    that counts a leg's versions only sees those few rows.
    """
    from pyspark.sql import Window

    legs = with_departure_delay(valid_flights(flights))
    versions = legs.groupBy(*LEG_KEY, "actual_ts").agg(
        F.count(F.lit(1)).alias("copies"), F.first("dep_delay_min").alias("dep_delay_min")
    )
    w = Window.partitionBy(*LEG_KEY)
    return versions.withColumn("versions", F.count(F.lit(1)).over(w)).where(F.col("versions") >= 2).select(
        *LEG_KEY, "actual_ts", "dep_delay_min", "copies", "versions"
    )


def late_created_bookings(bookings: DataFrame) -> DataFrame:
    """Per flight-day, bookings created after the departure day and their share of all bookings.

    Same day and key rules as the passenger rollup; one grouped aggregate.
    """
    b = bookings.select(
        _col_or_null(bookings, "company_id", "string").alias("company_id"),
        _col_or_null(bookings, "flight_number", "bigint").alias("flight_number"),
        day_of(bookings, elect_day_column(bookings)).alias("flight_day"),
        _col_or_null(bookings, "pnr_creation_date", "date").alias("created"),
    ).where(F.col("flight_day").isNotNull())
    late = F.count_if(F.col("created") > F.col("flight_day")).cast("bigint")
    return b.groupBy(*S.KEY).agg(F.count(F.lit(1)).alias("bookings"), late.alias("created_after_departure")).withColumn(
        "share_created_after", F.col("created_after_departure") / F.col("bookings")
    )
