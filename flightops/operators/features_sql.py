"""Expected results, stated in DuckDB SQL, for the cleaning and feature queries.

Each constant states, over the raw input tables registered as views under
their own names, what the matching DataFrame operator returns. The tests run
both and compare. The SQL is written independently of the DataFrame code: it
spells the rules out row by row with plain joins.
"""

from __future__ import annotations


def _clean(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _time(x: str) -> str:
    t = _clean(x)
    return rf"""(CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d{{2}}:\d{{2}})?')
  THEN try_strptime(substr({t}, 1, 10) || ' ' || substr({t}, 12, 8), '%Y-%m-%d %H:%M:%S')
       - to_minutes(CASE WHEN length({t}) = 25
                         THEN (CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END)
                              * (CAST(substr({t}, 21, 2) AS INTEGER) * 60 + CAST(substr({t}, 24, 2) AS INTEGER))
                         ELSE 0 END) END)"""


def _ind(x: str) -> str:
    t = _clean(f"CAST({x} AS VARCHAR)")
    return rf"""coalesce(CASE WHEN regexp_full_match({t}, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST({t} AS DOUBLE) END,
         CASE WHEN lower({t}) IN ('y', 'yes', 'true', 't') THEN 1.0 END, 0.0)"""


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CASE WHEN {den} = 0 THEN NULL ELSE {num} / {den} END, 0.0)"


def _clip(x: str) -> str:
    return f"least(greatest({x}, 0.0), 1.0)"


def _nse(a: str, b: str, cols) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


_KEY = ("company_id", "flight_number", "flight_day")

PARSE_TIMESTAMPS_SQL = f"""
SELECT scheduled_departure_datetime_local,
       {_time('scheduled_departure_datetime_local')} AS scheduled_ts,
       actual_departure_datetime_local,
       {_time('actual_departure_datetime_local')} AS actual_ts
FROM flight_legs
"""

CONFORMED_FLIGHT_LEGS_SQL = f"""
SELECT company_id, flight_number, scheduled_departure_date_local,
       scheduled_departure_station_code, scheduled_arrival_station_code,
       {_time('scheduled_departure_datetime_local')} AS scheduled_departure_datetime_local,
       {_time('actual_departure_datetime_local')} AS actual_departure_datetime_local,
       total_seats, scheduled_ground_time_minutes, minimum_turn_minutes, fleet_type
FROM flight_legs
"""

DAY_KEY_SQL = f"""
SELECT scheduled_departure_datetime_local,
       CAST({_time('scheduled_departure_datetime_local')} AS DATE) AS day
FROM flight_legs
"""

COERCE_INDICATOR_SQL = f"""
SELECT {_ind('basic_economy_flag')} AS basic_economy, {_ind('is_child')} AS child,
       {_ind('lap_child')} AS lap_child, {_ind('stroller_flag')} AS stroller
FROM pnr_bookings
"""

_VALID = f"""
SELECT company_id, flight_number, scheduled_departure_station_code, scheduled_arrival_station_code,
       sched_ts, actual_ts, CAST(sched_ts AS DATE) AS flight_day,
       total_seats, scheduled_ground_time_minutes, minimum_turn_minutes
FROM (SELECT *, {_time('scheduled_departure_datetime_local')} AS sched_ts,
                {_time('actual_departure_datetime_local')} AS actual_ts
      FROM flight_legs) p
WHERE sched_ts IS NOT NULL
"""

VALID_FLIGHTS_SQL = _VALID

CALENDAR_PARTS_SQL = f"""
SELECT company_id, flight_number, sched_ts, CAST(sched_ts AS DATE) AS dep_date,
       CAST(hour(sched_ts) AS BIGINT) AS dep_hour, CAST(isodow(sched_ts) - 1 AS BIGINT) AS dow
FROM ({_VALID}) v
"""

TURN_SLACK_SQL = f"""
SELECT company_id, flight_number, flight_day AS dep_date,
       coalesce(scheduled_ground_time_minutes, 0.0) AS turn_sched,
       coalesce(minimum_turn_minutes, 0.0) AS turn_min,
       coalesce(scheduled_ground_time_minutes, 0.0) - coalesce(minimum_turn_minutes, 0.0) AS sched_turn_slack,
       coalesce(scheduled_ground_time_minutes, 0.0) <= coalesce(minimum_turn_minutes, 0.0) AS tight_turn
FROM ({_VALID}) v
"""

_DELAY = "coalesce(datediff('second', sched_ts, actual_ts) / 60.0, 0.0)"

DEPARTURE_DELAY_SQL = f"""
SELECT company_id, flight_number, flight_day AS dep_date,
       {_DELAY} AS dep_delay_min, {_DELAY} >= 15 AS is_high_delay
FROM ({_VALID}) v
"""

PASSENGER_ROLLUP_SQL = f"""
SELECT company_id, flight_number, scheduled_departure_date_local AS flight_day,
       count(*) AS total_pax,
       sum({_ind('basic_economy_flag')}) AS basic_economy_pax,
       sum({_ind('is_child')}) AS is_child_count,
       sum({_ind('lap_child')}) AS lap_child_count,
       sum({_ind('stroller_flag')}) AS stroller_users
FROM pnr_bookings
WHERE scheduled_departure_date_local IS NOT NULL
GROUP BY ALL
"""

BOOKING_DAYS_SQL = """
SELECT DISTINCT company_id, flight_number, scheduled_departure_date_local AS flight_day
FROM pnr_bookings
WHERE scheduled_departure_date_local IS NOT NULL
"""

REMARK_DAY_BACKFILL_SQL = f"""
SELECT r.record_locator, r.company_id, r.flight_number, r.special_service_request, d.flight_day
FROM pnr_remarks r
LEFT JOIN ({BOOKING_DAYS_SQL}) d
  ON {_nse('r', 'd', ('company_id', 'flight_number'))}
"""

REMARK_ROLLUP_SQL = f"""
SELECT d.company_id, d.flight_number, d.flight_day, count(*) AS ssr_count
FROM pnr_remarks r
JOIN ({BOOKING_DAYS_SQL}) d
  ON {_nse('r', 'd', ('company_id', 'flight_number'))}
GROUP BY ALL
"""

BAG_ROLLUP_SQL = f"""
SELECT company_id, flight_number, scheduled_departure_date_local AS flight_day,
       sum(coalesce(bag_count, 0.0)) AS bags_total,
       sum({_ind('is_transfer')} * coalesce(bag_count, 0.0)) AS bags_transfer
FROM bag_tags
WHERE scheduled_departure_date_local IS NOT NULL
GROUP BY ALL
"""

_FLAG = rf"NOT (upper({_clean('coalesce(iso_country_code, \'\')')}) IN ('US', 'USA'))"

INTERNATIONAL_FLAG_SQL = f"""
SELECT source_line, station_code, {_FLAG} AS is_international
FROM airport_codes
"""

AIRPORT_DEDUP_SQL = f"""
SELECT station_code, source_line, iso_country_code, {_FLAG} AS is_international
FROM (SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY source_line) AS rn
      FROM airport_codes) a
WHERE rn = 1
"""

AIRPORT_LOOKUP_SQL = f"""
SELECT v.company_id, v.flight_number, v.scheduled_arrival_station_code, a.is_international
FROM ({_VALID}) v
LEFT JOIN ({AIRPORT_DEDUP_SQL}) a
  ON v.scheduled_arrival_station_code IS NOT DISTINCT FROM a.station_code
"""

FLIGHT_ROLLUP_JOIN_SQL = f"""
SELECT v.company_id, v.flight_number, v.flight_day,
       p.total_pax, p.basic_economy_pax, p.is_child_count, p.lap_child_count, p.stroller_users,
       r.ssr_count, b.bags_total, b.bags_transfer
FROM ({_VALID}) v
LEFT JOIN ({PASSENGER_ROLLUP_SQL}) p ON {_nse('v', 'p', _KEY)}
LEFT JOIN ({REMARK_ROLLUP_SQL}) r ON {_nse('v', 'r', _KEY)}
LEFT JOIN ({BAG_ROLLUP_SQL}) b ON {_nse('v', 'b', _KEY)}
"""

_COUNTS = ("total_pax", "basic_economy_pax", "is_child_count", "lap_child_count",
           "stroller_users", "ssr_count", "bags_total", "bags_transfer")

_JOINED = f"""
SELECT v.*, p.total_pax, p.basic_economy_pax, p.is_child_count, p.lap_child_count, p.stroller_users,
       r.ssr_count, b.bags_total, b.bags_transfer, a.is_international AS airport_flag
FROM ({_VALID}) v
LEFT JOIN ({PASSENGER_ROLLUP_SQL}) p ON {_nse('v', 'p', _KEY)}
LEFT JOIN ({REMARK_ROLLUP_SQL}) r ON {_nse('v', 'r', _KEY)}
LEFT JOIN ({BAG_ROLLUP_SQL}) b ON {_nse('v', 'b', _KEY)}
LEFT JOIN ({AIRPORT_DEDUP_SQL}) a
  ON v.scheduled_arrival_station_code IS NOT DISTINCT FROM a.station_code
"""

_DEFAULTED = f"""
SELECT *, {', '.join(f'CAST(round_even(coalesce({c}, 0), 0) AS BIGINT) AS n_{c}' for c in _COUNTS)},
       coalesce(airport_flag, false) AS intl
FROM ({_JOINED}) j
"""

DEFAULT_COUNTS_SQL = f"""
SELECT company_id, flight_number, flight_day AS dep_date,
       {', '.join(f'n_{c} AS {c}' for c in _COUNTS)}, intl AS is_international
FROM ({_DEFAULTED}) d
"""

_SEATS = "greatest(coalesce(total_seats, 0.0), 0.0)"

_RATIOS = f"""
SELECT *,
       {_clip(_ratio('n_total_pax', _SEATS))} AS load_factor,
       {_clip(_ratio('n_basic_economy_pax', 'n_total_pax'))} AS pct_basic_econ,
       {_clip(_ratio('n_is_child_count', 'n_total_pax'))} AS pct_children,
       {_clip(_ratio('n_stroller_users', 'n_total_pax'))} AS stroller_rate,
       {_ratio('n_ssr_count', 'n_total_pax')} AS ssr_rate,
       {_clip(_ratio('n_bags_transfer', 'n_bags_total'))} AS transfer_bag_ratio
FROM ({_DEFAULTED}) d
"""

SAFE_RATIOS_SQL = f"""
SELECT company_id, flight_number, flight_day AS dep_date, load_factor, pct_basic_econ,
       pct_children, stroller_rate, ssr_rate, transfer_bag_ratio
FROM ({_RATIOS}) r
"""

FLIGHT_DAY_FEATURES_SQL = f"""
SELECT company_id, flight_number, scheduled_departure_station_code, scheduled_arrival_station_code,
       CAST(sched_ts AS DATE) AS dep_date, CAST(hour(sched_ts) AS BIGINT) AS dep_hour,
       CAST(isodow(sched_ts) - 1 AS BIGINT) AS dow,
       coalesce(scheduled_ground_time_minutes, 0.0) AS turn_sched,
       coalesce(minimum_turn_minutes, 0.0) AS turn_min,
       coalesce(scheduled_ground_time_minutes, 0.0) - coalesce(minimum_turn_minutes, 0.0) AS sched_turn_slack,
       n_total_pax AS total_pax, n_basic_economy_pax AS basic_economy_pax,
       n_is_child_count AS is_child_count, n_lap_child_count AS lap_child_count,
       n_stroller_users AS stroller_users, load_factor, pct_basic_econ, pct_children, stroller_rate,
       n_ssr_count AS ssr_count, ssr_rate, n_bags_total AS bags_total, n_bags_transfer AS bags_transfer,
       transfer_bag_ratio, intl AS is_international,
       {_DELAY} AS dep_delay_min, {_DELAY} >= 15 AS is_high_delay
FROM ({_RATIOS}) r
"""

TIGHTEST_TURNS_DAILY_SQL = f"""
SELECT dep_date, turn_rank, company_id, flight_number, sched_turn_slack, load_factor, total_pax
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY dep_date ORDER BY sched_turn_slack ASC NULLS LAST,
                   load_factor DESC NULLS LAST, company_id ASC NULLS LAST, flight_number ASC NULLS LAST) AS INTEGER) AS turn_rank
      FROM ({FLIGHT_DAY_FEATURES_SQL}) f) t
WHERE turn_rank <= 5
"""

PARTIAL_FEATURES_SQL = f"""
SELECT company_id, flight_number, scheduled_departure_station_code, scheduled_arrival_station_code,
       CAST(sched_ts AS DATE) AS dep_date, CAST(hour(sched_ts) AS BIGINT) AS dep_hour,
       CAST(isodow(sched_ts) - 1 AS BIGINT) AS dow,
       coalesce(scheduled_ground_time_minutes, 0.0) AS turn_sched,
       coalesce(minimum_turn_minutes, 0.0) AS turn_min,
       coalesce(scheduled_ground_time_minutes, 0.0) - coalesce(minimum_turn_minutes, 0.0) AS sched_turn_slack,
       CAST(0 AS BIGINT) AS total_pax, CAST(0 AS BIGINT) AS basic_economy_pax, CAST(0 AS BIGINT) AS is_child_count,
       CAST(0 AS BIGINT) AS lap_child_count, CAST(0 AS BIGINT) AS stroller_users,
       0.0 AS load_factor, 0.0 AS pct_basic_econ, 0.0 AS pct_children, 0.0 AS stroller_rate,
       CAST(0 AS BIGINT) AS ssr_count, 0.0 AS ssr_rate, CAST(0 AS BIGINT) AS bags_total,
       CAST(0 AS BIGINT) AS bags_transfer, 0.0 AS transfer_bag_ratio, false AS is_international,
       {_DELAY} AS dep_delay_min, {_DELAY} >= 15 AS is_high_delay
FROM ({_VALID}) v
"""


def _quality(table: str, designator: bool, day: str | None, schedule: bool) -> str:
    nd = "count_if(company_id IS NULL OR flight_number IS NULL)" if designator else "0"
    dd = f"count_if({day} IS NULL)" if day else "0"
    bt = f"count_if({_time('scheduled_departure_datetime_local')} IS NULL)" if schedule else "0"
    return f"""SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS BIGINT) AS repeated_rows,
       CAST({nd} AS BIGINT) AS null_designator_rows, CAST({dd} AS BIGINT) AS null_day_rows,
       CAST({bt} AS BIGINT) AS unparseable_schedule_rows FROM {table}"""


INPUT_QUALITY_REPORT_SQL = " UNION ALL ".join([
    _quality("flight_legs", True, None, True).replace(
        "CAST(0 AS BIGINT) AS null_day_rows",
        f"CAST(count_if({_time('scheduled_departure_datetime_local')} IS NULL) AS BIGINT) AS null_day_rows"),
    _quality("pnr_bookings", True, "scheduled_departure_date_local", False),
    _quality("pnr_remarks", True, None, False).replace("CAST(0 AS BIGINT) AS null_day_rows", "count(*) AS null_day_rows"),
    _quality("bag_tags", True, "scheduled_departure_date_local", False),
    _quality("airport_codes", False, None, False),
])

RESENT_LEG_VERSIONS_SQL = f"""
WITH v AS (
  SELECT company_id, flight_number, scheduled_departure_station_code, scheduled_arrival_station_code,
         sched_ts, actual_ts, {_DELAY} AS dep_delay_min, CAST(count(*) AS BIGINT) AS copies
  FROM ({_VALID}) f
  GROUP BY ALL)
SELECT *, CAST(count(*) OVER (PARTITION BY company_id, flight_number, scheduled_departure_station_code,
                              scheduled_arrival_station_code, sched_ts) AS BIGINT) AS versions
FROM v
QUALIFY versions >= 2
"""

LATE_CREATED_BOOKINGS_SQL = """
SELECT company_id, flight_number, scheduled_departure_date_local AS flight_day, count(*) AS bookings,
       CAST(count(*) FILTER (WHERE pnr_creation_date > scheduled_departure_date_local) AS BIGINT) AS created_after_departure,
       count(*) FILTER (WHERE pnr_creation_date > scheduled_departure_date_local) / count(*) AS share_created_after
FROM pnr_bookings
WHERE scheduled_departure_date_local IS NOT NULL
GROUP BY ALL
"""

PAD_COLUMNS_SQL = """
SELECT *, CAST(NULL AS DATE) AS scheduled_departure_date_local,
       CAST(NULL AS VARCHAR) AS scheduled_departure_station_code,
       CAST(NULL AS VARCHAR) AS scheduled_arrival_station_code
FROM pnr_remarks
"""

ELECT_DAY_COLUMN_SQL = f"""
SELECT 'flight_legs' AS table_name, 'scheduled_departure_datetime_local' AS elected_column,
       CAST(count({_time('scheduled_departure_datetime_local')}) AS BIGINT) AS usable_rows FROM flight_legs
UNION ALL
SELECT 'pnr_bookings', 'scheduled_departure_date_local', CAST(count(scheduled_departure_date_local) AS BIGINT)
FROM pnr_bookings
UNION ALL
SELECT 'pnr_remarks', CAST(NULL AS VARCHAR), CAST(0 AS BIGINT)
UNION ALL
SELECT 'bag_tags', 'scheduled_departure_date_local', CAST(count(scheduled_departure_date_local) AS BIGINT) FROM bag_tags
"""
