"""Expected results, stated in DuckDB SQL, for the SQL definition of the feature table."""

from __future__ import annotations

from flightops.operators.features_sql import _time

_FLAGS = "('1', 'Y', 'YES', 'TRUE')"

SQL_PASSENGER_ROLLUP_SQL = f"""
SELECT company_id, flight_number, scheduled_departure_date_local AS flight_day, count(*) AS total_pax,
       CAST(count_if(coalesce(CAST(basic_economy_flag AS VARCHAR) IN {_FLAGS}, false)) AS BIGINT) AS basic_economy_pax,
       CAST(count_if(coalesce(CAST(is_child AS VARCHAR) IN {_FLAGS}, false)) AS BIGINT) AS is_child_count,
       CAST(count_if(coalesce(CAST(lap_child AS VARCHAR) IN {_FLAGS}, false)) AS BIGINT) AS lap_child_count,
       CAST(count_if(coalesce(CAST(stroller_flag AS VARCHAR) IN {_FLAGS}, false)) AS BIGINT) AS stroller_users
FROM pnr_bookings
GROUP BY ALL
"""

SQL_REMARK_ROLLUP_SQL = """
SELECT company_id, flight_number, CAST(NULL AS DATE) AS flight_day, count(*) AS ssr_count
FROM pnr_remarks
GROUP BY company_id, flight_number
"""

SQL_BAG_ROLLUP_SQL = """
SELECT company_id, flight_number, scheduled_departure_date_local AS flight_day,
       sum(coalesce(bag_count, 0.0)) AS bags_total, sum(0.0) AS bags_transfer
FROM bag_tags
GROUP BY ALL
"""

SQL_AIRPORT_FLAGS_SQL = """
SELECT station_code AS scheduled_arrival_station_code,
       CAST(arg_min(CASE WHEN upper(coalesce(iso_country_code, 'US')) <> 'US' THEN 1 ELSE 0 END, source_line) AS INTEGER)
         AS is_international
FROM airport_codes
GROUP BY station_code
"""

_DELAY = "datediff('second', fl.s, fl.a) / 60.0"

SQL_FEATURE_TABLE_SQL = f"""
WITH fl AS (
  SELECT company_id, flight_number, scheduled_departure_station_code, scheduled_arrival_station_code,
         {_time('scheduled_departure_datetime_local')} AS s, {_time('actual_departure_datetime_local')} AS a,
         scheduled_ground_time_minutes AS turn_sched, minimum_turn_minutes AS turn_min, total_seats
  FROM flight_legs),
p AS ({SQL_PASSENGER_ROLLUP_SQL}), r AS ({SQL_REMARK_ROLLUP_SQL}), b AS ({SQL_BAG_ROLLUP_SQL}),
ap AS ({SQL_AIRPORT_FLAGS_SQL})
SELECT fl.company_id, fl.flight_number, CAST(fl.s AS DATE) AS flight_day,
       fl.scheduled_departure_station_code, fl.scheduled_arrival_station_code,
       fl.s AS scheduled_departure_datetime_local, fl.a AS actual_departure_datetime_local,
       fl.turn_sched, fl.turn_min, coalesce(fl.turn_sched, 0.0) - coalesce(fl.turn_min, 0.0) AS sched_turn_slack,
       fl.total_seats, p.total_pax, p.basic_economy_pax, p.is_child_count, p.lap_child_count, p.stroller_users,
       coalesce(p.total_pax, 0) / NULLIF(fl.total_seats, 0) AS load_factor,
       coalesce(p.basic_economy_pax, 0) / NULLIF(p.total_pax, 0) AS pct_basic_econ,
       coalesce(p.is_child_count, 0) / NULLIF(p.total_pax, 0) AS pct_children,
       coalesce(p.stroller_users, 0) / NULLIF(p.total_pax, 0) AS stroller_rate,
       b.bags_total, b.bags_transfer, coalesce(b.bags_transfer, 0.0) / NULLIF(b.bags_total, 0) AS transfer_bag_ratio,
       r.ssr_count, coalesce(r.ssr_count, 0) / NULLIF(p.total_pax, 0) AS ssr_rate,
       ap.is_international, CAST(hour(fl.s) AS INTEGER) AS dep_hour,
       {_DELAY} AS dep_delay_min, CASE WHEN {_DELAY} >= 15 THEN 1 ELSE 0 END AS is_high_delay
FROM fl
LEFT JOIN p ON fl.company_id = p.company_id AND fl.flight_number = p.flight_number AND CAST(fl.s AS DATE) = p.flight_day
LEFT JOIN r ON fl.company_id = r.company_id AND fl.flight_number = r.flight_number AND CAST(fl.s AS DATE) = r.flight_day
LEFT JOIN b ON fl.company_id = b.company_id AND fl.flight_number = b.flight_number AND CAST(fl.s AS DATE) = b.flight_day
LEFT JOIN ap ON fl.scheduled_arrival_station_code = ap.scheduled_arrival_station_code
"""
