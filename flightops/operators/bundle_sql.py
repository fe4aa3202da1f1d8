"""Expected results, stated in DuckDB SQL, for the generic delay bundle."""

from __future__ import annotations


def _minutes(t: str) -> str:
    pad = f"(CASE WHEN length({t}) < 4 THEN lpad({t}, 4, '0') ELSE {t} END)"
    hour = f"(CASE WHEN strpos({t}, ':') > 0 THEN split_part({t}, ':', 1) ELSE substr({pad}, 1, 2) END)"
    minute = f"(CASE WHEN strpos({t}, ':') > 0 THEN substr({t}, strpos({t}, ':') + 1) ELSE substr({pad}, 3) END)"
    ok = rf"length({t}) > 0 AND regexp_full_match({hour}, '[+-]?\d+') AND regexp_full_match({minute}, '[+-]?\d+')"
    return f"(CASE WHEN {ok} THEN TRY_CAST({hour} AS BIGINT) * 60 + TRY_CAST({minute} AS BIGINT) END)"


_T = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

CLOCK_MINUTES_SQL = f"""
WITH t AS (SELECT crs_dep_time, dep_time, {_T.format(c='crs_dep_time')} AS a, {_T.format(c='dep_time')} AS b
           FROM ontime_history)
SELECT crs_dep_time, {_minutes('a')} AS crs_dep_minutes, dep_time, {_minutes('b')} AS dep_minutes FROM t
"""

THRESHOLD_TARGET_SQL = """
SELECT dep_delay, CAST(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END AS INTEGER) AS target FROM ontime_history
"""

TEMPORAL_EXPAND_SQL = f"""
WITH t AS (SELECT *, {_T.format(c='crs_dep_time')} AS a, {_T.format(c='dep_time')} AS b FROM ontime_history)
SELECT mkt_unique_carrier, flight_num, tail_num, origin, dest, dep_delay, distance,
       CAST(isodow(fl_date) - 1 AS BIGINT) AS day_of_week, CAST(month(fl_date) AS BIGINT) AS month,
       CAST(weekofyear(fl_date) AS DOUBLE) AS weekofyear,
       CAST(CASE WHEN isodow(fl_date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(hour(CAST(fl_date AS TIMESTAMP)) AS BIGINT) AS hour_of_day,
       {_minutes('a')} AS crs_dep_time_minutes, {_minutes('b')} AS dep_time_minutes
FROM t
"""

HUB_ON_TIME_BY_HOUR_SQL = f"""
WITH t AS (SELECT *, {_minutes(_T.format(c='crs_dep_time'))} AS m FROM ontime_history)
SELECT mkt_unique_carrier,
       CAST(CASE WHEN m BETWEEN 0 AND 1440 THEN (m // 60) % 24 END AS INTEGER) AS sched_hour,
       CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE dep_delay IS NULL AND NOT coalesce(regexp_matches(dep_time, '[0-9]'), false)) AS BIGINT) AS cancelled,
       avg(dep_delay) AS avg_dep_delay,
       avg(CASE WHEN dep_delay IS NOT NULL THEN CASE WHEN dep_delay >= 15 THEN 1.0 ELSE 0.0 END END) AS share_delayed_15
FROM t
GROUP BY 1, 2
"""
