"""Expected results, stated in DuckDB SQL, for the descriptive statistics and model inputs."""

from __future__ import annotations

from flightops.operators.features_sql import FLIGHT_DAY_FEATURES_SQL as _F

DELAY_MEANS_SQL = f"""
SELECT avg(dep_delay_min) AS avg_dep_delay_min, avg(CAST(is_high_delay AS DOUBLE)) AS pct_high_delay,
       avg(transfer_bag_ratio) AS avg_transfer_bag_ratio
FROM ({_F}) f
"""

TIGHT_TURN_COUNT_SQL = f"""
SELECT CAST(count_if(turn_sched <= turn_min) AS BIGINT) AS tight_turns FROM ({_F}) f
"""

TIGHT_TURNS_BY_DAY_SQL = f"""
SELECT dep_date, CAST(count_if(turn_sched <= turn_min) AS BIGINT) AS tight_turns FROM ({_F}) f GROUP BY dep_date
"""

LOAD_SUMMARY_SQL = f"""
SELECT avg(load_factor) AS load_mean, quantile_cont(load_factor, 0.5) AS load_median,
       quantile_cont(load_factor, 0.95) AS load_p95
FROM ({_F}) f
"""


def _corr(x: str, y: str) -> str:
    ok = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"CASE WHEN count(*) FILTER (WHERE {ok}) >= 2 AND var_pop({x}) FILTER (WHERE {ok}) > 0 "
            f"AND var_pop({y}) FILTER (WHERE {ok}) > 0 THEN corr({x}, {y}) FILTER (WHERE {ok}) END")


LOAD_CORRELATION_SQL = f"""
SELECT {_corr('load_factor', 'dep_delay_min')} AS corr_delay,
       {_corr('load_factor', 'CAST(is_high_delay AS DOUBLE)')} AS corr_high_delay
FROM ({_F}) f
"""

DELAY_HISTOGRAM_SQL = f"""
WITH v AS (SELECT dep_delay_min AS v FROM ({_F}) f WHERE dep_delay_min IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 40) AS lower,
                lo + i * ((hi - lo) / 40) AS upper
         FROM b, range(1, 41) t(i) WHERE lo IS NOT NULL)
SELECT bin, lower, upper, CAST(count(v.v) AS BIGINT) AS flights
FROM bins LEFT JOIN v ON v.v >= bins.lower AND (bins.bin = 40 OR v.v < bins.upper)
GROUP BY bin, lower, upper
"""

MODEL_INPUTS_SQL = f"""
SELECT CAST(sched_turn_slack AS DOUBLE) AS sched_turn_slack, CAST(transfer_bag_ratio AS DOUBLE) AS transfer_bag_ratio,
       CAST(load_factor AS DOUBLE) AS load_factor, CAST(ssr_rate AS DOUBLE) AS ssr_rate,
       CAST(pct_children AS DOUBLE) AS pct_children, CAST(pct_basic_econ AS DOUBLE) AS pct_basic_econ,
       CAST(stroller_rate AS DOUBLE) AS stroller_rate, CAST(dep_hour AS DOUBLE) AS dep_hour,
       CASE WHEN is_international THEN 1.0 ELSE 0.0 END AS is_international,
       CAST(CASE WHEN is_high_delay THEN 1 ELSE 0 END AS INTEGER) AS label
FROM ({_F}) f
"""

_CONT = ("sched_turn_slack", "transfer_bag_ratio", "load_factor", "ssr_rate", "pct_children",
         "pct_basic_econ", "stroller_rate", "dep_hour")

IMPUTE_SQL = "WITH f AS (" + _F + ")\n" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS feature, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS fill_value FROM f" for c in _CONT]
    + ["""SELECT 'is_international' AS feature,
       (SELECT v FROM (SELECT CASE WHEN is_international THEN 1.0 ELSE 0.0 END AS v, count(*) AS c
                       FROM f GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1) AS fill_value"""]
)

STANDARDIZE_SQL = "WITH f AS (" + _F + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS center,
       CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) > 0 THEN stddev_pop(CAST({c} AS DOUBLE)) ELSE 1.0 END AS scale FROM f"""
    for c in _CONT
)
