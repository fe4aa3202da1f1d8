"""Daily triage of scored departures: z-score, rank and band.

Scores are standardised within each departure date, numbered 1..n per date
from the highest score down, and banded by quantile cuts. Per-date statistics
come from a grouped aggregate joined back on the date (a few rows per date),
so no date's rows need to meet in one task, and neither do they when they are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from flightops import schema as S
from flightops.operators.joins import null_safe_join
from flightops.operators.order_stats import approx_quantiles, exact_quantiles, rank_within


def check_quantiles(lo: float, hi: float) -> tuple[float, float]:
    """Sort the two band quantiles and require 0 < lo < hi < 1."""
    lo, hi = sorted((float(lo), float(hi)))
    if not (0.0 < lo < hi < 1.0):
        raise ValueError(f"band quantiles must satisfy 0 < lo < hi < 1, got {lo}, {hi}")
    return lo, hi


def join_daily(df: DataFrame, daily: DataFrame, day: str) -> DataFrame:
    """Add columns of a table with one row per value of ``day``.

    Calendar days number at most 366 a year, so a table of them is broadcast and the rows of a
    busy day stay where they are. Other types of key have no such bound.
    """
    small = isinstance(df.schema[day].dataType, DateType)
    return null_safe_join(df, F.broadcast(daily) if small else daily, [day])


def with_daily_zscore(df: DataFrame, score: str = "score_raw", day: str = "dep_date",
                      ddof: int = 1, name: str = "score_z") -> DataFrame:
    """(score - day mean) / day standard deviation; 0 for one-row or constant days."""
    sd = F.stddev_samp(score) if ddof == 1 else F.stddev_pop(score)
    stats = df.groupBy(day).agg(
        F.avg(score).alias("__mean"), sd.alias("__sd"),
        F.min(score).alias("__min"), F.max(score).alias("__max"),
    )
    z = F.when(
        (F.col("__min") == F.col("__max")) | F.col("__sd").isNull() | (F.col("__sd") == 0), F.lit(0.0)
    ).otherwise((F.col(score) - F.col("__mean")) / F.col("__sd"))
    return join_daily(df, stats, day).withColumn(name, z).drop("__mean", "__sd", "__min", "__max")


# After the documented keys, the remaining ranked-table columns break ties so
# that reruns number tied departures the same way.
TIE_COLUMNS = (
    "scheduled_departure_station_code", "scheduled_arrival_station_code", "dep_hour", "turn_sched",
    "turn_min", "load_factor", "ssr_rate", "pct_children", "pct_basic_econ", "stroller_rate",
    "dep_delay_min", "is_high_delay", "is_international",
)


def rank_order(score: str = "score_raw", columns: list[str] | None = None) -> list[Column]:
    """Score descending, tighter slack, higher transfer ratio, carrier, number, then tie keys."""
    order = [
        F.col(score).desc_nulls_last(),
        F.col("sched_turn_slack").asc_nulls_last(),
        F.col("transfer_bag_ratio").desc_nulls_last(),
        F.col("company_id").asc_nulls_last(),
        F.col("flight_number").asc_nulls_last(),
    ]
    if columns is not None:
        order += [F.col(c).asc_nulls_last() for c in TIE_COLUMNS if c in columns]
    return order


def _tie_columns(df: DataFrame) -> DataFrame:
    """Absent tie-break columns count as null."""
    missing = {c: F.lit(None).cast("double") for c in ("sched_turn_slack", "transfer_bag_ratio") if c not in df.columns}
    return df.withColumns(missing) if missing else df


def with_daily_rank(df: DataFrame, score: str = "score_raw", day: str = "dep_date",
                    name: str = "daily_rank") -> DataFrame:
    """Rank 1..n within each date by ``rank_order``."""
    df = _tie_columns(df)
    return rank_within(df, [day], rank_order(score, df.columns), name)


def _band(score: Column, q_lo: Column, q_hi: Column, difficult: str) -> Column:
    if difficult == "low":
        band = (F.when(score <= q_lo, "Difficult").when(score > q_hi, "Easy").otherwise("Medium"))
        return F.when(q_lo == q_hi, "Medium").otherwise(band)
    # Difficult marks the highest scores: q_lo is the 1-lo cut, q_hi the 1-hi cut.
    band = F.when(score >= q_lo, "Difficult").when(score < q_hi, "Easy").otherwise("Medium")
    return F.when(q_lo == q_hi, "Medium").otherwise(band)


def band_cuts(df: DataFrame, score: str = "score_raw", lo: float = 0.2, hi: float = 0.7,
              by: str | None = None, difficult: str = "low", approx: bool = False) -> DataFrame:
    """The two cut values, as columns q_lo and q_hi (one row, or one row per ``by`` value)."""
    lo, hi = check_quantiles(lo, hi)
    # 1 - 0.7 is slightly above 0.3 in doubles, which would move a cut past the score that it falls on.
    qs = [lo, hi] if difficult == "low" else [round(1.0 - lo, 12), round(1.0 - hi, 12)]
    if approx:
        if by:
            raise ValueError("approximate cuts are global")
        cuts = approx_quantiles(df, score, qs)
    else:
        cuts = exact_quantiles(df, score, qs, [by] if by else [])
    return cuts.withColumnsRenamed({"q0": "q_lo", "q1": "q_hi"})


def with_bands(df: DataFrame, score: str = "score_raw", lo: float = 0.2, hi: float = 0.7,
               by: str | None = None, difficult: str = "low", approx: bool = False,
               name: str = "daily_class") -> DataFrame:
    """Difficult / Medium / Easy by quantile cuts of the score.

    By default the cuts are global and Difficult is the lowest-score share
    (``score <= Q(lo)``), Easy above ``Q(hi)``. ``by="dep_date"`` cuts each date
    at its own quantiles. ``difficult="high"`` makes Difficult the highest
    scores: ``score >= Q(1-lo)``, Easy below ``Q(1-hi)``. Equal cuts give Medium.
    """
    cuts = band_cuts(df, score, lo, hi, by, difficult, approx)
    if by is None:
        row = cuts.first()
        q_lo, q_hi = F.lit(row["q_lo"]).cast("double"), F.lit(row["q_hi"]).cast("double")
        return df.withColumn(name, _band(F.col(score), q_lo, q_hi, difficult))
    joined = join_daily(df, cuts, by)
    return joined.withColumn(name, _band(F.col(score), F.col("q_lo"), F.col("q_hi"), difficult)).drop("q_lo", "q_hi")


def band_shares(df: DataFrame, band: str = "daily_class") -> DataFrame:
    """Count and share of each band, all three listed even when empty (one pass)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(band) == b).alias(f"__{b}") for b in S.BANDS],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(b).alias("daily_class"), F.col(f"__{b}").alias("flights")) for b in S.BANDS
    ]))
    return agg.select("__n", rows.alias("r")).select(
        "r.daily_class", "r.flights",
        F.coalesce(F.try_divide(F.col("r.flights"), F.col("__n")), F.lit(0.0)).alias("share"),
    )


def score_and_rank(features: DataFrame, score: str = "score_raw", lo: float = 0.2, hi: float = 0.7,
                   by: str | None = None, difficult: str = "low") -> DataFrame:
    """The 23-column ranked table: carried feature columns, score, z-score, rank and band."""
    lo, hi = check_quantiles(lo, hi)
    scored = features.select(*S.CARRIED_COLUMNS, F.col(score).cast("double").alias("score_raw"))
    banded = with_bands(scored, "score_raw", lo, hi, by, difficult)
    return with_daily_rank(with_daily_zscore(banded)).select(*S.RANKED_COLUMNS)


def daily_top_difficult(ranked: DataFrame, per_day: int = 5) -> DataFrame:
    """Per date, the best-ranked Difficult departures, with route and departure time."""
    from pyspark.sql import Window

    w = Window.partitionBy("dep_date").orderBy(F.col("daily_rank").asc())
    top = ranked.where(F.col("daily_class") == "Difficult").withColumn("__k", F.row_number().over(w)).where(
        F.col("__k") <= per_day
    )
    dep_time = F.concat(
        F.date_format("dep_date", "yyyy-MM-dd"), F.lit(" "),
        F.lpad(F.col("dep_hour").cast("string"), 2, "0"), F.lit(":00"),
    )
    route = F.concat(
        F.coalesce(F.col("scheduled_departure_station_code"), F.lit("nan")), F.lit("->"),
        F.coalesce(F.col("scheduled_arrival_station_code"), F.lit("nan")),
    )
    return top.select(
        "dep_date", dep_time.alias("dep_time"), "flight_number", route.alias("dep_to_arr"),
        "score_raw", "score_z", "daily_rank", "sched_turn_slack", "transfer_bag_ratio",
        "load_factor", "ssr_rate",
    )


def delivered_order() -> list[Column]:
    """Stable feature-table order: carrier, departure date, flight number (nulls last)."""
    return [F.col("company_id").asc_nulls_last(), F.col("dep_date").asc_nulls_last(),
            F.col("flight_number").asc_nulls_last()]
