"""Data-quality audit of a ranked table.

Each check returns rows ``(check, subject, violations, passed)`` computed by
aggregates, so nothing but counts reaches the driver. ``failures``
turns a failed audit into an exception for jobs that must stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops import schema as S
from flightops.operators.joins import null_safe_join
from flightops.operators.ranking import check_quantiles, join_daily


class AuditError(RuntimeError):
    """Raised when a ranked table fails its audit."""


def _rows(check: str, pairs: list[tuple[str | None, object]], base: DataFrame) -> DataFrame:
    """Turn (subject, violations column) pairs over a one-row aggregate into audit rows."""
    structs = [
        F.struct(F.lit(s).cast("string").alias("subject"), v.cast("bigint").alias("violations"))
        for s, v in pairs
    ]
    return base.select(F.explode(F.array(*structs)).alias("r")).select(
        F.lit(check).alias("check"), "r.subject", "r.violations", (F.col("r.violations") == 0).alias("passed")
    )


def _missing(c: str, dtype: T.DataType):
    isnan = F.isnan(F.col(c)) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.lit(False)
    return F.col(c).isNull() | isnan


def audit_completeness(ranked: DataFrame, required=S.RANKED_COLUMNS) -> DataFrame:
    """Per required column, rows that are null or NaN (all rows when absent); plus emptiness."""
    types = {f.name: f.dataType for f in ranked.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(required):
        if c in types:
            aggs.append(F.count_if(_missing(c, types[c])).alias(f"__m{i}"))
    base = ranked.agg(*aggs)
    pairs = [(c, F.col(f"__m{i}") if c in types else F.col("__n")) for i, c in enumerate(required)]
    pairs.append(("rows", F.when(F.col("__n") == 0, 1).otherwise(0)))
    return _rows("completeness", pairs, base)


def audit_ranks(ranked: DataFrame, day: str = "dep_date", rank: str = "daily_rank") -> DataFrame:
    """Per date: n minus the distinct ranks lying in 1..n (0 exactly when ranks are 1..n).

    Each task marks the ranks it sees in bitmaps, so only those are shuffled, and not the ranks.
    """
    sizes = ranked.groupBy(day).agg(F.count(F.lit(1)).alias("__n"))
    inside = join_daily(ranked.select(day, rank), sizes, day).where(F.col(rank).between(F.lit(1), F.col("__n")))
    bits = inside.groupBy(day, F.bitmap_bucket_number(rank).alias("__part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(rank)).alias("__bits"))
    distinct = bits.groupBy(day).agg(F.sum(F.bitmap_count("__bits")).alias("__ok"))
    violations = (F.col("__n") - F.coalesce("__ok", F.lit(0))).cast("bigint")
    return null_safe_join(sizes, distinct, [day]).select(
        F.lit("ranks").alias("check"), F.date_format(day, "yyyy-MM-dd").alias("subject"),
        violations.alias("violations"), (violations == 0).alias("passed"),
    )


def audit_band_shares(ranked: DataFrame, lo: float = 0.2, hi: float = 0.7, tolerance: float = 0.05,
                      band: str = "daily_class") -> DataFrame:
    """Per band, 1 when its global share is off the expected lo, hi-lo, 1-hi by more than tolerance."""
    lo, hi = check_quantiles(lo, hi)
    expected = dict(zip(S.BANDS, (lo, hi - lo, 1.0 - hi)))
    base = ranked.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(band) == b).alias(f"__{b}") for b in S.BANDS],
    )

    def share(b):
        return F.coalesce(F.try_divide(F.col(f"__{b}"), F.col("__n")), F.lit(0.0))

    pairs = [(b, F.when(F.abs(share(b) - F.lit(e)) > F.lit(tolerance), 1).otherwise(0)) for b, e in expected.items()]
    return _rows("band_shares", pairs, base)


def audit_slack(ranked: DataFrame) -> DataFrame:
    """Rows with a tight turn (turn_sched <= turn_min) but slack above 1e-6."""
    bad = (F.col("turn_sched") <= F.col("turn_min")) & (F.col("sched_turn_slack") > F.lit(1e-6))
    base = ranked.agg(F.count_if(bad).alias("__v"))
    return _rows("slack", [("sched_turn_slack", F.col("__v"))], base)


def audit(ranked: DataFrame, lo: float = 0.2, hi: float = 0.7, tolerance: float = 0.05) -> DataFrame:
    """All four checks as one table of audit rows."""
    parts = [
        audit_completeness(ranked), audit_ranks(ranked),
        audit_band_shares(ranked, lo, hi, tolerance), audit_slack(ranked),
    ]
    return reduce(DataFrame.unionByName, parts)


def audit_summary(ranked: DataFrame, lo: float = 0.2, hi: float = 0.7, tolerance: float = 0.05,
                  required=S.RANKED_COLUMNS) -> DataFrame:
    """One row per check: completeness counts rows with any missing value (+1 if empty or a
    column is absent), ranks counts failing dates, band_shares failing bands, slack bad rows."""
    lo, hi = check_quantiles(lo, hi)
    types = {f.name: f.dataType for f in ranked.schema.fields}
    present = [c for c in required if c in types]
    absent = len(present) < len(required)
    any_missing = reduce(lambda a, b: a | b, [_missing(c, types[c]) for c in present], F.lit(False))
    comp = ranked.agg(
        (F.count_if(any_missing) + F.when((F.count(F.lit(1)) == 0) | F.lit(absent), 1).otherwise(0))
        .alias("violations")
    ).select(F.lit("completeness").alias("check"), "violations")
    ranks = audit_ranks(ranked).agg(F.count_if(~F.col("passed")).alias("violations")).select(
        F.lit("ranks").alias("check"), "violations")
    bands = audit_band_shares(ranked, lo, hi, tolerance).agg(F.sum("violations").alias("violations")).select(
        F.lit("band_shares").alias("check"), "violations")
    slack = audit_slack(ranked).select("check", "violations")
    out = reduce(DataFrame.unionByName, [comp, ranks, bands, slack])
    return out.select("check", F.col("violations").cast("bigint").alias("violations"),
                      (F.col("violations") == 0).alias("passed"))


def failures(audit_rows: DataFrame) -> str:
    """All failed checks with the number of their failed subjects and their names; empty if all passed."""
    failed = (audit_rows.where(~F.col("passed")).groupBy("check")
              .agg(F.count("*").alias("n"), F.array_sort(F.collect_set("subject")).alias("subjects")).orderBy("check").collect())
    return "; ".join(f"{r['check']}: {r['n']} ({', '.join(r['subjects'])})" for r in failed)
