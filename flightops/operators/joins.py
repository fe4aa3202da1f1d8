"""Join helpers: null-safe equi-joins and size-checked broadcasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when its stored input is at most this size.
BROADCAST_BYTE_LIMIT = 64 << 20


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: list[tuple[str, str]] | tuple[str, ...],
    how: str = "left",
) -> DataFrame:
    """Equi-join where null keys match null keys; the right key columns are dropped.

    ``on`` lists column names shared by both sides, or (left, right) pairs.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in on]
    renamed = right.withColumnsRenamed({r: f"__r_{r}" for _, r in pairs})
    cond = reduce(
        lambda a, b: a & b,
        [left[lk].eqNullSafe(renamed[f"__r_{rk}"]) for lk, rk in pairs],
    )
    return left.join(renamed, cond, how).drop(*[f"__r_{r}" for _, r in pairs])


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast only when the files behind ``df`` are at most ``limit_bytes``.

    ``df`` must be the lookup derived from those files by row-reducing steps
    (filters, projections, aggregates), so its size is bounded by their size.
    The check reads file-system metadata only. Beyond the limit the plan
    keeps its shuffle join, which adaptive execution may still turn into a
    broadcast from the measured size at run time.
    """
    from flightops.sources.tables import input_bytes

    # A frame without files behind it has no known size.
    return F.broadcast(df) if 0 < input_bytes(df) <= limit_bytes else df
