"""Order statistics that stay distributed however large one group is.

A window partitioned by a group would send a whole day or label to one task. Here rows are
range-partitioned by group and order instead, which splits a single group over many tasks, even
where all its rows tie. Each task numbers its rows, and counts by group and range (no more than
there are groups and tasks) turn these numbers into ranks. Exact quantiles are found by counting,
without any sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.operators.joins import null_safe_join
from flightops.operators.quantiles import column_quantiles

_LOCAL_BITS = 33


def _in_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows in the total order ``order``: __part is the range of a row and __local grows within it.

    The result is checkpointed, so every later use sees the same numbering, even after a lost executor.
    """
    from flightops.session import shared_dir

    shared_dir(df.sparkSession)
    # Tied rows may lie in different ranges.
    tie = F.col("__tie")
    return (df.withColumn("__tie", F.monotonically_increasing_id())
            .repartitionByRange(*order, tie).sortWithinPartitions(*order, tie)
            .withColumn("__m", F.monotonically_increasing_id())
            .withColumn("__part", F.shiftright("__m", _LOCAL_BITS))
            .withColumn("__local", F.col("__m").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
            .drop("__tie", "__m").checkpoint())


def _rows_before(keys: list[str]) -> Column:
    """Rows of the same keys in earlier ranges."""
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("__n").over(earlier), F.lit(0))


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 0-based position in the total order ``order`` (ties broken arbitrarily)."""
    rows = _in_ranges(df, order)
    before = rows.groupBy("__part").agg(F.count("*").alias("__n")).select("__part", _rows_before([]).alias("__before"))
    return (rows.join(F.broadcast(before), "__part").withColumn(name, F.col("__before") + F.col("__local"))
            .drop("__part", "__local", "__before"))


def rank_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """1..n within each group by ``order`` (row_number semantics; nulls form a group)."""
    rows = _in_ranges(df, [F.col(g).asc_nulls_first() for g in group_cols] + order)
    sizes = rows.groupBy(*group_cols, "__part").agg(F.count("*").alias("__n"), F.min("__local").alias("__first"))
    starts = sizes.select(*group_cols, "__part", (_rows_before(group_cols) - F.col("__first") + 1).alias("__start"))
    # Joined on group and range, so that a large group meets in no task here either.
    return (null_safe_join(rows, starts, [*group_cols, "__part"], "inner")
            .withColumn(name, (F.col("__start") + F.col("__local")).cast("bigint")).drop("__part", "__local", "__start"))


def exact_quantiles(df: DataFrame, value: str, qs: list[float], group_cols: list[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles (position q*(n-1) over the sorted non-null values).

    Returns one row per group with columns ``q0, q1, ...`` (global: one row, null without values).
    """
    keys = [f"__k{i}" for i, _ in enumerate(group_cols)]
    found = column_quantiles(df, [value], qs, group_cols).toDF(*keys, "column", "q", "value")
    wide = found.groupBy(*keys).agg(*[F.max(F.when(F.col("q") == i, F.col("value"))).alias(f"q{i}") for i in range(len(qs))])
    return wide.withColumnsRenamed(dict(zip(keys, group_cols)))


def approx_quantiles(df: DataFrame, value: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quantiles; each is a value of the data within rank error n/accuracy."""
    agg = F.percentile_approx(F.col(value), F.array(*[F.lit(float(q)) for q in qs]), accuracy)
    return df.agg(agg.alias("__qs")).select(*[F.col("__qs")[i].alias(f"q{i}") for i in range(len(qs))])
