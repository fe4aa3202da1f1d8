"""Exact quantiles of many columns and groups at once, by counting instead of sorting.

Each wanted value is known by its rank and lies in a range. A pass over the rows divides
every range into bins and counts them; tasks merge their counts before anything is
shuffled. The bin that holds the rank is the next range, until a range is one value. An
approximate quantile gives the first range, so that few passes are needed. If it misses,
the counts below and above it say where to go on.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.session import Scratch

#: Bins of a range in one pass.
BINS = 1024
#: Accuracy of the approximate quantiles that passes begin with.
ACCURACY = 2000


def _bin(x: Column, lo: Column, hi: Column) -> Column:
    """The bin of a value, in ascending order. Both ends of a range have a bin of their own, so every pass narrows it."""
    # Halves, as the difference of two large numbers may be infinite.
    part = F.floor((x / 2 - lo / 2) / (hi / 2 - lo / 2) * BINS)
    inside = F.least(F.greatest(part, F.lit(0)), F.lit(BINS - 1)) + 2
    return F.when(x < lo, 0).when(x == lo, 1).when(x > hi, BINS + 3).when(x == hi, BINS + 2).otherwise(inside).cast("int")


def column_quantiles(df: DataFrame, columns: list[str], qs: list[float], by: list[str] = ()) -> DataFrame:
    """(by..., column, q, value) for every group, column and quantile.

    Quantiles lie at position q * (n - 1) of the n sorted values, between two of them in
    proportion. ``column`` and ``q`` are places in the given lists. Nulls and NaN don't count;
    a column of a group with nothing else has no rows. A null key is a group.
    """
    scratch, by = Scratch(df.sparkSession, "quantiles"), list(by)
    keys = [f"__g{i}" for i in range(len(by))]
    # Every pass reads the rows again, so they are written once with only what is needed.
    rows = scratch.keep(df.select(*[F.col(b).alias(k) for b, k in zip(by, keys)], *[F.col(c).cast("double").alias(f"__c{i}") for i, c in enumerate(columns)]), "rows")
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"__c{i}").alias("x")) for i in range(len(columns))]))
    values = rows.select(*keys, each.alias("v")).select(*keys, "v.column", "v.x").where("x is not null and not isnan(x)")

    near = [min(max(q + e / ACCURACY, 0.0), 1.0) for q in qs for e in (-2, 2)]
    first = values.groupBy(*keys, "column").agg(F.count("*").alias("n"), F.percentile_approx("x", F.array(*map(F.lit, near)), ACCURACY).alias("near"))
    wanted = F.explode(F.array(*[
        F.struct(F.lit(i).alias("q"), (F.lit(float(q)) * (F.col("n") - 1)).alias("position"), F.col("near")[2 * i].alias("lo"), F.col("near")[2 * i + 1].alias("hi"))
        for i, q in enumerate(qs)]))
    ranges = first.select(*keys, "column", wanted.alias("w")).select(*keys, "column", "w.*")
    # Days number at most 366 a year, so their ranges are broadcast and pass through the driver. Other keys have no such bound.
    small = all(isinstance(rows.schema[k].dataType, T.DateType) for k in keys)
    for step in count():
        held = ranges.withColumnsRenamed({k: f"r{k}" for k in [*keys, "column"]})
        same = reduce(lambda a, k: a & F.col(k).eqNullSafe(F.col(f"r{k}")), keys, F.col("column") == F.col("rcolumn"))
        group = [*keys, "column", "q", "position"]
        bins = (values.join(F.broadcast(held) if small else held, same)
                .groupBy(*group, _bin(F.col("x"), F.col("lo"), F.col("hi")).alias("bin"))
                .agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")))
        order = Window.partitionBy(*group).orderBy("bin")
        counted = bins.withColumns({"upto": F.sum("n").over(order), "after": F.lead("lo").over(order)})
        rank = F.floor("position")
        ranges = counted.where((F.col("upto") > rank) & (F.col("upto") - F.col("n") <= rank)).drop("bin", "n")
        if small:
            found = ranges.collect()
            ranges = df.sparkSession.createDataFrame(found, ranges.schema)
            done = all(r["lo"] == r["hi"] for r in found)
        else:
            ranges = scratch.keep(ranges, f"ranges-{step}")
            done = ranges.where("lo < hi").isEmpty()
        if done:
            break
    scratch.drop("rows")
    # The value of the next rank is the same one again, or the least of the next bin.
    following = F.when(F.col("upto") > F.floor("position") + 1, F.col("lo")).otherwise(F.coalesce("after", "lo"))
    part = F.col("position") - F.floor("position")
    value = F.when(part == 0, F.col("lo")).otherwise(F.col("lo") + (following - F.col("lo")) * part)
    return ranges.select(*[F.col(k).alias(b) for b, k in zip(by, keys)], "column", "q", value.alias("value"))
