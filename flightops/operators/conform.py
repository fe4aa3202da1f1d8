"""Load-time conformance reports: names, types, padding, aliases and day columns.

Decisions that depend only on a schema (header names, alias choice, missing
columns) read ``df.schema`` and run no job. Decisions that depend on values
(the type vote, the day column) use one aggregate per table covering all of
its columns at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops import schema as S
from flightops.functions.names import normalize_names
from flightops.functions.text import NUMBER_PATTERN, is_integer_text, strip_ws
from flightops.functions.times import DATE_TEXT_PATTERN, day_key, parse_date_text, parse_time_text

NUMERIC_SHARE = 0.8
TIME_SHARE = 0.8


def header_report(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, normalized) for every column of every table."""
    rows = []
    for name, df in frames.items():
        for original, normal in zip(df.columns, normalize_names(df.columns)):
            rows.append((name, original, normal))
    return spark.createDataFrame(rows, "table_name string, column_name string, normalized string")


# ---------------------------------------------------------------- type vote

#: What the vote counts in a text column: filled texts, numbers, numbers that aren't integers, times, and times that aren't plain dates.
COUNTS = ("filled", "numbers", "decimals", "times", "clocks")


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def column_counts(c: str) -> Column:
    """The ``COUNTS`` of a text column, as an array; those of parts of a table add up."""
    t = strip_ws(F.col(c))
    filled = F.col(c).isNotNull() & (F.length(t) > 0)
    is_num = t.rlike(NUMBER_PATTERN)
    is_time = parse_time_text(F.col(c)).isNotNull() | parse_date_text(F.col(c)).isNotNull()
    found = (filled, is_num, is_num & ~is_integer_text(F.col(c)), is_time, is_time & ~t.rlike(DATE_TEXT_PATTERN))
    return F.array(*[F.count_if(x) for x in found])


def elect_type(total: int, counts: list[int]) -> tuple[float, float, str]:
    """(number_share, time_share, inferred) of a column with these ``COUNTS`` among ``total`` rows.

    Numeric if at least 80% of all rows (nulls counted) spell numbers, else
    time likewise, else text; a column whose every non-null, non-empty value
    parses takes that type whatever its null share. Numeric columns are
    bigint when every parsing value is an integer, times are dates when every
    parsing value is a plain date.
    """
    filled, numbers, decimals, times, clocks = counts
    ns, ts = (numbers / total, times / total) if total else (0.0, 0.0)
    if (filled > 0 and numbers == filled) or ns >= NUMERIC_SHARE:
        return ns, ts, "double" if decimals > 0 else "bigint"
    if (filled > 0 and times == filled) or ts >= TIME_SHARE:
        return ns, ts, "timestamp" if clocks > 0 else "date"
    return ns, ts, "string"


def vote_types(df: DataFrame) -> list[tuple[str, float, float, str]]:
    """(column, number_share, time_share, inferred) for every string column, in one aggregate."""
    cols = text_columns(df)
    if not cols:
        return []
    total, *counts = df.agg(F.count("*"), *[column_counts(c) for c in cols]).first()
    return [(c, *elect_type(total, n)) for c, n in zip(cols, counts)]


def convert(c: str, kind: str):
    """A text column converted to a voted type; values that fail become null."""
    t = strip_ws(F.col(c))
    if kind == "bigint":
        return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("bigint")).alias(c)
    if kind == "double":
        return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")).alias(c)
    if kind == "timestamp":
        return parse_time_text(F.col(c)).alias(c)
    if kind == "date":
        return parse_date_text(F.col(c)).alias(c)
    return F.col(c)


def infer_types(df: DataFrame) -> DataFrame:
    """The table with its text columns converted to their voted types."""
    return convert_columns(df, {c: k for c, _, _, k in vote_types(df)})


def convert_columns(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """The table with the columns in ``kinds`` converted to these types."""
    return df.select(*[convert(c, kinds[c]) if c in kinds else F.col(c) for c in df.columns])


def type_vote_report(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, c, ns, ts, k) for name, df in frames.items() for c, ns, ts, k in vote_types(df)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, number_share double, time_share double, inferred string"
    )


# ---------------------------------------------------------------- schema reports

def alias_report(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Per logical field: the first candidate column present, or the default."""
    rows = []
    for (table, fld), cands in S.ALIASES.items():
        df = frames.get(table)
        chosen = next((c for c in cands if df is not None and c in df.columns), None)
        if chosen is None:
            kind = None
        elif fld == "bags_transfer":
            kind = "count" if chosen in S.TRANSFER_COUNT_COLUMNS else "flag"
        else:
            kind = "value"
        rows.append((table, fld, chosen, chosen is None, kind))
    return spark.createDataFrame(
        rows, "table_name string, field string, resolved_column string, default_used boolean, kind string"
    )


def _elected_day(df: DataFrame) -> tuple[str | None, int]:
    """The first candidate column with a usable day, and its number of usable rows."""
    present = [c for c in S.DAY_CANDIDATES if c in df.columns]
    if not present:
        return None, 0
    r = df.agg(*[F.count(day_key(F.col(c), df.schema[c].dataType)).alias(c) for c in present]).first()
    chosen = next((c for c in present if r[c] > 0), None)
    return chosen, int(r[chosen]) if chosen else 0


def day_column_report(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Per fact table: the elected day column and the rows it gives a day (one aggregate each)."""
    rows = []
    for name in ("flight_legs", "pnr_bookings", "pnr_remarks", "bag_tags"):
        df = frames.get(name)
        if df is None:
            continue
        rows.append((name, *_elected_day(df)))
    return spark.createDataFrame(rows, "table_name string, elected_column string, usable_rows bigint")


def schema_gap_report(spark: SparkSession, frames: dict[str, DataFrame], absent: list[str]) -> DataFrame:
    """Absent tables (null column) and expected columns missing from present tables, sorted."""
    rows = set()
    for name in S.INPUT_TABLES:
        if name in absent or name not in frames:
            rows.add((name, None))
            continue
        cols = set(normalize_names(frames[name].columns))
        rows.update((name, c) for c in S.EXPECTED_COLUMNS[name] if c not in cols)
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    return spark.createDataFrame(ordered, "table_name string, missing_column string").orderBy(
        F.col("table_name"), F.col("missing_column").asc_nulls_first()
    )


def bundle_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Per input table: rows (repeats included) and expected key columns it lacks, sorted."""
    parts = []
    for name in S.INPUT_TABLES:
        df = frames[name]
        missing = sorted(n for n, _ in S.EXPECTED_KEYS if n not in df.columns)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_keys"),
        ))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- input quality

def dealt_by_content(df: DataFrame) -> DataFrame:
    """The rows dealt over tasks so that finding repeats takes little memory in each.

    Grouped where they are read, the rows of a whole file would be held at once, as most have no copy. Copies from one
    task stay together and those from others may go elsewhere, so not even a row with very many copies fills one task.
    """
    return df.repartition(*[F.col(c) for c in df.columns], F.spark_partition_id())


def input_quality(frames: dict[str, DataFrame]) -> DataFrame:
    """Per input table: rows, exact repeat rows, rows with a null designator or no usable day, bad times.

    One aggregate per table plus one distinct count for the repeats.
    """
    parts = []
    for name in S.INPUT_TABLES:
        df = frames.get(name)
        if df is None:
            continue
        cols = df.columns
        designator = [c for c in S.DESIGNATOR if c in cols]
        null_designator = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in designator], F.lit(False))
        # Every table but the airport lookup needs days; without a day column no row has one.
        day_col = _elected_day(df)[0] if name != "airport_codes" else None
        null_day = day_key(F.col(day_col), df.schema[day_col].dataType).isNull() if day_col else F.lit(name != "airport_codes")
        if S.SCHEDULE_COLUMN in cols and isinstance(df.schema[S.SCHEDULE_COLUMN].dataType, T.StringType):
            bad_time = parse_time_text(F.col(S.SCHEDULE_COLUMN)).isNull()
        else:
            bad_time = F.lit(False)
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(null_designator).alias("null_designator_rows"),
            F.count_if(null_day).alias("null_day_rows"),
            F.count_if(bad_time).alias("unparseable_schedule_rows"),
        )
        distinct = dealt_by_content(df).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(counts.join(F.broadcast(distinct), how="inner").select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
            F.col("null_designator_rows").cast("bigint").alias("null_designator_rows"),
            F.col("null_day_rows").cast("bigint").alias("null_day_rows"),
            F.col("unparseable_schedule_rows").cast("bigint").alias("unparseable_schedule_rows"),
        ))
    return reduce(DataFrame.unionByName, parts)
