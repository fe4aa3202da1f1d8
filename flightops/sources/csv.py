"""Headed CSV input with column types decided by vote.

Every field is read as text (the reader does no inference); one aggregate
then votes the type of every column at once and one projection converts
them, so the whole scan stays two passes however wide the file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.operators.conform import COUNTS, column_counts, convert, convert_columns, elect_type, infer_types, text_columns
from flightops.sources import releases
from flightops.sources.tables import normalize_headers


_KINDS = {
    T.LongType: "bigint", T.IntegerType: "bigint", T.DoubleType: "double", T.FloatType: "double",
    T.TimestampNTZType: "timestamp", T.TimestampType: "timestamp", T.DateType: "date",
}

#: How the counts of a file are kept. A file is known by its name, size and time of change.
PROFILE = "name string, size long, modified long, total long, counts map<string, array<long>>"


def _read_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
            .csv(path))


def _file_counts(text: DataFrame) -> DataFrame:
    """A row of ``PROFILE`` for each file that ``text`` is read from and that has rows."""
    m = F.col("_metadata")
    file = F.struct(m["file_name"].alias("name"), m["file_size"].alias("size"), F.unix_millis(m["file_modification_time"]).alias("modified"))
    counts = F.create_map(*[x for c in text_columns(text) for x in (F.lit(c), column_counts(c))])
    return text.select("*", file.alias("__file")).groupBy("__file").agg(F.count("*").alias("total"), counts.alias("counts")).select("__file.*", "total", "counts")


def profiled_types(spark: SparkSession, path: str, profiles: str) -> dict[str, str]:
    """The voted type of every column of the CSV files in the folder ``path``, as a vote over all rows gives it.

    ``profiles`` is a folder of its own for what was counted in each file. Files that aren't there
    yet are read and added, and files that have gone count no more. A run that stops before the
    new counts are published leaves the earlier ones as they were.
    """
    key = ["name", "size", "modified"]
    present, last = releases.files(spark, path), releases.published(spark, profiles)
    now = spark.createDataFrame(list(present), "name string, size long, modified long")
    kept = (spark.read.schema(PROFILE).parquet(last[1]) if last else spark.createDataFrame([], PROFILE)).join(now, key, "left_semi")
    new = [tuple(r) for r in now.join(kept, key, "left_anti").collect()]
    if new:
        counted = _file_counts(normalize_headers(_read_text(spark, [present[f] for f in new])))
        # A file without rows is known from now on, too.
        added = spark.createDataFrame(new, now.schema).join(counted, key, "left").fillna(0, ["total"])
        folder = releases.new_folder(profiles)
        kept.unionByName(added).write.parquet(folder)
        releases.publish(spark, profiles, folder)
        kept = spark.read.schema(PROFILE).parquet(folder)
    total = kept.agg(F.sum("total")).first()[0]
    found = kept.select(F.explode("counts").alias("column", "n")).groupBy("column").agg(*[F.sum(F.col("n")[i]) for i in range(len(COUNTS))])
    return {c: elect_type(total, counts)[2] for c, *counts in found.collect()}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, profiles: str | None = None) -> DataFrame:
    """Read a headed CSV; types by vote, or by ``schema`` under the same text rules.

    With ``profiles``, a folder for the counts of each file, a vote reads only files that are new there.
    """
    text = normalize_headers(_read_text(spark, path))
    if schema is None and profiles:
        return convert_columns(text, profiled_types(spark, path, profiles))
    if schema is None:
        return infer_types(text)
    cols = []
    for f in schema.fields:
        kind = next((k for t, k in _KINDS.items() if isinstance(f.dataType, t)), "string")
        c = convert(f.name, kind) if kind != "string" else F.col(f.name)
        cols.append(c.cast(f.dataType).alias(f.name))
    return text.select(*cols)
