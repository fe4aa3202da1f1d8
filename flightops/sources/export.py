"""Writing and reading the ranked export as headed CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops import schema as S


#: Texts keep the spaces at their ends, quotes are doubled, and a null differs from an empty text.
CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "nullValue": "\\N"}


def export_order() -> list:
    """Day, rank, then the tie keys."""
    return [F.col("dep_date").asc_nulls_last(), F.col("daily_rank").asc_nulls_last(),
            F.col("company_id").asc_nulls_last(), F.col("flight_number").asc_nulls_last()]


def write_ranked_export(ranked: DataFrame, path: str) -> str:
    """Check the 23 columns, then write headed CSV parts ordered by day and rank.

    A global sort range-partitions the rows, so part files follow each other in
    order and are written in parallel. The write replaces an earlier export.
    """
    missing = [c for c in S.RANKED_COLUMNS if c not in ranked.columns]
    if missing:
        raise ValueError(f"ranked table lacks required columns: {missing}")
    (ranked.select(*S.RANKED_COLUMNS).orderBy(*export_order())
     .write.mode("overwrite").options(**CSV).csv(path))
    return path


def read_ranked_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back by path with its declared types and no cleaning, columns by name."""
    names = spark.read.options(**CSV).csv(path).columns
    types = {f.name: f.dataType for f in S.RANKED_SCHEMA}
    schema = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])
    return spark.read.schema(schema).options(**CSV).option("mode", "PERMISSIVE").csv(path)
