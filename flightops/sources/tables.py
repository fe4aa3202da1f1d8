"""Reading the run's input tables.

Each input is one Parquet dataset, or a headed CSV, named after its table inside a data folder.
Loading conforms it on the way in: headers are normalised, absent expected key
columns are added as typed nulls, NaN becomes null, and the flight schedule
and actual times are parsed. Nothing is read until an action runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops import schema as S
from flightops.functions.names import normalize_names
from flightops.functions.times import day_key, to_time


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# A scan task should carry at least this many bytes of stored input before a
# narrow scan is worth spreading over more cores.
SPREAD_BYTES_PER_TASK = 1 << 20


def input_bytes(df: DataFrame) -> int:
    """Stored size of the files behind a DataFrame (file-system metadata only, no job)."""
    sc = df.sparkSession.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        p = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(f))
        total += p.getFileSystem(conf).getFileStatus(p).getLen()
    return total


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores.

    A table stored as one large Parquet row group is read by a single task,
    leaving the other cores idle for every row-level rule downstream. Such a
    scan is spread round-robin over up to one partition per core (about 1 MB of
    stored input each); small tables and tables that already split into many
    partitions, as any large table does, are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = df.rdd.getNumPartitions()
    if parts >= cores:
        return df
    target = min(cores, input_bytes(df) // SPREAD_BYTES_PER_TASK)
    if target <= parts:
        return df
    # Round-robin references no column, so column pruning still reaches the scan.
    return df.repartition(int(target))


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The table as stored (spread over the cores), or None when the folder has no such table.

    Without a Parquet dataset, a headed CSV of that name is read, its column types decided by vote.
    """
    from flightops.sources.csv import csv_scan

    readers = ((table_path(data_dir, name), spark.read.parquet), (f"{data_dir.rstrip('/')}/{name}.csv", lambda path: csv_scan(spark, path)))
    for path, read in readers:
        try:
            return spread(read(path))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
    return None


def normalize_headers(df: DataFrame) -> DataFrame:
    names = normalize_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in floating-point columns, so null is the only missing value."""
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def pad_columns(df: DataFrame, expected) -> tuple[DataFrame, list[str], list[str]]:
    """Add absent expected columns as typed nulls; report (present, missing)."""
    present = [n for n, _ in expected if n in df.columns]
    missing = [n for n, _ in expected if n not in df.columns]
    types = dict(expected)
    if missing:
        df = df.withColumns({n: F.lit(None).cast(types[n]) for n in missing})
    return df, present, missing


def conform_flights(df: DataFrame) -> DataFrame:
    """Flight legs with the expected columns present and both time texts parsed.

    Without a schedule column the departure day stands in for it.
    """
    stand_in = next((c for c in S.SCHEDULE_FALLBACKS if c in df.columns), None)
    if S.SCHEDULE_COLUMN not in df.columns and stand_in:
        kind = df.schema[stand_in].dataType
        df = df.withColumn(S.SCHEDULE_COLUMN, F.coalesce(to_time(F.col(stand_in), kind), day_key(F.col(stand_in), kind).cast("timestamp_ntz")))
    df, _, _ = pad_columns(df, S.EXPECTED_FLIGHT_COLUMNS)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({
        c: to_time(F.col(c), types[c]) for c in (S.SCHEDULE_COLUMN, S.ACTUAL_COLUMN)
    })


def conform(df: DataFrame, name: str) -> DataFrame:
    """Load-time conformance of one input table."""
    df = nan_to_null(normalize_headers(df))
    if name == "flight_legs":
        return conform_flights(df)
    df, _, _ = pad_columns(df, S.EXPECTED_KEYS[:2])
    return df


@dataclass
class Inputs:
    """The five input tables of a run; an absent table is None and listed in ``absent``."""

    flights: DataFrame
    bookings: DataFrame | None = None
    remarks: DataFrame | None = None
    bags: DataFrame | None = None
    airports: DataFrame | None = None
    absent: list[str] = field(default_factory=list)
    raw: dict[str, DataFrame] = field(default_factory=dict)


def load_inputs(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = S.INPUT_TABLES,
    required: tuple[str, ...] = S.INPUT_TABLES,
) -> Inputs:
    """Load and conform the run's tables from ``data_dir``.

    Only the names in ``tables`` are looked for; the rest count as absent. A
    missing table named in ``required`` raises ``FileNotFoundError``.
    """
    frames: dict[str, DataFrame | None] = {}
    raw: dict[str, DataFrame] = {}
    for name in S.INPUT_TABLES:
        df = read_raw(spark, data_dir, name) if name in tables else None
        if df is None and name in required:
            raise FileNotFoundError(f"input table {name} not found in {data_dir}")
        if df is not None:
            raw[name] = df
        frames[name] = conform(df, name) if df is not None else None
    absent = sorted(n for n, df in frames.items() if df is None)
    return Inputs(
        flights=frames["flight_legs"],
        bookings=frames["pnr_bookings"],
        remarks=frames["pnr_remarks"],
        bags=frames["bag_tags"],
        airports=frames["airport_codes"],
        absent=absent,
        raw=raw,
    )
