"""The departure-risk run over a folder that grows by extract files.

The folder holds a folder for each input table, such as ``pnr_bookings.parquet``, with any number
of Parquet files. A run reads only files that the last one didn't cover. It keeps what each file
adds: valid departures, bookings, bags and remarks summed by flight and day, and airports. The
feature table follows from these parts of all files that are present now, so files that were
replaced or withdrawn count no more. A file is known by its name, size and time of change.

Outputs name the files that they cover and become current together. A run that stops before
that leaves the last outputs as they were, and parts that no output refers to. Files of one table share
their columns. Old outputs and parts stay until someone removes them, as readers may still use them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.operators import features as FE
from flightops.plans.departure_risk import publish_outputs
from flightops.sources import releases
from flightops.sources.export import read_ranked_export
from flightops.sources.tables import conform, spread, table_path

#: Column of the kept parts that says which file a row comes from, and which part it is in.
FILE = "extract_file"
FILE_TYPE = "table string, name string, size long, modified long, part string"
#: What is kept of which tables.
KEPT = {"departures": ("flight_legs",), "totals": ("pnr_bookings", "bag_tags", "pnr_remarks"), "airports": ("airport_codes",)}
#: Columns that may hold the day of a row, in order of preference.
DAYS = {"pnr_bookings": S.DAY_CANDIDATES, "bag_tags": S.DAY_CANDIDATES, "pnr_remarks": ("flight_day",)}
#: Parts that outputs may refer to before they are written together.
MOST_PARTS = 20

Files = dict[tuple[str, str, int, int], str]


def present_files(spark: SparkSession, folder: str) -> Files:
    """Paths of all extract files by table, name, size and time of change."""
    return {(t, *f): path for t in S.INPUT_TABLES for f, path in releases.files(spark, table_path(folder, t)).items()}


def covered_files(spark: SparkSession, out_dir: str) -> Files | None:
    """The files that the current outputs cover, each with its part; None before the first outputs."""
    last = releases.published(spark, out_dir)
    return last and {tuple(r)[:4]: r["part"] for r in spark.read.parquet(f"{last[1]}/files").collect()}


def _totals(rows: DataFrame, table: str) -> DataFrame:
    """Rows of a child table summed by file, flight and every day that may turn out to be theirs."""
    if table == "pnr_bookings":
        measures = FE.booking_measures(rows)
    elif table == "bag_tags":
        measures = dict(zip(("bags_total", "bags_transfer"), FE.bag_measures(rows)))
    else:
        measures = {"ssr_count": F.lit(1)}
    designator, values = FE.laid_out(rows, measures)
    days = {f"day_{c}": FE.day_of(rows, c if c in rows.columns and c in DAYS[table] else None) for c in S.DAY_CANDIDATES}
    return rows.select(FILE, *designator, *[d.alias(n) for n, d in days.items()], *values).groupBy(FILE, *S.DESIGNATOR, *days).agg(*FE.sum_measures())


@dataclass
class Parts:
    """The parts below ``out_dir``; ``of`` says in which one each file is."""

    spark: SparkSession
    out_dir: str
    of: Files

    def _write(self, df: DataFrame, part: str, kind: str) -> None:
        df.write.mode("append").parquet(f"{self.out_dir}/parts/{part}/{kind}")

    def add(self, files: Files) -> None:
        """Read new files and keep what they add."""
        part = uuid.uuid4().hex
        for kind, tables in KEPT.items():
            for table in tables:
                if not (paths := [p for f, p in files.items() if f[0] == table]):
                    continue
                m = F.col("_metadata")
                file = F.struct(F.lit(table).alias("table"), m["file_name"].alias("name"), m["file_size"].alias("size"),
                                F.unix_millis(m["file_modification_time"]).alias("modified"), F.lit(part).alias("part"))
                rows = conform(spread(self.spark.read.parquet(*paths).select("*", file.alias(FILE))), table)
                if kind == "departures":
                    rows = FE.valid_flights(rows, (FILE,))
                elif kind == "totals":
                    rows = _totals(rows, table)
                self._write(rows, part, kind)
        self.of |= dict.fromkeys(files, part)

    def read(self, kind: str) -> DataFrame | None:
        """What all files add to one kind, or None without such files."""
        mine = [(*f, part) for f, part in self.of.items() if f[0] in KEPT[kind]]
        if not mine:
            return None
        rows = self.spark.read.parquet(*[f"{self.out_dir}/parts/{p}/{kind}" for p in sorted({f[4] for f in mine})])
        # A part may also hold files that have gone, or that came back and are in another part.
        # Broadcast, as the driver holds the list anyway: dealt by file, all rows of one file would meet in one task.
        return rows.join(F.broadcast(self.table(mine).select(F.struct("*").alias(FILE))), FILE, "left_semi")

    def merge(self) -> None:
        """Write all parts together as one."""
        part = uuid.uuid4().hex
        for kind in KEPT:
            if (rows := self.read(kind)) is not None:
                self._write(rows.withColumn(FILE, F.col(FILE).withField("part", F.lit(part))), part, kind)
        self.of = dict.fromkeys(self.of, part)

    def table(self, files: list[tuple] | None = None) -> DataFrame:
        return self.spark.createDataFrame(files or [(*f, part) for f, part in self.of.items()], FILE_TYPE)


def _rollup(totals: DataFrame) -> DataFrame:
    """Totals by flight-day. As for whole tables, the first column with a usable day in any file gives a table's days."""
    table = F.col(FILE)["table"]
    usable = totals.groupBy(table.alias("table")).agg(*[F.count(f"day_{c}").alias(c) for c in S.DAY_CANDIDATES]).collect()
    chosen = {r["table"]: next((c for c in DAYS[r["table"]] if r[c]), None) for r in usable}
    day = F.coalesce(*[F.when(table == t, F.col(f"day_{c}")) for t, c in chosen.items() if c], F.lit(None).cast("date"))
    undated = None
    if "pnr_remarks" in chosen and not chosen["pnr_remarks"]:
        undated = totals.where(table == "pnr_remarks").groupBy(*S.DESIGNATOR).agg(F.sum("ssr_count").alias("remarks"))
    return FE.key_totals(totals.withColumn("flight_day", day).where("flight_day is not null"), undated)


def feature_table(parts: Parts) -> DataFrame:
    """The feature table of all files."""
    departures, totals = parts.read("departures"), parts.read("totals")
    if departures is None:
        raise FileNotFoundError("no flight_legs files")
    rollup = FE.flight_day_rollup(FE.Inputs(departures)) if totals is None else _rollup(totals)
    return FE.feature_columns(FE.join_lookups(departures.drop(FILE), rollup, parts.read("airports")))


def refresh(spark: SparkSession, folder: str, out_dir: str, most_parts: int = MOST_PARTS) -> DataFrame:
    """Bring the outputs below ``out_dir`` up to date with the files in ``folder``; returns the ranked departures.

    Without changed files nothing is written. Files that change while they are read fail the run.
    """
    present, covered = present_files(spark, folder), covered_files(spark, out_dir)
    if covered is None or covered.keys() != present.keys():
        parts = Parts(spark, out_dir, {f: part for f, part in (covered or {}).items() if f in present})
        parts.add({f: path for f, path in present.items() if f not in parts.of})
        if present_files(spark, folder).keys() != present.keys():
            raise RuntimeError("extract files changed during the run")
        if len(set(parts.of.values())) > most_parts:
            parts.merge()
        publish_outputs(spark, feature_table(parts), out_dir, {"files": parts.table()}, with_features=True)
    return read_ranked_export(spark, f"{releases.published(spark, out_dir)[1]}/ranked")
