"""Type vote, CSV scan, padding, alias and gap reports."""

import os

import pytest
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.operators import conform as C
from flightops.plans import jobs
from flightops.sources.csv import csv_scan
from flightops.sources.tables import load_inputs


def test_vote_examples(spark):
    df = spark.createDataFrame([("1", "1", "2026-03-05", "x"), ("2", "2", "2026-03-06", "y"), ("3", "3", None, "z"),
                                ("4", "x", "2026-03-07T06:30:00Z", "1"), ("x", "y", "", "2")],
                               "a string, b string, c string, d string")
    kinds = {c: k for c, _, _, k in C.vote_types(df)}
    assert kinds == {"a": "bigint", "b": "string", "c": "timestamp", "d": "string"}
    converted = C.infer_types(df)
    assert converted.where(F.col("a").isNull()).count() == 1


def test_csv_scan_round_trip(spark, small_dir, tmp_path):
    legs = spark.read.parquet(f"{small_dir}/flight_legs.parquet")
    path = str(tmp_path / "legs")
    legs.coalesce(1).write.option("header", True).csv(path)
    voted = csv_scan(spark, path)
    expected = load_inputs(spark, small_dir, tables=("flight_legs",), required=("flight_legs",)).flights
    assert dict(voted.dtypes) == dict(expected.dtypes)
    cols = expected.columns
    assert voted.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    given = csv_scan(spark, path, schema=expected.schema)
    assert given.exceptAll(voted.select(*cols)).count() == 0


def test_profiled_scan_reads_only_new_files(spark, tmp_path):
    # Made-up exports. Column names are also those by which a profile knows its files.
    folder, profiles = tmp_path / "export", str(tmp_path / "profiles")
    folder.mkdir()

    def write(name, *lines):
        (folder / name).write_text("\n".join(["name,Size,day", *lines]) + "\n")

    def types():
        full = csv_scan(spark, str(folder))
        got = csv_scan(spark, str(folder), profiles=profiles)
        assert got.dtypes == full.dtypes and sorted(map(str, got.collect())) == sorted(map(str, full.collect()))
        return [t for _, t in got.dtypes]

    write("a.csv", "1,1,2026-03-05", "2,2,2026-03-06")
    write("none.csv")
    assert types() == ["bigint", "bigint", "date"]
    write("b.csv", "x,2.5,2026-03-06T06:30:00Z")
    assert types() == ["string", "double", "timestamp_ntz"]

    # An old file of other content, but the same name, size and time, is not read again.
    old = (folder / "a.csv").stat()
    write("a.csv", "x,y,zzzzzzzzzz", "x,y,zzzzzzzzzz")
    os.utime(folder / "a.csv", ns=(old.st_atime_ns, old.st_mtime_ns))
    (folder / ".a.csv.crc").unlink(missing_ok=True)
    (folder / "b.csv").unlink()
    assert [t for _, t in csv_scan(spark, str(folder), profiles=profiles).dtypes] == ["bigint", "bigint", "date"]


def test_reports(spark, small_dir):
    gaps = {(r["table_name"], r["missing_column"]) for r in jobs.schema_gap_report(spark, small_dir).collect()}
    assert ("pnr_bookings", "child_flag") in gaps and ("bag_tags", "transfer_bag_count") in gaps
    assert not any(t == "flight_legs" for t, _ in gaps)
    aliases = {(r["table_name"], r["field"]): r for r in jobs.resolve_aliases(spark, small_dir).collect()}
    assert aliases[("bag_tags", "bags_transfer")]["resolved_column"] == "is_transfer"
    assert aliases[("bag_tags", "bags_transfer")]["kind"] == "flag"
    assert aliases[("pnr_bookings", "basic_economy_pax")]["resolved_column"] == "basic_economy_flag"
    bundle = {r["table_name"]: r for r in jobs.bundle_load(spark, small_dir).collect()}
    assert bundle["pnr_remarks"]["missing_keys"] == sorted(
        ["scheduled_departure_date_local", "scheduled_departure_station_code", "scheduled_arrival_station_code"])
    assert bundle["flight_legs"]["missing_keys"] == []


def test_padding_twice_is_padding_once(spark, small_dir):
    from flightops.sources.tables import pad_columns

    once, present, missing = pad_columns(spark.read.parquet(f"{small_dir}/pnr_remarks.parquet"), S.EXPECTED_KEYS)
    twice, _, missing2 = pad_columns(once, S.EXPECTED_KEYS)
    assert missing and not missing2 and once.columns == twice.columns


def test_missing_table_fails_and_partial_reports(spark, tmp_path, small_dir):
    spark.read.parquet(f"{small_dir}/flight_legs.parquet").write.parquet(str(tmp_path / "flight_legs.parquet"))
    with pytest.raises(FileNotFoundError):
        load_inputs(spark, str(tmp_path))
    gaps = jobs.schema_gap_report(spark, str(tmp_path)).collect()
    assert [r["table_name"] for r in gaps if r["missing_column"] is None] == sorted(S.INPUT_TABLES[1:])


def test_folder_of_csv_exports_gives_the_same_features(spark, small_dir, tmp_path):
    from flightops.operators.features import flight_day_features
    from flightops.sources.tables import load_inputs

    tables = ("flight_legs", "pnr_bookings", "bag_tags")
    for name in tables:
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "flight_legs":
            rows = rows.selectExpr("* except (total_seats)", "coalesce(string(total_seats), 'N/A') as total_seats")
        rows.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/{name}.csv")
    got = flight_day_features(load_inputs(spark, str(tmp_path), required=("flight_legs",)))
    want = flight_day_features(load_inputs(spark, small_dir, tables=tables, required=tables))
    columns = [c for c in want.columns if c != "total_seats"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))


def test_repeats_are_counted_after_rows_are_dealt_out(spark):
    rows = [("AB", 1, "bag"), (None, 2, None)] * 300 + [("AB", i, "bag") for i in range(3, 100)]
    remarks = spark.createDataFrame(rows, "company_id string, flight_number bigint, special_service_request string").repartition(5)
    report = C.input_quality({"pnr_remarks": remarks})
    found = report.first()
    assert (found["rows"], found["repeated_rows"], found["null_designator_rows"]) == (697, 598, 300)
    # Grouped where they are read, all rows of a file would be held in one task.
    assert "REPARTITION_BY_COL" in report._jdf.queryExecution().executedPlan().toString()
