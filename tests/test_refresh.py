"""Runs over a folder whose extract files come, change and go, against runs over whole tables."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flightops import schema as S
from flightops.operators.features import flight_day_features
from flightops.plans import departure_risk, refresh
from flightops.sources import releases
from flightops.sources.tables import load_inputs
from frames import rows


def deliver(source, folder):
    """Split each table into files, one of them missing, one with its rows doubled and one there twice."""
    missing = {}
    for name in S.INPUT_TABLES:
        table, into = pq.read_table(f"{source}/{name}.parquet"), f"{folder}/{name}.parquet"
        os.makedirs(into)
        if name == "airport_codes":
            pq.write_table(table, f"{into}/all.parquet")
            continue
        size = -(-table.num_rows // 4)
        files = [table.slice(i * size, size) for i in range(4)]
        pq.write_table(files[0], f"{into}/a 0.parquet")
        pq.write_table(pa.concat_tables([files[1]] * 2), f"{into}/a 1.parquet")
        pq.write_table(files[2], f"{into}/a 2.parquet")
        pq.write_table(files[2], f"{into}/again.parquet")
        missing[into] = files
    return missing


def correct(missing):
    for into, files in missing.items():
        pq.write_table(files[3], f"{into}/a 3.parquet")
        pq.write_table(files[1], f"{into}/a 1.parquet")
        os.remove(f"{into}/again.parquet")


def same_features(spark, out, source):
    got = spark.read.parquet(f"{releases.published(spark, out)[1]}/features").toPandas()
    assert rows(got) == rows(flight_day_features(load_inputs(spark, source)).toPandas())


def test_only_the_files_present_count(spark, odd_dir, tmp_path, monkeypatch):
    folder, out = f"{tmp_path}/extracts", f"{tmp_path}/out"
    missing = deliver(odd_dir, folder)
    first = refresh.refresh(spark, folder, out)
    same_features(spark, out, folder)
    before = rows(first.toPandas())

    # Unchanged files are made unreadable: the next run must do without them.
    for into in [*missing, f"{folder}/airport_codes.parquet"]:
        path = f"{into}/{'all' if 'airport' in into else 'a 0'}.parquet"
        times = os.stat(path)
        with open(path, "r+b") as f:
            f.write(b"\0" * times.st_size)
        os.utime(path, ns=(times.st_atime_ns, times.st_mtime_ns))
        if os.path.exists(crc := f"{into}/.{os.path.basename(path)}.crc"):
            os.remove(crc)
    correct(missing)

    # A run that stops while it writes leaves the outputs of the last one.
    with monkeypatch.context() as m:
        def stop(*_):
            raise KeyboardInterrupt
        m.setattr(departure_risk, "write_ranked_export", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh(spark, folder, out)
    assert rows(departure_risk.read_ranked_export(spark, f"{departure_risk.latest_run(spark, out)}/ranked").toPandas()) == before

    ranked = refresh.refresh(spark, folder, out, most_parts=1)
    same_features(spark, out, odd_dir)
    whole = departure_risk.run_departure_risk(spark, odd_dir, f"{tmp_path}/whole").ranked
    assert ranked.columns == whole.columns and rows(ranked.toPandas(), 7) == rows(whole.toPandas(), 7)
    covered = refresh.covered_files(spark, out)
    assert len(set(covered.values())) == 1 and len(covered) == 17

    current = releases.published(spark, out)
    refresh.refresh(spark, folder, out)
    assert releases.published(spark, out) == current

    # Once merged, the parts still give up the files that go.
    for into in missing:
        os.remove(f"{into}/a 0.parquet")
        os.remove(f"{into}/a 3.parquet")
        pq.write_table(missing[into][0], f"{into}/b.parquet")
        pq.write_table(missing[into][3], f"{into}/c.parquet")
    refresh.refresh(spark, folder, out)
    same_features(spark, out, odd_dir)


def test_flights_are_needed(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh.refresh(spark, f"{tmp_path}/none", f"{tmp_path}/out")


def test_rows_of_one_file_are_not_gathered_in_one_task(spark, odd_dir, tmp_path):
    folder = f"{tmp_path}/extracts"
    deliver(odd_dir, folder)
    parts = refresh.Parts(spark, f"{tmp_path}/out", {})
    parts.add(refresh.present_files(spark, folder))
    for kind in refresh.KEPT:
        plan = parts.read(kind)._jdf.queryExecution().executedPlan().toString()
        assert "LeftSemi" in plan and "hashpartitioning" not in plan
