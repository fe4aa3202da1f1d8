"""Streaming rollups equal their batch versions, and a restart counts nothing twice."""

import pytest
from pyspark.sql import functions as F

from flightops.operators import features as FE
from flightops.plans import jobs
from flightops.sources import releases
from flightops.sources.tables import conform
from flightops.streaming.keyed_table import KeyedTable
from flightops.streaming.rollups import run_delay_board, run_passenger_rollup


def _split_copy(spark, src_dir, dst_dir, name, parts):
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    df.repartition(parts).write.parquet(f"{dst_dir}/{name}.parquet")


def test_stream_equals_batch_and_restart(spark, odd_dir, tmp_path):
    data = tmp_path / "data"
    _split_copy(spark, odd_dir, str(data), "pnr_bookings", 4)
    out = str(tmp_path / "out")
    first = run_passenger_rollup(spark, str(data), out)
    batch = FE.passenger_rollup(jobs._inputs(spark, str(data), "pnr_bookings").bookings)
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    again = run_passenger_rollup(spark, str(data), out)  # restart: nothing new, nothing doubled
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_delay_board_equals_batch(spark, odd_dir, tmp_path):
    data = tmp_path / "data"
    _split_copy(spark, odd_dir, str(data), "flight_legs", 3)
    board = run_delay_board(spark, str(data), str(tmp_path / "out"))
    f = FE.with_turn_slack(FE.with_departure_delay(FE.valid_flights(jobs._inputs(spark, str(data), "flight_legs").flights)))
    expected = {r["flight_day"]: r for r in f.groupBy("flight_day").agg(
        {"*": "count", "dep_delay_min": "avg"}).collect()}
    got = {r["flight_day"]: r for r in board.collect()}
    assert set(got) == set(expected)
    for day, r in got.items():
        assert r["departures"] == expected[day]["count(1)"]
        assert abs(r["avg_dep_delay_min"] - expected[day]["avg(dep_delay_min)"]) < 1e-9


def test_snapshots_replace_the_batches_before_them(spark, odd_dir, tmp_path, monkeypatch):
    data, out = tmp_path / "data", str(tmp_path / "out")
    whole = spark.read.parquet(f"{odd_dir}/pnr_bookings.parquet")
    parts = whole.randomSplit([1.0] * 6, seed=3)
    publish = releases.publish

    def stop(*_):
        raise RuntimeError("stopped before the snapshot is published")

    seen = None
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(f"{data}/pnr_bookings.parquet")
        seen = part if seen is None else seen.union(part)
        if i == 3:
            # The stream dies while it merges, and goes on with the same batch.
            monkeypatch.setattr(releases, "publish", stop)
            with pytest.raises(Exception, match="stopped before"):
                run_passenger_rollup(spark, str(data), out, merge_every=2)
            monkeypatch.setattr(releases, "publish", publish)
        got = run_passenger_rollup(spark, str(data), out, merge_every=2)
        batch = FE.passenger_rollup(conform(seen, "pnr_bookings"))
        assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    number, snapshot = releases.published(spark, f"{out}/table")
    assert number == 5 and {p.rsplit("/", 2)[1] for p in got.inputFiles()} == {snapshot.rsplit("/", 1)[1]}


def test_a_stream_removes_what_it_wrote_and_merged(spark, tmp_path):
    folder = tmp_path / "in"
    for i in range(9):
        spark.createDataFrame([(i % 3, i)], "k int, v long").write.mode("append").parquet(str(folder))
    stream = spark.readStream.schema("k int, v long").option("maxFilesPerTrigger", 1).parquet(str(folder))
    table = KeyedTable(spark, str(tmp_path / "table"), ["k"], "k int, n long, most long")
    table.start(stream.groupBy("k").agg(F.count("*").alias("n"), F.max("v").alias("most")), str(tmp_path / "checkpoint"), merge_every=2).awaitTermination()
    assert sorted(map(tuple, table.read().collect())) == [(0, 3, 6), (1, 3, 7), (2, 3, 8)]
    left = [n for n in releases.names(spark, table.folder) if n.startswith("batch=")]
    assert len(left) < 6 and len(releases.names(spark, f"{table.folder}/versions")) < 4
