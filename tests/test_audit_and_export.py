"""Each audit check fails on a table corrupted for it; exports round-trip in order."""

import glob
from datetime import date

import pytest
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.operators import audit as AU
from flightops.operators.ranking import score_and_rank
from flightops.plans import jobs
from flightops.plans.departure_risk import audit_stored_export, overall_passed
from flightops.sources.export import read_ranked_export, write_ranked_export


@pytest.fixture(scope="module")
def ranked(spark, small_dir):
    f = jobs.flight_day_features(spark, small_dir)
    # A made-up score spread evenly over each day, so every audit passes.
    scored = f.withColumn("score_raw", ((F.col("flight_number") * 37 + F.col("dep_hour") * 11) % 1000) / 1000.0)
    return score_and_rank(scored).cache()


def failed(rows):
    return [r for r in rows.collect() if not r["passed"]]


def test_clean_table_passes_completeness_ranks_slack(ranked):
    assert not failed(AU.audit_completeness(ranked))
    assert not failed(AU.audit_ranks(ranked))
    assert not failed(AU.audit_slack(ranked))


def test_completeness_catches_nulls_nan_and_absent_columns(ranked):
    broken = ranked.withColumn("score_z", F.when(F.col("daily_rank") == 1, F.lit(float("nan"))).otherwise(F.col("score_z")))
    bad = {r["subject"]: r["violations"] for r in failed(AU.audit_completeness(broken.drop("ssr_rate")))}
    assert bad["ssr_rate"] == ranked.count() and bad["score_z"] == ranked.select("dep_date").distinct().count()
    empty = {r["subject"] for r in failed(AU.audit_completeness(ranked.limit(0)))}
    assert "rows" in empty


def test_ranks_catch_gaps_and_repeats(ranked):
    broken = ranked.withColumn("daily_rank", F.when(F.col("daily_rank") == 2, 1).otherwise(F.col("daily_rank")))
    days_with_two = ranked.groupBy("dep_date").count().where("count >= 2").count()
    assert len(failed(AU.audit_ranks(broken))) == days_with_two


def test_slack_catches_positive_slack_on_tight_turn(ranked):
    broken = ranked.withColumn("sched_turn_slack", F.lit(5.0)).withColumn("turn_min", F.col("turn_sched") + 1)
    assert failed(AU.audit_slack(broken))[0]["violations"] == ranked.count()


def test_band_audit_catches_skewed_bands(ranked):
    broken = ranked.withColumn("daily_class", F.lit("Easy"))
    assert {r["subject"] for r in failed(AU.audit_band_shares(broken))} == {"Difficult", "Medium", "Easy"}


def test_export_round_trip_and_order(spark, ranked, tmp_path):
    path = str(tmp_path / "export")
    write_ranked_export(ranked, path)
    write_ranked_export(ranked, path)  # a rerun replaces the export
    back = read_ranked_export(spark, path)
    assert back.exceptAll(ranked).count() == 0 and ranked.exceptAll(back).count() == 0
    keys = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        lines = open(part).read().splitlines()
        assert lines[0].split(",") == list(S.RANKED_COLUMNS)
        cols = lines[0].split(",")
        keys += [(ln.split(",")[cols.index("dep_date")], int(ln.split(",")[cols.index("daily_rank")])) for ln in lines[1:]]
    assert keys == sorted(keys)
    summary = audit_stored_export(spark, path)
    assert {r["check"] for r in summary.collect()} == {"completeness", "ranks", "band_shares", "slack"}
    assert overall_passed(summary) == (summary.where("NOT passed").count() == 0)


def test_export_requires_columns(spark, ranked, tmp_path):
    with pytest.raises(ValueError):
        write_ranked_export(ranked.drop("daily_class"), str(tmp_path / "x"))
    assert not glob.glob(str(tmp_path / "x"))


def test_export_keeps_texts_and_finds_columns_by_name(spark):
    from flightops import schema as S

    path = f"{spark.conf.get('spark.checkpoint.dir')}/faithful-export"
    texts = [" LHR", "", 'a"b, c', None]
    row = {f.name: None for f in S.RANKED_SCHEMA}
    ranked = spark.createDataFrame([tuple({**row, "company_id": t, "daily_rank": i}.values()) for i, t in enumerate(texts)], S.RANKED_SCHEMA)
    write_ranked_export(ranked, path)
    assert [r["company_id"] for r in read_ranked_export(spark, path).orderBy("daily_rank").collect()] == texts
    ranked.drop("load_factor").coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    back = read_ranked_export(spark, path)
    assert "load_factor" not in back.columns and back.schema["daily_rank"].dataType == S.RANKED_SCHEMA["daily_rank"].dataType


def test_departure_day_stands_in_for_a_missing_schedule(spark):
    from flightops.operators.features import valid_flights
    from flightops.sources.tables import conform

    legs = spark.createDataFrame([("NVX", 1, date(2026, 3, 5), "N/A"), ("NVX", 2, None, "180")],
                                 "company_id string, flight_number long, scheduled_departure_date_local date, total_seats string")
    rows = valid_flights(conform(legs, "flight_legs")).collect()
    assert [(r["flight_number"], str(r["flight_day"]), r["total_seats"]) for r in rows] == [(1, "2026-03-05", 0.0)]


def test_ranks_are_audited_by_day(spark):
    # Made-up ranks: whole, one repeated, one beyond the end, none valid, and more than one bitmap holds.
    days = {1: [3, 1, 2], 2: [1, 2, 2], 3: [1, 2, 4], 4: [None, 0, -5], 5: [*range(1, 40_001)], None: [1]}
    rows = [(d and date(2026, 3, d), r) for d, ranks in days.items() for r in ranks]
    found = AU.audit_ranks(spark.createDataFrame(rows, "dep_date date, daily_rank long").repartition(5)).collect()
    assert {r["subject"]: (r["violations"], r["passed"]) for r in found} == {
        "2026-03-01": (0, True), "2026-03-02": (1, False), "2026-03-03": (1, False), "2026-03-04": (3, False), "2026-03-05": (0, True), None: (0, True)}
