"""Plan properties that matter at scale: no Python UDF, no single-task window, pruned scans."""

import pytest
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.operators import features as FE
from flightops.operators import model as M
from flightops.operators.ranking import score_and_rank, with_bands, with_daily_zscore
from flightops.plans import departure_risk, jobs


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_level_windows_are_partitioned(spark, small_dir):
    feats = jobs.flight_day_features(spark, small_dir)
    # A made-up score for the plan check.
    scored = feats.withColumn("score_raw", (F.col("flight_number") % 97) / 97.0)
    keep = tuple(c for c in feats.columns if c not in S.MODEL_FEATURES and c != S.LABEL)
    for df in (score_and_rank(scored), FE.tightest_turns(feats), M.with_folds(M.model_inputs(feats, keep))):
        plan = executed(df)
        assert "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_scans_are_pruned_and_filtered(spark, small_dir):
    plan = jobs.flight_day_features(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "record_locator" not in plan  # booking and remark ids are never read
    assert "PushedFilters: [IsNotNull(scheduled_departure_date_local)]" in plan


def test_spread_scans_keep_column_pruning(spark):
    from conftest import DATA_ROOT

    plan = executed(jobs.flight_day_features(spark, f"{DATA_ROOT}/sf0.1"))
    assert "bag_tag_unique_number" not in plan and "record_locator" not in plan


def test_rows_of_a_day_stay_where_they_are(spark):
    # Made-up scores.
    df = spark.range(100).selectExpr("date_add(date'2026-01-01', int(id % 3)) dep_date", "id / 100 score_raw")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for out in (with_daily_zscore(df), with_bands(df, by="dep_date")):
            plan = executed(out)
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
            assert out.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_run_that_stops_leaves_the_one_before_whole(spark, small_dir, tmp_path, monkeypatch):
    out = str(tmp_path)
    assert departure_risk.latest_run(spark, out) is None
    first = departure_risk.run_departure_risk(spark, small_dir, out)
    ranked = first.ranked.count()

    def stop(*_):
        raise RuntimeError("stopped between two writes")

    monkeypatch.setattr(departure_risk.M, "save_model", stop)
    with pytest.raises(RuntimeError, match="between two writes"):
        departure_risk.run_departure_risk(spark, small_dir, out, lo=0.3)
    monkeypatch.undo()
    assert departure_risk.latest_run(spark, out) == first.out_dir
    assert departure_risk.overall_passed(departure_risk.audit_stored_export(spark, f"{first.out_dir}/ranked"))
    assert M.load_model(spark, f"{first.out_dir}/model").features == list(S.MODEL_FEATURES)
    assert spark.read.parquet(f"{first.out_dir}/eda_metrics").count() == 1
    second = departure_risk.run_departure_risk(spark, small_dir, out)
    assert departure_risk.latest_run(spark, out) == second.out_dir != first.out_dir and second.ranked.count() == ranked
