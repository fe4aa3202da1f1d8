"""Z-scores, ranks, bands and the daily briefing on the hand-worked case."""

import datetime

import pytest
from pyspark.sql import functions as F

from flightops.operators import ranking as R
from flightops.operators.audit import audit_band_shares

ROWS = [  # day, score, slack
    (1, 0.9, 0.0), (1, 0.5, 5.0), (1, 0.5, 10.0), (1, 0.1, 0.0), (2, 0.3, 0.0),
]


def worked(spark):
    return spark.createDataFrame(
        [("UA", 100 + i, datetime.date(2025, 8, d), s, sl, 0.0) for i, (d, s, sl) in enumerate(ROWS)],
        "company_id string, flight_number bigint, dep_date date, score_raw double, sched_turn_slack double, "
        "transfer_bag_ratio double",
    )


def test_zscore_rank_and_bands(spark):
    df = R.with_bands(R.with_daily_rank(R.with_daily_zscore(worked(spark))))
    got = {r["flight_number"]: r for r in df.collect()}
    z = [got[100 + i]["score_z"] for i in range(5)]
    assert z == pytest.approx([1.224745, 0.0, 0.0, -1.224745, 0.0], abs=1e-6)
    assert [got[100 + i]["daily_rank"] for i in range(5)] == [1, 2, 3, 4, 1]
    assert [got[100 + i]["daily_class"] for i in range(5)] == ["Easy", "Medium", "Medium", "Difficult", "Medium"]
    cuts = R.band_cuts(worked(spark)).first()
    assert (cuts["q_lo"], cuts["q_hi"]) == pytest.approx((0.26, 0.5))


def test_band_share_audit_fails_on_worked_case(spark):
    banded = R.with_bands(worked(spark))
    rows = {r["subject"]: r for r in audit_band_shares(banded).collect()}
    assert not rows["Medium"]["passed"] and not rows["Easy"]["passed"] and rows["Difficult"]["passed"]


def test_band_shares_list_absent_bands(spark):
    df = worked(spark).withColumn("daily_class", F.lit("Medium"))
    rows = {r["daily_class"]: (r["flights"], r["share"]) for r in R.band_shares(df).collect()}
    assert rows == {"Difficult": (0, 0.0), "Medium": (5, 1.0), "Easy": (0, 0.0)}


def test_band_options(spark):
    high = {r["flight_number"]: r["daily_class"] for r in R.with_bands(worked(spark), difficult="high").collect()}
    assert high[100] == "Difficult" and high[103] == "Easy"
    by_day = {r["flight_number"]: r["daily_class"] for r in R.with_bands(worked(spark), by="dep_date").collect()}
    assert by_day[104] == "Medium"  # a one-row day has equal cuts


@pytest.mark.parametrize("rows, easy", [(11, 3), (101, 30)])
def test_high_risk_cuts_leave_the_score_they_fall_on_in_the_middle(spark, rows, easy):
    days = [datetime.date(2025, 8, 1), datetime.date(2025, 8, 2)]
    df = spark.createDataFrame([(day, i / 128) for day in days for i in range(rows)], "dep_date date, score_raw double")
    by_day = R.with_bands(df, by="dep_date", difficult="high").groupBy("dep_date").pivot("daily_class").count().collect()
    assert [r["Easy"] for r in by_day] == [easy, easy]
    whole = R.with_bands(df.filter(F.col("dep_date") == days[0]), difficult="high")
    assert whole.filter("daily_class = 'Easy'").count() == easy


def test_quantiles_are_checked(spark):
    with pytest.raises(ValueError):
        R.with_bands(worked(spark), lo=0.7, hi=0.7)
    with pytest.raises(ValueError):
        R.check_quantiles(0.0, 0.5)
    assert R.check_quantiles(0.7, 0.2) == (0.2, 0.7)


def test_ranks_over_many_ranges_equal_window_ranks(spark):
    from pyspark.sql import Window

    from flightops.operators.order_stats import rank_within

    # One group holds nearly all rows, and one has no key.
    group = F.when(F.col("id") % 50 == 0, F.lit(None)).when(F.col("id") % 50 == 1, 1).otherwise(2)
    df = spark.range(0, 3000, 1, 8).select(group.alias("g"), ((F.col("id") * 7919) % 1000).alias("v"), "id")
    order = [F.col("v").desc(), F.col("id").asc()]
    want = sorted(df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect(), key=lambda r: r["id"])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        assert sorted(rank_within(df, ["g"], order, "r").collect(), key=lambda r: r["id"]) == want
        tied = rank_within(df, ["g"], [(F.col("v") * 0).asc()], "r").filter("g = 2").select("r").collect()
    finally:
        spark.conf.unset(coalesce)
    assert sorted(r["r"] for r in tied) == list(range(1, len(tied) + 1))
    assert rank_within(df.limit(0), ["g"], order, "r").count() == 0


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from flightops.operators.order_stats import exact_quantiles

    vals = [float((i * 37) % 101) for i in range(997)]
    df = spark.createDataFrame([(v, i % 2) for i, v in enumerate(vals)], "x double, g int")
    got = exact_quantiles(df, "x", [0.2, 0.5, 0.95]).first()
    per = {r["g"]: r for r in exact_quantiles(df, "x", [0.3], ["g"]).collect()}
    assert [got["q0"], got["q1"], got["q2"]] == pytest.approx(np.quantile(vals, [0.2, 0.5, 0.95]).tolist())
    for g in (0, 1):
        assert per[g]["q0"] == pytest.approx(np.quantile([v for i, v in enumerate(vals) if i % 2 == g], 0.3))
    assert tuple(exact_quantiles(df.limit(0), "x", [0.5, 0.9]).first()) == (None, None)
