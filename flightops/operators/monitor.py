"""Watching the delay model: what drives its scores, and whether its inputs have moved."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.operators import model as M
from flightops.operators.ranking import join_daily


def risk_drivers(features: DataFrame, model: M.CalibratedModel) -> DataFrame:
    """How far each model feature of a departure pushes its log-odds of a high delay up or down.

    ``log_odds`` is the mean over the calibrated fold models. Each of them is linear before its last step, so
    a feature's push is its distance from its mean over ``features`` times a fixed factor, and
    the pushes add up to the distance from the mean log-odds. ``top_driver`` names the greatest
    push above 0, of equal ones the first in the order of the columns.
    """
    coefs = np.array(model.coefs)
    curves = np.array(model.calibrators)
    intercept, *slopes = (-(curves[:, :1] * coefs + np.c_[curves[:, 1], np.zeros((len(coefs), coefs.shape[1] - 1))])).mean(axis=0).tolist()
    factor = {c: slope / model.scales.get(c, (0.0, 1.0))[1] for c, slope in zip(model.features, slopes)}
    centre = {c: model.scales[c][0] for c in S.CONTINUOUS_FEATURES}

    names = list(S.MODEL_FEATURES)
    keep = ("company_id", "flight_number", "dep_date")
    # Scores come from the feature table itself, as everywhere else.
    scored = features.withColumn("score_raw", model.probability())
    rows = M.apply_impute(M.model_inputs(scored, (*keep, "score_raw")), {c: model.fills[c] for c in names})
    means = rows.agg(*[F.avg(c).alias(c) for c in names]).first()
    start = intercept - sum(factor[c] * centre[c] for c in centre)
    log_odds = reduce(lambda a, c: a + F.col(c) * factor[c], names, F.lit(start))
    pushes = {f"push_{c}": (F.col(c) - F.lit(means[c])) * factor[c] for c in names}
    rows = rows.withColumns({"log_odds": log_odds, **pushes})
    most = F.greatest(*pushes)
    top = F.coalesce(*[F.when((F.col(f"push_{c}") == most) & (most > 0), F.lit(c)) for c in names])
    return rows.select(*keep, *names, "score_raw", "log_odds", *pushes, top.alias("top_driver"))


def input_drift(features: DataFrame, days: int = 14) -> DataFrame:
    """Per date and model feature, the greatest gap between its distribution and that of the ``days`` days before.

    The gap is that of the shares of rows at or below a value, over all values. Rows are
    counted by date and value first; only these counts are given to the dates that compare with them.
    A missing value counts as a row that is at or below nothing.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in S.MODEL_FEATURES]))
    counts = (M.model_inputs(features, ("dep_date",)).where("dep_date is not null").select("dep_date", values.alias("v"))
              .groupBy("dep_date", "v.feature", "v.value").agg(F.count("*").alias("rows")))
    sides = counts.select(F.posexplode(F.sequence("dep_date", F.date_add("dep_date", days))).alias("after", "dep_date"), "feature", "value", "rows")
    side = lambda own: F.sum(F.when((F.col("after") == 0) == F.lit(own), F.col("rows")).otherwise(0))
    sides = sides.groupBy("dep_date", "feature", "value").agg(side(True).alias("now"), side(False).alias("before"))
    dates = counts.select("dep_date").distinct().withColumn("occurs", F.lit(True))
    sides = join_daily(sides, dates, "dep_date").where("occurs")

    whole = Window.partitionBy("dep_date", "feature")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col("value").isNotNull()
    share = lambda c: F.try_divide(F.sum(F.when(known, F.col(c)).otherwise(0)).over(upto), F.sum(c).over(whole))
    mean = lambda c: F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(F.when(known, F.col(c))))
    return (sides.withColumn("gap", F.abs(share("now") - share("before"))).groupBy("dep_date", "feature")
            .agg(F.sum("now").alias("departures"), F.sum("before").alias("earlier_departures"),
                 mean("now").alias("day_mean"), mean("before").alias("earlier_mean"), F.max("gap").alias("drift")))
