"""Day-ahead delay forecasts: each date's departures scored from the two weeks before it.

Every date has a calibrated model of its own, of the same kind as ``model``'s. Its
training rows are those of the ``DAYS`` days before, and a row's fold follows from its day. The
models of many dates are fitted together: a task reads each row once and adds it to the sums of
all the models that it trains, so neither rows nor windows are copied or gathered.

Further features can be put to trial beside the usual ones (``signals``, ``trial``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.operators import model as M
from flightops.operators.logistic import added_up, newton, row_sums
from flightops.operators.quantiles import column_quantiles
from flightops.operators.features import LEG_KEY
from flightops.operators.joins import null_safe_join
from flightops.operators.ranking import join_daily, with_bands, with_daily_rank

DAYS = 14
#: Dates whose models are fitted together, which bounds the sums that a pass returns.
TOGETHER = 64
#: An actual departure time must not decide how the rows of its own day are ordered.
KNOWN_AFTER = ("dep_delay_min", "is_high_delay")

MODELS = ("dep_date date, fills array<double>, "
          "folds array<struct<intercept: double, slopes: array<double>, a: double, b: double>>")


@dataclass(frozen=True)
class Past:
    """The training rows of one date: fill, mean and standard deviation of each feature, and label counts by fold."""

    fill: np.ndarray
    mean: np.ndarray
    sd: np.ndarray
    high: np.ndarray
    low: np.ndarray

    def design(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (np.where(np.isnan(x), self.fill, x) - self.mean) / self.sd])


def _medians(inputs: DataFrame, features: list[str]) -> dict[str, dict[int, float]]:
    """The median of each feature over the days before each date."""
    near = inputs.select(F.explode(F.sequence(F.col("day") + 1, F.col("day") + DAYS)).alias("date"), *features)
    out = {c: {} for c in features}
    for r in column_quantiles(near, features, [0.5], ["date"]).collect() if features else ():
        out[features[r["column"]]][r["date"]] = r["value"]
    return out


def pasts(inputs: DataFrame, names: tuple[str, ...] = S.MODEL_FEATURES) -> dict[int, Past]:
    """The past of each date that has rows, if all its folds hold both labels. Dates are days from 1970-01-01.

    One row a date reaches the driver, and windows are put together from these.
    """
    some = [c for c in names if c not in S.BINARY_FEATURES]
    moments = [f(c).alias(f"{k}_{c}") for c in some for k, f in (("n", F.count), ("m", F.avg), ("v", F.var_pop))]
    daily = {r["day"]: r for r in inputs.groupBy("day").agg(F.count("*").alias("rows"), F.sum("label").alias("high"), *moments).collect()}
    # Only features with missing values need a fill value.
    medians = _medians(inputs, [c for c in some if any(r[f"n_{c}"] < r["rows"] for r in daily.values())])
    out = {}
    for date in daily:
        before = [daily[d] for d in range(date - DAYS, date) if d in daily]
        high, low = np.zeros(M.N_FOLDS), np.zeros(M.N_FOLDS)
        for r in before:
            high[r["day"] % M.N_FOLDS] += r["high"]
            low[r["day"] % M.N_FOLDS] += r["rows"] - r["high"]
        if min(*high, *low) == 0:
            continue
        fill, mean, sd = (np.full(len(names), v, float) for v in (0, 0, 1))
        for i, c in enumerate(names):
            if c not in some:
                continue
            n, m, v = (np.array([r[f"{k}_{c}"] or 0.0 for r in before], float) for k in "nmv")
            held = max(n.sum(), 1.0)
            centre = (n * m).sum() / held
            fill[i] = medians.get(c, {}).get(date) or 0.0
            mean[i], sd[i] = M.pooled_scale(high.sum() + low.sum(), n.sum(), centre, (n * (v + (m - centre) ** 2)).sum() / held, fill[i])
        out[date] = Past(fill, mean, sd, high, low)
    return out


Trains = Callable[[int, int, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def _sums(inputs: DataFrame, names: tuple[str, ...], trains: Trains, now: dict[int, np.ndarray]) -> dict[int, tuple]:
    """Sums of all models at the coefficients ``now``; ``trains`` gives the models that rows of a day train for a date."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for rows in batches:
            x, y, days = rows[list(names)].to_numpy(float), rows["label"].to_numpy(float), rows["day"].to_numpy()
            for day in np.unique(days).tolist():
                mine = days == day
                for date in range(day + 1, day + DAYS + 1):
                    for key, design, target in trains(date, day, x[mine], y[mine]):
                        if key in now:
                            total[key] = total.get(key, 0.0) + row_sums(design, target, np.ones(len(target)), now[key])
        yield pd.DataFrame([(k, i, v) for k, a in total.items() for i, v in enumerate(a.tolist())], columns=["model", "term", "value"])

    return added_up(inputs.mapInPandas(reduce, "model int, term int, value double"), len(next(iter(now.values()))))


def _fit(inputs: DataFrame, past: dict[int, Past], names: tuple[str, ...]) -> Iterator[tuple]:
    """Rows of ``MODELS``, with the scaling of features worked into the coefficients."""
    k = M.N_FOLDS
    pairs = [(date, fold) for date in past for fold in range(k)]

    def others(date, day, x, y):
        if date in past:
            design = past[date].design(x)
            for fold in range(k):
                if fold != day % k:
                    yield date * k + fold, design, y

    start = {}
    for date, fold in pairs:
        high, low = (np.delete(n, fold).sum() for n in (past[date].high, past[date].low))
        start[date * k + fold] = np.r_[np.log((high + 0.5) / (low + 0.5)), np.zeros(len(names))]
    models = newton(lambda now: _sums(inputs, names, others, now), start, np.r_[0.0, np.ones(len(names))])

    def held_out(date, day, x, y):
        if date in past:
            fold = day % k
            high, low = past[date].high[fold], past[date].low[fold]
            margin = past[date].design(x) @ models[date * k + fold]
            yield date * k + fold, np.column_stack([np.ones(len(x)), margin]), np.where(y == 1, (high + 1) / (high + 2), 1 / (low + 2))

    start = {date * k + fold: np.array([np.log((past[date].high[fold] + 1) / (past[date].low[fold] + 1)), 0.0]) for date, fold in pairs}
    curves = newton(lambda now: _sums(inputs, names, held_out, now), start, np.zeros(2))
    for date, p in past.items():
        folds = []
        for fold in range(k):
            intercept, *slopes = models[date * k + fold]
            slopes = np.array(slopes) / p.sd
            b, a = curves[date * k + fold]
            folds.append((float(intercept - slopes @ p.mean), slopes.tolist(), float(a), float(b)))
        yield np.datetime64(date, "D").item(), p.fill.tolist(), folds


def _probability(names: tuple[str, ...]) -> Column:
    """The mean of the calibrated fold probabilities, from the features and the model of the row's date."""
    x = F.array(*[F.coalesce(F.col(f"x.{c}"), F.col("fills")[i]) for i, c in enumerate(names)])

    def one(fold: Column) -> Column:
        margin = F.aggregate(F.zip_with(fold["slopes"], x, lambda a, b: a * b), fold["intercept"], lambda a, b: a + b)
        return 1 / (1 + F.exp(-(fold["a"] * margin + fold["b"])))

    return F.aggregate(F.transform("folds", one), F.lit(0.0), lambda a, b: a + b) / M.N_FOLDS


def day_ahead_scores(features: DataFrame, further: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows with ``score_raw``, the chance of a high delay as forecast before the day began.

    ``further`` names continuous columns that the models take as features too. One without any
    value in the days before a date has no effect on that date's scores.

    ``features`` is read in several passes and should be a stored table. Dates without both
    labels in every fold of the days before have no forecast, and their rows are left out.
    """
    spark = features.sparkSession
    names = (*S.MODEL_FEATURES, *further)
    features = features.withColumns({c: F.col(c).cast("double") for c in further})
    inputs = M.model_inputs(features, ("dep_date", *further)).where("dep_date is not null").withColumn("day", F.unix_date("dep_date")).drop("dep_date")
    inputs = inputs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        past, models = pasts(inputs, names), []
        dates = sorted(past)
        for at in range(0, len(dates), TOGETHER):
            some = dates[at : at + TOGETHER]
            models += _fit(inputs.where(F.col("day").between(some[0] - DAYS, some[-1] - 1)), {d: past[d] for d in some}, names)
    finally:
        inputs.unpersist()
    known = spark.createDataFrame(models, MODELS).withColumn("forecast", F.lit(True))
    # The model's input rules hold for the rows to be scored too.
    row = M.model_inputs(features.select(F.struct(*features.columns).alias("row"), "dep_date", *names, S.LABEL), ("row", "dep_date", *further))
    row = row.select("row", "dep_date", F.struct(*names).alias("x"))
    return join_daily(row, known, "dep_date").where("forecast").select("row.*", _probability(names).alias("score_raw"))


def triage(scored: DataFrame, lo: float = 0.2, hi: float = 0.7, short_turn: float = 15, many_transfers: float = 0.3) -> DataFrame:
    """The day's briefing: ranks, bands with the riskiest as Difficult, and what the playbook does about them.

    ``scored`` is read in several passes and should be a stored table.
    """
    ranked = with_daily_rank(scored.drop(*KNOWN_AFTER))
    banded = with_bands(ranked, "score_raw", lo, hi, by="dep_date", difficult="high")
    difficult = F.col("daily_class") == "Difficult"
    return banded.select(
        "company_id", "flight_number", "scheduled_departure_station_code", "scheduled_arrival_station_code", "dep_date", "dep_hour",
        "sched_turn_slack", "transfer_bag_ratio", "load_factor", "ssr_rate", "score_raw", "daily_rank", "daily_class",
        (difficult & (F.col("sched_turn_slack") < short_turn)).alias("pad_turn"),
        (difficult & (F.col("transfer_bag_ratio") > many_transfers)).alias("bag_runners"))


def difficult_routes(briefing: DataFrame, short_turn: float = 15, many_transfers: float = 0.4) -> DataFrame:
    """Per route, how often and on how many days departures are Difficult, and how many of these have a short turn or many transfer bags."""
    difficult = F.col("daily_class") == "Difficult"
    share = lambda test: F.try_divide(F.count_if(difficult & test), F.count_if(difficult))
    return briefing.groupBy("scheduled_departure_station_code", "scheduled_arrival_station_code").agg(
        F.count("*").alias("departures"), F.countDistinct("dep_date").alias("days"),
        F.count_if(difficult).alias("difficult"), F.countDistinct(F.when(difficult, F.col("dep_date"))).alias("difficult_days"),
        (F.count_if(difficult) / F.count("*")).alias("difficult_share"),
        share(F.col("sched_turn_slack") < short_turn).alias("short_turn_share"),
        share(F.col("transfer_bag_ratio") > many_transfers).alias("heavy_transfer_share"))


def roc_areas(scored: DataFrame, parts: int = 4096) -> DataFrame:
    """Per date, the share of pairs of a high-delay and another row in which the former scores higher; ties count half.

    Rows are first counted by score. Counts below a score are summed over parts of the range
    from 0 to 1 and then within a part, so no task needs all scores of a date.
    """
    high = F.coalesce(F.col(S.LABEL), F.lit(False))
    counts = scored.groupBy("dep_date", "score_raw").agg(F.count_if(high).alias("high"), F.count_if(~high).alias("low"))
    counts = counts.withColumn("part", F.floor(F.col("score_raw") * parts))
    before = Window.partitionBy("dep_date").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.groupBy("dep_date", "part").agg(F.sum("low").alias("low")).select("dep_date", "part", F.coalesce(F.sum("low").over(before), F.lit(0)).alias("below"))
    within = Window.partitionBy("dep_date", "part").orderBy("score_raw").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("high") * (F.col("below") + F.coalesce(F.sum("low").over(within), F.lit(0)) + F.col("low") / 2)
    return (counts.join(below, ["dep_date", "part"]).select("dep_date", "high", "low", won.alias("won")).groupBy("dep_date")
            .agg(F.try_divide(F.sum("won"), F.sum("high").cast("double") * F.sum("low")).alias("roc_auc")))


def backtest(features: DataFrame, scored: DataFrame) -> DataFrame:
    """Per date of ``features``, how good its forecasts in ``scored`` were; null where there were none."""
    high = F.coalesce(F.col(S.LABEL), F.lit(False))
    daily = features.groupBy("dep_date").agg(F.count("*").alias("departures"), F.count_if(high).alias("high_delays"))
    past = (daily.select(F.explode(F.sequence(F.date_add("dep_date", 1), F.date_add("dep_date", DAYS))).alias("dep_date"), "departures")
            .groupBy("dep_date").agg(F.sum("departures").alias("training_rows")))
    error = F.col("score_raw") - high.cast("double")
    quality = scored.groupBy("dep_date").agg(F.avg("score_raw").alias("mean_score"), F.avg(error * error).alias("brier"))
    return (daily.join(past, "dep_date", "left").join(quality, "dep_date", "left").join(roc_areas(scored), "dep_date", "left")
            .select("dep_date", "departures", "high_delays", F.coalesce("training_rows", F.lit(0)).alias("training_rows"), "mean_score", "brier", "roc_auc"))


#: Features on trial: others due around the same time, and the flight's own recent delays.
SIGNALS = ("due_nearby", "late_record")


def late_records(history: DataFrame, late: float = 15) -> DataFrame:
    """Per carrier, flight number and date, the share of the flight's departures in the ``DAYS`` days before that were late.

    Dates without such departures have no row. History is counted by flight and day before the days are spread.
    """
    known = history.where("dep_delay is not null and fl_date is not null")
    daily = known.groupBy(F.col("mkt_unique_carrier").alias("company_id"), F.col("flight_num").cast("bigint").alias("flight_number"), "fl_date").agg(
        F.count("*").alias("flown"), F.count_if(F.col("dep_delay") >= late).alias("late"))
    dates = F.explode(F.sequence(F.date_add("fl_date", 1), F.date_add("fl_date", DAYS))).alias("dep_date")
    return (daily.select("company_id", "flight_number", dates, "flown", "late").groupBy("company_id", "flight_number", "dep_date")
            .agg((F.sum("late") / F.sum("flown")).alias("late_record")))


def with_signals(features: DataFrame, crowding: DataFrame, history: DataFrame) -> DataFrame:
    """Feature rows, which carry their ``sched_ts``, with the columns ``SIGNALS``.

    ``crowding`` has a row for each departure, with ``due_nearby``. Null keys match in it, but name no flight in ``history``.
    """
    crowded = null_safe_join(features, crowding.select(*LEG_KEY, "due_nearby"), list(LEG_KEY))
    return crowded.join(late_records(history), ["company_id", "flight_number", "dep_date"], "left").select(*features.columns, *SIGNALS)


def trial(features: DataFrame, usual: DataFrame, new: DataFrame) -> DataFrame:
    """Per date, how good the usual forecasts and those with ``SIGNALS`` were; null where there were none."""
    known = features.groupBy("dep_date").agg(F.count("late_record").alias("with_record"))
    before = backtest(features, usual).select("dep_date", "departures", "brier", "roc_auc")
    after = backtest(features, new).select("dep_date", F.col("brier").alias("new_brier"), F.col("roc_auc").alias("new_roc_auc"))
    return before.join(known, "dep_date").join(after, "dep_date").select("dep_date", "departures", "with_record", "brier", "roc_auc", "new_brier", "new_roc_auc")
