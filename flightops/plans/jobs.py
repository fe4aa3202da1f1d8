"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet``. The jobs compose
the operators of ``flightops.operators``; none collects rows to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.functions.clock import clock_minutes as clock_minutes_of
from flightops.functions.indicator import indicator
from flightops.functions.times import day_key as day_of_column
from flightops.functions.times import to_time
from flightops.operators import bundle, conform, forecast, model, monitor, requests, smooth, station, stats
from flightops.operators import features as FE
from flightops.operators import sql_features as Q
from flightops.operators.order_stats import with_global_position
from flightops.operators.ranking import delivered_order
from flightops.plans.departure_risk import importance_table, run_departure_risk
from flightops.session import output_dir, shared_dir
from flightops.sources.tables import load_inputs, read_raw
from flightops.sources.tables import pad_columns as pad_table
from flightops.streaming.rollups import run_delay_board, run_passenger_rollup

LOG = logging.getLogger("flightops")


def _inputs(spark, data_dir, *tables):
    return load_inputs(spark, data_dir, tables=tables or S.INPUT_TABLES, required=tables or S.INPUT_TABLES)


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir, "flight_legs").flights


# ---------------------------------------------------------------- row-level rules

def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and actual departure texts with their parsed times."""
    raw = read_raw(spark, data_dir, "flight_legs")
    types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        "scheduled_departure_datetime_local",
        to_time(F.col("scheduled_departure_datetime_local"), types["scheduled_departure_datetime_local"])
        .alias("scheduled_ts"),
        "actual_departure_datetime_local",
        to_time(F.col("actual_departure_datetime_local"), types["actual_departure_datetime_local"])
        .alias("actual_ts"),
    )


def conformed_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """flight_legs as the load conforms it: names normalised, expected columns padded, times parsed."""
    return _flights(spark, data_dir)


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each schedule text with its calendar day (UTC for zoned texts)."""
    raw = read_raw(spark, data_dir, "flight_legs")
    c = "scheduled_departure_datetime_local"
    return raw.select(c, day_of_column(F.col(c), raw.schema[c].dataType).alias("day"))


def coerce_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four booking indicators of every booking row as numbers."""
    b = _inputs(spark, data_dir, "pnr_bookings").bookings
    types = {f.name: f.dataType for f in b.schema.fields}
    pairs = (("basic_economy", "basic_economy_flag"), ("child", "is_child"),
             ("lap_child", "lap_child"), ("stroller", "stroller_flag"))
    return b.select(*[indicator(F.col(src), types[src]).alias(name) for name, src in pairs])


# ---------------------------------------------------------------- flights

def valid_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures with a parseable schedule, with parsed times and flight day."""
    return FE.valid_flights(_flights(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure date, hour and Monday-based weekday of every valid departure."""
    v = FE.with_calendar(FE.valid_flights(_flights(spark, data_dir)))
    return v.select("company_id", "flight_number", "sched_ts", "dep_date", "dep_hour", "dow")


def turn_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled turn, minimum turn, their slack and the tight-turn flag per departure."""
    v = FE.with_turn_slack(FE.valid_flights(_flights(spark, data_dir)))
    return v.select("company_id", "flight_number", F.col("flight_day").alias("dep_date"),
                    "turn_sched", "turn_min", "sched_turn_slack", "tight_turn")


def departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed delay in minutes and the 15-minute high-delay flag per departure."""
    v = FE.with_departure_delay(FE.valid_flights(_flights(spark, data_dir)))
    return v.select("company_id", "flight_number", F.col("flight_day").alias("dep_date"),
                    "dep_delay_min", "is_high_delay")


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many other departures of the station were due around each one, and how many overdue ones waited."""
    return station.congestion(_flights(spark, data_dir))


def turn_crew_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnaround crews for every turn, as few as each station and date needs."""
    return station.crew_roster(_flights(spark, data_dir))


# ---------------------------------------------------------------- rollups and joins

def passenger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger count and indicator sums per flight-day."""
    return FE.passenger_rollup(_inputs(spark, data_dir, "pnr_bookings").bookings)


def bag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and transfer bags per flight-day."""
    return FE.bag_rollup(_inputs(spark, data_dir, "bag_tags").bags)


def late_created_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings created after their departure day, per flight-day."""
    return FE.late_created_bookings(_inputs(spark, data_dir, "pnr_bookings").bookings)


def booking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flight-day keys with bookings."""
    return FE.booking_days(_inputs(spark, data_dir, "pnr_bookings").bookings)


def remark_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remarks given the booking days of their designator."""
    inp = _inputs(spark, data_dir, "pnr_remarks", "pnr_bookings")
    return FE.remark_day_backfill(inp.remarks, inp.bookings)


def remark_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Special service requests per flight-day, days borrowed from bookings."""
    inp = _inputs(spark, data_dir, "pnr_remarks", "pnr_bookings")
    return FE.remark_rollup(inp.remarks, inp.bookings)


def ssr_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Special service requests per flight-day and standard code."""
    inp = _inputs(spark, data_dir, "pnr_remarks", "pnr_bookings")
    return requests.code_mix(inp.remarks, inp.bookings, read_raw(spark, data_dir, "ssr_codes"))


def assistance_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bookings of each departure that asked for special services, with what they asked for."""
    inp = _inputs(spark, data_dir, "pnr_remarks", "pnr_bookings")
    return requests.assistance_manifest(inp.remarks, inp.bookings, read_raw(spark, data_dir, "ssr_codes"))


def airport_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One airport row per station code, the first in file order, with its flag."""
    return FE.airport_flags(_inputs(spark, data_dir, "airport_codes").airports)


def international_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The international flag of every airport row."""
    a = _inputs(spark, data_dir, "airport_codes").airports
    return a.select("source_line", "station_code", FE.international(a).alias("is_international"))


def airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid departures with the international flag of their arrival station."""
    return FE.airport_lookup(_inputs(spark, data_dir, "flight_legs", "airport_codes"))


def flight_rollup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid departures left-joined to the passenger, remark and bag rollups."""
    return FE.flight_rollup_join(_inputs(spark, data_dir, "flight_legs", "pnr_bookings", "pnr_remarks", "bag_tags"))


def default_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rollup counts with missing values as 0, rounded half to even."""
    j = FE.with_default_counts(FE.joined_flights(_inputs(spark, data_dir)))
    return j.select("company_id", "flight_number", F.col("flight_day").alias("dep_date"),
                    *S.COUNT_COLUMNS, "is_international")


def safe_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six per-departure ratios."""
    j = FE.with_ratios(FE.with_default_counts(FE.joined_flights(_inputs(spark, data_dir))))
    return j.select("company_id", "flight_number", F.col("flight_day").alias("dep_date"),
                    "load_factor", "pct_basic_econ", "pct_children", "stroller_rate",
                    "ssr_rate", "transfer_bag_ratio")


def flight_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-column feature table of a data folder."""
    return FE.flight_day_features(_inputs(spark, data_dir))


def tightest_turns_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the five departures with the tightest turn and how full they are."""
    inp = load_inputs(spark, data_dir, tables=("flight_legs", "pnr_bookings"), required=("flight_legs", "pnr_bookings"))
    return FE.tightest_turns(FE.flight_day_features(inp))


# ---------------------------------------------------------------- statistics

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.flight_day_features(_inputs(spark, data_dir))


def materialized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table built once and checkpointed, for jobs that read it in several passes.

    The checkpoint sits in the shared checkpoint folder, so the passes (and
    an executor lost between them) re-read it instead of rebuilding it.
    """
    shared_dir(spark)
    return _features(spark, data_dir).checkpoint(eager=True)


def delay_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay, high-delay share and mean transfer-bag ratio."""
    return stats.delay_means(_features(spark, data_dir))


def tight_turn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures whose scheduled turn is no longer than the minimum."""
    return stats.tight_turn_count(_features(spark, data_dir))


def tight_turns_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tight turns per departure date."""
    return stats.tight_turns_by_day(_features(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and 95th percentile of load factor."""
    return stats.load_summary(materialized_features(spark, data_dir))


def approx_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-factor mean with one-pass approximate median and 95th percentile."""
    return stats.load_summary(materialized_features(spark, data_dir), approx=True)


def load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of load factor with delay and with the high-delay label."""
    return stats.load_correlation(_features(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin histogram of departure delay."""
    return stats.delay_histogram(materialized_features(spark, data_dir))


def ratio_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of the transfer-bag ratio per delay class."""
    return stats.ratio_density_by_class(materialized_features(spark, data_dir))


def load_delay_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOWESS curve of delay against load factor."""
    return smooth.load_delay_smooth(materialized_features(spark, data_dir))


def logit_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic effect of the SSR rate on high delay, with its Wald test."""
    return stats.logit_effect(materialized_features(spark, data_dir))


def eda_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All descriptive statistics as one record, written as the run summary."""
    out = stats.eda_metrics(materialized_features(spark, data_dir))
    path = output_dir(spark, "eda_metrics", data_dir)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with its 1-based delivered position (carrier, date, number)."""
    pos = with_global_position(_features(spark, data_dir), delivered_order(), "position")
    return pos.select(*S.FEATURE_COLUMNS, (F.col("position") + 1).alias("position"))


# ---------------------------------------------------------------- model

def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine model features and the label of every feature row."""
    return model.model_inputs(_features(spark, data_dir))


def _fill_rows(spark, fills):
    return spark.createDataFrame([(k, v) for k, v in fills.items()], "feature string, fill_value double")


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fill values of the continuous features and the mode of the binary one."""
    return _fill_rows(spark, model.fit_preprocessing(model.model_inputs(materialized_features(spark, data_dir))).fills)


def approx_impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values with one-pass approximate medians (mode stays exact)."""
    return _fill_rows(spark, model.fit_preprocessing(model.model_inputs(materialized_features(spark, data_dir)), approx=True).fills)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre (mean) and scale (population sd, 1 when 0) of each continuous feature after imputation."""
    prep = model.fit_preprocessing(model.model_inputs(materialized_features(spark, data_dir)))
    return spark.createDataFrame([(c, m, s) for c, (m, s) in prep.scales.items()],
                                 "feature string, center double, scale double")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five label-balanced folds from a seeded shuffle (seed 17)."""
    feats = materialized_features(spark, data_dir)
    keep = tuple(c for c in feats.columns if c not in S.MODEL_FEATURES and c != S.LABEL)
    folded = model.with_folds(model.model_inputs(feats, keep), "label", model.DEFAULT_SEED)
    return folded.select("company_id", "flight_number", "dep_date", "label", "fold")


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic model fitted on all preprocessed feature rows."""
    beta, _ = model.fit_full_logistic(materialized_features(spark, data_dir))
    return spark.createDataFrame(list(zip(model.term_names(), map(float, beta))), "term string, coefficient double")


def calibrated_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained calibrated model, as its parameter table."""
    m = model.train_calibrated_model(materialized_features(spark, data_dir))
    return spark.createDataFrame(m.to_rows(), model.MODEL_TABLE_SCHEMA)


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay probability of every departure from the calibrated model."""
    feats = materialized_features(spark, data_dir)
    m = model.train_calibrated_model(feats)
    return m.score(feats, keep=("company_id", "flight_number", "dep_date"))


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature pushes every departure's delay risk up or down."""
    feats = materialized_features(spark, data_dir)
    return monitor.risk_drivers(feats, model.train_calibrated_model(feats))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each date's model features have moved from the two weeks before it."""
    return monitor.input_drift(_features(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """|mean fold coefficient| per feature, written ordered by importance."""
    m = model.train_calibrated_model(materialized_features(spark, data_dir))
    table = importance_table(spark, m).orderBy(F.col("abs_coef").desc_nulls_last())
    path = output_dir(spark, "feature_importance", data_dir)
    table.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return table


def model_save_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save the model as a table, reload it and score the feature rows with it."""
    path = output_dir(spark, "model", data_dir)
    model.save_model(spark, model.train_calibrated_model(materialized_features(spark, data_dir)), path)
    reloaded = model.load_model(spark, path)
    return reloaded.score(_features(spark, data_dir), keep=("company_id", "flight_number", "dep_date"))


# ---------------------------------------------------------------- day-ahead forecasts

def _forecasts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The feature table, and those of its rows that have a forecast; both stored."""
    feats = materialized_features(spark, data_dir)
    return feats, forecast.day_ahead_scores(feats).checkpoint(eager=True)


def next_day_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's briefing, from forecasts made before it began; written in order of date and rank."""
    path = output_dir(spark, "next_day_triage", data_dir)
    briefing = forecast.triage(_forecasts(spark, data_dir)[1])
    briefing.orderBy("dep_date", "daily_rank").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def difficult_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with the number and share of their departures that the briefings call Difficult."""
    return forecast.difficult_routes(forecast.triage(_forecasts(spark, data_dir)[1]))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and calibration of the day-ahead forecasts per departure date."""
    return forecast.backtest(*_forecasts(spark, data_dir))


def signal_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead forecasts with and without airport congestion and each flight's delay record, compared per date."""
    shared_dir(spark)
    inputs = _inputs(spark, data_dir)
    feats = FE.flight_day_features(inputs, (S.SCHEDULE_COLUMN,)).withColumnRenamed(S.SCHEDULE_COLUMN, "sched_ts")
    feats = forecast.with_signals(feats, station.congestion(inputs.flights), read_raw(spark, data_dir, "ontime_history")).checkpoint(eager=True)
    usual, new = (forecast.day_ahead_scores(feats, further).checkpoint(eager=True) for further in ((), forecast.SIGNALS))
    return forecast.trial(feats, usual, new)


# ---------------------------------------------------------------- the whole run

def departure_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables to an audited, ranked export; returns the ranked rows."""
    return run_departure_risk(spark, data_dir, output_dir(spark, "departure_risk_run", data_dir)).ranked


def features_from_partial_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table from flight_legs alone, the other inputs counting as empty."""
    inp = load_inputs(spark, data_dir, tables=("flight_legs",), required=("flight_legs",))
    LOG.info("absent input tables, counted as empty: %s", ", ".join(inp.absent))
    return FE.flight_day_features(inp)


# ---------------------------------------------------------------- conformance reports

_ALL_TABLES = (*S.INPUT_TABLES, "ontime_history")


def _raw_frames(spark, data_dir, names):
    return {n: df for n in names if (df := read_raw(spark, data_dir, n)) is not None}


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised name of every column of the six tables."""
    return conform.header_report(spark, _raw_frames(spark, data_dir, _ALL_TABLES))


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type vote of every text column of the six tables."""
    return conform.type_vote_report(spark, _raw_frames(spark, data_dir, _ALL_TABLES))


def pad_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """pnr_remarks with absent expected key columns added as typed nulls."""
    padded, present, missing = pad_table(read_raw(spark, data_dir, "pnr_remarks"), S.EXPECTED_KEYS)
    LOG.info("pnr_remarks expected columns present %s, missing %s", present, missing)
    return padded


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column chosen for each logical input field."""
    return conform.alias_report(spark, _raw_frames(spark, data_dir, S.INPUT_TABLES))


def elect_day_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day column elected for each fact table and the rows it dates."""
    return conform.day_column_report(spark, _raw_frames(spark, data_dir, S.INPUT_TABLES[:4]))


def schema_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent tables and missing expected columns."""
    frames = _raw_frames(spark, data_dir, S.INPUT_TABLES)
    return conform.schema_gap_report(spark, frames, [n for n in S.INPUT_TABLES if n not in frames])


def bundle_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and missing key columns of each of the five loaded tables."""
    inp = load_inputs(spark, data_dir)
    frames = {"flight_legs": inp.flights, **{n: inp.raw[n] for n in S.INPUT_TABLES[1:]}}
    return conform.bundle_report(frames)


def resent_leg_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures re-sent with a different actual time, with every version and its copies."""
    return FE.resent_leg_versions(_flights(spark, data_dir))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirt in each raw input table: repeats, null designators and days, unparseable schedules."""
    return conform.input_quality(_raw_frames(spark, data_dir, S.INPUT_TABLES))


# ---------------------------------------------------------------- SQL definition

def sql_passenger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sql_passenger_rollup(read_raw(spark, data_dir, "pnr_bookings"))


def sql_remark_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sql_remark_rollup(read_raw(spark, data_dir, "pnr_remarks"))


def sql_bag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sql_bag_rollup(read_raw(spark, data_dir, "bag_tags"))


def sql_airport_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sql_airport_flags(read_raw(spark, data_dir, "airport_codes"))


def sql_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sql_feature_table(_inputs(spark, data_dir))


def feature_definition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.definition_diff(_inputs(spark, data_dir))


# ---------------------------------------------------------------- generic delay tables

def clock_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and actual clock texts of the on-time extract with their minutes."""
    o = read_raw(spark, data_dir, "ontime_history")
    return o.select("crs_dep_time", clock_minutes_of(F.col("crs_dep_time")).alias("crs_dep_minutes"),
                    "dep_time", clock_minutes_of(F.col("dep_time")).alias("dep_minutes"))


def threshold_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 delay label of every on-time row."""
    labelled, src = bundle.threshold_target(read_raw(spark, data_dir, "ontime_history"))
    return labelled.select(src, "target")


def temporal_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time rows with calendar parts and clock minutes."""
    return bundle.temporal_expand(read_raw(spark, data_dir, "ontime_history"))


def feature_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and label of the on-time extract; its context table and column roles are written beside each other."""
    table, out = read_raw(spark, data_dir, "ontime_history"), output_dir(spark, "feature_bundle", data_dir)
    bundle.column_roles(table).write.mode("overwrite").parquet(f"{out}/roles")
    bundle.context(table).write.mode("overwrite").parquet(f"{out}/context")
    return bundle.labelled_features(table)


def hub_on_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time performance of the legacy extract per carrier and scheduled hour."""
    return bundle.on_time_by_hour(read_raw(spark, data_dir, "ontime_history"))


# ---------------------------------------------------------------- streams

def streaming_passenger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger rollup maintained by a stream over the booking files."""
    return run_passenger_rollup(spark, data_dir, output_dir(spark, "streaming_passenger_rollup", data_dir))


def streaming_daily_delay_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day delay board maintained by a stream over the flight files."""
    return run_delay_board(spark, data_dir, output_dir(spark, "streaming_daily_delay_board", data_dir))
