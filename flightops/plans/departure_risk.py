"""The whole departure-risk run and its check-only audit.

``run_departure_risk`` reads the raw tables, of which only the flights have to exist, builds the feature table
once (checkpointed, since five consumers reuse it), computes the statistics,
trains the calibrated model, scores, ranks and bands every departure, audits
the ranked rows and only then writes its outputs to a folder of their own. They
become current together once the last of them is written, so readers never see those of
two runs mixed. A failed audit writes nothing and raises ``AuditError``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops import schema as S
from flightops.operators import features as FE
from flightops.operators import model as M
from flightops.operators import stats as ST
from flightops.operators.audit import AuditError, audit, audit_summary, failures
from flightops.operators.conform import schema_gap_report
from flightops.operators.ranking import check_quantiles, score_and_rank
from flightops.session import shared_dir
from flightops.sources import releases
from flightops.sources.export import read_ranked_export, write_ranked_export
from flightops.sources.tables import load_inputs


@dataclass
class RunResult:
    """What a run found; ``out_dir`` is the folder with its outputs."""

    ranked: DataFrame
    audit: DataFrame
    out_dir: str


def importance_table(spark: SparkSession, model: M.CalibratedModel) -> DataFrame:
    return spark.createDataFrame(model.importance(), "feature string, abs_coef double")


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """The folder with the outputs of the last complete run below ``out_dir``, if there is one."""
    found = releases.published(spark, out_dir)
    return found and found[1]


def run_departure_risk(spark: SparkSession, data_dir: str, out_dir: str, lo: float = 0.2, hi: float = 0.7,
                       seed: int = M.DEFAULT_SEED, tolerance: float = 0.05) -> RunResult:
    lo, hi = check_quantiles(lo, hi)
    inputs = load_inputs(spark, data_dir, required=("flight_legs",))
    gaps = schema_gap_report(spark, inputs.raw, inputs.absent)
    return publish_outputs(spark, FE.flight_day_features(inputs), out_dir, {"schema_gaps": gaps}, lo, hi, seed, tolerance)


def publish_outputs(spark: SparkSession, features: DataFrame, out_dir: str, beside: dict[str, DataFrame], lo: float = 0.2,
                    hi: float = 0.7, seed: int = M.DEFAULT_SEED, tolerance: float = 0.05, with_features: bool = False) -> RunResult:
    """From the feature table to audited outputs, which become current together with the tables ``beside`` them."""
    lo, hi = check_quantiles(lo, hi)
    shared_dir(spark)
    features = features.checkpoint(eager=True)
    if features.isEmpty():
        raise ValueError("no feature rows: nothing to score")
    metrics = ST.eda_metrics(features)
    model = M.train_calibrated_model(features, seed)
    scored = model.score(features, keep=S.FEATURE_COLUMNS)
    ranked = score_and_rank(scored, "score_raw", lo, hi).checkpoint(eager=True)
    checks = audit(ranked, lo, hi, tolerance).cache()
    if failed := failures(checks):
        raise AuditError(f"audit failed, nothing written: {failed}")
    folder = releases.new_folder(out_dir)
    for name, table in (beside | ({"features": features} if with_features else {})).items():
        table.write.parquet(f"{folder}/{name}")
    metrics.write.parquet(f"{folder}/eda_metrics")
    importance_table(spark, model).coalesce(1).orderBy(F.col("abs_coef").desc_nulls_last()) \
        .write.option("header", True).csv(f"{folder}/feature_importance")
    M.save_model(spark, model, f"{folder}/model")
    checks.write.parquet(f"{folder}/audit")
    write_ranked_export(ranked, f"{folder}/ranked")
    releases.publish(spark, out_dir, folder)
    return RunResult(ranked, checks, folder)


def audit_stored_export(spark: SparkSession, path: str, lo: float = 0.2, hi: float = 0.7,
                        tolerance: float = 0.05) -> DataFrame:
    """Read a written ranked export back by path and summarise the four checks.

    The overall result passes only if every row passes (see ``overall_passed``).
    """
    lo, hi = check_quantiles(lo, hi)
    return audit_summary(read_ranked_export(spark, path), lo, hi, tolerance)


def overall_passed(summary: DataFrame) -> bool:
    return summary.where(~F.col("passed")).limit(1).count() == 0
