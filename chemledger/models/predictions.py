"""Predict molecular band gaps, job failure risk and job turnaround time.

Molecules whose SMILES length is divisible by five are held out with the role ``test``. Splitting by
molecule prevents repeat calculations from leaking between the training and test sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, length, when

from chemledger.functions.status import is_completed, is_failure, is_terminal
from chemledger.functions.times import seconds_between
from chemledger.models.linear import JOB_FEATURES, MOLECULE_FEATURES, LinearModel
from chemledger.operators.screening import get_completed_values, is_standard_value
from chemledger.session import materialize

_HOLDOUT_MODULUS = 5


def _with_split_role(df: DataFrame, label_col: str, unlabelled_role: str) -> DataFrame:
    role = (
        when(col(label_col).isNull(), unlabelled_role)
        .when(length("smiles") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return df.withColumn("role", role)


def _fit_on_jobs(jobs: DataFrame, label_sql: str, family: str) -> LinearModel:
    """Fit on one weighted example per molecule and type, since those jobs share their features."""
    examples = (
        jobs.filter("role = 'train'")
        .groupBy("smiles", "calculation_type")
        .agg(expr(f"avg({label_sql}) AS label"), count("*").alias("weight"))
    )
    return LinearModel.fit(examples, JOB_FEATURES, family)


def predict_band_gap(
    calculations: DataFrame, properties: DataFrame, molecules: DataFrame
) -> tuple[DataFrame, LinearModel]:
    """Return band gap predictions for calculated and listed molecules, and the fitted model."""
    measured = get_completed_values(
        calculations.filter("smiles IS NOT NULL"),
        properties.filter(is_standard_value("band_gap")),
    )
    gaps = (
        measured.select("smiles", "property_value")
        .unionByName(molecules.select("smiles"), allowMissingColumns=True)
        .groupBy("smiles")
        .agg(avg("property_value").alias("band_gap"))
    )
    gaps = _with_split_role(materialize(gaps), "band_gap", "new").select(
        "smiles", "role", "band_gap"
    )
    examples = gaps.filter("role = 'train'").selectExpr(
        "smiles", "band_gap AS label", "1 AS weight"
    )
    model = LinearModel.fit(examples, MOLECULE_FEATURES, "gaussian")
    return model.score(gaps, "predicted"), model


def predict_job_failure(calculations: DataFrame) -> DataFrame:
    """Predict each job's failure probability by logistic regression on its molecule and type."""
    jobs = calculations.filter("smiles IS NOT NULL")
    failed = when(is_terminal(), is_failure())
    jobs = _with_split_role(jobs.withColumn("failed", failed), "failed", "open")
    scored = _fit_on_jobs(jobs, "int(failed)", "binomial").score(jobs, "log_odds")
    return scored.selectExpr("id", "role", "failed", "1 / (1 + exp(-log_odds)) AS risk")


def predict_turnaround(calculations: DataFrame) -> DataFrame:
    """Predict each job's typical submission-to-completion time by regression on log duration."""
    has_valid_duration = is_completed() & expr("completion_time > submission_time")
    seconds = when(
        has_valid_duration, seconds_between("submission_time", "completion_time")
    )
    jobs = calculations.filter("smiles IS NOT NULL")
    jobs = _with_split_role(
        jobs.withColumn("seconds", seconds), "seconds", "unlabelled"
    )
    scored = _fit_on_jobs(jobs, "ln(seconds)", "gaussian").score(jobs, "log_seconds")
    return scored.selectExpr(
        "id", "role", "seconds", "exp(log_seconds) AS predicted_seconds"
    )
