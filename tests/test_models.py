"""Validate the models on held-out rows and against NumPy results for the same data."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from chemledger.models import element_energies, predictions, profiles
from chemledger.plans.predict import rank_by_band_gap, train_band_gap_model
from chemledger.queries import models
from chemledger.queries import shared_sql as sql
from chemledger.schemas import CALCULATIONS, PROPERTIES, SMILES_LINES
from chemledger.sources.tables import register_existing_tables, read_table, read_tables
from tests.helpers import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    at,
    data_dir,
    connect_duckdb,
    create_df,
)

PROFILES_SQL = f"""
    WITH {sql.MEASUREMENTS_CTE}
    SELECT smiles, {sql.standard_aggregate_sql("band_gap", "eV", "avg")},
           {sql.standard_aggregate_sql("formation_energy", "eV", "avg")},
           {sql.standard_aggregate_sql("dipole_moment", "D", "avg")}
    FROM measurements GROUP BY smiles
    HAVING band_gap + formation_energy + dipole_moment IS NOT NULL ORDER BY smiles"""
HOLDOUT_PREDICATE = "length(smiles) % 5 = 0"


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def role(label_column: str, unlabelled_role: str) -> str:
    return f"if({label_column} IS NULL, '{unlabelled_role}', if({HOLDOUT_PREDICATE}, 'test', 'train')) AS role"


def test_band_gap_model_beats_mean_baseline_on_holdout(spark):
    pdf = models.predict_band_gap(spark, data_dir("sf0.1")).toPandas()
    test_pdf = pdf[pdf.role == "test"]
    train_mean = pdf[pdf.role == "train"].band_gap.mean()
    assert len(test_pdf) > 1000 and np.isfinite(pdf.predicted).all()
    model_error, baseline_error = (
        np.linalg.norm(estimate - test_pdf.band_gap)
        for estimate in (test_pdf.predicted, train_mean)
    )
    assert model_error < 0.55 * baseline_error


def test_job_failure_model_exceeds_auc_threshold_on_holdout(spark):
    pdf = models.predict_job_failure(spark, data_dir("sf0.1")).toPandas()
    test_pdf = pdf[pdf.role == "test"]
    failed = test_pdf.failed.astype(bool)
    ranks = test_pdf.risk.rank()
    roc_auc = (ranks[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()
    assert len(test_pdf) > 1000 and pdf.risk.between(0, 1).all() and roc_auc > 0.75


def test_turnaround_model_beats_median_baseline_on_holdout(spark):
    pdf = models.predict_turnaround(spark, data_dir("sf0.1")).toPandas()
    test_pdf = pdf[pdf.role == "test"]
    train_median = pdf[pdf.role == "train"].seconds.median()
    estimates = (test_pdf.predicted_seconds, train_median)
    errors = [
        np.abs(np.log(estimate / test_pdf.seconds)).mean() for estimate in estimates
    ]
    assert (
        len(test_pdf) > 1000
        and (pdf.predicted_seconds > 0).all()
        and errors[0] < 0.6 * errors[1]
    )


def test_models_recover_synthetic_relationships_on_holdout(spark):
    calculations = [(-1, "", None, None, None, "COMPLETED"), (-2, "é?")]
    properties = []
    for job_id, (chain_length, alkenes, bromines) in enumerate(
        product(range(1, 12), range(4), range(3))
    ):
        smiles = "C" * chain_length + "C=C" * alkenes + "C(Br)" * bromines
        calc_type = ("dft", "md")[job_id % 2]
        seconds = (1 + chain_length + 2 * alkenes + 2 * bromines) ** 2 * (
            5 if calc_type == "md" else 1
        )
        status = "FAILED" if bromines == 2 else "COMPLETED"
        calculations.append(
            (job_id, smiles, None, None, calc_type, status, at(0), at(seconds))
        )
        properties += [
            (job_id, "band_gap", gap, "eV")
            for gap in (7 - np.log1p(alkenes), NAN, None)
        ]
    jobs_df = create_df(spark, CALCULATIONS, calculations)
    properties_df = create_df(spark, PROPERTIES, properties)

    for predictions_df, error_expr in (
        (
            predictions.predict_band_gap(jobs_df, properties_df, jobs_df)[0],
            "predicted - band_gap",
        ),
        (predictions.predict_turnaround(jobs_df), "ln(predicted_seconds / seconds)"),
        (predictions.predict_job_failure(jobs_df), "int(risk > 0.5) - int(failed)"),
    ):
        metrics_df = predictions_df.where("role = 'test'").selectExpr(
            "count(*)", f"max(abs({error_expr}))"
        )
        row_count, max_error = metrics_df.first()
        assert row_count > 10 and max_error < 0.15


def test_labels_and_train_test_split_match_sql(spark, odd_dir):
    band_gap_sql = f"""
        WITH {sql.MEASUREMENTS_CTE}, {sql.SCREENED_CTE},
        gaps AS (
            SELECT smiles, {sql.standard_aggregate_sql("band_gap", "eV", "avg")} FROM measurements
            GROUP BY smiles HAVING band_gap IS NOT NULL)
        SELECT smiles, {role("band_gap", "new")}, band_gap FROM gaps
        FULL JOIN (SELECT DISTINCT smiles FROM screened WHERE reject_reason IS NULL)
        USING (smiles)"""
    assert_matches_sql(
        models.predict_band_gap(spark, odd_dir).drop("predicted"), odd_dir, band_gap_sql
    )
    jobs_sql = f"""(
        SELECT *, if({sql.IS_TERMINAL_SQL}, status <> 'COMPLETED', NULL) AS failed,
               if(status = 'COMPLETED' AND completion_time > submission_time,
                  epoch(completion_time - submission_time), NULL) AS seconds
        FROM calculations WHERE smiles IS NOT NULL)"""
    failure_sql = f"SELECT id, {role('failed', 'open')}, failed FROM {jobs_sql}"
    assert_matches_sql(
        models.predict_job_failure(spark, odd_dir).drop("risk"), odd_dir, failure_sql
    )
    turnaround_sql = (
        f"SELECT id, {role('seconds', 'unlabelled')}, seconds FROM {jobs_sql}"
    )
    turnaround_df = models.predict_turnaround(spark, odd_dir).drop("predicted_seconds")
    assert_matches_sql(turnaround_df, odd_dir, turnaround_sql)


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_dir):
    calculations_df = read_table(spark, odd_dir, CALCULATIONS)
    relabelled_df = calculations_df.withColumn(
        "status", expr(f"if({HOLDOUT_PREDICATE}, 'FAILED', status)")
    )
    for predict in (predictions.predict_job_failure, predictions.predict_turnaround):
        before_df, after_df = (predict(df) for df in (calculations_df, relabelled_df))
        columns = ["id", before_df.columns[-1]]
        assert_rows_equal(
            after_df.select(columns), before_df.select(columns), tolerance=0
        )


def test_saved_model_scores_without_retraining(spark, root, odd_dir):
    register_existing_tables(spark, root, odd_dir, CALCULATIONS, PROPERTIES)
    smiles_df = create_df(
        spark, SMILES_LINES, [(1, 1, " c1ccccc1Br"), (2, 1, "C" * 2000), (3, 1, "C(")]
    )
    with pytest.raises(FileNotFoundError):
        rank_by_band_gap(spark, root, smiles_df)
    predictions_df = train_band_gap_model(spark, root, smiles_df).where("role = 'new'")
    ranked_df = rank_by_band_gap(spark, root, smiles_df).select("smiles", "predicted")
    assert_rows_equal(
        ranked_df, predictions_df.select("smiles", "predicted"), tolerance=0
    )


def test_risk_is_low_and_constant_without_failed_jobs(spark):
    rows = [(n, "C" * n, None, None, "dft", "COMPLETED") for n in (1, 2)]
    jobs_df = create_df(spark, CALCULATIONS, rows)
    assert_rows_equal(
        predictions.predict_job_failure(jobs_df).select("risk"), [(0.25,), (0.25,)]
    )


def test_element_energies_match_numpy_least_squares(spark, folder):
    tables = read_tables(spark, folder, CALCULATIONS, PROPERTIES)
    fitted_df, energies = element_energies.fit_element_energies(*tables)
    statement = f"""
        SELECT id, formula, {sql.standard_aggregate_sql("total_energy")}
        FROM calculations JOIN calc_properties ON id = calculation_id
        WHERE status = 'COMPLETED' AND calculation_type = 'dft' AND formula <> lower(formula)
        GROUP BY ALL HAVING total_energy IS NOT NULL"""
    assert_matches_sql(fitted_df.drop("fitted_energy"), folder, statement)

    pdf = fitted_df.toPandas()
    energies = dict(energies.collect())
    atom_counts = np.zeros((len(pdf), len(energies)))
    for i, formula in enumerate(pdf.formula):
        for symbol, n in re.findall(r"([A-Z][a-z]?)(\d*)", formula):
            atom_counts[i, list(energies).index(symbol)] += int(n or 1)
    expected = atom_counts @ np.linalg.lstsq(atom_counts, pdf.total_energy)[0]
    np.testing.assert_allclose(pdf.fitted_energy, expected, rtol=1e-9)
    np.testing.assert_allclose(
        atom_counts @ list(energies.values()), expected, rtol=1e-9
    )


def load_scaled_profiles(folder: str) -> tuple[list[str], np.ndarray]:
    with connect_duckdb(folder) as connection:
        rows = connection.execute(PROFILES_SQL).fetchall()
    points = np.array([row[1:] for row in rows])
    return [row[0] for row in rows], points / points.std(axis=0, ddof=1)


def test_property_neighbours_match_brute_force(spark, folder):
    names, points = load_scaled_profiles(folder)
    nearest_distances = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[
        :, 1:6
    ]
    expected = [
        (name, k + 1, nearest_distances[i, k])
        for i, name in enumerate(names)
        for k in range(5)
    ]
    assert_rows_equal(
        models.nearest_property_neighbours(spark, folder).drop("neighbour"), expected
    )


def test_clusters_are_compact_and_converged(spark, folder):
    clustered_df = models.cluster_property_profiles(spark, folder)
    assert_matches_sql(clustered_df.drop("cluster"), folder, PROFILES_SQL)
    labels = np.array([row.cluster for row in sorted(clustered_df.collect())])
    _, points = load_scaled_profiles(folder)
    assert set(labels) == set(range(8))
    centroids = np.array([points[labels == k].mean(axis=0) for k in range(8)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() < 0.35 * (
        (points - points.mean(0)) ** 2
    ).sum()


def test_identical_profiles_share_a_cluster_and_have_zero_distance(spark):
    calculations = [(n, "C" * n, None, None, None, "COMPLETED") for n in range(1, 4)]
    units = dict(zip(profiles.PROFILE_PROPERTIES, ("eV", "eV", "D")))
    properties = [
        (n, name, 1.5, unit) for n in range(1, 4) for name, unit in units.items()
    ]
    tables = create_df(spark, CALCULATIONS, calculations), create_df(
        spark, PROPERTIES, properties
    )
    assert_rows_equal(
        profiles.cluster_property_profiles(*tables).select("cluster"), [(0,)] * 3
    )
    assert_rows_equal(
        profiles.nearest_property_neighbours(*tables).select("distance"), [(0.0,)] * 6
    )


def test_principal_components_match_numpy(spark, folder):
    columns = ", ".join(
        f"max(property_value) FILTER (property_name = '{name}')"
        for name in profiles.MAIN_PROPERTIES
    )
    with connect_duckdb(folder) as connection:
        statement = f"""SELECT {columns} FROM calc_properties WHERE isfinite(property_value)
            GROUP BY calculation_id"""
        rows = connection.execute(statement).fetchall()
    samples = np.array([row for row in rows if None not in row])
    standardised = (samples - samples.mean(axis=0)) / samples.std(axis=0)
    _, singular_values, components = np.linalg.svd(standardised, full_matrices=False)
    expected = [
        (
            k + 1,
            name,
            loading * np.sign(max(component, key=abs)),
            singular_values[k] ** 2 / samples.size,
            len(samples),
        )
        for k, component in enumerate(components)
        for name, loading in zip(profiles.MAIN_PROPERTIES, component)
    ]
    assert_rows_equal(models.property_principal_components(spark, folder), expected)
