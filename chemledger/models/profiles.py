"""Nearest-neighbour search, clustering and PCA on molecular property profiles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, struct

from chemledger.functions.numbers import stable_stddev
from chemledger.operators.correlation import (
    complete_cases,
    correlation_matrix,
    property_matrix,
)
from chemledger.operators.screening import aggregate_molecule_values
from chemledger.operators.statistics import filter_finite
from chemledger.scaling.neighbours import nearest_neighbours
from chemledger.session import materialize, create_literal_df

PROFILE_PROPERTIES = ("band_gap", "formation_energy", "dipole_moment")
MAIN_PROPERTIES = (
    "total_energy",
    "band_gap",
    "formation_energy",
    "homo",
    "dipole_moment",
)
_SCALED_COLUMNS = [f"scaled_{name}" for name in PROFILE_PROPERTIES]


def _scaled_profiles(
    calculations: DataFrame, properties: DataFrame
) -> tuple[DataFrame, int]:
    """Return per-molecule means of ``PROFILE_PROPERTIES`` with z-scores, and the molecule count."""
    profiles = materialize(
        aggregate_molecule_values(calculations, properties, PROFILE_PROPERTIES, avg)
    )
    moments = (struct(avg(name), stable_stddev(name)) for name in PROFILE_PROPERTIES)
    n_profiles, *stats = profiles.agg(count("*"), *moments).first()
    z_scores = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_PROPERTIES, stats)
    )
    return profiles.withColumns(dict(zip(_SCALED_COLUMNS, z_scores))), n_profiles


def nearest_property_neighbours(
    calculations: DataFrame, properties: DataFrame, k: int = 5
) -> DataFrame:
    """Find each molecule's ``k`` nearest neighbours by standardised property profile."""
    profiles, n_profiles = _scaled_profiles(calculations, properties)
    return nearest_neighbours(profiles, n_profiles, "smiles", _SCALED_COLUMNS, k)


def cluster_property_profiles(
    calculations: DataFrame, properties: DataFrame, k: int = 8
) -> DataFrame:
    """Return each molecule's profile and ``cluster``, using k-means on standardised profiles."""
    profiles, n_profiles = _scaled_profiles(calculations, properties)
    if n_profiles < 2:
        return profiles.select("smiles", *PROFILE_PROPERTIES, lit(0).alias("cluster"))
    points = profiles.withColumn("features", array_to_vector(array(*_SCALED_COLUMNS)))
    model = KMeans(k=k, seed=0, tol=0.02, maxIter=100, predictionCol="cluster").fit(
        points
    )
    return model.transform(points).select("smiles", *PROFILE_PROPERTIES, "cluster")


def property_principal_components(
    properties: DataFrame, names: Sequence[str] = MAIN_PROPERTIES
) -> DataFrame:
    """Return the eigenvectors of the property correlation matrix by descending explained variance.

    Signs are normalised so that each vector's largest-magnitude loading is positive. The result is
    empty if any correlation is undefined.
    """
    cases = complete_cases(property_matrix(filter_finite(properties), names), names)
    pairs = correlation_matrix(cases, names).collect()
    loadings = []
    if all(pair.r is not None for pair in pairs):
        matrix = np.eye(len(names))
        for pair in pairs:
            matrix[names.index(pair.prop_b), names.index(pair.prop_a)] = pair.r
        variances, vectors = np.linalg.eigh(matrix, UPLO="L")
        for component, (variance, vector) in enumerate(
            zip(variances[::-1], vectors.T[::-1]), 1
        ):
            signed_vector = vector * np.sign(vector[np.abs(vector).argmax()])
            variance_share = max(variance, 0.0) / len(names)
            loadings += [
                (component, name, x, variance_share, pairs[0].n)
                for name, x in zip(names, signed_vector)
            ]
    return create_literal_df(
        properties.sparkSession,
        loadings,
        "component int, property_name string, loading double, variance_share double, n bigint",
    )
