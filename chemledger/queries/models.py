"""Queries that train and apply models using finished calculations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.models import element_energies, predictions, profiles
from chemledger.plans.predict import train_band_gap_model
from chemledger.schemas import CALCULATIONS, PROPERTIES, SMILES_LINES
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import read_table, read_tables, create_scratch_ledger


def fit_element_energies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save per-element energies, and return the fitted total energies."""
    tables = read_tables(spark, data_dir, CALCULATIONS, PROPERTIES)
    fitted, energies = element_energies.fit_element_energies(*tables)
    with Ledger(spark, create_scratch_ledger(spark, data_dir)).commit() as commit:
        commit.replace(element_energies.ELEMENT_ENERGIES, energies)
    return fitted


def predict_band_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a band gap model, and score all molecules to prioritize submissions."""
    root = create_scratch_ledger(spark, data_dir, CALCULATIONS, PROPERTIES)
    return train_band_gap_model(spark, root, read_table(spark, data_dir, SMILES_LINES))


def predict_job_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's failure risk with a model trained on finished jobs."""
    return predictions.predict_job_failure(read_table(spark, data_dir, CALCULATIONS))


def predict_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each calculation's turnaround time for capacity planning."""
    return predictions.predict_turnaround(read_table(spark, data_dir, CALCULATIONS))


def nearest_property_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each molecule's five nearest neighbours in property space as candidate substitutes."""
    tables = read_tables(spark, data_dir, CALCULATIONS, PROPERTIES)
    return profiles.nearest_property_neighbours(*tables)


def cluster_property_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group molecules into eight clusters by property similarity."""
    tables = read_tables(spark, data_dir, CALCULATIONS, PROPERTIES)
    return profiles.cluster_property_profiles(*tables)


def property_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run principal component analysis (PCA) on the five main properties."""
    return profiles.property_principal_components(
        read_table(spark, data_dir, PROPERTIES)
    )
