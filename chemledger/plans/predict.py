"""Jobs that train the band gap model on the store and use it to rank new molecule lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from chemledger.models.linear import LinearModel
from chemledger.models.predictions import predict_band_gap
from chemledger.operators.molecules import get_valid_molecules
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import open_tables

BAND_GAP_MODEL = "band_gap_model"


def train_band_gap_model(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Train a model on the store, save it and return predictions for stored and input molecules."""
    ledger = Ledger(spark, root)
    predictions, model = predict_band_gap(
        *open_tables(ledger), get_valid_molecules(lines)
    )
    model.save(ledger, BAND_GAP_MODEL)
    return predictions


def rank_by_band_gap(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Score valid molecules with the saved model and sort by ``predicted`` band gap, descending."""
    model = LinearModel.load(Ledger(spark, root), BAND_GAP_MODEL)
    scored = model.score(get_valid_molecules(lines), "predicted")
    return scored.orderBy(desc("predicted"), "mol_id")
