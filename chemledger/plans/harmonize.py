"""Publish a cleaned copy of the store's property values for modeling and cross-lab comparison."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chemledger.operators.units import (
    deduplicate_valid_values,
    normalize_and_validate_values,
)
from chemledger.schemas import PROPERTIES, Table
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import open_tables

CLEAN_VALUES = "clean_properties"
SET_ASIDE_VALUES = "set_aside_properties"


def harmonize_properties(spark: SparkSession, root: str) -> Ledger:
    """Write one finite value per completed calculation and property, with one unit per property.

    Energies are converted to eV. Rejected rows are written to a separate table with their reason.
    The source tables are not modified.
    """
    ledger = Ledger(spark, root)
    validated = normalize_and_validate_values(*open_tables(ledger))
    rejected = validated.filter("reason IS NOT NULL").select(
        *PROPERTIES.types, "reason"
    )
    with ledger.commit() as commit:
        for name, df in (
            (CLEAN_VALUES, deduplicate_valid_values(validated)),
            (SET_ASIDE_VALUES, rejected),
        ):
            commit.replace(Table.like(name, df), df)
    return ledger
