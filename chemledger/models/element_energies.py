"""Per-element reference energies, fitted by regressing total energy on formula composition."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, expr, lit

from chemledger.functions.formulas import parse_formula_terms
from chemledger.operators.screening import get_completed_values, is_standard_value
from chemledger.schemas import Table
from chemledger.session import materialize, create_literal_df

ELEMENT_ENERGIES = Table("element_energies", "symbol string, energy double")


def fit_element_energies(
    calculations: DataFrame, properties: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return completed DFT calculations with their ``fitted_energy``, and the energy per element.

    Uses ordinary least squares without an intercept. If element counts are collinear, the element
    energies are not unique, though the fitted values are.
    """
    energies = (
        properties.filter(is_standard_value("total_energy"))
        .groupBy("calculation_id")
        .agg(F.max("property_value").alias("total_energy"))
    )
    dft_calculations = calculations.filter(
        "calculation_type = 'dft' AND formula RLIKE '[A-Z]'"
    )
    training_df = materialize(
        get_completed_values(dft_calculations, energies).select(
            "id", "formula", "total_energy"
        )
    )
    energy_by_symbol = _solve_least_squares(training_df)

    entries = ", ".join(
        f"'{symbol}', double('{energy!r}')"
        for symbol, energy in energy_by_symbol.items()
    )
    lookup = expr(f"CAST(map({entries}) AS map<string, double>)")
    fitted = aggregate(
        parse_formula_terms(),
        lit(0.0),
        lambda acc, term: acc + term["n"] * lookup[term["symbol"]],
    )
    elements_df = create_literal_df(
        training_df.sparkSession,
        list(energy_by_symbol.items()),
        ELEMENT_ENERGIES.schema,
    )
    return training_df.withColumn("fitted_energy", fitted), elements_df.coalesce(1)


def _solve_least_squares(training_df: DataFrame) -> dict[str, float]:
    """Aggregate the normal equations in Spark and solve them on the driver (at most 702 symbols)."""
    sums = (
        training_df.groupBy("formula")
        .agg(count("*").alias("cases"), F.sum("total_energy").alias("energy"))
        .withColumn("terms", parse_formula_terms())
        .selectExpr("*", "explode(terms) AS a")
        .selectExpr("*", "posexplode(terms) AS (place, b)")
        .groupBy(col("a.symbol").alias("row"), col("b.symbol").alias("column"))
        .agg(
            expr("sum(cases * a.n * b.n) AS product"),
            expr("sum(if(place = 0, a.n * energy, 0)) AS target"),
        )
        .collect()
    )
    symbol_index = {
        symbol: i for i, symbol in enumerate(sorted({cell.row for cell in sums}))
    }
    gram = np.zeros((len(symbol_index), len(symbol_index)))
    target = np.zeros(len(symbol_index))
    for cell in sums:
        gram[symbol_index[cell.row], symbol_index[cell.column]] = cell.product
        target[symbol_index[cell.row]] += cell.target
    # Scale to a unit diagonal so that rare elements are not discarded as numerical noise.
    scale = 1 / np.sqrt(np.maximum(np.diag(gram), 1.0))
    solution = np.linalg.lstsq(
        gram * np.outer(scale, scale), target * scale, rcond=1e-13
    )[0]
    return dict(zip(symbol_index, (solution * scale).tolist()))
