"""Screen candidate molecules by their property values."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, isnan, least, struct, when

from chemledger.functions.numbers import is_finite
from chemledger.functions.status import is_completed
from chemledger.operators.statistics import filter_by_names, with_molecules
from chemledger.scaling.ranges import RangePartitioner
from chemledger.session import materialize, create_literal_df

# The unit label each property's values must have to be comparable.
STANDARD_UNITS = {
    "total_energy": "eV",
    "band_gap": "eV",
    "formation_energy": "eV",
    "dipole_moment": "D",
}
_TRADE_OFF = ("band_gap", "formation_energy")
_SHORTLIST = 500


def filter_above_threshold(properties: DataFrame, name: str, above: float) -> DataFrame:
    """Return the rows of one property whose value is strictly above the threshold or NaN."""
    # Parquet statistics exclude NaN, so a plain comparison could skip row groups that contain it.
    value = col("property_value")
    return filter_by_names(properties, name).filter((value > above) | isnan(value))


def screen_by_property(
    calculations: DataFrame, properties: DataFrame, name: str, above: float
) -> DataFrame:
    """Return molecules with a value strictly above the threshold, descending with NaN first."""
    matches = with_molecules(
        filter_above_threshold(properties, name, above), calculations
    )
    return matches.select("id", "formula", "smiles", "property_value").orderBy(
        desc("property_value"), "id"
    )


def is_standard_value(*names: str) -> Column:
    """Check whether a row has a finite value in standard units for one of the named properties."""
    units_predicate = " OR ".join(
        f"(property_name = '{name}' AND units = '{STANDARD_UNITS[name]}')"
        for name in names
    )
    return expr(units_predicate) & is_finite("property_value")


def get_completed_values(calculations: DataFrame, properties: DataFrame) -> DataFrame:
    """Join completed calculations to their property rows."""
    completed = calculations.filter(is_completed())
    return completed.join(properties.withColumnRenamed("calculation_id", "id"), "id")


def aggregate_molecule_values(
    calculations: DataFrame,
    properties: DataFrame,
    names: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate standard values per SMILES, dropping molecules that lack any named property."""
    standard_values = get_completed_values(
        calculations.filter("smiles IS NOT NULL"),
        properties.filter(is_standard_value(*names)),
    )
    agg_exprs = (
        agg_func(when(col("property_name") == name, col("property_value"))).alias(name)
        for name in names
    )
    return standard_values.groupBy("smiles").agg(*agg_exprs).dropna(subset=list(names))


def _max_standard_value(name: str) -> Column:
    return F.max(when(is_standard_value(name), col("property_value"))).alias(name)


def _build_candidates(calculations: DataFrame, values: DataFrame) -> DataFrame:
    return get_completed_values(calculations, values).select(
        "id", "smiles", "formula", *_TRADE_OFF
    )


def multi_property_screen(
    calculations: DataFrame,
    properties: DataFrame,
    gap_above: float = 2.0,
    formation_below: float = 0.0,
) -> DataFrame:
    """Screen completed calculations by band gap and formation energy, excluding unconverged ones."""
    is_unconverged = expr("property_name = 'converged' AND abs(property_value) = 0")
    values = (
        properties.filter(is_standard_value(*_TRADE_OFF) | is_unconverged)
        .groupBy("calculation_id")
        .agg(
            *map(_max_standard_value, _TRADE_OFF),
            bool_or(is_unconverged).alias("unconverged"),
        )
        .filter(
            (col("band_gap") > gap_above) & (col("formation_energy") < formation_below)
        )
        .filter("NOT unconverged")
    )
    return _build_candidates(calculations, values)


def pareto_candidates(calculations: DataFrame, properties: DataFrame) -> DataFrame:
    """Return completed calculations on the Pareto front of wide band gap and low formation energy.

    In descending band gap order, a candidate is non-dominated if it equals the running best:
    the lowest formation energy, with ties broken by the widest band gap.
    """
    values = (
        properties.filter(is_standard_value(*_TRADE_OFF))
        .groupBy("calculation_id")
        .agg(*map(_max_standard_value, _TRADE_OFF))
        .dropna()
    )
    candidates = _build_candidates(calculations, values)
    points = materialize(candidates).withColumn("narrowness", -col("band_gap"))

    objectives = struct("formation_energy", "narrowness")
    partitioner = RangePartitioner(points, [], ["narrowness", "formation_energy", "id"])
    partitioned = partitioner.label(points)
    range_minima = partitioner.summary(partitioned, F.min(objectives).alias("best"))
    with_prior_best = partitioner.attach(
        partitioned, range_minima, best_before=F.min("best").over(partitioner.earlier)
    )
    running_window = partitioner.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_running_best = with_prior_best.withColumn(
        "best", least("best_before", F.min(objectives).over(running_window))
    )
    return with_running_best.filter(objectives == col("best")).select(
        candidates.columns
    )


def diverse_candidates(
    calculations: DataFrame, properties: DataFrame, k: int = 20
) -> DataFrame:
    """Select ``k`` molecules by farthest-point sampling on band gap and formation energy.

    Sampling starts from the widest band gap. Each pass collects a shortlist of the farthest
    molecules and selects from it until the best one ranks below the original last entry. Distances
    only decrease as molecules are selected, so until then none outside the list can rank higher.
    """
    molecules = materialize(
        aggregate_molecule_values(calculations, properties, _TRADE_OFF, F.max).toDF(
            "smiles", "x", "y"
        )
    )
    selected = [
        (*row, None) for row in molecules.orderBy(desc("x"), "smiles").take(min(k, 1))
    ]
    while 0 < len(selected) < k:
        shortlist = _get_farthest_candidates(molecules, selected)
        if not shortlist:
            break
        cutoff = _candidate_sort_key(shortlist[-1])
        while shortlist and len(selected) < k:
            farthest = min(shortlist, key=_candidate_sort_key)
            if _candidate_sort_key(farthest) > cutoff:
                break
            selected.append(farthest)
            shortlist = [
                _update_min_distance(entry, farthest)
                for entry in shortlist
                if entry is not farthest
            ]
    return create_literal_df(
        calculations.sparkSession,
        [(rank, *candidate) for rank, candidate in enumerate(selected, 1)],
        "pick_no int, smiles string, band_gap double, formation_energy double, distance double",
    )


def _get_farthest_candidates(
    molecules: DataFrame, selected: list[tuple]
) -> list[tuple]:
    deltas = ((f"(x - {x!r}D)", f"(y - {y!r}D)") for _, x, y, _ in selected)
    squared_distances = (f"{dx} * {dx} + {dy} * {dy}" for dx, dy in deltas)
    min_distance_sql = (
        f"sqrt(array_min(array({', '.join(squared_distances)}))) AS distance"
    )
    remaining = molecules.filter(
        ~col("smiles").isin([smiles for smiles, *_ in selected])
    )
    return (
        remaining.selectExpr("*", min_distance_sql)
        .orderBy(desc("distance"), "smiles")
        .take(_SHORTLIST)
    )


def _candidate_sort_key(entry: tuple) -> tuple[float, str]:
    smiles, _, _, distance = entry
    return -distance, smiles


def _update_min_distance(entry: tuple, selected_entry: tuple) -> tuple:
    smiles, x, y, distance = entry
    dx = x - selected_entry[1]
    dy = y - selected_entry[2]
    return smiles, x, y, min(distance, math.sqrt(dx * dx + dy * dy))
