"""Aggregate calculations by molecule, formula and chemical system.

A single calibration molecule can heavily skew a campaign, so these operators avoid shuffling all
rows of such a molecule to one partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from chemledger.functions.formulas import chemical_system
from chemledger.functions.status import is_completed, is_failure
from chemledger.functions.text import null_if_empty
from chemledger.operators.screening import is_standard_value
from chemledger.operators.statistics import filter_finite
from chemledger.scaling.components import connected_components
from chemledger.scaling.groups import (
    apply_by_group_size,
    repartition_groups,
    join_and_reduce,
)
from chemledger.scaling.joins import join_groups
from chemledger.scaling.quantiles import exact_median
from chemledger.scaling.ranges import RANGE, RangePartitioner
from chemledger.session import materialize


def _filter_completed(calculations: DataFrame) -> DataFrame:
    return calculations.filter(is_completed()).filter("smiles IS NOT NULL")


def _aggregate_per_calculation(
    calculations: DataFrame,
    properties: DataFrame,
    group_cols: list[str],
    agg_expr: Column,
) -> DataFrame:
    """Aggregate finite values per group and completed calculation, excluding null SMILES."""
    completed = _filter_completed(calculations)
    values = filter_finite(properties).withColumnRenamed("calculation_id", "id")
    aggregated = join_and_reduce(
        completed, values, "id", lambda df: df.groupBy("id", *group_cols).agg(agg_expr)
    )
    return aggregated.drop("id")


def _max_value_per_calculation(
    calculations: DataFrame, properties: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Return the maximum finite ``value`` per calculation and group."""
    return _aggregate_per_calculation(
        calculations, properties, group_cols, F.max("property_value").alias("value")
    )


def _aggregate_by_molecule(
    calculations: DataFrame,
    properties: DataFrame,
    get_values: Callable[[DataFrame], DataFrame],
    group_cols: list[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate the output of ``get_values`` (at most one row per calculation and group) by group.

    The partition count scales with the size of ``properties``. Molecules too large for one task use
    map-side partial aggregation, so only one row per group and task is shuffled.
    """

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        values = repartition_groups(get_values(df), group_cols, sized_like=properties)
        return values.groupBy(*group_cols).agg(*agg_exprs)

    def aggregate_large_groups(df: DataFrame) -> DataFrame:
        return get_values(df).groupBy(*group_cols).agg(*agg_exprs)

    return apply_by_group_size(
        _filter_completed(calculations),
        ["smiles"],
        small=aggregate_small_groups,
        large=aggregate_large_groups,
    )


def latest_molecule_properties(
    calculations: DataFrame, properties: DataFrame
) -> DataFrame:
    """Return the latest finite value per molecule, calculation type and property.

    If a newer calculation lacks a property, the older value is retained.
    """
    group_cols = ["smiles", "calculation_type", "property_name"]
    latest_record = F.max(
        struct("completion_time", "id", "property_value", "units")
    ).alias("newest")
    latest = _aggregate_by_molecule(
        calculations.select(
            "id", "smiles", "calculation_type", "status", "completion_time"
        ),
        properties,
        lambda df: _aggregate_per_calculation(
            df, properties, group_cols, latest_record
        ),
        group_cols,
        F.max("newest").alias("newest"),
        count("*").alias("n_calculations"),
    )
    return latest.select(
        *group_cols,
        *(
            f"newest.{name}"
            for name in ("property_value", "units", "id", "completion_time")
        ),
        "n_calculations",
    )


def repeat_agreement(calculations: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute the range and exact median of each property calculated repeatedly for a molecule."""
    group_cols = ["smiles", "calculation_type", "property_name", "units"]

    def get_values(df: DataFrame) -> DataFrame:
        return _max_value_per_calculation(df, properties, group_cols)

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        values = repartition_groups(get_values(df), group_cols, sized_like=properties)
        sorted_values = values.groupBy(*group_cols).agg(
            expr("sort_array(collect_list(value)) AS v")
        )
        return sorted_values.selectExpr(
            *group_cols,
            "bigint(size(v)) AS n",
            "v[0] AS low",
            "v[size(v) - 1] AS high",
            "v[(size(v) - 1) div 2] / 2 + v[size(v) div 2] / 2 AS median",
        )

    def aggregate_large_groups(df: DataFrame) -> DataFrame:
        values = materialize(get_values(df))
        ranges = values.groupBy(*group_cols).agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        return join_groups(
            ranges, exact_median(values, group_cols, "value", "median"), group_cols
        )

    completed = calculations.filter(is_completed()).select(
        "id", "smiles", "calculation_type", "status"
    )
    stats = apply_by_group_size(
        completed,
        ["smiles"],
        small=aggregate_small_groups,
        large=aggregate_large_groups,
    )
    return stats.filter("n > 1").selectExpr(
        *group_cols,
        "n",
        "low AS min_value",
        "median",
        "high AS max_value",
        "high - low AS spread",
    )


def dft_md_comparison(calculations: DataFrame, properties: DataFrame) -> DataFrame:
    """Compare mean DFT and molecular dynamics property values for molecules that have both."""
    group_cols = ["smiles", "property_name", "units"]
    types = ("dft", "md")
    dft_md_calculations = calculations.filter(col("calculation_type").isin(*types))
    value_by_type = {t: when(col("calculation_type") == t, col("value")) for t in types}
    means = _aggregate_by_molecule(
        dft_md_calculations,
        properties,
        lambda df: _max_value_per_calculation(
            df, properties, [*group_cols, "calculation_type"]
        ),
        group_cols,
        *(count(value_by_type[t]).alias(f"n_{t}") for t in types),
        *(avg(value_by_type[t]).alias(f"{t}_mean") for t in types),
    )
    return means.filter("n_dft > 0 AND n_md > 0")


def isomer_energy_ranking(calculations: DataFrame, properties: DataFrame) -> DataFrame:
    """Rank isomers by minimum DFT total energy within each formula that has multiple structures."""
    dft_calculations = calculations.filter(
        "calculation_type = 'dft' AND formula IS NOT NULL"
    )
    energies = properties.filter(is_standard_value("total_energy"))
    min_energy = F.min("property_value")
    group_cols = ["formula", "smiles"]

    def get_energies(df: DataFrame) -> DataFrame:
        return _aggregate_per_calculation(
            df, energies, group_cols, min_energy.alias("property_value")
        )

    structures = materialize(
        _aggregate_by_molecule(
            dft_calculations,
            energies,
            get_energies,
            group_cols,
            min_energy.alias("total_energy"),
        )
    )
    energy_counts = structures.groupBy("formula", "total_energy").agg(
        count("*").alias("n")
    )

    partitioner = RangePartitioner(structures, ["formula"], ["total_energy"])
    labelled = partitioner.label(energy_counts)
    range_totals = partitioner.summary(
        labelled, F.sum("n").alias("n"), F.min("total_energy").alias("low")
    )
    formula_window = Window.partitionBy("formula")
    range_window = Window.partitionBy("formula", RANGE)
    with_offsets = partitioner.attach(
        labelled,
        range_totals,
        before=F.sum("n").over(partitioner.earlier),
        total=F.sum("n").over(formula_window),
        low=F.min("low").over(formula_window),
    )
    n_lower = (
        coalesce("before", lit(0)) + F.sum("n").over(partitioner.window) - col("n")
    )
    ranks = with_offsets.select(
        "formula",
        "total_energy",
        coalesce("low", F.min("total_energy").over(range_window)).alias("low"),
        (n_lower + 1).cast("int").alias("rank"),
        coalesce("total", F.sum("n").over(range_window)).alias("n_structures"),
    )
    ranked = join_groups(
        structures, ranks.filter("n_structures > 1"), ["formula", "total_energy"]
    )
    return ranked.selectExpr(
        *structures.columns,
        "total_energy - low AS relative_energy",
        "rank",
        "n_structures",
    )


def chemical_system_summary(
    calculations: DataFrame, properties: DataFrame
) -> DataFrame:
    """Compute calculation, molecule and outcome counts and mean band gap per chemical system."""
    gaps = (
        properties.filter(is_standard_value("band_gap"))
        .groupBy(col("calculation_id").alias("id"))
        .agg(F.max("property_value").alias("band_gap"))
    )
    return (
        calculations.filter(col("formula").rlike("[A-Z]"))
        .join(gaps, "id", "left")
        .groupBy(chemical_system().alias("chemical_system"))
        .agg(
            count("*").alias("n_calculations"),
            count_distinct("smiles").alias("n_molecules"),
            count_if(is_completed()).alias("n_completed"),
            count_if(is_failure()).alias("n_failed"),
            avg(when(is_completed(), col("band_gap"))).alias("mean_band_gap"),
        )
    )


def frequent_molecules(calculations: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return exact counts for molecules in at least ``min_share`` of calculations with a SMILES."""
    molecules = calculations.filter("smiles IS NOT NULL")
    counts = molecules.groupBy("smiles").agg(count("*").alias("n_estimate"))
    counts = counts.withColumn("n_total", molecules.selectExpr("count(*)").scalar())
    return counts.filter(try_divide("n_estimate", "n_total") >= min_share)


def molecule_identity_groups(calculations: DataFrame) -> DataFrame:
    """Group calculations into connected components by matching SMILES or InChI.

    Calculations with the same (SMILES, InChI) pair are first collapsed into one numbered node. Each
    node is then linked to the lowest-numbered node for each of its identifiers, so the edge count
    is linear in the node count, not quadratic. The group id is the smallest calculation id.
    """
    identifier_cols = ["smiles", "inchi"]
    calculations = calculations.select(
        "id", *(null_if_empty(name).alias(name) for name in identifier_cols)
    )
    has_identifier = coalesce(*identifier_cols).isNotNull()
    identified = calculations.filter(has_identifier)
    nodes = identified.groupBy(*identifier_cols).agg(
        F.min("id").alias("least"), count("*").alias("n")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    node_identifiers = nodes.unpivot("node", identifier_cols, "kind", "label").filter(
        "label IS NOT NULL"
    )
    representatives = (
        node_identifiers.groupBy("kind", "label")
        .agg(F.min("node").alias("first"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    edges = join_groups(node_identifiers, representatives, ["kind", "label"]).select(
        "node", "first"
    )

    node_components = nodes.join(connected_components(edges), "node", "left")
    node_components = node_components.selectExpr(
        *identifier_cols, "least", "n", "coalesce(component, node) AS component"
    )
    component_stats = node_components.groupBy("component").agg(
        F.min("least").alias("group_id"),
        F.sum("n").alias("group_size"),
        count_distinct("smiles").alias("n_spellings"),
    )
    members = join_groups(
        identified,
        join_groups(node_components, component_stats, ["component"]),
        identifier_cols,
    )
    singletons = calculations.filter(~has_identifier).selectExpr(
        "id", "id AS group_id", "1L", "0L"
    )
    return members.select("id", "group_id", "group_size", "n_spellings").union(
        singletons
    )
