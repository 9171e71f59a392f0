"""Substructure search over molecules.

Patterns are matched one atom at a time: each partial match is extended with the neighbours that
match the next pattern atom. Matching is a row-level expression, so it needs no shuffle. A text
prefilter skips SMILES that contain too few of the pattern's atom and bond symbols.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    forall,
    inline,
    lit,
    lower,
    octet_length,
    posexplode,
    replace,
    size,
    sort_array,
    struct,
    transform,
)

from chemledger.chemistry.graphs import AROMATIC_BOND_ORDER
from chemledger.chemistry.toolkit import for_each_smiles, with_graphs
from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.functions.status import is_completed
from chemledger.operators.screening import is_standard_value
from chemledger.scaling.joins import splittable
from chemledger.session import materialize, create_literal_df

_MARKS = {2: "=", 3: "#", 4: "$"}
# A link packs a bond into one integer: target atom index * _LINKS_PER_ATOM + 2 * bond order.
_LINKS_PER_ATOM = 16


def count_matches(molecules: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return (pattern, smiles, n_matches) for each distinct valid SMILES that contains a pattern.

    Patterns are connected SMILES whose hydrogens are ignored. Symbols and bond orders must match,
    with aromatic as a separate order; charges, isotopes, stereo markers and extra bonds are
    ignored. Matches are deduplicated by atom set, so a benzene ring counts once.
    """
    graphs = _parse_pattern_graphs(molecules.sparkSession, patterns)
    plans = array(*map(_build_match_plan, graphs))
    prefilters = array(*map(_may_contain, graphs))
    candidates = (
        for_each_smiles(
            molecules.filter(array_contains(prefilters, True)), _build_adjacency_lists
        )
        .select("*", posexplode(prefilters).alias("number", "possible"))
        .filter("possible")
        .select("smiles", "atoms", inline(array(plans[col("number")])))
    )
    atom_sets = array_distinct(
        transform(_find_matches(), lambda match: sort_array(match))
    )
    match_counts = with_column_evaluated_once(
        candidates, "n_matches", size(atom_sets).cast("bigint")
    )
    return match_counts.filter("n_matches > 0").select("pattern", "smiles", "n_matches")


def substructure_screen(
    calculations: DataFrame, properties: DataFrame, patterns: Sequence[str]
) -> DataFrame:
    """Count matches in completed molecules, adding calculation counts and max band gap in eV."""
    molecules = materialize(summarize_calculated_molecules(calculations, properties))
    matches = count_matches(molecules, patterns).join(molecules, "smiles")
    return matches.select(
        "pattern", "smiles", "n_matches", "n_calculations", "band_gap"
    )


def summarize_calculated_molecules(
    calculations: DataFrame, properties: DataFrame
) -> DataFrame:
    """Return the count and maximum ``band_gap`` in eV of completed calculations per ``smiles``."""
    gaps = properties.filter(is_standard_value("band_gap")).groupBy(
        col("calculation_id").alias("id")
    )
    gaps = splittable(gaps.agg(F.max("property_value").alias("band_gap")), "id")
    return (
        calculations.filter(is_completed())
        .join(gaps, "id", "left")
        .groupBy("smiles")
        .agg(count("*").alias("n_calculations"), F.max("band_gap").alias("band_gap"))
    )


def _may_contain(graph: Row) -> Column:
    """Build a cheap prefilter on ``smiles`` for the pattern, with no false negatives.

    SMILES writes every heavy atom explicitly, uses lower case for atoms with an aromatic bond, and
    has a symbol for every multiple bond.
    """
    symbols = {
        atom.atom_idx: atom.symbol.lower() for atom in graph.atoms if atom.symbol != "H"
    }
    bonds = [
        bond
        for bond in graph.bonds
        if bond.atom_a in symbols and bond.atom_b in symbols
    ]
    aromatic_atoms = {
        atom_idx
        for b in bonds
        if b.order == AROMATIC_BOND_ORDER
        for atom_idx in (b.atom_a, b.atom_b)
    }
    bond_symbols = [_MARKS[bond.order] for bond in bonds if bond.order in _MARKS]

    def build_count_checks(text: Column, tokens: Iterable[str]) -> list[Column]:
        return [
            octet_length(text) - octet_length(replace(text, lit(token)))
            >= n * len(token)
            for token, n in Counter(tokens).items()
        ]

    case_sensitive_checks = build_count_checks(
        col("smiles"), bond_symbols + [symbols[atom] for atom in aromatic_atoms]
    )
    return reduce(
        and_,
        case_sensitive_checks + build_count_checks(lower("smiles"), symbols.values()),
    )


def _build_adjacency_lists(atoms: DataFrame) -> DataFrame:
    """Collect each valid molecule's ``atoms`` in index order, with bonds encoded as ``links``."""
    links = (
        f"transform(bonds, bond -> bond.to * {_LINKS_PER_ATOM} + int(2 * bond.order))"
    )
    atom = expr(f"struct(atom_idx, symbol, {links} AS links)")
    valid_atoms_by_molecule = atoms.filter("fault IS NULL").groupBy("mol_id")
    return valid_atoms_by_molecule.agg(sort_array(collect_list(atom)).alias("atoms"))


def _find_matches() -> Column:
    """Return all matches of the pattern in ``atoms``, each as atom indexes in match plan order."""
    atoms = col("atoms")

    def extend_match(match: Column, step: Column) -> Column:
        def get_target_idx(link: Column) -> Column:
            return (link / _LINKS_PER_ATOM).cast("int")

        def matches_step(link: Column) -> Column:
            atom = atoms[get_target_idx(link)]

            def has_ring_closure(ring: Column) -> Column:
                return array_contains(
                    atom.links, match[ring.to] * _LINKS_PER_ATOM + ring.order
                )

            return (
                (link % _LINKS_PER_ATOM == step.bond.order)
                & (atom.symbol == step.symbol)
                & ~array_contains(match, get_target_idx(link))
                & forall(step.rings, has_ring_closure)
            )

        links = F.filter(atoms[match[step.bond.to]].links, matches_step)
        return transform(links, lambda link: concat(match, array(get_target_idx(link))))

    seeds = F.filter(atoms, lambda atom: atom.symbol == col("first_symbol"))
    return aggregate(
        "steps",
        transform(seeds, lambda atom: array(atom.atom_idx)).cast("array<array<int>>"),
        lambda matches, step: flatten(
            transform(matches, lambda match: extend_match(match, step))
        ),
    )


def _parse_pattern_graphs(spark: SparkSession, patterns: Sequence[str]) -> list[Row]:
    if not patterns:
        raise ValueError("A screen needs at least one pattern")
    patterns_df = create_literal_df(
        spark, [(pattern,) for pattern in set(patterns)], "smiles string"
    )
    return with_graphs(patterns_df).collect()


def _build_match_plan(graph: Row) -> Column:
    """Order a pattern's atoms so that each one after the first has a ``bond`` to an earlier one.

    Additional bonds to earlier atoms are stored as ring closures in ``rings``. Carbon is matched
    last where possible because it is the least selective.
    """
    symbols = {
        atom.atom_idx: atom.symbol for atom in graph.atoms or [] if atom.symbol != "H"
    }
    if not symbols:
        raise ValueError(
            f"{graph.smiles} is no pattern: {graph.reject_reason or 'no heavy atom'}"
        )
    bond_orders = {
        frozenset((bond.atom_a, bond.atom_b)): bond.order for bond in graph.bonds
    }
    atoms_by_priority = sorted(symbols, key=lambda atom: symbols[atom] == "C")
    visited, steps = atoms_by_priority[:1], []

    def get_bonds_to_visited(atom: int) -> list[Column]:
        indexed_orders = enumerate(
            bond_orders.get(frozenset((atom, other))) for other in visited
        )
        return [
            _literal_struct(to=position, order=int(2 * order))
            for position, order in indexed_orders
            if order
        ]

    while len(visited) < len(symbols):
        atom = next(
            (
                atom
                for atom in atoms_by_priority
                if atom not in visited and get_bonds_to_visited(atom)
            ),
            None,
        )
        if atom is None:
            raise ValueError(
                f"{graph.smiles} is no pattern: it falls into several parts"
            )
        bond, *rings = get_bonds_to_visited(atom)
        steps.append(
            _literal_struct(symbol=symbols[atom], bond=bond, rings=array(*rings))
        )
        visited.append(atom)
    bond_schema = "struct<to int, order int>"
    typed_steps = array(*steps).cast(
        f"array<struct<symbol string, bond {bond_schema}, rings array<{bond_schema}>>>"
    )
    return _literal_struct(
        pattern=graph.smiles, first_symbol=symbols[visited[0]], steps=typed_steps
    )


def _literal_struct(**fields) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
