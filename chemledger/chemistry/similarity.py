"""Nearest-neighbour search over calculated molecules by fingerprint similarity.

A molecule's features are its heavy-atom environments. Level 0 is an atom's symbol with its counts
of hydrogen and heavy-atom neighbours. Each further level combines the previous one with the
multiset of the heavy-atom neighbours' environments (Rogers and Hahn, "Extended-Connectivity
Fingerprints", 2010). Features are 64-bit hashes and are not folded, so similarities are exact.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    collect_list,
    concat,
    expr,
    isnull,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from chemledger.chemistry.substructures import summarize_calculated_molecules
from chemledger.chemistry.toolkit import for_each_smiles
from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.scaling.joins import splittable
from chemledger.scaling.overlaps import best_jaccard_matches
from chemledger.session import materialize


def environment_features(molecules: DataFrame, levels: int = 2) -> DataFrame:
    """Return sorted ``features`` for levels 0 to ``levels`` for each distinct valid ``smiles``."""
    return for_each_smiles(molecules, partial(_hash_atom_environments, levels))


def find_most_similar_calculated(
    molecules: DataFrame,
    calculations: DataFrame,
    properties: DataFrame,
    min_similarity: float = 0.4,
) -> DataFrame:
    """Return (smiles, neighbour, similarity, band_gap) per distinct valid SMILES in ``molecules``.

    The neighbour is the completed molecule with the highest Tanimoto similarity, and may be the
    query molecule itself. Matches below ``min_similarity`` are omitted. Among neighbours with
    identical features, one with a band gap in eV is preferred.
    """
    calculated = materialize(summarize_calculated_molecules(calculations, properties))
    molecules = materialize(molecules.select("smiles").distinct())
    fingerprints = materialize(
        environment_features(molecules.union(calculated.select("smiles")))
    )
    representative = F.min(struct(isnull("band_gap"), "smiles", "band_gap")).alias(
        "neighbour"
    )
    candidates = _with_unique_ids(
        fingerprints.join(calculated, "smiles").groupBy("features").agg(representative)
    )
    query_fingerprints = fingerprints.join(molecules, "smiles")
    queries = _with_unique_ids(query_fingerprints.select("features").distinct())
    best_matches = (
        best_jaccard_matches(queries, candidates.drop("neighbour"), min_similarity)
        .join(candidates.selectExpr("id AS match", "neighbour"), "match")
        .join(queries, "id")
    )
    return query_fingerprints.join(
        splittable(best_matches, "features"), "features"
    ).selectExpr(
        "smiles", "neighbour.smiles AS neighbour", "similarity", "neighbour.band_gap"
    )


def _with_unique_ids(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("id", monotonically_increasing_id()))


def _hash_atom_environments(levels: int, atoms: DataFrame) -> DataFrame:
    """Compute features within each molecule's row, where ``level_N`` has a hash per heavy atom."""
    atom = expr("struct(atom_idx, symbol, bonds.to AS neighbours)")
    valid_atoms_by_molecule = atoms.filter("fault IS NULL").groupBy("mol_id")
    molecules = valid_atoms_by_molecule.agg(
        sort_array(collect_list(atom)).alias("atoms")
    )
    hydrogen_count = "size(filter(a.neighbours, n -> atoms[n].symbol = 'H'))"
    environment = f"a.symbol, {hydrogen_count}, size(a.neighbours)"
    level_cols = [f"level_{level}" for level in range(levels + 1)]
    for level_col in level_cols:
        hashes = (
            f"transform(atoms, a -> if(a.symbol = 'H', NULL, xxhash64({environment})))"
        )
        molecules = with_column_evaluated_once(molecules, level_col, expr(hashes))
        neighbour_hashes = (
            f"sort_array(array_compact(transform(a.neighbours, n -> {level_col}[n])))"
        )
        environment = f"{level_col}[a.atom_idx], {neighbour_hashes}"
    features = sort_array(array_distinct(array_compact(concat(*level_cols))))
    return molecules.select("mol_id", features.alias("features"))
