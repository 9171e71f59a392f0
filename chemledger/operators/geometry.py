"""Geometry operators based on interatomic distances: bonds, fragments, clashes and shape.

Molecules that fit in a single task are processed there. Larger ones are partitioned on a spatial
grid, so each atom is compared only with its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
)

from chemledger.operators.molecules import heavy_atom_compositions
from chemledger.operators.structures import with_elements, with_symbols
from chemledger.scaling.components import connected_components, label_components
from chemledger.scaling.joins import join_groups
from chemledger.scaling.pairs import (
    VISITOR,
    Kernel,
    PairBatch,
    dispatch_by_pair_count,
    map_groups,
    map_tiles,
)
from chemledger.scaling.ranges import with_row_numbers
from chemledger.session import materialize

AXES = ("x", "y", "z")
# Maximum bond length, as a multiple of the sum of the two atoms' covalent radii.
BOND_TOLERANCE = 1.2
# Atoms clash below this distance, in angstroms.
CLASH_DISTANCE = 0.1
_INITIAL_SEARCH_RADIUS = 2.0

_BONDS_SCHEMA = "mol_id bigint, atom_a int, atom_b int, symbol_a string, symbol_b string, distance double"
_FRAGMENTS_SCHEMA = (
    "mol_id bigint, fragment_id int, n_atoms bigint, n_bonds bigint, is_main boolean"
)
_CLASHES_SCHEMA = (
    "mol_id bigint, min_distance double, n_coincident bigint, n_too_close bigint"
)
_SHAPES_SCHEMA = "mol_id bigint, n_atoms bigint, mass double, gyration_radius double, diameter double"
_DISTANCE_BINS_SCHEMA = "symbol_a string, symbol_b string, bin int, n_pairs bigint"


def coordinates(pairs: PairBatch) -> np.ndarray:
    """Return the atom coordinates as an array of shape (3, n_atoms)."""
    return np.stack([pairs[axis] for axis in AXES])


def offsets(pairs: PairBatch, xyz: np.ndarray) -> np.ndarray:
    """Return the displacement vector from the second atom of each pair to the first."""
    return xyz.take(pairs.first, axis=1) - xyz.take(pairs.second, axis=1)


def vector_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norms of 3D vectors whose components lie along the first axis."""
    dx, dy, dz = vectors
    return np.sqrt(dx * dx + dy * dy + dz * dz)


def _pair_distances(pairs: PairBatch) -> np.ndarray:
    return vector_norms(offsets(pairs, coordinates(pairs)))


def _map_molecules(atoms: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    return map_groups(atoms, "mol_id", "atom_idx", kernel, schema)


def _map_nearby_pairs(
    atoms: DataFrame, cutoff: float, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply a kernel once to every pair within ``cutoff``; it may also receive more distant pairs.

    Each atom belongs to one grid cell and is replicated to the lexicographically earlier cells
    within the cutoff.
    """
    cutoff *= 1.001
    cell_size = 2 * cutoff
    cell_cols = [f"_cube_{axis}" for axis in AXES]
    for name, axis in zip(cell_cols, map(col, AXES)):
        cell_indices = sequence(
            floor((axis - cutoff) / cell_size), floor((axis + cutoff) / cell_size)
        )
        atoms = atoms.withColumn(name, explode(cell_indices))
    cell = array(*cell_cols)
    owner_cell = array(*(floor(col(axis) / cell_size) for axis in AXES))
    replicated = atoms.where(cell <= owner_cell).withColumn(VISITOR, cell != owner_cell)
    return map_tiles(replicated, ["mol_id", *cell_cols], "atom_idx", kernel, schema)


def infer_bonds(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """Return one row per atom pair within bonding distance. Unknown elements have no bonds."""
    return dispatch_by_pair_count(
        _with_radii(atoms, elements),
        "mol_id",
        small=lambda df: _map_molecules(df, _bond_kernel, _BONDS_SCHEMA),
        large=_bonds_by_grid,
    )


def _with_radii(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    return with_elements(atoms, elements, "symbol", "covalent_radius").drop(
        "atomic_number"
    )


def _find_bonded_pairs(pairs: PairBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    radius = pairs["covalent_radius"]
    distance = _pair_distances(pairs)
    is_bonded = distance <= BOND_TOLERANCE * (
        radius[pairs.first] + radius[pairs.second]
    )
    return pairs.first[is_bonded], pairs.second[is_bonded], distance[is_bonded]


def _bond_kernel(chunks: Iterator[PairBatch]) -> Iterator[dict]:
    for pairs in chunks:
        first, second, distance = _find_bonded_pairs(pairs)
        atom_idx = pairs["atom_idx"]
        symbol = pairs.rows["symbol"]
        a, b = np.where(
            atom_idx[first] < atom_idx[second], (first, second), (second, first)
        )
        yield dict(
            mol_id=pairs["mol_id"][a],
            atom_a=atom_idx[a],
            atom_b=atom_idx[b],
            symbol_a=symbol.take(a),
            symbol_b=symbol.take(b),
            distance=distance,
        )


def _bonds_by_grid(atoms: DataFrame) -> DataFrame:
    max_radius = atoms.agg(F.max("covalent_radius")).first()[0] or 1.0
    return _map_nearby_pairs(
        atoms, 2 * BOND_TOLERANCE * max_radius, _bond_kernel, _BONDS_SCHEMA
    )


def molecule_fragments(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """Return each molecule's connected fragments and their ring counts, keyed by first atom index."""
    fragments = dispatch_by_pair_count(
        _with_radii(atoms, elements),
        "mol_id",
        small=lambda df: _map_molecules(
            df.drop("symbol"), _fragment_kernel, _FRAGMENTS_SCHEMA
        ),
        large=_fragments_by_joins,
    )
    return fragments.selectExpr(
        "mol_id",
        "fragment_id",
        "n_atoms",
        "n_bonds",
        "n_bonds - n_atoms + 1 AS n_rings",
        "is_main",
    )


def _fragment_kernel(chunks: Iterator[PairBatch]) -> Iterator[dict]:
    for pairs in chunks:
        first, second, _ = _find_bonded_pairs(pairs)
        labels = label_components(pairs.size, first, second)
        roots, n_atoms = np.unique(labels, return_counts=True)
        mol_idx = pairs.unit[roots]
        largest_first = np.lexsort((roots, -n_atoms, mol_idx))
        is_main = np.empty(len(roots), dtype=bool)
        is_main[largest_first] = np.diff(mol_idx[largest_first], prepend=-1) > 0
        yield dict(
            mol_id=pairs["mol_id"][roots],
            fragment_id=pairs["atom_idx"][roots],
            n_atoms=n_atoms,
            n_bonds=np.bincount(labels[first], minlength=pairs.size)[roots],
            is_main=is_main,
        )


def _fragments_by_joins(atoms: DataFrame) -> DataFrame:
    key_cols = ["mol_id", "atom_idx"]
    nodes = materialize(with_row_numbers(atoms.select(*key_cols), [], key_cols, "node"))
    edges = materialize(
        _bonds_by_grid(atoms)
        .join(nodes.toDF("mol_id", "atom_a", "node"), ["mol_id", "atom_a"])
        .join(nodes.toDF("mol_id", "atom_b", "other"), ["mol_id", "atom_b"])
        .select("node", "other")
    )
    fragments = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .join(edges.groupBy("node").count(), "node", "left")
        .groupBy("mol_id", coalesce("component", "node").alias("component"))
        .agg(
            F.min("atom_idx").alias("fragment_id"),
            count("*").alias("n_atoms"),
            coalesce(F.sum("count"), lit(0)).alias("n_bonds"),
        )
    )
    main_fragments = fragments.groupBy("mol_id").agg(
        expr("min_by(fragment_id, struct(-n_atoms, fragment_id)) AS main")
    )
    return join_groups(fragments, main_fragments, ["mol_id"]).selectExpr(
        "mol_id", "fragment_id", "n_atoms", "n_bonds", "fragment_id = main AS is_main"
    )


def pair_distance_distribution(
    atoms: DataFrame,
    elements: DataFrame,
    below: float = 6.0,
    bins_per_angstrom: int = 10,
) -> DataFrame:
    """Count atom pairs, and the molecules containing them, by element pair and distance bin."""
    kernel = partial(_distance_kernel, below=below, bins_per_angstrom=bins_per_angstrom)
    group_cols = ["symbol_a", "symbol_b", "bin"]
    n_pairs = F.sum("n_pairs").alias("n_pairs")

    def count_in_task(df: DataFrame) -> DataFrame:
        schema = f"{_DISTANCE_BINS_SCHEMA}, n_molecules bigint"
        return _map_molecules(df, partial(kernel, by_molecule=False), schema)

    def count_by_grid(df: DataFrame) -> DataFrame:
        schema = f"{_DISTANCE_BINS_SCHEMA}, mol_id bigint"
        partial_counts = _map_nearby_pairs(
            df, below, partial(kernel, by_molecule=True), schema
        )
        return partial_counts.groupBy(*group_cols).agg(
            n_pairs, count_distinct("mol_id").alias("n_molecules")
        )

    atoms_with_symbols = with_symbols(atoms, elements).drop("atomic_number")
    counts = dispatch_by_pair_count(
        atoms_with_symbols, "mol_id", small=count_in_task, large=count_by_grid
    )
    return counts.groupBy(*group_cols).agg(
        n_pairs, F.sum("n_molecules").alias("n_molecules")
    )


def _distance_kernel(
    chunks: Iterator[PairBatch], below: float, bins_per_angstrom: int, by_molecule: bool
) -> Iterator[dict]:
    for pairs in chunks:
        symbols = pairs.rows["symbol"].unique().sort()
        symbol_idx = pc.index_in(pairs.rows["symbol"], symbols).to_numpy()
        distance = _pair_distances(pairs)
        within_cutoff = distance < below
        first = pairs.first[within_cutoff]
        a = symbol_idx[first]
        b = symbol_idx[pairs.second[within_cutoff]]
        bins = (bins_per_angstrom * distance[within_cutoff]).astype(np.int64)
        hist_shape = (len(symbols), len(symbols), int(bins_per_angstrom * below) + 1)
        flat_bins = np.ravel_multi_index(
            (np.minimum(a, b), np.maximum(a, b), bins), hist_shape
        )

        n_units = len(pairs.starts)
        unique_keys, n_pairs = np.unique(
            flat_bins * n_units + pairs.unit[first], return_counts=True
        )
        flat_bins, unit_idx = np.divmod(unique_keys, n_units)
        if by_molecule:
            counts = dict(
                n_pairs=n_pairs, mol_id=pairs["mol_id"][pairs.starts[unit_idx]]
            )
        else:
            flat_bins, starts, n_molecules = np.unique(
                flat_bins, return_index=True, return_counts=True
            )
            counts = dict(
                n_pairs=np.add.reduceat(n_pairs, starts), n_molecules=n_molecules
            )
        a, b, bins = np.unravel_index(flat_bins, hist_shape)
        yield dict(
            symbol_a=symbols.take(a), symbol_b=symbols.take(b), bin=bins, **counts
        )


def geometry_checks(
    atoms: DataFrame, elements: DataFrame, molecules: DataFrame
) -> DataFrame:
    """Check each structure for unknown elements, atom clashes and consistency with its SMILES.

    ``matches_smiles`` compares the counts of known heavy atoms; it is null without a SMILES.
    """
    counts = atoms.groupBy("mol_id", "atomic_number").agg(count("*").alias("n"))
    compositions = (
        with_elements(counts, elements, "symbol")
        .groupBy("mol_id")
        .agg(
            expr("sum(n) AS n_atoms"),
            expr("sum(if(symbol IS NULL, n, 0)) AS n_unknown"),
            expr(
                "sort_array(collect_list(if(symbol != 'H', struct(symbol, n), NULL))) AS heavy"
            ),
        )
    )
    clashes = dispatch_by_pair_count(
        atoms.drop("atomic_number"),
        "mol_id",
        small=lambda df: _map_molecules(df, _clash_kernel, _CLASHES_SCHEMA),
        large=lambda df: _clashes_by_grid(df, _INITIAL_SEARCH_RADIUS),
    )
    return (
        compositions.join(clashes, "mol_id")
        .join(heavy_atom_compositions(molecules), "mol_id", "left")
        .withColumn("matches_smiles", col("heavy") == col("written"))
        .drop("heavy", "written")
    )


def _clash_kernel(chunks: Iterator[PairBatch]) -> Iterator[dict]:
    for pairs in chunks:
        distance = _pair_distances(pairs)
        yield dict(
            mol_id=pairs["mol_id"][pairs.starts],
            min_distance=pa.array(
                pairs.per_unit(np.minimum, distance, np.nan), from_pandas=True
            ),
            n_coincident=pairs.per_unit(np.add, distance == 0, 0),
            n_too_close=pairs.per_unit(
                np.add, (distance > 0) & (distance < CLASH_DISTANCE), 0
            ),
        )


def _clashes_by_grid(atoms: DataFrame, search_radius: float) -> DataFrame:
    """Compute each molecule's clash counts and minimum distance using a spatial grid.

    A minimum within ``search_radius`` is exact; other molecules are retried with a larger radius.
    """
    resolved = materialize(
        _map_nearby_pairs(atoms, search_radius, _clash_kernel, _CLASHES_SCHEMA)
        .groupBy("mol_id")
        .agg(
            F.min("min_distance").alias("min_distance"),
            F.sum("n_coincident").alias("n_coincident"),
            F.sum("n_too_close").alias("n_too_close"),
        )
        .where(col("min_distance") <= search_radius)
    )
    unresolved = materialize(atoms.join(resolved, "mol_id", "left_anti"))
    return (
        resolved
        if unresolved.isEmpty()
        else resolved.unionByName(_clashes_by_grid(unresolved, 8 * search_radius))
    )


def shape_descriptors(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """Compute each molecule's mass, radius of gyration and diameter, ignoring unknown elements."""

    def with_known_masses(df: DataFrame) -> DataFrame:
        df = with_elements(df, elements, "atomic_mass")
        return df.where("atomic_mass IS NOT NULL").drop("atomic_number")

    return dispatch_by_pair_count(
        atoms,
        "mol_id",
        small=lambda df: _map_molecules(
            with_known_masses(df), _shape_kernel, _SHAPES_SCHEMA
        ),
        large=lambda df: _shapes_by_joins(with_known_masses(df)),
    )


def _shape_kernel(chunks: Iterator[PairBatch]) -> Iterator[dict]:
    for pairs in chunks:
        atomic_mass = pairs["atomic_mass"]
        distance = _pair_distances(pairs)
        total_mass = np.add.reduceat(atomic_mass, pairs.starts)
        # Lagrange's identity gives the moment about the centre of mass from the pair distances.
        moment = (
            atomic_mass[pairs.first] * atomic_mass[pairs.second] * distance * distance
        )
        yield dict(
            mol_id=pairs["mol_id"][pairs.starts],
            n_atoms=np.diff(pairs.starts, append=pairs.size),
            mass=total_mass,
            gyration_radius=np.sqrt(pairs.per_unit(np.add, moment, 0.0)) / total_mass,
            diameter=pairs.per_unit(np.maximum, distance, 0.0),
        )


def _distance_to(point_col: str) -> Column:
    return sqrt(sum((col(axis) - col(f"{point_col}.{axis}")) ** 2 for axis in AXES))


def _shapes_by_joins(atoms: DataFrame) -> DataFrame:
    """Compute shape descriptors for large molecules using aggregations and joins.

    The diameter search is pruned to atoms far enough from the centre of mass to improve on a
    known lower bound.
    """

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("atomic_mass") * value) / F.sum("atomic_mass")

    def with_molecule_aggregates(df: DataFrame, *agg_exprs: Column) -> DataFrame:
        return materialize(
            join_groups(df, df.groupBy("mol_id").agg(*agg_exprs), ["mol_id"])
        )

    centre = struct(*(weighted_mean(col(axis)).alias(axis) for axis in AXES))
    atoms = with_molecule_aggregates(atoms, centre.alias("centre")).withColumn(
        "r", _distance_to("centre")
    )
    atoms = with_molecule_aggregates(
        atoms, F.max(struct("r", *AXES)).alias("outermost")
    )
    shapes = atoms.groupBy("mol_id").agg(
        count("*").alias("n_atoms"),
        F.sum("atomic_mass").alias("mass"),
        sqrt(weighted_mean(col("r") ** 2)).alias("gyration_radius"),
        F.max(_distance_to("outermost")).alias("known"),
    )
    candidates = (
        join_groups(atoms, shapes, ["mol_id"])
        .where("known > 0 AND r + outermost.r > known")
        .select("mol_id", "atom_idx", "atomic_mass", *AXES)
    )
    tile_shapes = map_tiles(
        materialize(candidates), ["mol_id"], "atom_idx", _shape_kernel, _SHAPES_SCHEMA
    )
    max_diameters = tile_shapes.groupBy("mol_id").agg(F.max("diameter").alias("widest"))
    return shapes.join(max_diameters, "mol_id", "left").selectExpr(
        "mol_id",
        "n_atoms",
        "mass",
        "if(known = 0, 0D, gyration_radius) AS gyration_radius",
        "greatest(known, widest) AS diameter",
    )
