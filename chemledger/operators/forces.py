"""Pairwise repulsion within a molecule: Zi * Zj / max(d, 0.1)^2 along the interatomic axis."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from chemledger.operators.geometry import AXES, coordinates, vector_norms, offsets
from chemledger.scaling.pairs import (
    Kernel,
    PairBatch,
    dispatch_by_pair_count,
    map_groups,
    map_tiles,
)
from chemledger.schemas import ATOMS
from chemledger.session import materialize

# Distances are clamped to this minimum, in angstroms, to cap the repulsive force.
MIN_DISTANCE = 0.1
# When moving atoms, pairs closer than this are ignored because their direction is ill-defined.
_COINCIDENT_DISTANCE = 1e-6
_MATRIX_ATOMS, _STRIP_ATOMS = 256, 16
_FORCES_SCHEMA = "mol_id bigint, atom_idx int, fx double, fy double, fz double"


def pairwise_repulsion(atoms: DataFrame, min_dist: float = MIN_DISTANCE) -> DataFrame:
    """Compute the net force (fx, fy, fz) on each atom from the rest of its molecule (no cut-off).

    Coincident atoms exert no force on each other, and a single-atom molecule gets zero force.
    """
    kernel = partial(_force_kernel, min_dist=min_dist, ignore_below=0.0)
    return dispatch_by_pair_count(
        atoms,
        "mol_id",
        small=lambda df: map_groups(df, "mol_id", "atom_idx", kernel, _FORCES_SCHEMA),
        large=lambda df: _compute_tiled_forces(df, kernel),
    )


def repulsion_steps(
    atoms: DataFrame, steps: int = 5, rate: float = 0.001, max_move: float = 0.1
) -> DataFrame:
    """Displace atoms by ``rate * force``, capped at ``max_move``, for ``steps`` iterations.

    Molecules that fit in one task run all iterations in that task after a single shuffle.
    """

    def run_group_steps(df: DataFrame) -> DataFrame:
        kernel = partial(_step_kernel, steps=steps, rate=rate, max_move=max_move)
        return map_groups(df, "mol_id", "atom_idx", kernel, ATOMS.schema)

    def run_tiled_steps(df: DataFrame) -> DataFrame:
        kernel = partial(
            _force_kernel, min_dist=MIN_DISTANCE, ignore_below=_COINCIDENT_DISTANCE
        )
        step_length = rate * expr("sqrt(fx * fx + fy * fy + fz * fz)")
        scale = rate * (max_move / greatest(step_length, lit(max_move)))
        updated_coords = {axis: col(axis) + scale * col(f"f{axis}") for axis in AXES}
        for _ in range(steps):
            with_forces = df.join(
                _compute_tiled_forces(df, kernel), ["mol_id", "atom_idx"]
            )
            df = materialize(
                with_forces.withColumns(updated_coords).drop("fx", "fy", "fz")
            )
        return df

    return dispatch_by_pair_count(
        atoms, "mol_id", small=run_group_steps, large=run_tiled_steps
    )


def accumulate_pair_forces(
    n_atoms: int, a: np.ndarray, b: np.ndarray, forces: np.ndarray
) -> np.ndarray:
    """Sum ``forces`` of shape (axes, pairs) per atom, adding at ``a`` and subtracting at ``b``."""
    sums = [
        np.bincount(a, component, n_atoms) - np.bincount(b, component, n_atoms)
        for component in forces
    ]
    return np.array(sums, dtype=float)


def _compute_forces(
    pairs: PairBatch, xyz: np.ndarray, min_dist: float, ignore_below: float
) -> np.ndarray:
    charge = pairs["atomic_number"].astype(float)

    def compute_repulsion(
        offset: np.ndarray, charge_products: np.ndarray
    ) -> np.ndarray:
        distance = vector_norms(offset)
        distance[(distance == 0) | (distance < ignore_below)] = np.inf
        return offset * (
            charge_products / (np.maximum(distance, min_dist) ** 2 * distance)
        )

    if len(pairs.starts) > 1 or pairs.size < _MATRIX_ATOMS:
        pair_forces = compute_repulsion(
            offsets(pairs, xyz), charge[pairs.first] * charge[pairs.second]
        )
        return accumulate_pair_forces(
            pairs.size, pairs.first, pairs.second, pair_forces
        )

    # For one large group or tile, matrix row blocks are several times faster than a pair list.
    (left, right), force = pairs.sides(), np.zeros_like(xyz)
    for start in range(0, left.stop, _STRIP_ATOMS):
        block = slice(start, min(start + _STRIP_ATOMS, left.stop))
        offset = xyz[:, block, None] - xyz[:, None, right]
        pair_forces = compute_repulsion(offset, np.outer(charge[block], charge[right]))
        force[:, block] += pair_forces.sum(axis=2)
        if left != right:
            force[:, right] -= pair_forces.sum(axis=1)
    return force


def _force_kernel(
    chunks: Iterator[PairBatch], min_dist: float, ignore_below: float
) -> Iterator[dict]:
    for pairs in chunks:
        fx, fy, fz = _compute_forces(pairs, coordinates(pairs), min_dist, ignore_below)
        yield dict(
            mol_id=pairs["mol_id"], atom_idx=pairs["atom_idx"], fx=fx, fy=fy, fz=fz
        )


def _step_kernel(
    chunks: Iterator[PairBatch], steps: int, rate: float, max_move: float
) -> Iterator[dict]:
    for pairs in chunks:
        xyz = coordinates(pairs)
        for _ in range(steps):
            displacement = rate * _compute_forces(
                pairs, xyz, MIN_DISTANCE, _COINCIDENT_DISTANCE
            )
            xyz = xyz + displacement * (
                max_move / np.maximum(np.linalg.norm(displacement, axis=0), max_move)
            )
        passthrough_cols = {
            name: pairs[name] for name in ("mol_id", "atom_idx", "atomic_number")
        }
        yield passthrough_cols | dict(zip(AXES, xyz))


def _compute_tiled_forces(atoms: DataFrame, kernel: Kernel) -> DataFrame:
    partial_forces = map_tiles(atoms, ["mol_id"], "atom_idx", kernel, _FORCES_SCHEMA)
    sums = (F.sum(name).alias(name) for name in ("fx", "fy", "fz"))
    return partial_forces.groupBy("mol_id", "atom_idx").agg(*sums)
