from __future__ import annotations

import numpy as np

from chemledger.operators import forces, geometry, structures
from chemledger.schemas import ATOMS, ELEMENTS
from chemledger.session import setting
from tests import odd_campaign
from tests.helpers import assert_rows_equal, create_df


def test_pairwise_repulsion_matches_known_values(spark):
    distant_pair = [(1, 1, 0.0), (1, 8, 2.0)]
    close_pair = [(2, 1, 0.0), (2, 1, 0.05)]
    x_axis_atoms = [*distant_pair, *close_pair, (3, 6, 1.0), (3, 6, 1.0), (4, 9, 5.0)]
    atoms = [
        (mol_id, i, atomic_num, x, 0.0, 0.0)
        for i, (mol_id, atomic_num, x) in enumerate(x_axis_atoms)
    ]
    actual = forces.pairwise_repulsion(create_df(spark, ATOMS, atoms)).select(
        "atom_idx", "fx", "fy"
    )
    assert_rows_equal(
        actual, [(i, fx, 0) for i, fx in enumerate([-2, 2, -100, 100, 0, 0, 0])]
    )


def test_formulas_put_carbon_and_hydrogen_first(spark):
    molecules = {
        1: [17, 1, 6, 1, 1],
        2: [7, 35, 1, 1],
        3: [35, 5, 5, 0, 99, 17] + [6] * 12,
    }
    atoms = [
        (mol_id, i, z, 0.0, 0.0, 0.0)
        for mol_id, zs in molecules.items()
        for i, z in enumerate(zs)
    ]
    elements = create_df(spark, ELEMENTS, odd_campaign.ELEMENTS)
    formulas = structures.molecular_formula(create_df(spark, ATOMS, atoms), elements)
    assert_rows_equal(formulas, [(1, "CH3Cl"), (2, "H2BrN"), (3, "C12B2BrClX2")])


def test_large_molecule_geometry_and_forces_match_brute_force(spark):
    xyz = np.random.default_rng(0).uniform(-15, 15, (2500, 3))
    atoms = create_df(spark, ATOMS, [(1, i, 6, *point) for i, point in enumerate(xyz)])
    elements = create_df(spark, ELEMENTS, odd_campaign.ELEMENTS)
    displacements = xyz[:, None] - xyz
    distances = np.linalg.norm(displacements, axis=2)

    expected_bonds = np.argwhere(np.triu(distances <= 1.2 * (0.76 + 0.76), 1))
    assert_rows_equal(
        geometry.infer_bonds(atoms, elements).select("atom_a", "atom_b"),
        expected_bonds.tolist(),
    )
    descriptors = geometry.shape_descriptors(atoms, elements).select(
        "gyration_radius", "diameter"
    )
    assert_rows_equal(descriptors, [(np.sqrt(xyz.var(axis=0).sum()), distances.max())])
    np.fill_diagonal(distances, np.inf)
    expected_forces = (
        displacements * (36 / np.maximum(distances, 0.1) ** 2 / distances)[..., None]
    ).sum(axis=1)
    assert_rows_equal(
        forces.pairwise_repulsion(atoms),
        [(1, i, *force) for i, force in enumerate(expected_forces)],
    )


def test_forces_are_unchanged_when_molecules_span_arrow_batches(spark):
    atoms = create_df(spark, ATOMS, odd_campaign.ATOMS)
    expected = forces.pairwise_repulsion(atoms).collect()
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 4):
        assert_rows_equal(forces.pairwise_repulsion(atoms), expected, tolerance=0)
