"""Queries over the 3D structures of the input molecules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators import forces, geometry, structures
from chemledger.operators.molecules import get_valid_molecules
from chemledger.queries import shared_sql as sql
from chemledger.schemas import ATOMS, ELEMENTS, SMILES_LINES
from chemledger.sources.tables import read_table, read_tables

_DISTANCE = f"sqrt({' + '.join(f'(a.{c} - b.{c}) * (a.{c} - b.{c})' for c in 'xyz')})"
_ATOM_PAIRS = f"""{sql.NAMED_ATOMS_CTE},
    atom_pairs AS (
        SELECT a.mol_id, a.atom_idx AS atom_a, b.atom_idx AS atom_b, a.symbol AS symbol_a,
               b.symbol AS symbol_b, {_DISTANCE} AS distance,
               1.2 * (a.covalent_radius + b.covalent_radius) AS reach
        FROM named_atoms a JOIN named_atoms b ON a.mol_id = b.mol_id AND a.atom_idx < b.atom_idx)"""


def _forces_sql(atoms: str, distance_filter: str) -> str:
    magnitude = (
        f"a.atomic_number * b.atomic_number / pow(greatest({_DISTANCE}, 0.1), 2)"
    )
    sums = (
        f"coalesce(sum({magnitude} * (a.{c} - b.{c}) / {_DISTANCE}), 0) AS f{c}"
        for c in "xyz"
    )
    return f"""(
        SELECT a.*, {", ".join(sums)}
        FROM {atoms} a LEFT JOIN {atoms} b ON a.mol_id = b.mol_id AND {_DISTANCE} {distance_filter}
        GROUP BY ALL)"""


def assemble_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each molecule's symbols, atomic numbers and positions into parallel arrays."""
    return structures.assemble_geometry(*read_tables(spark, data_dir, ATOMS, ELEMENTS))


ASSEMBLE_GEOMETRY_SQL = f"WITH {sql.STRUCTURES_CTE} FROM geometries"


def molecular_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each molecule's formula from its atom counts."""
    return structures.molecular_formula(*read_tables(spark, data_dir, ATOMS, ELEMENTS))


MOLECULAR_FORMULA_SQL = f"WITH {sql.STRUCTURES_CTE} FROM formulas"


def pairwise_repulsion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net repulsive force on each atom from the other atoms in its molecule."""
    return forces.pairwise_repulsion(read_table(spark, data_dir, ATOMS))


PAIRWISE_REPULSION_SQL = (
    f"SELECT mol_id, atom_idx, fx, fy, fz FROM {_forces_sql('atoms', '> 0')}"
)


def repulsion_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the atoms five small steps along their repulsive forces to relieve steric clashes."""
    return forces.repulsion_steps(read_table(spark, data_dir, ATOMS))


_MOVE = "0.001 * 0.1 / greatest(0.1, 0.001 * sqrt(fx * fx + fy * fy + fz * fz))"
REPULSION_STEPS_SQL = (
    "WITH step0 AS (FROM atoms)"
    + "".join(f""", step{step + 1} AS MATERIALIZED (
            SELECT mol_id, atom_idx, atomic_number,
                   x + fx * {_MOVE} AS x, y + fy * {_MOVE} AS y, z + fz * {_MOVE} AS z
            FROM {_forces_sql(f"step{step}", ">= 0.000001")})""" for step in range(5))
    + " FROM step5"
)


def geometry_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check geometries for clashes, unknown elements and SMILES mismatches before submission."""
    atoms, elements, lines = read_tables(spark, data_dir, ATOMS, ELEMENTS, SMILES_LINES)
    return geometry.geometry_checks(atoms, elements, get_valid_molecules(lines))


GEOMETRY_CHECKS_SQL = f"""
    WITH {_ATOM_PAIRS}, {sql.WRITTEN_ATOMS_CTE},
    sizes AS (
        SELECT mol_id, count(*) AS n_atoms, count(*) - count(atomic_mass) AS n_unknown
        FROM named_atoms GROUP BY mol_id),
    heavy AS (
        SELECT mol_id, symbol, count(*) AS n FROM atoms JOIN elements USING (atomic_number)
        WHERE symbol <> 'H' GROUP BY ALL),
    unlike AS (
        SELECT mol_id FROM heavy FULL JOIN written_atoms w USING (mol_id, symbol)
        WHERE heavy.n IS DISTINCT FROM w.n)
    SELECT mol_id, n_atoms, n_unknown, min(distance) AS min_distance,
           count(*) FILTER (distance = 0) AS n_coincident,
           count(*) FILTER (distance > 0 AND distance < 0.1) AS n_too_close,
           CASE WHEN mol_id IN (SELECT mol_id FROM screened WHERE reject_reason IS NULL)
                THEN mol_id NOT IN (FROM unlike) END AS matches_smiles
    FROM sizes LEFT JOIN atom_pairs USING (mol_id) GROUP BY mol_id, n_atoms, n_unknown"""


def shape_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each structure's mass, radius of gyration and diameter."""
    return geometry.shape_descriptors(*read_tables(spark, data_dir, ATOMS, ELEMENTS))


SHAPE_DESCRIPTORS_SQL = f"""
    WITH {_ATOM_PAIRS},
    known AS (FROM named_atoms WHERE atomic_mass IS NOT NULL),
    centres AS (
        SELECT mol_id, wavg(x, atomic_mass) AS x, wavg(y, atomic_mass) AS y,
               wavg(z, atomic_mass) AS z
        FROM known GROUP BY mol_id),
    widths AS (SELECT mol_id, max(distance) AS width FROM atom_pairs WHERE reach > 0 GROUP BY ALL)
    SELECT mol_id, count(*) AS n_atoms, sum(atomic_mass) AS mass,
           if(max(width) > 0, sqrt(wavg(pow({_DISTANCE}, 2), atomic_mass)), 0) AS gyration_radius,
           coalesce(max(width), 0) AS diameter
    FROM known a JOIN centres b USING (mol_id) LEFT JOIN widths USING (mol_id) GROUP BY mol_id"""


def infer_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each structure's bonds from its atomic coordinates."""
    return geometry.infer_bonds(*read_tables(spark, data_dir, ATOMS, ELEMENTS))


INFER_BONDS_SQL = f"WITH {_ATOM_PAIRS} SELECT * EXCLUDE (reach) FROM atom_pairs WHERE distance <= reach"


def pair_distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of distances below 6 angstroms per element pair, in 0.1 angstrom bins."""
    return geometry.pair_distance_distribution(
        *read_tables(spark, data_dir, ATOMS, ELEMENTS)
    )


PAIR_DISTANCE_DISTRIBUTION_SQL = f"""
    WITH {_ATOM_PAIRS}
    SELECT least(p.symbol_a, p.symbol_b) AS symbol_a, greatest(p.symbol_a, p.symbol_b) AS symbol_b,
           floor(10 * distance)::INT AS bin, count(*) AS n_pairs,
           count(DISTINCT mol_id) AS n_molecules
    FROM atom_pairs p WHERE distance < 6 GROUP BY 1, 2, 3"""


def molecule_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each structure's connected components to detect salts, solvents and broken geometry."""
    return geometry.molecule_fragments(*read_tables(spark, data_dir, ATOMS, ELEMENTS))


MOLECULE_FRAGMENTS_SQL = f"""
    WITH RECURSIVE {_ATOM_PAIRS},
    bonds AS MATERIALIZED (SELECT mol_id, atom_a, atom_b FROM atom_pairs WHERE distance <= reach),
    links AS MATERIALIZED (FROM bonds UNION ALL SELECT mol_id, atom_b, atom_a FROM bonds),
    reached(mol_id, atom_a, origin) AS (
        SELECT mol_id, atom_idx, atom_idx FROM atoms UNION
        SELECT mol_id, atom_b, origin FROM reached JOIN links USING (mol_id, atom_a)
        WHERE origin < atom_b),
    members AS (SELECT mol_id, atom_a, min(origin) AS fragment_id FROM reached GROUP BY ALL)
    SELECT mol_id, fragment_id, count(DISTINCT atom_a) AS n_atoms, count(atom_b) AS n_bonds,
           n_bonds - n_atoms + 1 AS n_rings,
           row_number() OVER (PARTITION BY mol_id ORDER BY n_atoms DESC, fragment_id) = 1 AS is_main
    FROM members LEFT JOIN bonds USING (mol_id, atom_a) GROUP BY mol_id, fragment_id"""
