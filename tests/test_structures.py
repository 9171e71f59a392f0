"""Tests for similarity search and XYZ export. Receipts and responses are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import pytest

from chemledger.chemistry.elements import symbol_table
from chemledger.chemistry.similarity import find_most_similar_calculated
from chemledger.chemistry.substructures import count_matches
from chemledger.chemistry.toolkit import with_graphs
from chemledger.operators.molecules import parse_molecule_lines
from chemledger.plans.publish import export_structures, read_structures
from chemledger.queries import chemistry
from chemledger.scaling import overlaps, pairs
from chemledger.scaling.overlaps import best_jaccard_matches
from chemledger.schemas import (
    ATOMS,
    CALCULATIONS,
    PROPERTIES,
    RECEIPTS,
    RESPONSES,
    SMILES_LINES,
)
from chemledger.session import setting
from chemledger.sources.tables import read_tables
from tests.helpers import (
    NAN,
    assert_rows_equal,
    at,
    data_dir,
    make_result_json,
    create_df,
    count_shuffled_rows,
    list_part_files,
)


def create_molecules_df(spark, *smiles):
    return create_df(spark, "smiles string", [(text,) for text in smiles])


def tanimoto(a: set, b: set) -> float:
    return len(a & b) / max(len(a | b), 1)


def atom_environments(graph) -> set:
    symbols = {atom.atom_idx: atom.symbol for atom in graph.atoms}
    adjacency = defaultdict(list)
    for bond in graph.bonds:
        adjacency[bond.atom_a].append(bond.atom_b)
        adjacency[bond.atom_b].append(bond.atom_a)
    heavy_adj = {
        i: [j for j in adjacency[i] if symbols[j] != "H"]
        for i in symbols
        if symbols[i] != "H"
    }
    labels = {
        i: (symbols[i], len(adjacency[i]) - len(heavy_adj[i]), len(heavy_adj[i]))
        for i in heavy_adj
    }
    environments = set(labels.values())
    for _ in range(2):
        neighbour_counts = {
            i: frozenset(Counter(labels[j] for j in heavy_adj[i]).items())
            for i in heavy_adj
        }
        labels = {i: (labels[i], neighbour_counts[i]) for i in heavy_adj}
        environments |= set(labels.values())
    return environments


def test_similarity_search_matches_brute_force_on_sample_data(spark):
    lines_df, calculations_df = read_tables(
        spark, data_dir("sf0.01"), SMILES_LINES, CALCULATIONS
    )
    completed_df = calculations_df.filter("status = 'COMPLETED'").selectExpr(
        "smiles", "true AS is_known"
    )
    molecules_df = completed_df.union(
        parse_molecule_lines(lines_df).selectExpr("smiles", "false")
    ).distinct()
    references, queries = {}, {}
    for graph in with_graphs(molecules_df).filter("reject_reason IS NULL").collect():
        (references if graph.is_known else queries)[graph.smiles] = atom_environments(
            graph
        )
    best_scores = {
        s: max(tanimoto(query, ref) for ref in references.values())
        for s, query in queries.items()
    }

    matches = chemistry.closest_calculated_structures(
        spark, data_dir("sf0.01")
    ).collect()
    expected = [
        (smiles, score) for smiles, score in best_scores.items() if score >= 0.4
    ]
    assert_rows_equal(
        [(row.smiles, row.similarity) for row in matches], expected, tolerance=0
    )
    assert all(
        tanimoto(queries[r.smiles], references[r.neighbour]) == r.similarity
        for r in matches
    )
    assert sum(row.similarity < 1 for row in matches) > 10


def test_similarity_search_matches_hand_computed_values(spark):
    completed = [
        (1, "OCC"),
        (2, " CCO"),
        (3, " CCO"),
        (4, "CCCCCCCC"),
        (5, "C(("),
        (6, "[H][H]"),
    ]
    calculations = [
        (i, smiles, None, None, None, "COMPLETED")
        for i, smiles in [*completed, (7, None)]
    ]
    calculations.append((8, "N", None, None, None, "FAILED"))
    band_gaps = [
        (2, 6.5, "eV"),
        (3, 7.0, "eV"),
        (3, NAN, "eV"),
        (3, 9.0, "Ha"),
        (4, 8.0, None),
    ]
    matches_df = find_most_similar_calculated(
        create_molecules_df(
            spark, "C([H])CO", "C([H])CO", "CCCCCC", "N", "[H][H]", "C((", None
        ),
        create_df(spark, CALCULATIONS, calculations),
        create_df(
            spark,
            PROPERTIES,
            [(job_id, "band_gap", *rest) for job_id, *rest in band_gaps],
        ),
    )
    # Octane shares hexane's 2 + 3 + 3 atom environments and adds one, three bonds from either end.
    assert_rows_equal(
        matches_df,
        [("C([H])CO", " CCO", 1.0, 7.0), ("CCCCCC", "CCCCCCCC", 8 / 9, None)],
    )


def test_best_jaccard_match_is_exact_when_common_features_are_tiled(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 16)
    monkeypatch.setattr(overlaps, "BLOCK_FEATURES", 400)
    rng = random.Random(0)
    references, queries = (
        list(
            {frozenset(rng.choices(range(30), k=rng.randrange(25))) for _ in range(200)}
        )
        for _ in range(2)
    )
    schema = "id bigint, features array<bigint>"
    input_dfs = (
        create_df(spark, schema, list(enumerate(map(sorted, sets))))
        for sets in (queries, references)
    )
    best_scores = [max(tanimoto(query, ref) for ref in references) for query in queries]
    matches_df = best_jaccard_matches(*input_dfs, floor=0.5).select("id", "similarity")
    assert_rows_equal(
        matches_df, [(i, score) for i, score in enumerate(best_scores) if score >= 0.5]
    )
    with pytest.raises(ValueError):
        best_jaccard_matches(matches_df, matches_df, floor=0)


def random_similarity_case(
    spark, n_features: int, set_sizes: range
) -> tuple[list, list[float]]:
    """Return random query and reference DataFrames, and each query's highest similarity."""
    rng = random.Random(1)
    queries, references = (
        list(
            {
                frozenset(rng.sample(range(n_features), rng.choice(set_sizes)))
                for _ in range(300)
            }
        )
        for _ in range(2)
    )
    schema = "id bigint, features array<bigint>"
    input_dfs = [
        create_df(spark, schema, list(enumerate(map(sorted, sets))))
        for sets in (queries, references)
    ]
    return input_dfs, [
        max(tanimoto(query, ref) for ref in references) for query in queries
    ]


def test_jaccard_search_does_not_shuffle_sets_once_per_feature(spark, no_broadcasts):
    input_dfs, best_scores = random_similarity_case(spark, 600, range(60, 90))

    def run_search() -> None:
        assert_rows_equal(
            best_jaccard_matches(*input_dfs, floor=0.05).select("id", "similarity"),
            enumerate(best_scores),
        )

    assert count_shuffled_rows(spark, run_search) < 15 * 600


def test_best_jaccard_match_is_exact_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_FEATURES", 700)
    input_dfs, best_scores = random_similarity_case(spark, 30, range(20))
    matches_df = best_jaccard_matches(*input_dfs, floor=0.5).select("id", "similarity")
    assert 0.5 in best_scores
    assert_rows_equal(
        matches_df, [(i, score) for i, score in enumerate(best_scores) if score >= 0.5]
    )


def test_substructure_screen_matches_padded_smiles_and_preserves_whitespace(spark):
    matches_df = count_matches(
        create_molecules_df(spark, " CC#N", "CC#N\n", "CC #N"), ["C#N"]
    )
    assert_rows_equal(matches_df, [("C#N", " CC#N", 1), ("C#N", "CC#N\n", 1)])


def test_parses_ring_closures_across_dot_separators(spark):
    expected = [
        ("c1cc2.c1cc2", "C6H6", 6),
        ("c1c2.c2c3.c3c1", "C6H6", 6),
        ("C1.C1", "C2H6", 0),
        ("C1.C12.C2", "C3H8", 0),
        ("C1C2C3.C1C2.O3", "C5H10O", 4),
        ("c1ccccc12.c2(cccc1)c1", "C12H10", 12),
    ]
    parsed_df = with_graphs(create_molecules_df(spark, *(row[0] for row in expected)))
    ring_bond_count = "size(filter(bonds, bond -> bond.in_ring))"
    assert_rows_equal(
        parsed_df.selectExpr("smiles", "formula", ring_bond_count), expected
    )


def test_export_writes_plain_xyz_and_overwrites_on_rerun(spark, tmp_path):
    def run_export(*responses):
        responses_df = create_df(
            spark,
            RESPONSES,
            [(n, j, at(0), body) for n, (j, body) in enumerate(responses)],
        )
        return export_structures(
            receipts_df, responses_df, lines_df, atoms_df, symbol_table(spark), path
        )

    path = tmp_path / "frames [1]"
    property_name = 'Δ"\n{"job_id": 😀'
    receipts_df = create_df(
        spark, RECEIPTS, [(1, job_id, at(0)) for job_id in (7, 7, 8, 9)]
    )
    lines_df = create_df(spark, SMILES_LINES, [(1, 1, "\tO*")])
    atoms_df = create_df(
        spark, ATOMS, [(1, 5, 0, 1e-300, -0.0, 1e22), (1, 2, 8, 0.1 + 0.2, 1.0, -2.5)]
    )
    properties = {
        property_name: {"value": 1.5, "units": "Å"},
        "bare": True,
        "lost": {"value": NAN},
    }
    exported_df = run_export(
        (7, make_result_json(properties=properties)),
        (8, make_result_json()),
        (9, None),
        (9, make_result_json()),
    )
    structure = (1, "O*", 2, ["O", "X"], [[0.1 + 0.2, 1.0, -2.5], [1e-300, -0.0, 1e22]])
    expected = [
        (7, *structure, ["bare", property_name], [1.0, 1.5], [None, "Å"]),
        (8, *structure, [], [], []),
    ]
    assert_rows_equal(exported_df, expected, tolerance=0)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 23):
        assert_rows_equal(read_structures(spark, path), expected, tolerance=0)

    run_export((7, make_result_json(properties=properties)))
    (part_file,) = list_part_files(path)
    atom_count, comment, *atom_lines = part_file.read_text("ascii").splitlines()
    assert (atom_count, atom_lines) == (
        "2",
        ["O 0.30000000000000004 1.0 -2.5", "X 1.0E-300 -0.0 1.0E22"],
    )
    expected_properties = {
        "bare": {"value": 1.0, "units": None},
        property_name: properties[property_name],
    }
    assert json.loads(comment) == {
        "job_id": 7,
        "mol_id": 1,
        "smiles": "O*",
        "properties": expected_properties,
    }
