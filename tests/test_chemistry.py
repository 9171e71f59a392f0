from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from chemledger.chemistry import substructures
from chemledger.chemistry.audits import find_formula_mismatches
from chemledger.chemistry.elements import SYMBOLS
from chemledger.chemistry.substructures import count_matches, substructure_screen
from chemledger.chemistry.toolkit import with_graphs
from chemledger.queries.chemistry import GROUPS
from chemledger.schemas import CALCULATIONS, PROPERTIES
from chemledger.sources.tables import read_table
from tests.helpers import NAN, assert_rows_equal, data_dir, create_df

EXPECTED_FORMULAS = {
    "C": "CH4",
    "FB(F)N(B(F)F)B(F)F": "B3F6N",
    "O=BN(B=O)B=O": "B3NO3",
    "c1ccccc1": "C6H6",
    "c1ccncc1": "C5H5N",
    "c1cc[nH]c1": "C4H5N",
    "c1cc[se]c1": "C4H4Se",
    "Cn1cnc2c1c(=O)n(C)c(=O)n2C": "C8H10N4O2",
    "CC(=O)[O-].[Na+]": "C2H3NaO2",
    "[NH3+]CC[NH3+]": "C2H10N2+2",
    "[O--]": "O-2",
    "CS(=O)(=O)C": "C2H6O2S",
    "[13CH3][2H]": "CH4",
    "C%12CC%12": "C3H6",
    "*CO": "CH3*O",
    "[H][H]": "H2",
    "[H+].[F-].[He]": "HFHe",
    "I[I-]I": "I3-",
    "N[C@@H](C)/C=C\\F": "C4H8FN",
    "C=1CCCC=1": "C5H8",
    "c1ccc2cccc2cc1": "C10H8",
    "c(cc1)(ccc1)C": "C7H8",
}
# Intentionally invalid SMILES, mapped to their expected reject reasons.
EXPECTED_PARSE_ERRORS = {
    "C C": "illegal_character",
    "C(": "unbalanced_parentheses",
    "smiles": "syntax_error",
    "C()C": "syntax_error",
    "CC=": "syntax_error",
    "C)C(C": "misplaced_parenthesis",
    "C1CC": "unclosed_ring",
    "C11": "repeated_bond",
    "C1C1": "repeated_bond",
    "C[Xx]": "unknown_element",
    "C(C)(C)(C)(C)C": "too_many_bonds",
    "CN(C)(C)C": "too_many_bonds",
    "C[OH2]": "too_many_bonds",
    "CFC": "too_many_bonds",
    "C[F-](C)(C)C": "too_many_bonds",
    "C[O-2](C)(C)C": "too_many_bonds",
    "C[H+](C)C": "too_many_bonds",
    "C[He]C": "too_many_bonds",
    "C=1CCCC#1": "conflicting_ring_bond",
    "c1cccc1.c1cccc1": "not_aromatic",
    "c1cccc1Cc1cccc1": "not_aromatic",
    "c1cc2CCc3cccc3CCc2c1": "not_aromatic",
    "ccC": "not_aromatic",
    "c1cccc1": "not_aromatic",
    "c1ccnc1": "not_aromatic",
}


def parse_graphs(spark, smiles_list):
    return with_graphs(
        create_df(spark, "mol_id bigint, smiles string", list(enumerate(smiles_list)))
    )


def test_parses_smiles_into_formulas_or_reject_reasons(spark):
    graphs = parse_graphs(spark, [*EXPECTED_FORMULAS, *EXPECTED_PARSE_ERRORS, "C"])
    expected = [
        (smiles, formula, None)
        for smiles, formula in [*EXPECTED_FORMULAS.items(), ("C", "CH4")]
    ]
    expected += [
        (smiles, None, reason) for smiles, reason in EXPECTED_PARSE_ERRORS.items()
    ]
    assert_rows_equal(graphs.select("smiles", "formula", "reject_reason"), expected)
    assert len(SYMBOLS) == len(set(SYMBOLS)) == 118


def test_parses_bonds_in_branches_and_rings(spark):
    (graph,) = parse_graphs(spark, ["N#CC(C(=O)F)(Cl)c1ccoc1c1ccoc1"]).collect()
    single_bonds = [(1, 2), (2, 3), (3, 5), (2, 6), (2, 7), (11, 12)]
    chain_bonds = [(0, 1, 3), (3, 4, 2), *((a, b, 1) for a, b in single_bonds)]
    ring_bonds = [(a + k, a + k + 1) for a in (7, 12) for k in range(4)] + [
        (7, 11),
        (12, 16),
    ]
    ch_bonds = [(atom, 17 + k, 1) for k, atom in enumerate([8, 9, 13, 14, 16])]
    expected = [(*bond, False) for bond in chain_bonds + ch_bonds] + [
        (*b, 1.5, True) for b in ring_bonds
    ]
    assert_rows_equal(graph.bonds, expected)


def test_computed_formulas_match_sample_data(spark):
    def count_formula_tokens(formula: str) -> Counter:
        return Counter(re.findall(r"[A-Z*][a-z]?\d*|[+-]\d*", formula))

    calculations = read_table(spark, data_dir("sf0.01"), CALCULATIONS)
    calculations = calculations.dropna(subset=["smiles", "formula"])
    calculations = calculations.selectExpr("id AS mol_id", "smiles", "formula AS given")
    rows = with_graphs(calculations).select("formula", "given").collect()
    assert len(rows) > 2000
    assert [
        row
        for row in rows
        if count_formula_tokens(row.formula) != count_formula_tokens(row.given)
    ] == []


def test_classifies_formula_mismatches(spark):
    cases = [
        (" CCO\t", " O1H5C2H ", None),
        ("*CO", "CH3OX", None),
        ("CC(=O)[O-]", "C2H3N0O2-1", None),
        ("O", "H2O+0", None),
        (" ", "junk", None),
        (None, None, None),
        ("C1CC", None, "bad_smiles"),
        ("C C", "C2", "bad_smiles"),
        ("O", "\u00a0", "missing_formula"),
        ("O", None, "missing_formula"),
        ("O", "h2o", "bad_formula"),
        ("O", "H₂O", "bad_formula"),
        ("O", "+", "bad_formula"),
        ("[C-]#[O+]", "Co", "heavy_atoms"),
        ("O", "H3O" + "9" * 400, "heavy_atoms"),
        ("O", "O-", "hydrogens"),
        ("[O--]", "O-", "charge"),
    ]
    df = create_df(spark, "smiles string, formula string", cases)
    mismatches = find_formula_mismatches(df).select("smiles", "formula", "problem")
    assert_rows_equal(mismatches, [case for case in cases if case[2]])


def test_substructure_screen_counts_groups_and_rejects_invalid_patterns(spark):
    jobs = [
        (1, "c1ccc2ccccc2c1C#N"),
        (2, "c1ccc2ccccc2c1C#N"),
        (3, "C1=CC=CC=C1"),
        (4, "N#CC("),
    ]
    jobs += [(5, "[O-][13C](=O)O[H]"), (6, None)]
    calculations = [(*job, None, None, None, "COMPLETED") for job in jobs] + [
        (7, "CC#N")
    ]
    band_gaps = [
        (1, "band_gap", 3.0, "eV"),
        (2, "band_gap", 9.0, "Ha"),
        (2, "band_gap", NAN, "eV"),
    ]
    tables = create_df(spark, CALCULATIONS, calculations), create_df(
        spark, PROPERTIES, band_gaps
    )
    first_job_matches = {"C#N": 1, "c1ccccc1": 2, "c1ccc2ccccc2c1": 1, "N": 1}
    assert_rows_equal(
        substructure_screen(*tables, [*GROUPS, "N"]),
        [(pattern, jobs[0][1], n, 2, 3.0) for pattern, n in first_job_matches.items()]
        + [("C=CC=C", jobs[2][1], 3, 1, None), ("C(=O)O", jobs[4][1], 2, 1, None)],
    )
    for invalid_pattern in ("C.C", "C(", "[H]"):
        with pytest.raises(ValueError):
            count_matches(tables[0], [invalid_pattern])


def test_count_matches_prefilters_smiles_by_pattern_tokens(spark, monkeypatch):
    expected = [
        ("C#N", "N#[13C]C", 1),
        ("C=C", "C=1CC1", 1),
        ("c1cc[se]c1", "[se]1cccc1C", 1),
        ("CCl", "Clc1ccccc1", 1),
        ("C*", "*CC*", 2),
    ]
    candidates, excluded = [(row[1],) for row in expected] + [("C#CN",)], [
        ("CCN",),
        ("C1CC[Se]C1",),
    ]
    original_parse = substructures.for_each_smiles
    parsed_rows = []

    def parse_spy(df, aggregate):
        parsed_rows.extend(df.collect())
        return original_parse(df, aggregate)

    monkeypatch.setattr(substructures, "for_each_smiles", parse_spy)
    molecules = create_df(spark, "smiles string", candidates + excluded)
    assert_rows_equal(count_matches(molecules, [row[0] for row in expected]), expected)
    assert_rows_equal(parsed_rows, candidates)


def random_adjacency_list(rng: random.Random) -> list[set]:
    adjacency = [set() for _ in range(rng.randrange(4, 16))]
    tree_edges = [
        (atom, rng.randrange(max(0, atom - 3), atom))
        for atom in range(1, len(adjacency))
    ]
    for a, b in tree_edges + [
        rng.sample(range(len(adjacency)), 2) for _ in range(rng.randrange(5))
    ]:
        if len(adjacency[a]) < 4 and len(adjacency[b]) < 4:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def random_smiles(adjacency: list[set], rng: random.Random) -> str:
    children = {}

    def visit(atom: int) -> None:
        children[atom] = []
        for neighbor in rng.sample(sorted(adjacency[atom]), len(adjacency[atom])):
            if neighbor not in children:
                children[atom].append(neighbor)
                visit(neighbor)

    def to_smiles(atom: int, parent: int | None) -> str:
        ring_bonds = [
            frozenset((atom, neighbor))
            for neighbor in adjacency[atom] - {parent, *children[atom]}
        ]
        smiles = "C" + "".join(
            f"%{ring_labels.setdefault(bond, 10 + len(ring_labels))}"
            for bond in ring_bonds
        )
        branches = [to_smiles(child, atom) for child in children[atom]]
        return (
            smiles
            + "".join(f"({branch})" for branch in branches[:-1])
            + "".join(branches[-1:])
        )

    ring_labels = {}
    start = rng.randrange(len(adjacency))
    visit(start)
    return to_smiles(start, None)


def test_match_counts_equal_brute_force_on_random_smiles(spark):
    patterns = {
        "C1CC1": [(0, 1), (1, 2), (0, 2)],
        "CC(C)C": [(0, 1), (1, 2), (1, 3)],
        "C1CCC1": [(0, 1), (1, 2), (2, 3), (0, 3)],
    }
    rng, expected_counts = random.Random(5), {}
    for graph in (random_adjacency_list(rng) for _ in range(60)):
        smiles_variants = [random_smiles(graph, rng) for _ in range(4)]
        for pattern, bonds in patterns.items():
            atom_mappings = permutations(range(len(graph)), pattern.count("C"))
            matches = {
                frozenset(m)
                for m in atom_mappings
                if all(m[a] in graph[m[b]] for a, b in bonds)
            }
            expected_counts |= {
                (pattern, smiles): len(matches) for smiles in smiles_variants
            }
    molecules = create_df(spark, "smiles string", [key[1:] for key in expected_counts])
    expected_rows = [(*key, n) for key, n in expected_counts.items() if n]
    assert_rows_equal(count_matches(molecules, list(patterns)), expected_rows)


def test_parser_handles_corrupted_and_long_smiles_without_raising(spark):
    rng = random.Random(6)
    tokens = [
        *"CcNnOoSFH()[]=#/\\.:$12%@+-*",
        "",
        "Cl",
        "[Fe]",
        "[C@]",
        "[S@@]",
        "[nH]",
        "%10",
    ]
    smiles_list = ["C" * 1000, "c1ccc(cc1)" * 60, "[Fe]" + "(F)" * 12]
    # Intentionally corrupt each SMILES string with a random edit.
    for smiles in [*EXPECTED_FORMULAS, *EXPECTED_PARSE_ERRORS] * 70:
        pos = rng.randrange(len(smiles))
        smiles_list.append(
            smiles[:pos] + rng.choice(tokens) + smiles[pos + rng.randrange(2) :]
        )
    graphs = parse_graphs(spark, smiles_list)
    valid_rows = (
        graphs.filter("reject_reason IS NULL")
        .selectExpr("mol_id", "size(atoms)")
        .collect()
    )
    assert graphs.count() == len(smiles_list) and {(0, 3002), (1, 602), (2, 13)} < set(
        valid_rows
    )
