"""Parse SMILES into molecular graphs using window functions over a token table.

Running sums and last values replace a parser's stack, tracking the branch depth, the atom a token
attaches to (its anchor) and the other end of each ring closure. All windows and aggregations share
one partitioning by molecule, and a molecule's token count is bounded by its SMILES length.

For ``C1(=O)CN1`` the table is:

    text   mark  atom_idx  depth  anchor  label  closes  in_ring
    C                   0      0
    1                          0       0      1
    (                          1
    O      =            1      1       0                 no
    )                          0
    C                   2      0       0                 yes
    N                   3      0       2                 yes
    1                          0       3      1  yes     yes

An atom bonds to its anchor, and a closing label bonds its anchor to that of the opening label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    substring,
    when,
)

from chemledger.chemistry.elements import atomic_number_sql, valences_sql
from chemledger.functions.formulas import format_formula, count_symbols

# Bracket atom fields: isotope, symbol, chirality, hydrogen count, charge and atom class (unused).
_BRACKET_ATOM_PATTERN = (
    r"\[(\d{0,3})([A-Z][a-z]?|as|se|te|[bcnops*])(@(?:@|[A-Z]{2}\d\d?)?)?(H\d?)?"
    r"([+-]\d\d?|\+{1,3}|-{1,3})?(?::\d+)?\]"
)
_ATOM_PATTERN = rf"(?:Cl|Br|[BCNOPSFIbcnops*]|{_BRACKET_ATOM_PATTERN})"
_RING_LABEL_PATTERN = r"(?:\d|%\d\d)"
_BOND_SYMBOLS = r"-=#$:/\\"
_TOKEN_PATTERN = rf"[{_BOND_SYMBOLS}.]?(?:{_ATOM_PATTERN}|{_RING_LABEL_PATTERN})|[()]"
_WELL_FORMED_PATTERN = rf"\A{_ATOM_PATTERN}(?:\(?+[{_BOND_SYMBOLS}.]?+{_ATOM_PATTERN}|[{_BOND_SYMBOLS}]?+{_RING_LABEL_PATTERN}|\))*+\z"

AROMATIC_BOND_ORDER = 1.5
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def is_well_formed(smiles_col: str = "smiles") -> Column:
    """Check that the column contains only SMILES tokens, each valid after the previous one."""
    return col(smiles_col).rlike(_WELL_FORMED_PATTERN)


def parse_atoms(molecules: DataFrame) -> DataFrame:
    """Parse well-formed (mol_id, smiles) rows into one row per atom, indexing added hydrogens last.

    ``bonds`` is the atom's adjacency list, with fields ``to``, ``order`` and ``in_ring``.
    ``fault`` holds the validation error on every atom of an invalid molecule. Stereo markers are
    accepted but discarded.
    """
    tokens = _with_rings(
        _with_anchors(_tokenize_smiles(molecules.filter(is_well_formed())))
    )
    return _add_hydrogen_rows(_with_valence(_build_explicit_atoms(tokens)))


def _tokenize_smiles(molecules: DataFrame) -> DataFrame:
    """Return one row per parenthesis, atom or ring ``label``, with any bond symbol in ``mark``."""
    token_array = regexp_extract_all("smiles", lit(_TOKEN_PATTERN), 0)
    first_char = substring("token", 1, 1)
    is_label = substring("text", -1, 1).between("0", "9")
    cumulative_window = f"OVER (PARTITION BY mol_id ORDER BY pos {_CUMULATIVE_FRAME})"
    return (
        molecules.select("mol_id", posexplode(token_array).alias("pos", "token"))
        .withColumn(
            "mark",
            when(lit(f"{_BOND_SYMBOLS}.").contains(first_char), first_char).otherwise(
                ""
            ),
        )
        .selectExpr("mol_id", "pos", "mark", "substr(token, length(mark) + 1) AS text")
        .withColumns(
            {
                "label": when(is_label, expr("int(right(text, 2))")),
                "letters": when(
                    _is_bracket_atom(), _extract_bracket_group(2)
                ).otherwise(col("text")),
            }
        )
        .selectExpr("*", "label IS NULL AND text NOT IN ('(', ')') AS is_atom")
        .selectExpr(
            "*",
            "concat(upper(left(letters, 1)), substr(letters, 2)) AS symbol",
            f"int(sum(int(is_atom)) {cumulative_window}) - 1 AS atom_idx",
            f"sum(int(text = '(') - int(text = ')')) {cumulative_window} AS depth",
        )
        .selectExpr(
            "*", f"sum(int(mark = '.' AND depth = 0)) {cumulative_window} AS part"
        )
    )


def _is_bracket_atom() -> Column:
    return col("text").startswith("[")


def _extract_bracket_group(group: int) -> Column:
    return when(
        _is_bracket_atom(), regexp_extract("text", _BRACKET_ATOM_PATTERN, group)
    )


def _with_anchors(tokens: DataFrame) -> DataFrame:
    """Add ``anchor``: the previous atom in the token's branch, or else the branch's parent atom."""
    parent_window = f"OVER (PARTITION BY mol_id, depth - int(text = '(') ORDER BY pos {_PRECEDING_FRAME})"
    return (
        tokens.selectExpr(
            "*",
            "depth + int(text = ')') AS branch_depth",
            f"""if(is_atom, struct(atom_idx, {atomic_number_sql("symbol")} AS atomic_number,
                symbol != letters AS aromatic), NULL) AS atom""",
        )
        .withColumn(
            "tip", expr(f"if(text = '(', last(atom, true) {parent_window}, atom)")
        )
        .selectExpr(
            "*",
            f"""last(tip, true) OVER (PARTITION BY mol_id, branch_depth ORDER BY pos {_PRECEDING_FRAME})
                AS anchor""",
        )
    )


def _with_rings(tokens: DataFrame) -> DataFrame:
    """Pair ring-closure labels and flag ring bonds.

    The subtree below an atom's bond to its anchor is the rest of its branch, so that bond is in a
    ring if the set of open rings before the atom differs from the set at the end of the branch.
    A label that spans a dot links two fragments, and is in a ring only if other such labels
    complete a cycle.
    """
    label_window = "OVER (PARTITION BY mol_id, label ORDER BY pos)"
    fragment_link = (
        "struct(array(opener.part, part) AS ends, array(opener.pos) AS labels)"
    )
    ring_hash = f"""CASE WHEN is_ring THEN xxhash64(label, (use + 1) div 2)
        WHEN label IS NOT NULL AND size(links) > 1 THEN {_cross_fragment_ring_hash_sql()} ELSE 0L END"""
    reverse_window = f"OVER (PARTITION BY mol_id, branch_depth ORDER BY pos DESC {_CUMULATIVE_FRAME})"
    rings_at_branch_end = (
        f"coalesce(last(if(text = ')', open_rings, NULL), true) {reverse_window}, 0)"
    )
    normalize_bond = "nullif(translate({0}, concat('/', char(92)), '--'), '')".format
    return (
        tokens.selectExpr(
            "*",
            f"row_number() {label_window} AS use",
            f"lag(struct(anchor, mark, pos, part)) {label_window} AS opener",
            f"lead(part) {label_window} AS next_part",
        )
        .selectExpr(
            "*",
            "label IS NOT NULL AND use % 2 = 0 AS closes",
            "label IS NOT NULL AND part <=> if(use % 2 = 0, opener.part, next_part) AS is_ring",
        )
        .selectExpr(
            "*",
            f"""collect_list(if(closes AND NOT is_ring, {fragment_link}, NULL)) OVER (PARTITION BY mol_id)
                AS links""",
        )
        .withColumn("rings", expr(ring_hash))
        .selectExpr(
            "*",
            f"bit_xor(rings) OVER (PARTITION BY mol_id ORDER BY pos {_CUMULATIVE_FRAME}) AS open_rings",
            "lead(pos) OVER (PARTITION BY mol_id ORDER BY pos) IS NULL AS is_last",
        )
        .selectExpr(
            "*",
            f"if(closes, rings != 0, open_rings != {rings_at_branch_end}) AS in_ring",
            f"""CASE WHEN depth < 0 OR is_last AND depth > 0 THEN 'misplaced_parenthesis'
                WHEN label IS NOT NULL AND NOT closes AND next_part IS NULL THEN 'unclosed_ring'
                WHEN closes AND {normalize_bond("mark")} != {normalize_bond("opener.mark")}
                THEN 'conflicting_ring_bond'
                WHEN is_atom AND atom.atomic_number = 0 AND symbol != '*' THEN 'unknown_element'
                END AS fault""",
        )
    )


def _cross_fragment_ring_hash_sql() -> str:
    """Return SQL for the XOR of the hashes of all cross-fragment rings that use the current label.

    Each link is a path between two fragments and is extended by the earlier paths that start at
    one of its endpoints. A path with no remaining endpoints is a ring.
    """
    symmetric_difference = "array_union(array_except(p.{0}, q.{0}), array_except(q.{0}, p.{0})) AS {0}".format
    extended_path = f"""aggregate(paths, link, (p, q) -> if(array_contains(p.ends, get(q.ends, 0)),
        struct({symmetric_difference("ends")}, {symmetric_difference("labels")}), p))"""
    paths = f"""aggregate(links, slice(links, 1, 0),
        (paths, link) -> array_append(paths, {extended_path}))"""
    uses_label = "size(path.ends) = 0 AND array_contains(path.labels, if(closes, opener.pos, pos))"
    return f"aggregate({paths}, 0L, (sum, path) -> if({uses_label}, sum ^ xxhash64(path), sum))"


def _bond_struct_sql(to: str, order: str = "1D", in_ring: str = "false") -> str:
    return f"named_struct('to', {to}, 'order', {order}, 'in_ring', {in_ring})"


def _build_explicit_atoms(tokens: DataFrame) -> DataFrame:
    """Emit each bond for both of its atoms, then aggregate to one row per explicit atom."""
    bond_symbols = "concat(mark, if(closes, opener.mark, ''))"
    bond_order = f"""CASE WHEN contains({bond_symbols}, '=') THEN 2D WHEN contains({bond_symbols}, '#') THEN 3D
        WHEN contains({bond_symbols}, '$') THEN 4D
        WHEN earlier.aromatic AND later.aromatic AND in_ring AND NOT contains({bond_symbols}, '-')
        THEN {AROMATIC_BOND_ORDER}D ELSE 1D END"""

    def directed_edge_sql(src: str, dst: str) -> str:
        return (
            f"struct(coalesce({src}.atom_idx, 0) AS owner, {src == 'later'} AS is_own, "
            f"if(is_bond, {_bond_struct_sql(f'{dst}.atom_idx', 'order', 'in_ring')}, NULL) AS bond)"
        )

    edges = f"{directed_edge_sql('earlier', 'later')}, {directed_edge_sql('later', 'earlier')}"
    return (
        tokens.filter("is_atom OR closes OR fault IS NOT NULL")
        .selectExpr(
            "*",
            "if(closes, opener.anchor, anchor) AS earlier",
            "coalesce(atom, anchor) AS later",
        )
        .selectExpr(
            "*",
            "(is_atom OR closes) AND mark != '.' AND earlier IS NOT NULL AS is_bond",
            f"{bond_order} AS order",
        )
        .selectExpr("*", f"inline(array({edges}))")
        .groupBy("mol_id", col("owner").alias("atom_idx"))
        .agg(
            expr("""max(if(is_own AND is_atom, struct(text, symbol, atom.atomic_number,
                atom.aromatic, depth = 0 AND NOT in_ring AND size(links) < 2 AS starts_segment),
                NULL)) AS written"""),
            expr("sort_array(collect_list(bond)) AS bonds"),
            expr("min(fault) AS fault"),
        )
        .select("mol_id", "atom_idx", "written.*", "bonds", "fault")
    )


def _with_valence(atoms: DataFrame) -> DataFrame:
    """Parse bracket atoms, count the others' implicit hydrogens and validate the chemistry.

    A charged atom takes the valences of its isoelectronic element. An aromatic atom with a free
    valence needs a double bond to another such atom, so each connected cluster of them must have
    an even size. Clusters are computed per segment: a section of the main chain, including its
    branches, whose boundaries no ring crosses.
    """
    regex_groups = {"mass": 1, "h": 4, "sign": 5}
    molecule_window = "OVER (PARTITION BY mol_id)"
    segment_window = "OVER (PARTITION BY mol_id, segment)"
    unsaturated_atom = f"if(spare = 1, struct(atom_idx, filter(bonds, b -> b.order = {AROMATIC_BOND_ORDER}D).to), NULL)"
    clusters = """aggregate(needy, array()::array<array<int>>, (found, atom) -> array_append(
        filter(found, c -> NOT arrays_overlap(c, atom.to)),
        array_append(flatten(filter(found, c -> arrays_overlap(c, atom.to))), atom.atom_idx)))"""
    segment = f"sum(int(starts_segment)) OVER (PARTITION BY mol_id ORDER BY atom_idx {_CUMULATIVE_FRAME})"
    return (
        atoms.withColumns(
            {
                name: _extract_bracket_group(group)
                for name, group in regex_groups.items()
            }
        )
        .selectExpr(
            "*",
            "try_cast(mass AS int) AS isotope",
            "coalesce(try_cast(substr(h, 2) AS int), length(h)) AS stated",
            """coalesce(try_cast(sign AS int), length(sign) * if(sign LIKE '-%', -1, 1), 0)
                AS charge""",
            "aggregate(bonds, 0, (used, bond) -> used + int(bond.order)) AS used",
        )
        .selectExpr(
            "*",
            f"""if(symbol = '*' OR {valences_sql("atomic_number")} IS NULL, NULL,
                {valences_sql("atomic_number - charge")}) AS valences""",
        )
        .selectExpr(
            "*", "int(aromatic AND used + coalesce(stated, 0) < valences[0]) AS spare"
        )
        .selectExpr(
            "*",
            """coalesce(stated, array_min(filter(valences, v -> v >= used)) - used - spare, 0)
                AS hydrogens""",
            f"{segment} AS segment",
        )
        .selectExpr("*", f"collect_list({unsaturated_atom}) {segment_window} AS needy")
        .selectExpr(
            "*",
            f"""CASE
                WHEN size(array_distinct(bonds.to)) < size(bonds) THEN 'repeated_bond'
                WHEN used + hydrogens > array_max(valences) THEN 'too_many_bonds'
                WHEN symbol = 'N' AND size(bonds) + hydrogens > 4 THEN 'too_many_bonds'
                WHEN aromatic AND NOT array_contains(bonds.order, {AROMATIC_BOND_ORDER}D) THEN 'not_aromatic'
                WHEN atom_idx = get(needy, 0).atom_idx AND exists({clusters}, c -> size(c) % 2 = 1)
                THEN 'not_aromatic'
                END AS bad_chemistry""",
        )
        .withColumn(
            "fault",
            expr(
                f"coalesce(min(fault) {molecule_window}, min(bad_chemistry) {molecule_window})"
            ),
        )
    )


def _add_hydrogen_rows(atoms: DataFrame) -> DataFrame:
    """Explode hydrogen counts into separate rows, indexed after the explicit atoms."""
    atom_window = "PARTITION BY mol_id ORDER BY atom_idx"
    first_hydrogen_idx = f"count(*) OVER (PARTITION BY mol_id) + sum(hydrogens) OVER ({atom_window}) - hydrogens"
    hydrogen_bonds = f"transform(array_repeat(first_added, hydrogens), (i, k) -> {_bond_struct_sql('i + k')})"
    hydrogen_exprs = {
        "atom_idx": "first_added + copy - 1",
        "symbol": "'H'",
        "atomic_number": "1",
        "isotope": "NULL",
        "charge": "0",
        "aromatic": "false",
        "bonds": f"array({_bond_struct_sql('atom_idx')})",
    }
    columns = (
        f"if(copy = 0, {name}, {value}) AS {name}"
        for name, value in hydrogen_exprs.items()
    )
    return (
        atoms.selectExpr("*", f"int({first_hydrogen_idx}) AS first_added")
        .withColumn("bonds", expr(f"concat(bonds, {hydrogen_bonds})"))
        .selectExpr("*", "posexplode(array_repeat(0, hydrogens + 1)) AS (copy, unused)")
        .selectExpr("mol_id", *columns, "fault")
    )


def gather_molecules(atoms: DataFrame) -> DataFrame:
    """Aggregate ``parse_atoms`` output to one row per molecule.

    Invalid molecules have a ``fault``; valid ones have a ``formula``, ``atoms`` and ``bonds``.
    """
    valid_filter = "FILTER (WHERE fault IS NULL)"
    atom = "struct(atom_idx, symbol, atomic_number, isotope, charge, aromatic)"
    bonds = """transform(filter(bonds, bond -> bond.to > atom_idx), bond -> struct(
        atom_idx AS atom_a, bond.to AS atom_b, bond.order AS order, bond.in_ring AS in_ring))"""
    molecules = atoms.groupBy("mol_id", "fault").agg(
        expr(f"collect_list(symbol) {valid_filter} AS symbols"),
        expr(f"sum(charge) {valid_filter} AS charge"),
        expr(f"sort_array(collect_list({atom}) {valid_filter}) AS atoms"),
        expr(f"sort_array(flatten(collect_list({bonds}) {valid_filter})) AS bonds"),
    )
    charge_suffix = expr(
        """concat(CASE sign(charge) WHEN 1 THEN '+' WHEN -1 THEN '-' WHEN 0 THEN '' END,
        if(abs(charge) > 1, string(abs(charge)), ''))"""
    )
    formula = concat(format_formula(count_symbols("symbols")), charge_suffix).alias(
        "formula"
    )
    return molecules.select("mol_id", "fault", formula, "atoms", "bonds")
