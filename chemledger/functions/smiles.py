"""Column expressions for SMILES strings that do not require a molecular graph."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring,
    transform,
    upper,
    when,
)

from chemledger.functions.text import count_occurrences

# Matches strings that contain only valid SMILES characters.
_VALID_CHARS_PATTERN = r"\A[A-Za-z0-9()\[\].=#$:/\\@+%*-]*+\z"
# Matches a bracket atom or an organic-subset symbol, which needs no brackets.
_ATOM_PATTERN = r"\[[^\]]*+\]|Cl|Br|[BCNOPSFIbcnops]"
_ATOM_SYMBOL_PATTERN = r"\A\[?[0-9]*+([A-Za-z][a-z]?)"


def reject_reason(smiles: str = "smiles") -> Column:
    """Return the first failed SMILES syntax check, or null. Chemical validity is not checked."""
    return (
        when(~col(smiles).rlike(_VALID_CHARS_PATTERN), "illegal_character")
        .when(
            count_occurrences(smiles, "(") != count_occurrences(smiles, ")"),
            "unbalanced_parentheses",
        )
        .when(
            count_occurrences(smiles, "[") != count_occurrences(smiles, "]"),
            "unbalanced_brackets",
        )
    )


def heavy_atom_symbols(smiles: str = "smiles") -> Column:
    """Extract the element symbol of each non-hydrogen atom, capitalizing aromatic symbols."""

    def extract_symbol(atom: Column) -> Column:
        bracket_symbol = regexp_extract(atom, _ATOM_SYMBOL_PATTERN, 1)
        raw_symbol = when(atom.startswith("["), bracket_symbol).otherwise(atom)
        return concat(upper(substring(raw_symbol, 1, 1)), substring(raw_symbol, 2, 1))

    symbols = transform(
        regexp_extract_all(smiles, lit(_ATOM_PATTERN), 0), extract_symbol
    )
    return array_remove(array_remove(symbols, ""), "H")
