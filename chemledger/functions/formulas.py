"""Column expressions for formatting and parsing molecular formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    expr,
    lit,
    regexp_extract_all,
    sort_array,
    substr,
    transform,
    when,
)


def count_symbols(symbols: str) -> Column:
    """Count each symbol in an array column, returning sorted ``(symbol, n)`` structs."""
    return expr(
        f"transform(sort_array(array_distinct({symbols})), s -> named_struct("
        f"'symbol', s, 'n', bigint(size({symbols}) - size(array_remove({symbols}, s)))))"
    )


def format_formula(counts: Column) -> Column:
    """Format ``(symbol, n)`` structs as a formula: C, H, then the rest, omitting counts of 1.

    Digits sort before letters, so the formatted terms sort in the same order as their symbols.
    """

    def to_sortable_term(term: Column) -> Column:
        symbol, n = term["symbol"], term["n"]
        sort_prefix = when(symbol == "C", "0").when(symbol == "H", "1").otherwise("2")
        return concat(sort_prefix, symbol, when(n > 1, n.cast("string")).otherwise(""))

    sorted_terms = sort_array(transform(counts, to_sortable_term))
    return array_join(transform(sorted_terms, lambda term: substr(term, lit(2))), "")


def chemical_system(formula: str = "formula") -> Column:
    """Return the formula's distinct symbols, sorted and joined by hyphens, e.g. ``C-Cl-H``."""
    symbols = regexp_extract_all(formula, lit("[A-Z][a-z]?"), 0)
    return array_join(sort_array(array_distinct(symbols)), "-")


def parse_formula_terms(formula: str = "formula") -> Column:
    """Parse a formula into ``(symbol, n)`` structs, skipping charges and wildcards."""
    term_pattern = "([A-Z][a-z]?)([0-9]*)"
    return expr(
        f"zip_with(regexp_extract_all({formula}, '{term_pattern}', 1), "
        f"regexp_extract_all({formula}, '{term_pattern}', 2), "
        "(s, n) -> named_struct('symbol', s, 'n', if(n = '', 1D, double(n))))"
    )
