"""Validate stored molecular formulas against their SMILES structures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
    zip_with,
)

from chemledger.chemistry.toolkit import with_graphs
from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.functions.text import null_if_empty, strip_whitespace

_FORMULA_TERM_PATTERN = r"([A-Z][a-z]?|\*)([0-9]*+)"
_VALID_FORMULA_PATTERN = rf"\A(?:{_FORMULA_TERM_PATTERN})++(?:[+-][0-9]*+)?\z"


def find_formula_mismatches(calculations: DataFrame) -> DataFrame:
    """Return rows whose ``formula`` does not match their SMILES, skipping rows without a SMILES.

    ``problem`` is the first failed check: bad_smiles, missing_formula, bad_formula, or a difference
    from ``expected_formula`` in heavy_atoms, hydrogens or charge. The comparison ignores
    surrounding whitespace, term order and explicit counts of 1, sums repeated symbols, and treats
    ``*`` as ``X``.
    """
    rows = calculations.select(
        struct("*").alias("row"), strip_whitespace("smiles").alias("smiles")
    )
    parsed = with_graphs(rows.filter("smiles != ''")).select(
        "row", "formula", null_if_empty(strip_whitespace("row.formula")).alias("given")
    )
    candidates = parsed.filter("formula IS NULL OR given IS DISTINCT FROM formula")
    terms = concat(_signed_terms("given", sign=1), _signed_terms("formula", sign=-1))
    problem = (
        when(col("formula").isNull(), "bad_smiles")
        .when(col("given").isNull(), "missing_formula")
        .when(~col("given").rlike(_VALID_FORMULA_PATTERN), "bad_formula")
        .when(exists(array_remove("terms.symbol", "H"), _is_unbalanced), "heavy_atoms")
        .when(_is_unbalanced(lit("H")), "hydrogens")
        .when(_parse_charge("given") != _parse_charge("formula"), "charge")
    )
    validated = with_column_evaluated_once(
        with_column_evaluated_once(candidates, "terms", terms), "problem", problem
    )
    mismatches = validated.filter("problem IS NOT NULL")
    return mismatches.select(
        "row.*", col("formula").alias("expected_formula"), "problem"
    )


def _parse_count(digits: Column) -> Column:
    return coalesce(null_if_empty(digits).cast("double"), lit(1.0))


def _signed_terms(formula_col: str, sign: int) -> Column:
    def build_term(symbol: Column, digits: Column) -> Column:
        normalized_symbol = translate(symbol, "*", "X").alias("symbol")
        return struct(normalized_symbol, (sign * _parse_count(digits)).alias("n"))

    return zip_with(
        *(
            regexp_extract_all(formula_col, lit(_FORMULA_TERM_PATTERN), group)
            for group in (1, 2)
        ),
        build_term,
    )


def _is_unbalanced(symbol: Column) -> Column:
    symbol_terms = F.filter("terms", lambda term: term.symbol == symbol)
    return aggregate(symbol_terms, lit(0.0), lambda total, term: total + term.n) != 0


def _parse_charge(formula_col: str) -> Column:
    sign, digits = (
        regexp_extract(formula_col, r"([+-])([0-9]*+)\z", group) for group in (1, 2)
    )
    return when(sign == "+", 1).when(sign == "-", -1).otherwise(0) * _parse_count(
        digits
    )
