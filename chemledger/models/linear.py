"""Generalised linear models on descriptors derived from SMILES strings.

Models are fitted with MLlib and stored as a table of weights. Scoring uses a native column
expression, so it needs neither a shuffle nor a UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chemledger.schemas import Table
from chemledger.session import materialize, create_literal_df
from chemledger.sources.ledger import Ledger

# SMILES substrings counted as features: atom symbols, then bonds and other structural tokens.
_ATOM_SUBSTRINGS = {
    "carbon": "C",
    "nitrogen": "N",
    "oxygen": "O",
    "sulfur": "S",
    "phosphorus": "P",
    "boron": "B",
    "fluorine": "F",
    "chlorine": "Cl",
    "bromine": "Br",
    "iodine": "I",
    "silicon": "Si",
    "selenium": "Se",
    "sodium": "Na",
    "aromatic_carbon": "c",
    "aromatic_nitrogen": "n",
    "aromatic_oxygen": "o",
    "aromatic_sulfur": "s",
}
_STRUCTURE_SUBSTRINGS = {
    "double_bond": "=",
    "triple_bond": "#",
    "carbonyl": "=O",
    "alkene": "C=C",
    "azo": "N=N",
    "branch": "(",
    "ring": "1",
    "second_ring": "2",
    "bracket_atom": "[",
    "separate_part": ".",
    "cation": "+",
    "anion": "-]",
    "stereocentre": "@",
}
_CALCULATION_TYPES = ("dft", "md", "opt")
_INTERCEPT = "intercept"
# Ridge penalty strength in equivalent training rows, so regularisation weakens as data grows.
_PRIOR_ROWS = 3.0
# Round weights to this many decimals to mask floating-point noise from task summation order.
_DECIMALS = 7


def _substring_count_sql(piece: str) -> str:
    return f"(octet_length(smiles) - octet_length(replace(smiles, '{piece}'))) / {len(piece)}"


def _all_substring_counts_sql() -> list[str]:
    """Build SQL for each substring count, excluding matches in longer symbols (e.g. C in Cl)."""
    counts = [
        f"{_substring_count_sql(substring)} AS _{name}"
        for name, substring in _STRUCTURE_SUBSTRINGS.items()
    ]
    for name, symbol in _ATOM_SUBSTRINGS.items():
        longer_symbols = [
            other for other in _ATOM_SUBSTRINGS.values() if other[:-1] == symbol
        ]
        counts.append(
            f"{' - '.join(map(_substring_count_sql, [symbol, *longer_symbols]))} AS _{name}"
        )
    return counts


_ATOM_COUNT_SQL = " + ".join(f"_{name}" for name in _ATOM_SUBSTRINGS)
_AROMATIC_COUNT_SQL = " + ".join(
    f"_{name}" for name in _ATOM_SUBSTRINGS if name.startswith("aromatic")
)
_PI_BOND_COUNT_SQL = f"({_AROMATIC_COUNT_SQL}) / 2 + _double_bond + _triple_bond"

MOLECULE_FEATURES = {
    **{name: f"log1p(_{name})" for name in (*_ATOM_SUBSTRINGS, *_STRUCTURE_SUBSTRINGS)},
    "size": f"log1p({_ATOM_COUNT_SQL})",
    "smallness": f"1 / (1 + {_ATOM_COUNT_SQL})",
    "conjugation": f"log1p({_PI_BOND_COUNT_SQL})",
    "saturation": f"3 / (3 + {_PI_BOND_COUNT_SQL})",
}
JOB_FEATURES = {
    **MOLECULE_FEATURES,
    **{
        f"type_{t}": f"double(lower(calculation_type) <=> '{t}')"
        for t in _CALCULATION_TYPES
    },
}


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with weights keyed by feature name, including the intercept."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: dict[str, str], family: str
    ) -> LinearModel:
        """Fit a gaussian or binomial model on rows with ``label`` and ``weight`` columns.

        Falls back to an intercept-only model if the label or all features are constant.
        """
        vectors = materialize(
            examples.selectExpr("*", *_all_substring_counts_sql()).selectExpr(
                "label", "double(weight)", f"array({', '.join(features.values())}) AS x"
            )
        )
        varies_sql = ", ".join(
            f"min(x[{i}]) < max(x[{i}])" for i in range(len(features))
        )
        stats = vectors.selectExpr(
            "coalesce(sum(weight), 0) AS rows",
            "coalesce(sum(weight * label), 0) AS total",
            "min(label) < max(label) AS learnable",
            f"array({varies_sql}) AS varies",
        ).first()
        varying_features = {
            name: i for i, name in enumerate(features) if stats.varies[i]
        }
        if not (stats.learnable and varying_features):
            if family == "binomial":
                return cls(
                    {
                        _INTERCEPT: math.log(
                            (stats.total + 1) / (stats.rows - stats.total + 1)
                        )
                    }
                )
            return cls({_INTERCEPT: stats.total / stats.rows if stats.rows else 0.0})

        feature_array = expr(
            f"array({', '.join(f'x[{i}]' for i in varying_features.values())})"
        )
        model = GeneralizedLinearRegression(
            family=family,
            weightCol="weight",
            regParam=_PRIOR_ROWS / stats.rows,
            tol=1e-4,
        ).fit(vectors.withColumn("features", array_to_vector(feature_array)))
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(varying_features, model.coefficients)),
        }
        return cls(
            {name: round(float(weight), _DECIMALS) for name, weight in weights.items()}
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the linear predictor as ``output_col`` (log odds for a binomial model)."""
        features = {_INTERCEPT: "1", **JOB_FEATURES}
        score_sql = " + ".join(
            f"{w!r}D * ({features[f]})" for f, w in sorted(self.weights.items())
        )
        with_counts = df.selectExpr("*", *_all_substring_counts_sql())
        return with_counts.selectExpr(*df.columns, f"{score_sql} AS {output_col}")

    def save(self, ledger: Ledger, name: str) -> None:
        """Write the weights to the named table, overwriting any existing model."""
        table = _weights_table(name)
        with ledger.commit() as commit:
            weights_df = create_literal_df(
                ledger.spark, list(self.weights.items()), table.schema
            )
            commit.replace(table, weights_df.coalesce(1))

    @classmethod
    def load(cls, ledger: Ledger, name: str) -> LinearModel:
        """Load the model saved under ``name``."""
        table = _weights_table(name)
        if not ledger.has(table):
            raise FileNotFoundError(f"No model {name} under {ledger.root}")
        return cls(dict(ledger.read(table).collect()))


def _weights_table(name: str) -> Table:
    return Table(name, "feature string, weight double")
