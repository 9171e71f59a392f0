"""Element reference data used for parsing molecules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.session import create_literal_df

# Element symbols ordered by atomic number, one period per line.
SYMBOLS = """
    H He
    Li Be B C N O F Ne
    Na Mg Al Si P S Cl Ar
    K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr
    Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe
    Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm Yb Lu Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn
    Fr Ra Ac Th Pa U Np Pu Am Cm Bk Cf Es Fm Md No Lr Rf Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts Og
""".split()

# Allowed valences of neutral atoms. Unlisted elements are unconstrained.
VALENCES = {
    "H": (1,),
    "He": (0,),
    "B": (3,),
    "C": (4,),
    "N": (3, 5),
    "O": (2,),
    "F": (1,),
    "Ne": (0,),
    "Si": (4,),
    "P": (3, 5),
    "S": (2, 4, 6),
    "Cl": (1,),
    "Ar": (0,),
    "As": (3, 5),
    "Se": (2, 4, 6),
    "Br": (1,),
    "Kr": (0,),
    "Te": (2, 4, 6),
    "I": (1, 3, 5),
    "Xe": (0, 2, 4, 6, 8),
}


def symbol_table(spark: SparkSession) -> DataFrame:
    """Return an (atomic_number, symbol) lookup table of all elements."""
    return create_literal_df(
        spark, list(enumerate(SYMBOLS, 1)), "atomic_number bigint, symbol string"
    )


def atomic_number_sql(symbol: str) -> str:
    """Return SQL for a symbol's atomic number, or 0 for the wildcard and unknown symbols."""
    return f"bigint(find_in_set({symbol}, '{','.join(SYMBOLS)}'))"


def valences_sql(electrons: str) -> str:
    """Return SQL that looks up ``VALENCES`` by electron count, giving null if unconstrained."""
    cases = (
        f"WHEN {SYMBOLS.index(symbol) + 1} THEN array({', '.join(map(str, valences))})"
        for symbol, valences in VALENCES.items()
    )
    return f"CASE greatest({electrons}, 0) WHEN 0 THEN array(0) {' '.join(cases)} END"
