"""Normalize the values of each property to a single unit."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    translate,
    when,
)

from chemledger.functions.numbers import is_finite
from chemledger.functions.status import is_completed
from chemledger.functions.text import strip_whitespace
from chemledger.scaling.joins import broadcast_if_small
from chemledger.session import materialize

# Conversion factors to electronvolts, keyed by lowercase energy unit label.
EV_CONVERSION_FACTORS = {"ev": 1.0, "ha": 27.211386245988, "kj/mol": 0.010364269656}


def normalize_and_validate_values(
    calculations: DataFrame, properties: DataFrame
) -> DataFrame:
    """Add ``value`` and ``unit`` with energies converted to eV, and a ``reason`` for invalid rows.

    The ``reason`` is the first that applies of not_completed, not_finite and other_unit. A
    property's main unit is the most frequent among its otherwise valid rows; ties are broken by
    code point order, nulls last.
    """
    unit_label = translate(
        strip_whitespace("units"), string.ascii_uppercase, string.ascii_lowercase
    )
    factor = create_map(
        *(lit(item) for pair in EV_CONVERSION_FACTORS.items() for item in pair)
    )[unit_label]
    completed = calculations.filter(is_completed())
    completed = completed.selectExpr("id AS calculation_id", "true AS done")
    converted = properties.join(completed, "calculation_id", "left").withColumns(
        {
            "value": col("property_value") * coalesce(factor, lit(1.0)),
            "unit": when(factor.isNull(), col("units")).otherwise("eV"),
            "was_converted": coalesce(factor != 1, lit(False)),
        }
    )
    initial_reason = when(col("done").isNull(), "not_completed").when(
        is_finite("value"), None
    )
    validated = materialize(
        converted.withColumn("reason", initial_reason.otherwise("not_finite")).drop(
            "done"
        )
    )
    unit_counts = (
        validated.filter("reason IS NULL").groupBy("property_name", "unit").count()
    )
    main_unit_expr = min_by(
        "unit", struct(-col("count"), isnull("unit"), "unit")
    ).alias("main_unit")
    main_units = broadcast_if_small(
        unit_counts.groupBy("property_name").agg(main_unit_expr)
    )
    reason = expr("coalesce(reason, if(unit <=> main_unit, NULL, 'other_unit'))")
    with_main_unit = validated.join(main_units, "property_name", "left")
    return with_main_unit.withColumn("reason", reason).drop("main_unit")


def deduplicate_valid_values(validated: DataFrame) -> DataFrame:
    """Return the maximum valid value and valid row count for each calculation and property."""
    return (
        validated.filter("reason IS NULL")
        .groupBy("calculation_id", "property_name", col("unit").alias("units"))
        .agg(
            F.max("value").alias("property_value"),
            count("*").alias("n_rows"),
            bool_or("was_converted").alias("was_converted"),
        )
        .select(
            "calculation_id",
            "property_name",
            "property_value",
            "units",
            "n_rows",
            "was_converted",
        )
    )
