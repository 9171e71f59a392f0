"""Helpers that prevent Spark from evaluating an expression repeatedly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace an expensive column, evaluating it only once per row.

    Predicate pushdown normally inlines the full expression for every reference to the column in a
    filter. Wrapping it in a generator blocks the pushdown.
    """
    return df.withColumn(name, explode(array(expr)))
