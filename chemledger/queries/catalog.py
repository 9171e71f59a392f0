"""Catalog for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chemledger.queries import (
    chemistry,
    correlation,
    geometry,
    loading,
    models,
    molecules,
    polling,
    publishing,
    reports,
    statistics,
    steps,
    streams,
    submission,
)

QUERY_MODULES = (
    submission,
    chemistry,
    geometry,
    polling,
    loading,
    publishing,
    reports,
    statistics,
    correlation,
    molecules,
    models,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") == "DataFrame"
        and not name.startswith("_")
    }
