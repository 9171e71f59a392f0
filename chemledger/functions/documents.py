"""Strict parsing of loosely typed JSON on the JVM.

Accepts standard JSON plus the unquoted literals ``NaN``, ``Infinity`` and ``-Infinity``. Duplicate
keys resolve to the last value. Fields are declared as VARIANT, which distinguishes ``5`` from
``"5"`` and keeps a type mismatch in one field from invalidating the whole document. Input nested
more than about 1,000 levels deep exceeds the parser's limit and is treated as malformed.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_variant_get,
    when,
)

from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.session import configure

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"}
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Randomly generated per process so that input data cannot forge it.
_SENTINEL = secrets.token_hex(12)


def with_json_object(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Parse ``text`` into a struct column, or null unless it is exactly one JSON object."""
    sentinel = f'{{"_end":"{_SENTINEL}"}}'
    parsed = _parse_with_sentinel(df, text, f"struct<{schema}, _end string>", sentinel)
    return _keep_if_fully_parsed(parsed, name, "get(_parsed.items, 1)._end")


def with_json_array(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into a variant array column, or null unless it is exactly one JSON array."""
    parsed = _parse_with_sentinel(df, text, "array<variant>", f'["{_SENTINEL}"]')
    return _keep_if_fully_parsed(parsed, name, "string(get(get(_parsed.items, 1), 0))")


def _parse_with_sentinel(
    df: DataFrame, text: Column, item_type: str, sentinel: str
) -> DataFrame:
    """Parse ``text`` as the first item of a two-item array that ends with ``sentinel``.

    ``from_json`` stops after the first value and ignores trailing content. The sentinel is reached
    only if there is no trailing content.
    """
    configure(df.sparkSession)
    wrapped = concat(lit('{"items":['), text, lit(f",{sentinel}]}}"))
    parsed = from_json(
        wrapped, f"items array<{item_type}>, _corrupt string", _JSON_OPTIONS
    )
    return with_column_evaluated_once(
        df, "_parsed", when(~_has_nonstandard_infinity(text), parsed)
    )


def _keep_if_fully_parsed(df: DataFrame, name: str, end_expr: str) -> DataFrame:
    is_valid = f"_parsed._corrupt IS NULL AND size(_parsed.items) = 2 AND {end_expr} = '{_SENTINEL}'"
    value = expr(f"if({is_valid}, get(_parsed.items, 0), NULL)")
    return df.withColumn(name, value).drop("_parsed")


def _has_nonstandard_infinity(text: Column) -> Column:
    """Check for an unquoted ``+Infinity``, ``+INF`` or ``-INF``, which only Spark accepts."""
    is_candidate = text.contains("INF") | text.contains("+Infinity")
    return is_candidate & regexp_replace(text, _JSON_STRING_PATTERN, "").rlike(
        r"INF|\+Infinity"
    )


def variant_type(value: Column) -> Column:
    """Return a variant's base type name: BIGINT, DECIMAL, DOUBLE, STRING, OBJECT, etc.

    Objects and arrays are detected with a shallow cast, because full schema inference overflows
    the stack on deeply nested values.
    """
    return (
        when(value.try_cast("struct<any: boolean>").isNotNull(), "OBJECT")
        .when(value.try_cast("array<struct<any: boolean>>").isNotNull(), "ARRAY")
        .otherwise(substring_index(schema_of_variant(value), "(", 1))
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: number, boolean, string, null, array or object."""
    type_map = expr(
        "map('DECIMAL', 'number', 'BIGINT', 'number', 'DOUBLE', 'number', 'BOOLEAN', 'boolean', "
        "'STRING', 'string', 'VOID', 'null', 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    return coalesce(type_map[variant_type(value)], lit("null"))


def get_variant_field(value: Column, key: str) -> Column:
    """Extract a variant field, preserving JSON null. A missing key or non-object gives SQL null."""
    return try_variant_get(value, f"$.{key}", "variant")


def members(value: Column) -> Column:
    """Cast a variant object to a map of key to variant, or return null for other types."""
    return value.try_cast("map<string, variant>")


def variant_as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(variant_type(value) == "STRING", value.cast("string"))
