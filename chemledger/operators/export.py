"""Export completed calculations as JSON documents with properties nested by name."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    from_json,
    inline,
    lit,
    pmod,
    regexp_replace,
    sha2,
    size,
    struct,
    to_json,
    xxhash64,
)

from chemledger.functions.status import is_completed
from chemledger.scaling.groups import apply_by_group_size

_DOCUMENT_COLUMNS = ("id", "smiles", "inchi", "formula", "calculation_type")
_DOCUMENT_SCHEMA = (
    "struct<id {}, smiles string, inchi string, formula string, calculation_type string, "
    "properties map<string, struct<value double, units string>>>"
)


def build_export_documents(calculations: DataFrame, properties: DataFrame) -> DataFrame:
    """Return completed calculations with a possibly empty map of property name to value and units.

    Properties are deduplicated by name, keeping the largest value and then the greatest units.
    Values are shuffled once, for the join; only calculations too large for one task are
    pre-aggregated.
    """

    def deduplicate_entries(df: DataFrame) -> DataFrame:
        return df.groupBy("id", "name").agg(F.max("entry").alias("entry"))

    entries = properties.selectExpr(
        "calculation_id AS id",
        "property_name AS name",
        "struct(property_value AS value, units) AS entry",
    )
    entries = apply_by_group_size(entries, ["id"], lambda df: df, deduplicate_entries)
    collect_sql = "sort_array(collect_list(if(name IS NULL, NULL, struct(name, entry)))) AS entries"
    dedup_sql = (
        "filter(entries, (e, i) -> e.name IS DISTINCT FROM get(entries, i + 1).name)"
    )
    return (
        calculations.filter(is_completed())
        .join(entries, "id", "left")
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(expr(collect_sql))
        .selectExpr(*_DOCUMENT_COLUMNS, f"map_from_entries({dedup_sql}) AS properties")
    )


def to_json_lines(documents: DataFrame) -> DataFrame:
    """Serialise each document to a JSON ``text`` line, with nulls and unquoted NaN/Infinity."""
    json_text = to_json(struct(*documents.columns), {"ignoreNullFields": "false"})
    unquoted = regexp_replace(json_text, r'\{"value":"(NaN|-?Infinity)"', '{"value":$1')
    return documents.select(unquoted.alias("text"))


def to_json_arrays(lines: DataFrame, n_documents: int, batch_size: int) -> DataFrame:
    """Batch ``to_json_lines`` output into JSON arrays of about ``batch_size`` documents.

    ``n_documents`` is the input row count. Empty input produces a single empty array.
    """
    json_array = expr(
        "concat('[', array_join(sort_array(collect_list(text)), ','), ']') AS text"
    )
    n_arrays = math.ceil(n_documents / batch_size)
    if n_arrays <= 1:
        return lines.agg(json_array)
    return (
        lines.groupBy(pmod(xxhash64("text"), lit(n_arrays)))
        .agg(json_array)
        .select("text")
    )


def parse_export(exported: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Parse exported ``text`` (JSON Lines or JSON arrays) into one row per document."""
    schema = f"array<{_DOCUMENT_SCHEMA.format(id_type)}>"
    return exported.select(inline(from_json("text", schema)))


def flatten_export(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per property, keeping one row for documents without any."""
    entries = documents.selectExpr(
        *_DOCUMENT_COLUMNS, "explode_outer(properties) AS (property_name, e)"
    )
    return entries.selectExpr(
        *_DOCUMENT_COLUMNS, "property_name", "e.value AS property_value", "e.units"
    )


def diff_exports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two exports by id and mark each document as added, withdrawn, changed or unchanged.

    Values are compared numerically, NaN equals NaN, and property order is ignored. Only a digest of
    each document is shuffled.
    """
    # Adding zero normalises -0.0 to 0.0.
    normalised_sql = (
        "transform_values(properties, (name, e) -> struct(e.value + 0, e.units))"
    )
    content = struct(
        *_DOCUMENT_COLUMNS, expr(f"sort_array(map_entries({normalised_sql}))")
    )
    digest = sha2(to_json(content), 256).alias("digest")
    fingerprint = struct(digest, size("properties").alias("n"))
    old = before.select("id", fingerprint.alias("old"))
    new = after.select("id", fingerprint.alias("new"))
    return old.join(new, "id", "full").selectExpr(
        "id",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn'
            WHEN old != new THEN 'changed' ELSE 'unchanged' END AS change""",
        "bigint(old.n) AS n_properties_before",
        "bigint(new.n) AS n_properties_after",
    )
