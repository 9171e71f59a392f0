"""Format and parse structures and their calculated properties as XYZ text for chemistry tools.

A frame consists of an atom count line, a comment line, and one ``symbol x y z`` line per atom.
The comment is an ASCII-only JSON object, so property names and units cannot introduce line breaks:

    3
    {"job_id":7,"mol_id":1,"smiles":"O","properties":{"band_gap":{"value":6.9,"units":"eV"}}}
    O 0.0 0.0 0.117
    H 0.0 0.757 -0.469
    H 0.0 -0.757 -0.469
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    expr,
    from_json,
    lit,
    map_from_entries,
    sort_array,
    split,
    struct,
    to_json,
    zip_with,
)

from chemledger.functions.documents import with_json_object
from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.functions.numbers import is_finite
from chemledger.functions.status import is_completed
from chemledger.operators.polling import get_first_terminal_responses, filter_by_jobs
from chemledger.operators.results import extract_properties
from chemledger.scaling.joins import splittable
from chemledger.session import materialize

# This prefix is unique to comment lines, so a reader can locate frames from any file offset.
COMMENT_START = '\n{"job_id":'

_PROPERTIES_SCHEMA = "map<string, struct<value double, units string>>"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def get_completed_structures(
    jobs: DataFrame, geometry: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return geometry and finite ``properties`` of jobs whose first terminal status is COMPLETED."""
    jobs = materialize(jobs.select("job_id", "mol_id", "smiles"))
    completed = get_first_terminal_responses(
        filter_by_jobs(responses, jobs), "body"
    ).filter(is_completed())
    documents = with_json_object(completed, "doc", col("body"), "properties variant")
    documents = materialize(documents.select("job_id", "doc.properties"))
    map_entry = expr("struct(property_name, struct(property_value AS value, units))")
    job_properties = (
        extract_properties(documents, ["job_id"])
        .filter(is_finite("property_value"))
        .groupBy("job_id")
        .agg(map_from_entries(sort_array(collect_list(map_entry))).alias("properties"))
    )
    return (
        jobs.join(documents.select("job_id"), "job_id")
        .join(job_properties, "job_id", "left")
        .withColumn(
            "properties", coalesce("properties", create_map().cast(_PROPERTIES_SCHEMA))
        )
        .join(splittable(geometry, "mol_id"), "mol_id")
    )


def format_frames(structures: DataFrame) -> DataFrame:
    """Format each ``get_completed_structures`` row as XYZ ``text`` at full numeric precision."""
    comment = to_json(struct("job_id", "mol_id", "smiles", "properties"), _JSON_OPTIONS)
    positions = col("positions").cast("array<array<string>>")
    atom_lines = zip_with(
        "symbols", positions, lambda symbol, position: concat_ws(" ", symbol, position)
    )
    return structures.select(
        concat_ws("\n", "n_atoms", comment, atom_lines).alias("text")
    )


def parse_frames(records: DataFrame, id_type: str) -> DataFrame:
    """Parse ``COMMENT_START``-delimited records in the ``value`` column into one row per frame."""
    lines = records.select(split("value", "\n").alias("lines")).filter(
        "size(lines) > 1"
    )
    schema = f"job_id {id_type}, mol_id bigint, smiles string, properties {_PROPERTIES_SCHEMA}"
    comment = from_json(concat(lit(COMMENT_START), col("lines")[0]), schema)
    # A record ends with the next frame's atom count, which has no space and so is filtered out.
    atoms_expr = "transform(filter(lines, (l, i) -> i > 0 AND contains(l, ' ')), l -> split(l, ' '))"
    return with_column_evaluated_once(
        with_column_evaluated_once(lines, "comment", comment), "atoms", expr(atoms_expr)
    ).selectExpr(
        "comment.job_id",
        "comment.mol_id",
        "comment.smiles",
        "size(atoms) AS n_atoms",
        "transform(atoms, atom -> atom[0]) AS symbols",
        "transform(atoms, atom -> CAST(slice(atom, 2, 3) AS array<double>)) AS positions",
        "map_keys(comment.properties) AS property_names",
        "map_values(comment.properties).value AS property_values",
        "map_values(comment.properties).units AS property_units",
    )
