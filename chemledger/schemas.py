"""Table definitions for a campaign. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Names of the columns that hold job ids.
ID_COLUMNS = ("id", "job_id", "calculation_id")


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema and storage options.

    ``key`` lists the columns an upsert matches on to replace existing rows; it need not be unique.
    An ``outbox`` is an append-only table scanned by external tools, so its directory exposes only
    published files.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    outbox: bool = False

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition with the schema of ``df`` and default options."""
        return cls(name, df.schema.toNullable().toDDL())

    @cached_property
    def types(self) -> dict[str, str]:
        """A mapping of column names to data types, in schema order."""
        fields = StructType.fromDDL(self.schema)
        return {field.name: field.dataType.simpleString() for field in fields}


def with_text_ids(table: Table) -> Table:
    """Return the table with string job id columns, for services that use text ids."""
    bigint_id_pattern = rf"(?i)\b({'|'.join(ID_COLUMNS)}) bigint"
    return replace(table, schema=re.sub(bigint_id_pattern, r"\1 string", table.schema))


def with_id_type(table: Table, id_type: str | None) -> Table:
    """Return the table with string job ids if ``id_type`` is ``string``, otherwise unchanged."""
    return with_text_ids(table) if id_type == "string" else table


# Inputs

ELEMENTS = Table(
    "elements",
    "atomic_number bigint, symbol string, atomic_mass double, covalent_radius double",
)
RUNS = Table(
    "runs",
    "run_id bigint, smiles_file string, batch_size int, calc_type string, started_at timestamp_ntz",
)
SMILES_LINES = Table("smiles_lines", "mol_id bigint, run_id bigint, line string")
MOL_IDENTIFIERS = Table("mol_identifiers", "mol_id bigint, inchi string")
ATOMS = Table(
    "atoms",
    "mol_id bigint, atom_idx int, atomic_number bigint, x double, y double, z double",
)
RECEIPTS = Table(
    "receipts",
    "mol_id bigint, job_id bigint, submitted_at timestamp_ntz, submit_error string",
)
RESPONSES = Table(
    "responses",
    "seq bigint, job_id bigint, polled_at timestamp_ntz, body string, fetch_error string",
)
RESULT_FILES = Table(
    "result_files", "path string, modified_at timestamp_ntz, content string"
)
IMPORTED_CALCULATIONS = Table(
    "imported_calculations", "id bigint, smiles string, formula string"
)

# Calculation store and job queue

CALCULATIONS = Table(
    "calculations",
    "id bigint, smiles string, inchi string, formula string, calculation_type string, "
    "status string, submission_time timestamp_ntz, completion_time timestamp_ntz",
    key=("id",),
)
PROPERTIES = Table(
    "calc_properties",
    "calculation_id bigint, property_name string, property_value double, units string",
    key=("calculation_id",),
)
PENDING_JOBS = Table("pending_jobs", "pos bigint, job_id bigint")

# Outputs of the submit step

HANDLED_LINES = Table(
    "handled_lines",
    "mol_id bigint, run_id bigint, batch_no bigint, smiles string, calc_type string, "
    "n_atoms bigint, skip_reason string",
)
SKIPPED_LINES = Table(
    "skipped_lines", "mol_id bigint, run_id bigint, smiles string, reason string"
)
REQUESTS = Table(
    "requests",
    "mol_id bigint, batch_no bigint, request struct<"
    "molecule struct<elements array<string>, positions array<array<double>>, "
    "lattice array<array<double>>>, "
    "calculation struct<type string, parameters struct<functional string, basis_set string, "
    "task string, ensemble string, temperature int, steps int, timestep double>>, "
    "metadata struct<smiles string, inchi string, formula string>>, run_id bigint",
    format="json",
    partition_by=("run_id",),
    outbox=True,
)
SUBMISSIONS = Table(
    "submissions",
    "job_id bigint, mol_id bigint, status string, submission_time string, metadata struct<"
    "smiles string, inchi string, formula string, atomic_numbers array<bigint>, "
    "atomic_positions array<array<double>>>",
    key=("job_id",),
    format="json",
)
REFUSED_ATTEMPTS = Table(
    "refused_attempts", "mol_id bigint, submitted_at timestamp_ntz, submit_error string"
)

# Outputs of the collect and load steps

ANSWER_ARCHIVE = Table(
    "answer_archive",
    "job_id bigint, seq bigint, status string, body string, fetch_error string",
    key=("job_id", "seq"),
)
FILE_ARCHIVE = Table(
    "file_archive",
    "id bigint, path string, modified_at timestamp_ntz, content string",
    key=("id",),
)
QUARANTINE = Table(
    "quarantine",
    "source string, id bigint, property_name string, entry string, reason string",
    key=("source",),
)
