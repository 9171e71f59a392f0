"""Cast and migrate job ids. The service issues integer or text ids; each ledger uses one type.

Text ids compare exactly and sort by code point: ``7``, ``007`` and ``job-7`` are distinct jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chemledger.operators.queue import cast_job_id
from chemledger.schemas import ID_COLUMNS, Table, with_text_ids
from chemledger.sources.ledger import Ledger

_TEXT_IDS_HINT = "The command textids switches it to text ids."


def migrate_to_text_ids(ledger: Ledger) -> None:
    """Convert integer job ids to decimal strings, rewriting the affected tables in one commit."""
    integer_id_tables = _get_integer_id_tables(ledger)
    ledger.id_type = "string"
    with ledger.commit() as commit:
        for table in integer_id_tables:
            string_casts = {
                c: col(c).cast("string") for c in ID_COLUMNS if c in table.types
            }
            commit.replace(table, ledger.read(table).withColumns(string_casts))


def require_text_ids(ledger: Ledger) -> None:
    """Migrate a ledger with no jobs to text ids; raise ValueError if it holds integer ids."""
    _migrate_if_empty(ledger)
    if ledger.id_type != "string":
        raise ValueError(
            f"{ledger.root} keeps integer job ids, but these are text. {_TEXT_IDS_HINT}"
        )


def cast_to_ledger_ids(ledger: Ledger, df: DataFrame) -> DataFrame:
    """Cast ``job_id`` to the ledger's id type. Empty or incompatible ids become null.

    A ledger with no jobs is migrated to text ids the first time it receives them.
    """
    if not _has_text_ids(df):
        return df.withColumn("job_id", col("job_id").cast(ledger.id_type))
    _migrate_if_empty(ledger)
    return df.withColumn("job_id", cast_job_id(ledger.id_type))


def cast_to_ledger_ids_strict(ledger: Ledger, df: DataFrame) -> DataFrame:
    """Cast like ``cast_to_ledger_ids``, but raise on an incompatible id so that no row is lost."""
    converted = cast_to_ledger_ids(ledger, df)
    if _has_text_ids(df) and ledger.id_type != "string":
        if invalid_row := df.filter(
            (col("job_id") != "") & cast_job_id("bigint").isNull()
        ).first():
            raise ValueError(
                f"{ledger.root} keeps integer job ids, which {invalid_row.job_id!r} is not. {_TEXT_IDS_HINT}"
            )
    return converted


def _migrate_if_empty(ledger: Ledger) -> None:
    if ledger.id_type != "string":
        if all(
            ledger.read(table).isEmpty() for table in _get_integer_id_tables(ledger)
        ):
            migrate_to_text_ids(ledger)


def _has_text_ids(df: DataFrame) -> bool:
    return dict(df.dtypes)["job_id"] == "string"


def _get_integer_id_tables(ledger: Ledger) -> list[Table]:
    return [table for table in ledger.tables.values() if with_text_ids(table) != table]
