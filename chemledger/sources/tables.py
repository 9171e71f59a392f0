"""Readers for campaign tables stored as ``NAME.parquet`` in one directory, or in a ledger.

Tables are read with their declared schemas. Only the job ID type, ``bigint`` or ``string``, is
inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.schemas import CALCULATIONS, ID_COLUMNS, PROPERTIES, Table, with_id_type
from chemledger.session import new_scratch_path
from chemledger.sources.files import file_stream_reader
from chemledger.sources.filesystem import FileSystem, literal_path
from chemledger.sources.ledger import Ledger


class MissingStoreError(FileNotFoundError):
    """The directory is missing the calculations or properties table."""


def table_path(data_dir: str, table: Table) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table.name}.parquet"


def detect_id_type(spark: SparkSession, data_dir: str, *tables: Table) -> str | None:
    """Infer the job ID type from the files: ``bigint``, ``string``, or None if they have no IDs.

    Reads one Parquet footer per table without running a Spark job. Raises if the types differ.
    """
    fs = FileSystem(spark, str(data_dir))
    id_types = {}
    for table in tables:
        for column in table.types.keys() & ID_COLUMNS:
            if physical_type := fs.parquet_types(table_path(data_dir, table)).get(
                column
            ):
                id_types[table.name] = (
                    "string" if physical_type == "binary" else "bigint"
                )
    if len(set(id_types.values())) > 1:
        raise ValueError(
            f"The tables of {data_dir} have different kinds of job ids: {id_types}"
        )
    return next(iter(id_types.values()), None)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the directory's ledger, falling back to plain Parquet."""
    ledger = Ledger(spark, data_dir)
    if ledger.has(table):
        return ledger.read(table)
    table = with_id_type(table, detect_id_type(spark, data_dir, table))
    return spark.read.schema(table.schema).parquet(
        literal_path(table_path(data_dir, table))
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_service_log(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read receipts or responses, inferring the job ID type from the files."""
    table = with_id_type(table, dict(spark.read.parquet(path).dtypes).get("job_id"))
    return spark.read.schema(table.schema).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, processing its files oldest first."""
    table = with_id_type(table, detect_id_type(spark, data_dir, table))
    reader = file_stream_reader(spark, files_per_batch).schema(table.schema)
    # Streaming file sources reject a path to a single file but accept a glob that matches only it.
    return reader.parquet(f"{literal_path(str(data_dir))}/{{{table.name}.parquet}}")


def open_tables(ledger: Ledger, create: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read the calculations and properties tables.

    Missing tables are created empty if ``create`` is set, and raise ``MissingStoreError`` otherwise.
    """
    if not (ledger.has(CALCULATIONS) and ledger.has(PROPERTIES)):
        if not create:
            raise MissingStoreError(f"No store under {ledger.root}")
        with ledger.commit() as commit:
            commit.create(CALCULATIONS)
            commit.create(PROPERTIES)
    return ledger.read(CALCULATIONS), ledger.read(PROPERTIES)


def register_existing_tables(
    spark: SparkSession, root: str, data_dir: str, *tables: Table
) -> None:
    """Register existing tables in the ledger at ``root`` without copying their data."""
    source = Ledger(spark, data_dir)
    target = Ledger(spark, root)
    id_types = {ledger.id_type for ledger in (source, target) if ledger.tables}
    id_types |= {
        detect_id_type(spark, data_dir, *(t for t in tables if not source.has(t)))
    } - {None}
    if len(id_types) > 1:
        raise ValueError(
            f"{source.root} and {target.root} have different kinds of job ids"
        )
    target.id_type = next(iter(id_types), target.id_type)
    with target.commit() as commit:
        for table in tables:
            if source.has(table):
                commit.adopt(source.tables[table.name], *source.paths(table))
            else:
                commit.adopt(
                    with_id_type(table, target.id_type), table_path(data_dir, table)
                )


def create_scratch_ledger(spark: SparkSession, data_dir: str, *tables: Table) -> str:
    """Create a ledger in the shared directory, seeded with the given tables from ``data_dir``."""
    root = new_scratch_path(spark, "ledger")
    if tables:
        register_existing_tables(spark, root, data_dir, *tables)
    return root
