"""Jobs that publish JSON exports, structures and screening hits to user-specified paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from chemledger.functions.status import is_completed
from chemledger.operators import export, xyz
from chemledger.operators.requests import get_accepted_jobs
from chemledger.operators.screening import filter_above_threshold
from chemledger.operators.structures import assemble_geometry
from chemledger.plans.collect import collect_results
from chemledger.plans.load import load_into_ledger
from chemledger.scaling.joins import splittable
from chemledger.schemas import PENDING_JOBS
from chemledger.sources.filesystem import literal_path
from chemledger.sources.ledger import Ledger
from chemledger.sources.outputs import publish_folder
from chemledger.sources.tables import open_tables

DOCUMENTS_PER_ARRAY = 50_000


def export_json(
    calculations: DataFrame,
    properties: DataFrame,
    path: str,
    array: bool = False,
    per_array: int = DOCUMENTS_PER_ARRAY,
) -> str | None:
    """Write completed calculations to ``path`` as JSON Lines, or as one JSON array per file.

    Replaces the contents of ``path``. Returns the backup path of the previous export, if any.
    """
    json_lines = export.to_json_lines(
        export.build_export_documents(calculations, properties)
    )
    writer = json_lines.write
    if array:
        doc_count = calculations.filter(is_completed()).count()
        writer = export.to_json_arrays(json_lines, doc_count, per_array).write.option(
            "maxRecordsPerFile", 1
        )
    return publish_folder(calculations.sparkSession, path, writer.text)


def read_export(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Read a JSON Lines or JSON array export, parsing ids as ``id_type``."""
    return export.parse_export(
        spark.read.text(literal_path(str(path))).toDF("text"), id_type
    )


def refresh_export(
    spark: SparkSession, root: str, path: str, array: bool = False
) -> DataFrame:
    """Export the store to ``path`` and return a per-document diff against the previous export."""
    ledger = Ledger(spark, root)
    backup_path = export_json(*open_tables(ledger), path, array)
    after = read_export(spark, path, ledger.id_type)
    before = (
        read_export(spark, backup_path, ledger.id_type)
        if backup_path
        else after.limit(0)
    )
    return export.diff_exports(before, after)


def export_structures(
    receipts: DataFrame,
    responses: DataFrame,
    lines: DataFrame,
    atoms: DataFrame,
    elements: DataFrame,
    path: str,
) -> DataFrame:
    """Write each completed job's submitted structure and properties in XYZ format.

    Replaces the contents of ``path``; frames never span files. Returns the written frames as
    read back by ``read_structures``.
    """
    jobs = get_accepted_jobs(receipts, lines, atoms)
    geometry = assemble_geometry(atoms, elements)
    frames = xyz.format_frames(xyz.get_completed_structures(jobs, geometry, responses))
    publish_folder(frames.sparkSession, path, frames.write.text)
    return read_structures(frames.sparkSession, path, dict(receipts.dtypes)["job_id"])


def read_structures(
    spark: SparkSession, path: str, id_type: str = "bigint"
) -> DataFrame:
    """Read the frames of an XYZ export, regardless of how Spark splits the input files."""
    chunks = spark.read.text(literal_path(str(path)), lineSep=xyz.COMMENT_START)
    return xyz.parse_frames(chunks, id_type)


def write_screening_hits(
    spark: SparkSession,
    root: str,
    property_name: str,
    threshold: float,
    path: str,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Write a property's values above ``threshold`` to ``path`` as Parquet, in descending order.

    If ``origins`` (id, origin) is given, each hit is tagged with its job's origin, defaulting to
    ``stored``. Returns the written rows.
    """
    calculations, properties = open_tables(Ledger(spark, root))
    values = filter_above_threshold(properties, property_name, threshold)
    values = values.selectExpr("calculation_id AS id", "property_value")
    hits = calculations.select("id", "formula", "smiles", "status").join(values, "id")
    if origins is not None:
        hits = hits.join(splittable(origins, "id"), "id", "left").fillna(
            {"origin": "stored"}
        )
    publish_folder(
        spark, path, hits.orderBy(desc("property_value"), "id").write.parquet
    )
    return spark.read.schema(hits.schema).parquet(literal_path(str(path)))


def screen_live_store(
    spark: SparkSession,
    root: str,
    responses: DataFrame,
    files: DataFrame,
    property_name: str,
    threshold: float,
    path: str,
) -> DataFrame:
    """Apply poll responses, load result files, then run ``write_screening_hits`` on the store.

    A hit's ``origin`` is the step that last wrote its job's values: loaded, polled or stored.
    """
    pending_before = Ledger(spark, root).read(PENDING_JOBS)
    ledger = collect_results(spark, root, responses)
    polled = pending_before.join(ledger.read(PENDING_JOBS), "job_id", "left_anti")
    polled = polled.select("job_id", lit("polled"))
    loaded = load_into_ledger(ledger, files).withColumn("origin", lit("loaded"))
    origins = loaded.union(polled).groupBy("id").agg(F.min("origin").alias("origin"))
    return write_screening_hits(spark, root, property_name, threshold, path, origins)
