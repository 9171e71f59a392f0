"""Parse each results folder's queue file once, splitting large files into chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    posexplode,
    when,
    zip_with,
)

from chemledger.functions.documents import variant_as_string, with_json_array
from chemledger.functions.text import file_name
from chemledger.operators.queue import cast_job_id
from chemledger.operators.results import QUEUE_FILE, with_read_error
from chemledger.scaling.json_arrays import parse_arrays, split_text_blocks


def is_queue_file() -> Column:
    """Check whether ``path`` points to a queue file."""
    return file_name("path") == QUEUE_FILE


class QueueFiles:
    """Queue files parsed from ``blocks``. A file that is not a single JSON array has no entries."""

    def __init__(self, blocks: DataFrame):
        self.blocks = blocks
        self._pieces = parse_arrays(blocks, _with_job_ids)

    @classmethod
    def among(cls, files: DataFrame) -> QueueFiles:
        """Load the queue files from a DataFrame of (path, modified_at, content)."""
        return cls(split_text_blocks(with_read_error(files).filter(is_queue_file())))

    @property
    def entries(self) -> DataFrame:
        """Entries as (path, pos, job_id). The id is null unless it is a JSON string or integer."""
        items = self._pieces.select(
            "path", "first", posexplode("items").alias("pos", "job_id")
        )
        return items.selectExpr("path", "int(first + pos) AS pos", "job_id")

    @property
    def sources(self) -> DataFrame:
        """The path of each file, aliased as ``source``."""
        return self.blocks.filter("block = 0").selectExpr("path AS source")

    @property
    def versions(self) -> DataFrame:
        """The (path, modified_at) of each file that was read without errors."""
        return self._files().filter("read_error IS NULL").drop("read_error")

    def faults(self, id_type: str) -> DataFrame:
        """Return (source, entry, reason) for invalid files and ids not valid for ``id_type``."""
        invalid_files = (
            self._pieces.filter("items IS NULL")
            .select("path")
            .join(self._files(), "path")
        )
        file_errors = invalid_files.selectExpr(
            "path", "NULL", "coalesce(read_error, 'corrupt_queue')"
        )
        invalid_entries = self.entries.filter(cast_job_id(id_type).isNull())
        select_exprs = [
            "path AS source",
            "job_id AS entry",
            "'unusable_entry' AS reason",
        ]
        return invalid_entries.selectExpr(*select_exprs).union(file_errors)

    def _files(self) -> DataFrame:
        agg_exprs = (F.min(name).alias(name) for name in ("modified_at", "read_error"))
        return self.blocks.groupBy("path").agg(*agg_exprs)


def _with_job_ids(pieces: DataFrame) -> DataFrame:
    def parse_job_id(value: Column, raw_text: Column) -> Column:
        return coalesce(
            variant_as_string(value), when(raw_text.rlike(r"\A-?[0-9]+\z"), raw_text)
        )

    # A variant does not distinguish 1 from 1.0, so use the raw text to identify integers.
    may_contain_number = col("text").rlike(r"[\[,]\s*-?[0-9]")
    raw_texts = when(may_contain_number, from_json("text", "array<string>")).otherwise(
        array()
    )
    parsed = with_json_array(pieces, "values", col("text"))
    return parsed.withColumn("items", zip_with("values", raw_texts, parse_job_id))
