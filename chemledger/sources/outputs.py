"""Publish results to a user-specified path, for consumers that do not use a ledger."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from chemledger.sources.filesystem import FileSystem

_PUBLISHED_MARKER = "_PUBLISHED"


def publish_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str | None:
    """Call ``write_fn`` on a staging directory, then atomically move it to ``path``.

    Any previous result is archived under ``PATH.history``, and its archive path is returned.
    Anything else at the path, except an empty directory, raises an error and is left untouched.
    """
    fs = FileSystem(spark, str(path))
    path = fs.qualified(str(path))
    has_previous_result = fs.exists(f"{path}/{_PUBLISHED_MARKER}")
    if fs.exists(path) and not has_previous_result and not fs.is_empty_folder(path):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{path}.history/draft-{run_id}"
    archive_path = f"{path}.history/until-{run_id}"
    write_fn(staging_path)
    fs.publish_text(f"{staging_path}/{_PUBLISHED_MARKER}", "")
    if fs.exists(path):
        fs.move(path, archive_path)
    fs.move(staging_path, path)
    return archive_path if has_previous_result else None
