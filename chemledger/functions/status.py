"""Job statuses. Matching is exact: ``completed`` and a padded ``COMPLETED`` are not terminal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

# Recognized statuses. Any other value means the job is still in progress.
SUBMITTED = "SUBMITTED"
UNKNOWN = "UNKNOWN"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
ERROR = "ERROR"


def is_completed(status: str = "status") -> Column:
    """Check whether the job completed successfully."""
    return col(status) == COMPLETED


def is_failure(status: str = "status") -> Column:
    """Check whether the job failed or ended with an error."""
    return col(status).isin(FAILED, ERROR)


def is_terminal(status: str = "status") -> Column:
    """Check whether the job reached a terminal status, successful or not."""
    return col(status).isin(COMPLETED, FAILED, ERROR)
