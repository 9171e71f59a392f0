from __future__ import annotations

import pytest

from chemledger.scaling import groups, joins, pairs, ranges
from chemledger.session import configure, create_local_session, setting
from chemledger.sources import key_ranges
from chemledger.sources.ledger import Ledger
from tests import odd_campaign
from tests.helpers import INPUT_TABLES, SimulatedCrash, write_parquet


@pytest.fixture(scope="session")
def spark():
    session = configure(create_local_session())
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "campaign [1]")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    for table in INPUT_TABLES:
        write_parquet(
            directory / f"{table.name}.parquet",
            table,
            odd_campaign.ROWS_BY_TABLE[table.name],
        )
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_parquet(directory / f"{table.name}.parquet", table, [])
    return str(directory)


@pytest.fixture
def tiny_ranges(monkeypatch):
    """Lower the minimum range size so small inputs split into as many ranges as a large table."""
    monkeypatch.setattr(ranges, "_MIN_RANGE_ROWS", 3)


@pytest.fixture
def tiny_key_ranges(monkeypatch):
    """Store keyed tables in files of about 20 rows."""
    monkeypatch.setattr(key_ranges, "RANGE_ROWS", 20)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable size-based broadcast joins, as if every table were large."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture
def tiny_groups(monkeypatch):
    """Treat groups with more than six rows as too large for a single task."""
    monkeypatch.setattr(groups, "TASK_GROUP_ROWS", 6)
    monkeypatch.setattr(pairs, "WHOLE_GROUP_LIMIT", 6)
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 3)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that makes the n-th subsequent commit crash after writing its files."""
    original_publish = Ledger._publish

    def inject_crash(n: int = 1) -> None:
        calls = []

        def publish_or_crash(*args):
            calls.append(args)
            if len(calls) == n:
                raise SimulatedCrash
            original_publish(*args)

        monkeypatch.setattr(Ledger, "_publish", publish_or_crash)

    return inject_crash
