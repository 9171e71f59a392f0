from __future__ import annotations

from types import SimpleNamespace

import pytest

from chemledger import session
from chemledger.scaling.groups import repartition_if_small_scan
from chemledger.schemas import RESULT_FILES
from chemledger.sources.tables import read_table


def mock_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_paths_use_configured_checkpoint_dir(spark, tmp_path):
    with session.setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with session.setting(spark, session.CHECKPOINT_DIR_KEY, str(tmp_path)):
            assert session.new_scratch_path(spark, "x").startswith(f"{tmp_path}/x-")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(mock_session_without_checkpoint_dir("yarn"))
    local_spark = mock_session_without_checkpoint_dir("local[2]")
    assert (
        session.get_shared_dir(local_spark)
        == session.get_shared_dir(local_spark)
        == local_spark.sparkContext.folder
    )


def test_configure_preserves_user_settings(spark):
    key = "spark.sql.files.openCostInBytes"
    with session.setting(spark, key, "9m"):
        assert session.configure(spark).conf.get(key) == "9m"


def test_only_scans_with_few_partitions_are_repartitioned(spark, odd_dir):
    parallelism = spark.sparkContext.defaultParallelism
    small_scan_df = read_table(spark, odd_dir, RESULT_FILES)
    partitioned_df = spark.range(0, 999, 1, parallelism + 1)
    assert (
        repartition_if_small_scan(small_scan_df, "path").rdd.getNumPartitions()
        == parallelism
    )
    assert repartition_if_small_scan(partitioned_df, "id") is partitioned_df
