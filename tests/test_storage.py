"""Test checkpoint folders, completion markers and versioned tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from spanpanel.sources.checkpoints import (
    checkpoint,
    checkpoint_scope,
    new_folder_path,
    delete_checkpoints,
    get_shared_folder,
)
from spanpanel.sources.tables import (
    COMPLETION_MARKER_FILE,
    ensure_min_parallelism,
    read_completion_marker,
    write_completion_marker,
    write_table,
)
from tests.support.plans import shuffle_keys


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "k string, v int")


def test_new_folder_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_folder_path(spark, "x").startswith(spark.sparkContext.getCheckpointDir())
    assert new_folder_path(spark, "x") != new_folder_path(spark, "x")


def test_scope_deletes_only_its_own_checkpoints(spark):
    unscoped_df = checkpoint(spark.range(3))
    with checkpoint_scope(spark):
        scoped_file = Path(urlparse(checkpoint(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_retained_checkpoint_survives_scope_exit_until_deleted(spark):
    with checkpoint_scope(spark) as retain:
        retained_df = retain(checkpoint(spark.range(3)))
    checkpoint_file = Path(urlparse(retained_df.inputFiles()[0]).path)
    assert retained_df.count() == 3
    with pytest.raises(KeyError):
        delete_checkpoints(spark.read.parquet(str(checkpoint_file.parent)))
    delete_checkpoints(retained_df)
    assert not checkpoint_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_completion_marker_is_cleared_on_overwrite_and_ignored_if_truncated(
    spark, pairs, tmp_path
):
    folder = str(tmp_path)
    write_table(pairs(("a", 1)), folder, "t")
    write_completion_marker(spark, folder, "t", {"from": "x"})
    assert read_completion_marker(spark, folder, "t") == {"from": "x"}
    write_table(pairs(("b", 2)), folder, "t")
    assert read_completion_marker(spark, folder, "t") is None
    (tmp_path / "t.parquet" / COMPLETION_MARKER_FILE).write_text('{"from": ')
    assert read_completion_marker(spark, folder, "t") is None


def test_ensure_min_parallelism_repartitions_only_when_cores_would_be_idle(
    spark, setting
):
    cores = spark.sparkContext.defaultParallelism
    single_file_df, multi_file_df = (
        checkpoint(spark.range(0, 1000, 1, num_files)) for num_files in (1, cores)
    )
    assert shuffle_keys(ensure_min_parallelism(single_file_df, "id")) == (
        ["id"] if cores > 1 else []
    )
    assert shuffle_keys(ensure_min_parallelism(multi_file_df, "id")) == []
    setting("spark.sql.files.openCostInBytes", 1)
    assert shuffle_keys(ensure_min_parallelism(single_file_df, "id")) == []
