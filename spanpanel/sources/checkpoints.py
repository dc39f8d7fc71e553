"""Checkpoints of intermediate results, written to shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spanpanel.sources.tables import COMPACT_PARQUET_OPTIONS, resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_checkpoint_scope: ContextVar[str | None] = ContextVar("checkpoint_scope", default=None)
_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR, None)
        if not folder and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="spanpanel-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path on shared storage."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame, compact: bool = False) -> DataFrame:
    """Eagerly materialize ``df`` as Parquet, retained until its scope or the application ends.

    ``DataFrame.checkpoint`` would keep the size estimate of the plan that it replaces. Joins
    multiply these estimates, so in a loop they grow without bound. A Parquet table has accurate
    size statistics and supports column pruning. ``compact`` trades slower writes for smaller files.
    """
    return _save(df, _checkpoint_scope.get(), compact)


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return the result with its row count."""
    checkpoint_df = checkpoint(df)
    return checkpoint_df, checkpoint_df.count()


def delete_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete checkpoints that will not be read again.

    Each argument must be the same DataFrame object that ``checkpoint`` returned.
    """
    for checkpoint_df in checkpoints:
        fs, path = resolve_hadoop_path(
            checkpoint_df.sparkSession, _checkpoint_folders.pop(checkpoint_df)
        )
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)


@contextmanager
def checkpoint_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write the block's checkpoints to a new folder, and delete that folder on exit.

    Yields a function that checkpoints a DataFrame in the parent scope, so it outlives the block.
    """
    folder = new_folder_path(spark, "checkpoints")
    checkpoint_in_parent = partial(_save, scope=_checkpoint_scope.get())
    token = _checkpoint_scope.set(folder)
    try:
        yield checkpoint_in_parent
    finally:
        _checkpoint_scope.reset(token)
        fs, path = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def _save(df: DataFrame, scope: str | None, compact: bool = False) -> DataFrame:
    spark = df.sparkSession
    folder = (
        f"{scope}/{uuid.uuid4().hex}" if scope else new_folder_path(spark, "checkpoint")
    )
    options = (
        COMPACT_PARQUET_OPTIONS if compact else {"parquet.enable.dictionary": "false"}
    )
    df.write.options(**options).parquet(folder)
    if not scope:
        fs, path = resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(path)
    checkpoint_df = spark.read.schema(df.schema).parquet(folder)
    _checkpoint_folders[checkpoint_df] = folder
    return checkpoint_df
