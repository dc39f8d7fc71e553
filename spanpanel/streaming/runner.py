"""Write a stream to a stored table, applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanpanel.functions.names import to_ddl
from spanpanel.sources.checkpoints import checkpoint_scope
from spanpanel.sources.tables import CompletionMarker, table_path, write_table
from spanpanel.sources.versioned import VersionedTable

# State grows with the data, so keep it on disk in RocksDB and upload only each batch's changelog.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    types: Mapping[str, str],
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read table ``name`` in ``folder`` as a file stream, using ``types`` as the schema."""
    reader = spark.readStream.schema(to_ddl(types)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain path must be a directory, whereas a glob pattern also matches a single-file table.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def deduplicate_stream(events: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task; partial aggregation
    combines them first. Update mode emits every group that a batch updates, and a row is new if its
    earliest and latest batch timestamps are equal.
    """
    batch_time = F.col("_batch_time")
    return (
        events.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*events.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .where(F.col("_is_new"))
        .drop("_is_new")
    )


@dataclass(frozen=True)
class StreamJob:
    """A job that applies a change stream to a target table.

    Attributes:
        changes: the streaming DataFrame, run in update mode.
        table: the target table.
        apply: commits one micro-batch to ``table`` together with the given progress marker.
        folder: holds the streaming checkpoint and the staged batch. A job restarted with the same
            folder resumes from the checkpoint.
    """

    changes: DataFrame
    table: VersionedTable
    apply: Callable[[DataFrame, CompletionMarker], None]
    folder: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream, with a trigger such as ``processingTime="1 hour"``."""
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            self._take_batch
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _apply_state_defaults(self.changes.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the target table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stage the batch and apply it, unless it was already committed before a restart.

        Staging updates the streaming state exactly once, however often the batch is read. It also
        moves processing to the job's own session, where adaptive query execution is not disabled.
        """
        write_table(batch, self.folder, "batch")
        if self.table.progress().get("batch", -1) < batch_id:
            reader = self.changes.sparkSession.read.schema(batch.schema)
            with checkpoint_scope(self.changes.sparkSession):
                self.apply(
                    reader.parquet(table_path(self.folder, "batch")),
                    {"batch": batch_id},
                )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset ``STATE_DEFAULTS`` for streams started in this context."""
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
