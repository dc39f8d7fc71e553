"""SparkSession defaults and accessors for the library's configuration."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.spanpanel.maxGroupRows"
TASK_ROWS = "spark.spanpanel.taskRows"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cleaning is compute-heavy per shuffled byte, so small inputs should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single cleaning plan generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables are partitioned by month, giving too few folders to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "spanpanel") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def max_group_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for a single group, such as a person or facility."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def task_rows(spark: SparkSession) -> int:
    """Return the approximate row limit for a task that processes whole groups."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, row_count: int, max_rows_per_task: int
) -> int:
    """Return the task count needed to stay within ``max_rows_per_task`` and keep all cores busy."""
    min_tasks = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return max(min_tasks, math.ceil(row_count / max_rows_per_task))
