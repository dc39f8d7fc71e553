"""Parquet table I/O, with completion markers that record a finished write and its lineage."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spanpanel.functions.keys import rows_digest

CompletionMarker = dict[str, Any]

# Spark's readers skip files whose names begin with an underscore.
COMPLETION_MARKER_FILE = "_STAMP"

# Hashed IDs dominate the size of a stint row. Zstandard compresses hex by half; Snappy cannot.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd"}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, stored as a single Parquet file or a directory."""
    return spark.read.parquet(table_path(folder, name))


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it is too small to have one partition per core.

    File scans use ``spark.sql.files.openCostInBytes`` as both the minimum split size and the
    minimum cost of a file, so less than that is shuffled per core. The check reads no rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    plan = df._jdf.queryExecution().optimizedPlan()
    is_small = plan.stats().sizeInBytes() < cores * plan.conf().filesOpenCostInBytes()
    return (
        df.repartition(cores, key) if is_small and len(df.inputFiles()) < cores else df
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` in ``folder`` and return a DataFrame over the written files."""
    spark = df.sparkSession
    path = table_path(folder, name)
    if read_completion_marker(spark, folder, name) is not None:
        # Invalidate the marker first so that a failed overwrite does not appear complete.
        write_completion_marker(spark, folder, name, None)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted table names in ``folder``, including incomplete tables."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    entries = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(
        name.removesuffix(".parquet") for name in entries if name.endswith(".parquet")
    )


def write_completion_marker(
    spark: SparkSession, folder: str, name: str, marker: CompletionMarker | None
) -> None:
    """Mark a table as complete, or pass ``None`` to invalidate its marker."""
    fs, path = resolve_hadoop_path(
        spark, f"{table_path(folder, name)}/{COMPLETION_MARKER_FILE}"
    )
    stream = fs.create(path, True)
    try:
        stream.write(json.dumps(marker).encode())
    finally:
        stream.close()


def read_completion_marker(
    spark: SparkSession, folder: str, name: str
) -> CompletionMarker | None:
    """Return a table's completion marker, or ``None`` if it is missing or partially written."""
    fs, path = resolve_hadoop_path(
        spark, f"{table_path(folder, name)}/{COMPLETION_MARKER_FILE}"
    )
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def bind_folder_to_extract(extract: DataFrame, folder: str) -> None:
    """Record ``extract`` as the source of ``folder``; raise if it is bound to another extract."""
    spark = extract.sparkSession
    marker = {"rows": extract.agg(rows_digest(extract)).first()[0]}
    existing_marker = read_completion_marker(spark, folder, "base_extract")
    if existing_marker is None:
        write_completion_marker(spark, folder, "base_extract", marker)
    elif existing_marker != marker:
        raise ValueError(f"The tables in {folder} were made from another extract.")


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for ``location`` on any storage Spark supports."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
