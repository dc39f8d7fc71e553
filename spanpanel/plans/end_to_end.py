"""Restartable end-to-end pipeline from source workbooks to the daily panel."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from spanpanel.corrections import NO_CORRECTIONS, Corrections
from spanpanel.functions.keys import content_digest
from spanpanel.plans.cleaning.job import clean_stints
from spanpanel.plans.ingest import ingest_facilities, ingest_stints
from spanpanel.plans.panel import daily_panel
from spanpanel.sources.tables import (
    CompletionMarker,
    read_completion_marker,
    read_table,
    write_completion_marker,
    write_table,
)

log = logging.getLogger(__name__)


def workbooks_to_panel(
    stint_files: DataFrame,
    facility_files: DataFrame,
    out: str,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Write ``raw_stints``, ``facility_list``, ``clean_stints`` and ``daily_panel`` to ``out``.

    Each stage reads the output of earlier stages, and the first failure aborts the run. Each
    finished table gets a completion marker recording the workbook digests and corrections used.
    A rerun reuses tables whose marker matches, and rebuilds those that are incomplete or were
    built from different inputs. Returns the written panel.
    """
    spark = stint_files.sparkSession
    stint_inputs = {"stint_workbooks": _compute_files_digest(stint_files)}
    facility_inputs = {"facility_workbooks": _compute_files_digest(facility_files)}
    all_inputs = {**stint_inputs, **facility_inputs, "corrections": asdict(corrections)}

    def load_stints() -> DataFrame:
        return ingest_stints(stint_files, out)

    def load_facilities() -> DataFrame:
        return ingest_facilities(facility_files, out)

    def build_clean_stints() -> DataFrame:
        return write_table(
            clean_stints(raw, facilities, corrections), out, "clean_stints"
        )

    def build_panel() -> DataFrame:
        return write_table(
            daily_panel(stints, corrections=corrections), out, "daily_panel"
        )

    raw = _reuse_or_build(spark, out, "raw_stints", stint_inputs, load_stints)
    facilities = _reuse_or_build(
        spark, out, "facility_list", facility_inputs, load_facilities
    )
    stints = _reuse_or_build(spark, out, "clean_stints", all_inputs, build_clean_stints)
    return _reuse_or_build(spark, out, "daily_panel", all_inputs, build_panel)


def _reuse_or_build(
    spark: SparkSession,
    out: str,
    name: str,
    inputs: CompletionMarker,
    build: Callable[[], DataFrame],
) -> DataFrame:
    if read_completion_marker(spark, out, name) == inputs:
        log.info("Reusing the finished table %s", name)
        return read_table(spark, out, name)
    log.info("Building %s", name)
    table = build()
    write_completion_marker(spark, out, name, inputs)
    return table


def _compute_files_digest(files: DataFrame) -> str:
    return files.agg(content_digest("workbook_id", "content")).first()[0]
