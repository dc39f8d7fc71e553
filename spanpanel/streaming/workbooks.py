"""Streaming ingestion of booking workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spanpanel.plans.ingest import STINT_LAYOUT, get_rejected_workbooks
from spanpanel.sources.tables import CompletionMarker
from spanpanel.sources.versioned import AppendedTable
from spanpanel.sources.workbooks import Workbooks
from spanpanel.streaming.runner import StreamJob


def workbook_ingest(files: DataFrame, out: str) -> StreamJob:
    """Append workbook rows to ``raw_stints``, with workbook, sheet and row lineage columns.

    Undeclared columns are stored as strings, so that types do not depend on how files are batched.
    A name that collides with a lineage column gets the suffix ``_raw``.
    Workbooks that yield no rows are appended to ``rejected_workbooks`` with the reason.
    """
    stints = AppendedTable(files.sparkSession, f"{out}/raw_stints")
    rejected = AppendedTable(files.sparkSession, f"{out}/rejected_workbooks")

    def ingest_batch(batch: DataFrame, progress: CompletionMarker) -> None:
        workbooks = Workbooks.decode(batch, STINT_LAYOUT)
        if rejected.progress() != progress:
            rejected.append(get_rejected_workbooks(batch, workbooks), progress)
        stints.append(
            workbooks.table(dict.fromkeys(workbooks.extra_columns(), "string")),
            progress,
        )

    return StreamJob(files, stints, ingest_batch, out)
