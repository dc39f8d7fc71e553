"""Streaming data quality alerts for conflicting values in a person's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_literal, date_of, to_epoch_minutes
from spanpanel.operators.joins import exclude_groups
from spanpanel.plans.bookings import select_complete_rows
from spanpanel.sources.tables import CompletionMarker
from spanpanel.sources.versioned import AppendedTable, by_hash
from spanpanel.streaming.runner import StreamJob


def conflict_alerts(raw: DataFrame, out: str) -> StreamJob:
    """Append one alert per person and conflict type to ``conflict_alerts`` on first detection.

    Conflict types are multiple end times or end dates for a stay, and multiple birth years.
    """
    key = [c.PERSON, "conflict"]
    spark = raw.sparkSession
    table = AppendedTable(spark, f"{out}/conflict_alerts", by_hash(spark, c.PERSON))

    def append_new_alerts(conflicts: DataFrame, progress: CompletionMarker) -> None:
        alerts = conflicts.distinct()
        if table.version():
            alerts = exclude_groups(
                alerts, table.read_partitions(table.partitions_of(alerts)), key
            )
        table.append(alerts, progress)

    return StreamJob(_detect_conflicts(raw).select(*key), table, append_new_alerts, out)


def _detect_conflicts(raw: DataFrame) -> DataFrame:
    """Find persons and stays with conflicting values. State holds a min, a max and a null flag."""
    rows = select_complete_rows(
        raw, [c.PERSON], c.STAY_START, c.STAY_END, c.STAY_END_DATE, "birth_year"
    )
    stay_start_date = date_of(c.STAY_START)
    checks = [
        (F.lit("stay_end"), stay_start_date, to_epoch_minutes(c.STAY_END)),
        (
            F.lit("stay_end_date"),
            stay_start_date,
            F.unix_date(c.STAY_END_DATE).cast("bigint"),
        ),
        (F.lit("birth_year"), date_literal(None), F.col("birth_year")),
    ]
    stacked = F.stack(F.lit(len(checks)), *(expr for check in checks for expr in check))
    min_value = F.min("value")
    max_value = F.max("value")
    has_null = F.bool_or(F.isnull("value"))
    return (
        rows.select(c.PERSON, stacked.alias("conflict", "stay", "value"))
        .groupBy(c.PERSON, "conflict", "stay")
        .agg(
            ((min_value != max_value) | (has_null & min_value.isNotNull())).alias(
                "clashes"
            )
        )
        .where(F.col("clashes"))
    )
