"""Trace the lineage of each source column through ingestion, cleaning, the panel and a refresh."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from spanpanel import columns as c
from spanpanel.functions.names import quote_identifier
from spanpanel.operators.profiling import columns_matching
from spanpanel.plans.cleaning.job import map_clean_column_names, get_useful_columns
from spanpanel.plans.end_to_end import workbooks_to_panel
from spanpanel.plans.ingest import NOT_DELIVERED
from spanpanel.plans.panel import map_panel_column_names
from spanpanel.plans.refresh import PanelStore
from spanpanel.sources.tables import read_table


def column_lineage(
    stint_files: DataFrame, facility_files: DataFrame, updates: DataFrame, out: str
) -> DataFrame:
    """Run all stages into ``out`` and report each column's outcome and value count per table.

    Counts cover non-null, non-empty values in the written tables, and are null once a column is
    dropped. A column is dropped if its name is excluded, it is fully redacted, or it does not
    apply at the daily grain. Renamed columns are reported under their source name.
    """
    spark = updates.sparkSession
    panel = workbooks_to_panel(stint_files, facility_files, out)
    raw = read_table(spark, out, "raw_stints")
    clean = read_table(spark, out, "clean_stints")
    store = PanelStore(raw, read_table(spark, out, "facility_list"), f"{out}/refreshed")
    store.initialize(clean)
    refreshed = store.refresh(updates)

    names = [
        field.name
        for field in raw.schema
        if field.metadata.get("comment") != NOT_DELIVERED
    ]
    retained = set(get_useful_columns(raw))
    excluded_by_name = set(columns_matching(raw))
    raw_to_clean = {
        name: alias
        for name, alias in map_clean_column_names(raw.columns).items()
        if name in retained
    }
    clean_to_panel = map_panel_column_names(clean.columns)
    raw_to_panel = {
        name: clean_to_panel[alias]
        for name, alias in raw_to_clean.items()
        if alias in clean_to_panel
    }

    def classify_column(name: str) -> str:
        if name not in raw_to_clean:
            return "drop_name" if name in excluded_by_name else "drop_redacted"
        return "kept" if name in raw_to_panel else "drop_panel"

    stage_counts = {
        "raw_values": _count_non_empty_values(
            raw, {name: name for name in raw.columns}
        ),
        "clean_values": _count_non_empty_values(clean, raw_to_clean),
        "panel_values": _count_non_empty_values(panel, raw_to_panel),
        "refreshed_values": _count_non_empty_values(refreshed, raw_to_panel),
    }
    report = {
        "column_name": pa.array(names, pa.string()),
        "extra": pa.array(
            [name not in c.RAW_STINT_TYPES for name in names], pa.bool_()
        ),
        "fate": pa.array(map(classify_column, names), pa.string()),
        **{
            stage: pa.array(map(counts.get, names), pa.int64())
            for stage, counts in stage_counts.items()
        },
    }
    return spark.createDataFrame(pa.table(report))


def _count_non_empty_values(
    df: DataFrame, source_to_stored: Mapping[str, str]
) -> dict[str, int]:
    """Count non-null, non-empty values per column in a single scan, keyed by source name."""
    dtypes = dict(df.dtypes)
    count_exprs = [
        (
            f"count_if({quote_identifier(name)} != '')"
            if dtypes[name] == "string"
            else f"count({quote_identifier(name)})"
        )
        for name in source_to_stored.values()
    ]
    return dict(zip(source_to_stored, df.selectExpr(*count_exprs).first()))
