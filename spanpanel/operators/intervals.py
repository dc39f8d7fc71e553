"""Expand, merge and count date ranges and time intervals without pairwise joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanpanel.functions.names import ColumnOrName, column
from spanpanel.operators.measures import preceding, running
from spanpanel.operators.timelines import Timelines

DayRange = tuple[ColumnOrName, ColumnOrName]


def count_days_inclusive(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the days from ``start`` through ``end``; an empty range gives zero or less."""
    return F.datediff(end, start) + 1


def expand_days(
    df: DataFrame,
    start: str,
    end: str,
    date_col: str,
    day_number_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode each row into one row per date from ``start`` through ``end``.

    Adds the date as ``date_col`` and its 1-based index as ``day_number_col``. An empty range is
    dropped, unless ``keep_empty`` is set, which yields one row with a null date and index 0.
    """
    num_days = count_days_inclusive(start, end)
    explode = F.explode_outer if keep_empty else F.explode
    exploded = df.withColumn(
        day_number_col, explode(F.when(num_days > 0, F.sequence(F.lit(1), num_days)))
    )
    return exploded.withColumns(
        {
            date_col: F.date_add(start, F.col(day_number_col) - 1),
            day_number_col: F.coalesce(day_number_col, F.lit(0)),
        }
    )


def label_contiguous_runs(
    intervals: Timelines,
    start: str,
    end: str,
    reach: Callable[[Column], Column],
    label: str,
) -> Timelines:
    """Add a ``label`` column with the start of each interval's contiguous run (gaps and islands).

    ``reach`` maps an interval's end to the latest start that still continues the run.
    """
    with_prev_max_end = intervals.scan(
        {"_covered": preceding(F.max, end)}, order=[start]
    )
    is_run_start = F.isnull("_covered") | (F.col(start) > reach(F.col("_covered")))
    # Break ties on start so that the interval identified as the run start sorts first again.
    return with_prev_max_end.scan(
        {label: running(F.max, F.when(is_run_start, F.col(start)))},
        order=[start, "_covered"],
    ).drop("_covered")


def daily_counts(
    df: DataFrame,
    keys: Sequence[str],
    ranges: Mapping[str, DayRange],
    date_col: str,
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the ranges covering each key and date, with one column per name in ``ranges``.

    Each range adds its entry in ``weights`` (default 1) on its first day and subtracts it after
    its last, so its cost is independent of its length. Empty and null ranges are ignored. Gaps
    between a key's ranges are filled with zeros. The window processes at most one row per key and
    date.
    """
    window = Window.partitionBy(*keys).orderBy("_since")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = _compute_coverage_deltas(
        df, keys, ranges, weights or {}
    ).withColumns(
        {
            "_until": F.date_sub(F.lead("_since").over(window), 1),
            **{name: F.sum(name).over(cumulative_window) for name in ranges},
        }
    )
    return expand_days(running_totals, "_since", "_until", date_col, "_number").select(
        *keys, date_col, *ranges
    )


def segment_ranges(
    df: DataFrame,
    keys: Sequence[str],
    ranges: Mapping[str, DayRange],
    start: str,
    end: str,
) -> DataFrame:
    """Split each key's dates into segments of constant coverage, from ``start`` through ``end``.

    A boolean column per range name indicates whether any of the key's ranges with that name covers
    the segment. The window processes at most one row per key and date, even for skewed keys.
    """
    window = Window.partitionBy(*keys).orderBy("_since")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return _compute_coverage_deltas(df, keys, ranges, {}).select(
        *keys,
        F.col("_since").alias(start),
        F.date_sub(F.lead("_since").over(window), 1).alias(end),
        *((F.sum(name).over(cumulative_window) > 0).alias(name) for name in ranges),
    )


def _compute_coverage_deltas(
    df: DataFrame,
    keys: Sequence[str],
    ranges: Mapping[str, DayRange],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Compute the net change in coverage for each range name, per key and ``_since`` date."""
    events = []
    for index, (name, (start, end)) in enumerate(ranges.items()):
        is_nonempty = column(start) <= column(end)
        weight = weights.get(name, F.lit(1))
        for date, delta in ((column(start), weight), (F.date_add(end, 1), -weight)):
            event_date = F.when(is_nonempty, date).alias("_since")
            events.append(
                F.struct(event_date, F.lit(index).alias("_of"), delta.alias("_step"))
            )
    net_deltas = [
        F.sum(F.when(F.col("_of") == index, F.col("_step")).otherwise(0)).alias(name)
        for index, name in enumerate(ranges)
    ]
    events_df = df.select(*keys, F.inline(F.array(*events))).where(
        F.isnotnull("_since")
    )
    return events_df.groupBy(*keys, "_since").agg(*net_deltas)
