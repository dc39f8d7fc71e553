"""Window functions that can also be computed slice by slice.

A standard window function needs its whole group in one task. A ``Measure`` also defines how to
compute the same result when the ordered group is split into slices across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from spanpanel.functions.names import ColumnOrName, column

# Column names for the row number and row count within one slice of a group.
SLICE_POSITION = "_slice_position"
SLICE_ROWS = "_slice_rows"

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Measure:
    """A per-row value that depends on the other rows in the group.

    Attributes:
        value: the input expression, evaluated on each row.
        over: the standard window function applied to ``value``.
        fold: aggregates the values and row positions of one slice into a summary.
        carry: a window function over the slice summaries that computes the value each slice needs
            from the others. Defaults to ``over``.
        mend: merges a row's slice-local result with the carried value. By default the carried
            value is the result.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    fold: Callable[[Column, Column], Column]
    carry: Callable[[Column, WindowSpec], Column] | None = None
    mend: Callable[[Column, Column], Column] | None = None

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from its group's slice summaries."""
        return (self.carry or self.over)(summary, slice_window)

    def mended(self, local: Column, carried: Column) -> Column:
        """Merge the slice-local and carried values into the row's result for the whole group."""
        return self.mend(local, carried) if self.mend else carried


def overall(agg_func: Aggregate, value: ColumnOrName) -> Measure:
    """Apply ``F.min``, ``F.max`` or ``F.sum`` over the whole group."""
    return Measure(
        column(value),
        over=lambda v, window: agg_func(v).over(_unbounded_frame(window)),
        fold=lambda v, _: agg_func(v),
    )


def any_row(condition: Column) -> Measure:
    """Check whether any row in the group satisfies ``condition``."""
    return overall(F.max, F.coalesce(condition, F.lit(False)))


def count_rows(condition: Column | None = None) -> Measure:
    """Count the rows in the group, optionally only those that satisfy ``condition``."""
    return overall(
        F.sum, F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def varies(value: ColumnOrName, among: Column | None = None) -> Measure:
    """Check whether the group has more than one distinct value, counting null as a value.

    If ``among`` is given, only rows that satisfy it are considered.
    """

    def min_differs_from_max(low: Column, high: Column, window: WindowSpec) -> Column:
        frame = _unbounded_frame(window)
        return ~F.equal_null(F.min(low).over(frame), F.max(high).over(frame))

    value_struct = F.struct(column(value))
    return Measure(
        value_struct if among is None else F.when(among, value_struct),
        over=lambda v, window: min_differs_from_max(v, v, window),
        fold=lambda v, _: F.struct(F.min(v).alias("low"), F.max(v).alias("high")),
        carry=lambda summary, slice_window: min_differs_from_max(
            summary["low"], summary["high"], slice_window
        ),
    )


def first_value(value: ColumnOrName) -> Measure:
    """Return the first value in the group."""
    return Measure(
        column(value),
        over=lambda v, window: F.first(v).over(_unbounded_frame(window)),
        fold=F.min_by,
    )


def last_value(value: ColumnOrName, skip_nulls: bool = False) -> Measure:
    """Return the last value in the group, ignoring nulls if ``skip_nulls`` is set."""
    return Measure(
        column(value),
        over=lambda v, window: F.last(v, skip_nulls).over(_unbounded_frame(window)),
        fold=lambda v, pos: F.max_by(
            v, F.when(v.isNotNull(), pos) if skip_nulls else pos
        ),
    )


def joined(text: ColumnOrName, separator: str) -> Measure:
    """Concatenate the group's strings in order, delimited by ``separator``."""

    def fold(v: Column, pos: Column) -> Column:
        sorted_entries = F.sort_array(F.collect_list(F.struct(pos, v.alias("text"))))
        return F.array_join(sorted_entries["text"], separator)

    return Measure(
        column(text),
        over=lambda v, window: F.array_join(
            F.collect_list(v).over(_unbounded_frame(window)), separator
        ),
        fold=fold,
    )


def preceding(agg_func: Aggregate, value: ColumnOrName) -> Measure:
    """Apply ``F.min``, ``F.max`` or ``F.sum`` over all preceding rows; null for the first row."""
    return Measure(
        column(value),
        over=lambda v, window: agg_func(v).over(_cumulative_frame(window, -1)),
        fold=lambda v, _: agg_func(v),
        mend={F.min: F.least, F.max: F.greatest, F.sum: _null_safe_add}[agg_func],
    )


def running(agg_func: Aggregate, value: ColumnOrName) -> Measure:
    """Compute a cumulative ``F.min``, ``F.max`` or ``F.sum``, including the current row."""
    preceding_measure = preceding(agg_func, value)
    return replace(
        preceding_measure,
        over=lambda v, window: agg_func(v).over(_cumulative_frame(window, 0)),
        carry=preceding_measure.over,
    )


def position() -> Measure:
    """Return the 1-based row number within the group."""
    return replace(
        running(F.sum, F.lit(1)),
        over=lambda _, window: F.row_number().over(window).cast("bigint"),
    )


def dense_rank(value: ColumnOrName) -> Measure:
    """Return the 1-based dense rank of ``value``, which must be the scan's only sort column."""

    def fold(v: Column, pos: Column) -> Column:
        return F.struct(
            F.min_by(v, pos).alias("head"),
            F.max_by(v, pos).alias("tail"),
            F.count_distinct(F.struct(v)).alias("distinct"),
        )

    def carry(summary: Column, slice_window: WindowSpec) -> Column:
        spans_boundary = F.equal_null(
            summary["tail"], F.lead(summary["head"]).over(slice_window)
        )
        return F.sum(summary["distinct"] - spans_boundary.cast("int")).over(
            _cumulative_frame(slice_window, -1)
        )

    return Measure(
        column(value),
        over=lambda _, window: F.dense_rank().over(window).cast("bigint"),
        fold=fold,
        carry=carry,
        mend=_null_safe_add,
    )


def previous_value(value: ColumnOrName) -> Measure:
    """Return the value from the previous row (lag)."""
    return Measure(
        column(value),
        over=lambda v, window: F.lag(v).over(window),
        fold=F.max_by,
        mend=lambda local, carried: _carry_at_slice_boundary(F.lit(1), local, carried),
    )


def next_value(value: ColumnOrName) -> Measure:
    """Return the value from the next row (lead)."""
    return Measure(
        column(value),
        over=lambda v, window: F.lead(v).over(window),
        fold=F.min_by,
        mend=lambda local, carried: _carry_at_slice_boundary(
            F.col(SLICE_ROWS), local, carried
        ),
    )


def next_known(value: ColumnOrName) -> Measure:
    """Return the first non-null value after this row: a forward as-of match without a join."""

    def lead_ignoring_nulls(v: Column, window: WindowSpec) -> Column:
        return F.call_function("lead", v, F.lit(1), F.lit(None), F.lit(True)).over(
            window
        )

    return Measure(
        column(value),
        over=lead_ignoring_nulls,
        fold=lambda v, pos: F.min_by(v, F.when(v.isNotNull(), pos)),
        mend=F.coalesce,
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _carry_at_slice_boundary(
    boundary_pos: Column, local: Column, carried: Column
) -> Column:
    return F.when(F.col(SLICE_POSITION) == boundary_pos, carried).otherwise(local)
