"""Evaluate measures over whole groups or over groups range-partitioned into slices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spanpanel.functions.names import ColumnOrName, column
from spanpanel.operators.joins import lookup_join
from spanpanel.operators.measures import SLICE_POSITION, SLICE_ROWS, Measure
from spanpanel.sources.checkpoints import checkpoint, checkpoint_with_count

_GROUP = "_group"
_SORT_KEY = "_sort_key"
_SLICE = "_slice"
_SAMPLES_PER_SLICE = 40


@dataclass(frozen=True)
class WindowScan:
    """Named ``measures`` over a window partitioned by ``group`` and sorted by ``order``.

    Sorting is always ascending with nulls first. Encode any other ordering in the sort values.
    """

    measures: Mapping[str, Measure]
    group: Sequence[str]
    order: Sequence[ColumnOrName]

    def over_whole_groups(self, df: DataFrame) -> DataFrame:
        """Add the measures using a single standard window. Each group must fit in one task."""
        window = self._window()
        return df.withColumns(
            {name: m.over(m.value, window) for name, m in self.measures.items()}
        )

    def by_aggregation(self, df: DataFrame) -> DataFrame:
        """Add order-independent measures to groups of any size by aggregating and joining back."""
        keyed = self._keyed(df)
        summaries = keyed.groupBy(_GROUP).agg(*self._folds(F.lit(0)))
        totals = summaries.withColumns(
            self._carries(Window.partitionBy(_GROUP).orderBy(_GROUP))
        )
        result_cols = {
            name: F.col(_summary_column_name(name)) for name in self.measures
        }
        joined = lookup_join(keyed, checkpoint(totals), [_GROUP], "inner")
        return joined.withColumns(result_cols).drop(*self._helpers())

    def over_slices(self, sliced: DataFrame) -> tuple[DataFrame, int]:
        """Add the measures to the output of ``cut`` and return it with its row count.

        Each slice is windowed independently, so groups can be any size. Results need merging only
        for groups that span a slice boundary. A slice has at most two such groups, so at most two
        rows per slice are broadcast.
        """
        window = self._window(_SLICE)
        local_cols = {
            _local_column_name(name): m.over(m.value, window)
            for name, m in self.measures.items()
        }
        local_cols[SLICE_POSITION] = F.row_number().over(window)
        windowed, row_count = checkpoint_with_count(sliced.withColumns(local_cols))
        windowed = self._keyed(windowed)
        slice_window = Window.partitionBy(_GROUP)
        boundary_summaries = (
            windowed.groupBy(_GROUP, _SLICE)
            .agg(F.count("*").alias(SLICE_ROWS), *self._folds(F.col(SLICE_POSITION)))
            .withColumn("_slices", F.count("*").over(slice_window))
            .where(F.col("_slices") > 1)
            .withColumns(self._carries(slice_window.orderBy(_SLICE)))
        )
        result_cols = {
            name: F.when(
                F.isnull(SLICE_ROWS), F.col(_local_column_name(name))
            ).otherwise(
                measure.mended(
                    F.col(_local_column_name(name)), F.col(_summary_column_name(name))
                )
            )
            for name, measure in self.measures.items()
        }
        merged = windowed.join(
            F.broadcast(boundary_summaries), [_GROUP, _SLICE], "left"
        ).withColumns(result_cols)
        return merged.drop("_slices", *self._helpers()), row_count

    def reduce_whole_groups(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per group. Each group must fit in one task."""
        return self._fold_rows(df).withColumnsRenamed(
            {_summary_column_name(n): n for n in self.measures}
        )

    def reduce_slices(self, sliced: DataFrame) -> DataFrame:
        """Aggregate groups of any size to one row each, first within and then across slices."""
        final_aggs = [
            measure.fold(F.col(_summary_column_name(name)), F.col(_SLICE)).alias(name)
            for name, measure in self.measures.items()
        ]
        return self._fold_rows(sliced, _SLICE).groupBy(*self.group).agg(*final_aggs)

    def _fold_rows(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        numbered = df.withColumn(
            SLICE_POSITION, F.row_number().over(self._window(*extra_keys))
        )
        return numbered.groupBy(*extra_keys, *self.group).agg(
            *self._folds(F.col(SLICE_POSITION))
        )

    def cut(self, df: DataFrame, estimated_rows: int, num_slices: int) -> DataFrame:
        """Range-partition ``df`` into ``num_slices`` consecutive slices in a single shuffle.

        Boundaries come from a bounded sample, and rows are assigned to slices by binary search.
        The input partition ID breaks ties, so heavily duplicated keys are spread out too. Unlike a
        random salt, it is stable across task retries.
        """
        keys = enumerate([*self.group, *self.order, _SLICE])
        sort_key = F.struct(*(column(key).alias(f"key_{index}") for index, key in keys))
        keyed = df.withColumn(_SLICE, F.spark_partition_id()).withColumn(
            _SORT_KEY, sort_key
        )
        sample = keyed.sample(
            min(1.0, _SAMPLES_PER_SLICE * num_slices / estimated_rows), seed=0
        )
        sorted_sample = sample.agg(
            F.sort_array(F.collect_list(_SORT_KEY)).alias("places")
        )
        stride = F.floor(F.size("places") / num_slices) + 1
        boundaries = sorted_sample.select(
            F.filter("places", lambda _, pos: (pos + 1) % stride == 0)
        ).scalar()
        sliced = keyed.withColumn(_SLICE, F.lit(0))
        for power in reversed(range((num_slices - 1).bit_length())):
            candidate_slice = F.col(_SLICE) + 2**power
            meets_lower_bound = F.get(boundaries, candidate_slice - 1) <= F.col(
                _SORT_KEY
            )
            sliced = sliced.withColumn(
                _SLICE,
                F.when(meets_lower_bound, candidate_slice).otherwise(F.col(_SLICE)),
            )
        return sliced.drop(_SORT_KEY).repartitionById(num_slices, _SLICE)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*extra_keys, *self.group).orderBy(*self.order)

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Pack the grouping columns into a struct for use as a null-safe join key."""
        return df.withColumn(_GROUP, F.struct(*self.group))

    def _folds(self, pos: Column) -> list[Column]:
        return [
            m.fold(m.value, pos).alias(_summary_column_name(name))
            for name, m in self.measures.items()
        ]

    def _carries(self, slice_window: WindowSpec) -> dict[str, Column]:
        return {
            _summary_column_name(name): measure.carried(
                F.col(_summary_column_name(name)), slice_window
            )
            for name, measure in self.measures.items()
        }

    def _helpers(self) -> list[str]:
        measure_cols = [
            name_func(name)
            for name in self.measures
            for name_func in (_local_column_name, _summary_column_name)
        ]
        return [_GROUP, _SLICE, SLICE_POSITION, SLICE_ROWS, *measure_cols]


def _local_column_name(name: str) -> str:
    return f"_local_{name}"


def _summary_column_name(name: str) -> str:
    return f"_summary_{name}"
