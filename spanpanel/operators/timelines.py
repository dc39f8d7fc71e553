"""Skew-safe window operations on ordered groups of any size.

Histories are cleaned with windows partitioned by person, but one "person" can be a redaction marker
shared by a large part of the table. ``Timelines`` computes group sizes once. Ordinary groups are
shuffled once, and every later window reuses that partitioning. Oversized groups are split out and
scanned in slices. Both paths produce the same rows, so jobs need no skew handling of their own.

Each window re-sorts the rows in its task, so the task count scales with the row count to keep the
data per task bounded as the table grows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count as count_from

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanpanel.functions.names import ColumnOrName, column
from spanpanel.operators.joins import lookup_join
from spanpanel.operators.measures import Measure, any_row
from spanpanel.operators.scans import WindowScan
from spanpanel.session import (
    max_group_rows,
    shuffle_partitions,
    task_rows,
    compute_task_count,
)
from spanpanel.sources.checkpoints import checkpoint, checkpoint_with_count

# Maximum number of oversized groups to filter with an IN list. Above this, a join is used.
MAX_LISTED_GROUPS = 2000


@dataclass(frozen=True)
class Timelines:
    """Rows grouped by ``keys``. Create with ``Timelines.of`` and get the result with ``rows``.

    Attributes:
        keys: the columns that identify a group.
        ordinary: DataFrames whose groups each fit in one task.
        oversize: the rows of oversized groups, if there are any.
        oversize_rows: the most recent row count of ``oversize``.
        verdict: if set, ``exclude`` writes its label to this column instead of dropping rows.
        set_aside: excluded rows of oversized groups, which later scans skip.
        partitioned: whether Spark knows that the ordinary DataFrames are partitioned by ``keys``.
        ordinary_rows: the initial row count of the ordinary groups.
    """

    keys: tuple[str, ...]
    ordinary: tuple[DataFrame, ...]
    oversize: DataFrame | None = None
    oversize_rows: int = 0
    verdict: str | None = None
    set_aside: tuple[DataFrame, ...] = ()
    partitioned: bool = True
    ordinary_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, *keys: str, key_ranges: int | None = None) -> Timelines:
        """Group ``df`` by ``keys``. This triggers a job, so ``df`` should be cheap to recompute.

        Ordinary groups are hash-partitioned, or range-partitioned into ``key_ranges`` partitions
        if that is given.
        """
        ordinary, row_count, oversize = _split_oversized_groups(df, keys)
        if key_ranges:
            ordinary = ordinary.repartitionByRange(key_ranges, *keys)
        else:
            ordinary = _repartition_by_row_count(ordinary, row_count, keys)
        oversize_args = () if oversize is None else checkpoint_with_count(oversize)
        return cls(keys, (ordinary,), *oversize_args, ordinary_rows=row_count)

    @property
    def schema(self) -> StructType:
        """The schema of the underlying DataFrames."""
        return self.ordinary[0].schema

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        oversize = () if self.oversize is None else (self.oversize,)
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            (*self.ordinary, *oversize, *self.set_aside),
        )

    def rows_by(self, *keys: str) -> DataFrame:
        """Return all rows, hash-partitioned by ``keys`` into enough partitions to join on them."""
        return _repartition_by_row_count(
            self.rows(), self.ordinary_rows + self.oversize_rows, keys
        )

    def scalar(self, agg_expr: Column) -> Column:
        """Return ``agg_expr`` over all groups as a scalar subquery for expressions on these rows.

        The subquery reuses the shuffle of the ordinary groups. Sliced scans run as separate jobs
        that would each recompute it, so it is checkpointed first when there are oversized groups.
        """
        aggregated = self.rows().agg(agg_expr)
        return (
            aggregated if self.oversize is None else checkpoint(aggregated)
        ).scalar()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timelines:
        """Apply ``func``, which must preserve the keys and not mix or greatly enlarge groups."""
        oversize = None if self.oversize is None else func(self.oversize)
        return replace(
            self, ordinary=tuple(map(func, self.ordinary)), oversize=oversize
        )

    def per_group(self, func: Callable[[DataFrame], DataFrame]) -> Timelines:
        """Apply a ``func`` that groups by the keys, scaling the task count with the row count.

        Oversized groups are not repartitioned first, so ``func`` must not shuffle all rows of a
        hot key into one task.
        """
        return replace(
            self, ordinary=tuple(self._by_keys()), partitioned=True
        ).transform(func)

    def select(self, *columns: ColumnOrName) -> Timelines:
        """Like ``DataFrame.select``."""
        return self.transform(lambda df: df.select(*columns))

    def with_columns(self, columns: Mapping[str, Column]) -> Timelines:
        """Like ``DataFrame.withColumns``."""
        return self.transform(lambda df: df.withColumns(dict(columns)))

    def where(self, condition: Column) -> Timelines:
        """Like ``DataFrame.where``."""
        return self.transform(lambda df: df.where(condition))

    def drop(self, *names: str) -> Timelines:
        """Like ``DataFrame.drop``."""
        return self.transform(lambda df: df.drop(*names))

    def checkpoint(self) -> Timelines:
        """Materialize the rows for a job that reads them more than once."""
        return replace(self.transform(checkpoint), partitioned=False)

    def scan(
        self,
        measures: Mapping[str, Measure],
        within: Sequence[str] = (),
        order: Sequence[ColumnOrName] = (),
    ) -> Timelines:
        """Add one column per measure, computed per group or per subgroup defined by ``within``."""
        scan = self._scan(measures, within, order)
        ordinary = tuple(map(scan.over_whole_groups, self._by_keys()))
        result = replace(self, ordinary=ordinary, partitioned=True)
        if self.oversize is None:
            return result
        if not order:
            return replace(result, oversize=scan.by_aggregation(self.oversize))
        return result._with_oversize_sliced(scan)

    def summarize(
        self,
        measures: Mapping[str, Measure],
        order: Sequence[ColumnOrName],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate to one row per group or subgroup.

        Supports totals, first and last values, and string concatenation.
        """
        scan = self._scan(measures, within, order)
        summaries = [scan.reduce_whole_groups(df) for df in self._by_keys()]
        if self.oversize is not None:
            summaries.append(scan.reduce_slices(self._cut(scan, self.oversize)))
        return reduce(lambda left, right: left.unionByName(right), summaries)

    def recording_exclusions(self, verdict: str) -> Timelines:
        """Make later exclusions label rows in the ``verdict`` column instead of dropping them.

        Excluded rows do not affect the measures of the remaining rows.
        """
        return replace(
            self.with_columns({verdict: F.lit(None).cast("int")}), verdict=verdict
        )

    def exclude(self, condition: Column, label: int) -> Timelines:
        """Exclude the rows that satisfy ``condition``."""
        if self.verdict is None:
            return self.where(~F.coalesce(condition, F.lit(False)))
        return self.with_columns(
            {self.verdict: F.coalesce(self.verdict, F.when(condition, label))}
        )

    def exclude_groups(self, condition: Column, label: int) -> Timelines:
        """Exclude every group in which any row satisfies ``condition``."""
        flagged = self.scan({"_offends": any_row(condition)})
        return flagged.exclude(F.col("_offends"), label).drop("_offends")

    def _by_keys(self) -> list[DataFrame]:
        if self.partitioned:
            return list(self.ordinary)
        return [
            _repartition_by_row_count(df, self.ordinary_rows, self.keys)
            for df in self.ordinary
        ]

    def _cut(self, scan: WindowScan, rows: DataFrame) -> DataFrame:
        """Split ``rows`` into slices that each fit in one task.

        Slices stay well below the group size limit if there are enough shuffle partitions.
        """
        spark = rows.sparkSession
        num_slices = min(
            shuffle_partitions(spark), 4 * self.oversize_rows // max_group_rows(spark)
        )
        num_slices = max(num_slices, self.oversize_rows // task_rows(spark))
        return scan.cut(rows, self.oversize_rows, num_slices)

    def _scan(
        self,
        measures: Mapping[str, Measure],
        within: Sequence[str],
        order: Sequence[ColumnOrName],
    ) -> WindowScan:
        exclusion_cols = () if self.verdict is None else (self.verdict,)
        return WindowScan(measures, (*self.keys, *exclusion_cols, *within), order)

    def _with_oversize_sliced(self, scan: WindowScan) -> Timelines:
        """Scan the oversized groups in slices, reclassifying them as ordinary if few rows remain."""
        active, excluded = self.oversize, self.set_aside
        if self.verdict is not None:
            excluded += (active.where(F.isnotnull(self.verdict)),)
            active = active.where(F.isnull(self.verdict))
        scanned, row_count = scan.over_slices(self._cut(scan, active))
        if row_count > max_group_rows(scanned.sparkSession):
            return replace(
                self, oversize=scanned, oversize_rows=row_count, set_aside=excluded
            )
        reclassified = (scanned.repartition(*self.keys),) if row_count else ()
        return replace(
            self,
            ordinary=self.ordinary + reclassified,
            oversize=None,
            set_aside=excluded,
        )


def _repartition_by_row_count(
    df: DataFrame, rows: int, keys: Sequence[str]
) -> DataFrame:
    """Hash-partition ``df`` to keep tasks within ``task_rows``, given an estimated ``rows`` count.

    Adaptive query execution would size tasks by compressed bytes and never exceed the shuffle
    partition count. The chosen count is a divisor or multiple of the shuffle partition count, so
    that it aligns with stored buckets.
    """
    spark = df.sparkSession
    max_task_rows = task_rows(spark)
    num_partitions = shuffle_partitions(spark)
    if rows <= max_task_rows:
        return df.repartition(*keys)
    candidates = count_from(compute_task_count(spark, rows, max_task_rows))
    return df.repartition(
        next(
            n for n in candidates if num_partitions % n == 0 or n % num_partitions == 0
        ),
        *keys,
    )


def _split_oversized_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int, DataFrame | None]:
    """Return the rows of ordinary groups, their count, and the rows of oversized groups or None.

    Groups are counted by key hash. A collision only sends an ordinary group down the slower path.
    """
    key_hash = F.xxhash64(*keys)
    group_sizes = df.groupBy(key_hash.alias("_group")).count()
    is_oversize = F.col("count") > max_group_rows(df.sparkSession)
    # Ordinary groups are summed under a null key, which sorts first.
    totals = group_sizes.groupBy(
        F.when(is_oversize, F.col("_group")).alias("_group")
    ).sum("count")
    counts_by_hash = dict(totals.orderBy("_group").take(MAX_LISTED_GROUPS + 2))
    ordinary_count = counts_by_hash.pop(None, 0)
    oversize_hashes = list(counts_by_hash)
    if not oversize_hashes:
        return df, ordinary_count, None
    if len(oversize_hashes) <= MAX_LISTED_GROUPS:
        return (
            df.where(~key_hash.isin(oversize_hashes)),
            ordinary_count,
            df.where(key_hash.isin(oversize_hashes)),
        )
    hashed = df.withColumn("_group", key_hash)
    oversize_hashes_df = checkpoint(group_sizes.where(is_oversize).drop("count"))
    ordinary, oversize = (
        lookup_join(hashed, oversize_hashes_df, ["_group"], how).select(
            *map(column, df.columns)
        )
        for how in ("left_anti", "left_semi")
    )
    return ordinary, ordinary_count, oversize
