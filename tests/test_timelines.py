"""Test that scans match a pure Python reference, with and without skew handling."""

import re
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from spanpanel.operators import measures as m
from spanpanel.operators import timelines
from spanpanel.operators.scans import WindowScan
from spanpanel.operators.timelines import Timelines
from spanpanel.session import MAX_GROUP_ROWS, TASK_ROWS
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import plan_of, shuffle_keys
from tests.support.rows import make_dataframe

COLUMN_TYPES = {"key": "string", "part": "bigint", "time": "bigint", "value": "bigint"}


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    keys = ["hot"] * 12 + [None] * 4 + ["a", "b", "c"]
    return [
        {
            "key": rng.choice(keys),
            "part": rng.choice([1, 1, 1, 1, 2, None]),
            "time": time,
            "value": None if 100 < time < 300 else rng.choice([None, 1, 2, 3, 7]),
        }
        for time in range(400)
    ]


@pytest.fixture(params=["whole", "listed", "joined"])
def grouped(request, spark, rows, setting, monkeypatch):
    if request.param != "whole":
        setting(MAX_GROUP_ROWS, 40)
    if request.param == "joined":
        monkeypatch.setattr(timelines, "MAX_LISTED_GROUPS", 1)
    result = Timelines.of(make_dataframe(spark, rows, COLUMN_TYPES), "key")
    skewed_row_count = sum(row["key"] in ("hot", None) for row in rows)
    assert result.oversize_rows == (0 if request.param == "whole" else skewed_row_count)
    return result


def group_rows(rows):
    def get_group_key(row):
        return str((row["key"], row["part"]))

    return [
        list(group)
        for _, group in groupby(sorted(rows, key=get_group_key), get_group_key)
    ]


def known(values):
    return [value for value in values if value is not None]


def test_ordered_measures(grouped, rows):
    cases = {
        "position": (m.position(), lambda v, i: i + 1),
        "previous": (m.previous_value("value"), lambda v, i: [None, *v][i]),
        "next": (m.next_value("value"), lambda v, i: [*v, None][i + 1]),
        "next_known": (
            m.next_known("value"),
            lambda v, i: [*known(v[i + 1 :]), None][0],
        ),
        "first": (m.first_value("value"), lambda v, i: v[0]),
        "last": (m.last_value("value"), lambda v, i: v[-1]),
        "last_known": (m.last_value("value", True), lambda v, i: [None, *known(v)][-1]),
        "sum": (m.running(F.sum, "value"), lambda v, i: sum(known(v[: i + 1])) or None),
        "min": (
            m.preceding(F.min, "value"),
            lambda v, i: min(known(v[:i]), default=None),
        ),
        "max": (
            m.preceding(F.max, "value"),
            lambda v, i: max(known(v[:i]), default=None),
        ),
        "rows": (m.count_rows(), lambda v, i: len(v)),
        "varies": (m.varies("value"), lambda v, i: len(set(v)) > 1),
    }
    measures = {name: measure for name, (measure, _) in cases.items()}
    scanned_df = grouped.scan(measures, within=["part"], order=["time"]).rows()
    assert scanned_df.columns == [*COLUMN_TYPES, *cases]
    assert collect_sorted_tuples(scanned_df, "time", *cases) == sorted(
        (
            row["time"],
            *(
                reference_fn([r["value"] for r in group], index)
                for _, reference_fn in cases.values()
            ),
        )
        for group in group_rows(rows)
        for index, row in enumerate(group)
    )


def test_unordered_measures(grouped, rows):
    measures = {
        "sevens": m.count_rows(F.col("value") == 7),
        "varies": m.varies("value"),
    }
    assert collect_sorted_tuples(
        grouped.scan(measures, within=["part"]).rows(), "time", *measures
    ) == sorted(
        (
            row["time"],
            sum(r["value"] == 7 for r in group),
            len({r["value"] for r in group}) > 1,
        )
        for group in group_rows(rows)
        for row in group
    )


def test_dense_rank_with_ties_that_span_slices(grouped, rows):
    def get_expected_rank(row):
        distinct_values = {
            other["value"] or 0 for other in rows if other["key"] == row["key"]
        }
        return sum(value <= (row["value"] or 0) for value in distinct_values)

    ranked_df = grouped.scan({"rank": m.dense_rank("value")}, order=["value"]).rows()
    assert collect_sorted_tuples(ranked_df, "time", "rank") == [
        (row["time"], get_expected_rank(row)) for row in rows
    ]


def test_summaries(grouped, rows):
    measures = {
        "start": m.first_value("time"),
        "path": m.joined(F.col("time").cast("string"), ">"),
    }
    assert collect_sorted_tuples(
        grouped.summarize(measures, ["time"], ["part"]), *measures
    ) == sorted(
        (group[0]["time"], ">".join(str(row["time"]) for row in group))
        for group in group_rows(rows)
    )


def test_per_group_transform_receives_complete_groups(grouped, rows):
    expected = Counter((row["key"], row["part"]) for row in rows)
    for source in (grouped, grouped.checkpoint()):
        group_counts = collect_sorted_tuples(
            source.per_group(lambda df: df.groupBy("key", "part").count()).rows()
        )
        assert len(group_counts) == len(expected)
        assert {(key, part): count for key, part, count in group_counts} == expected


def test_recorded_exclusions_are_retained_but_ignored_by_scans(grouped, rows):
    flagged = grouped.recording_exclusions("rule").exclude(F.col("value") > 1, 1)
    flagged = flagged.scan({"top": m.running(F.max, "value")}, order=["time"])
    flagged = flagged.exclude(F.col("top") > 1, 2)
    expected = [(row["time"], 1 if (row["value"] or 0) > 1 else None) for row in rows]
    assert collect_sorted_tuples(flagged.rows(), "time", "rule") == expected


def test_non_skewed_groups_are_shuffled_once(spark, rows):
    scanned = (
        Timelines.of(make_dataframe(spark, rows, COLUMN_TYPES), "key")
        .scan({"place": m.position()}, within=["part"], order=["time"])
        .scan({"longest": m.overall(F.max, "place")})
    )
    assert shuffle_keys(scanned.rows()) == ["key"]


@pytest.mark.parametrize("size", [4_000, 16_000])
def test_partition_size_stays_bounded_as_table_grows(spark, setting, size):
    setting(TASK_ROWS, 500)
    grouped = Timelines.of(
        spark.range(size).selectExpr("id DIV 2 AS key", "id AS time"), "key"
    )
    for source in (grouped, grouped.checkpoint()):
        scanned_df = source.scan({"place": m.position()}, order=["time"]).rows()
        partition_sizes = [
            n
            for (n,) in collect_sorted_tuples(
                scanned_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
        assert sum(partition_sizes) == size and max(partition_sizes) < 650


def test_sliced_scan_shuffles_rows_once(spark, rows):
    scan = WindowScan({"start": m.first_value("time")}, ["key"], ["time"])
    plan = plan_of(
        scan.reduce_slices(
            scan.cut(make_dataframe(spark, rows, COLUMN_TYPES), len(rows), 4)
        )
    )
    window_subplan = plan.partition("Window")[2]
    # Ignore the SinglePartition exchange, which collects the sample used to pick slice boundaries.
    assert len(re.findall(r"Exchange (?!SinglePartition)", window_subplan)) == 1


@pytest.mark.parametrize("time", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_skewed_group_is_split_across_partitions(spark, setting, time):
    setting(MAX_GROUP_ROWS, 1000)
    skewed_df = spark.range(16_000, numPartitions=16).selectExpr(
        "'hot' AS key", f"{time} AS time"
    )
    numbered_df = (
        Timelines.of(skewed_df, "key")
        .scan({"place": m.position()}, order=["time"])
        .rows()
    )
    assert numbered_df.select("place").distinct().count() == 16_000
    assert max(
        collect_sorted_tuples(
            numbered_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ) <= (4000,)
