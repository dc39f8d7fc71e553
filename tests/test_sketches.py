"""Test sketch error bounds on a dataset large enough that the estimates are not exact."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.queries import sketches
from spanpanel.queries.definitions import render_definition
from spanpanel.sources.tables import read_table, write_table
from tests.support.compare import run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def crowded(spark, messy, tmp_path_factory):
    """Return a folder with the messy rows plus 300,000 valid rows (120,000 persons, 35 facilities)."""
    book_in = F.expr("TIMESTAMP_NTZ '2024-01-01' + id % 100000 * INTERVAL 1 MINUTE")
    valid_df = spark.range(300_000).select(
        F.expr("concat('Q', pmod(hash(id), 120000))").alias(c.PERSON),
        F.expr("concat('G', int(35 * pow(pmod(hash(id, 1), 1000) / 1000, 3)))").alias(
            c.FACILITY
        ),
        book_in.alias(c.BOOK_IN),
        (book_in + F.expr("pmod(hash(id, 2), 50000) * INTERVAL 1 MINUTE")).alias(
            c.BOOK_OUT
        ),
    )
    folder = str(tmp_path_factory.mktemp("crowded"))
    raw_df = read_table(spark, messy, "raw_stints").unionByName(
        valid_df, allowMissingColumns=True
    )
    write_table(raw_df, folder, "raw_stints")
    return folder


def test_approx_distinct_persons(spark, crowded, tmp_path):
    exact_sql = f"""
        SELECT facility, date_trunc('month', book_in)::DATE AS began, count(DISTINCT person) AS n
        FROM ({render_definition("recorded_stints")}) GROUP BY CUBE (facility, began)"""
    expected = {
        (r["facility"], r["began"]): r["n"]
        for r in run_sql(crowded, exact_sql).to_pylist()
    }
    rows = collect_sorted_tuples(
        sketches.approx_distinct_persons(spark, crowded, str(tmp_path))
    )
    assert {row[1:3]: row[3] for row in rows} == pytest.approx(
        expected, rel=0.05, abs=2
    )
    levels = {
        (level, bool(facility), bool(month)) for level, facility, month, _ in rows
    }
    assert levels == {
        ("facility_month", True, True),
        ("facility", True, False),
        ("month", False, True),
        ("total", False, False),
    }
    assert read_table(spark, str(tmp_path), "person_sketches").count() == sum(
        map(all, expected)
    )


def test_approx_stint_quantiles(spark, crowded):
    exact_sql = f"""
        SELECT facility, list_sort(list(date_diff('minute', book_in, book_out))) AS lengths
        FROM ({render_definition("recorded_stints")}) WHERE book_out > book_in GROUP BY ALL ORDER BY 1"""
    rows = collect_sorted_tuples(sketches.approx_stint_quantiles(spark, crowded))
    for row, expected in zip(
        rows, run_sql(crowded, exact_sql).to_pylist(), strict=True
    ):
        facility, stint_count, *estimates = row
        assert (facility, stint_count) == (
            expected["facility"],
            len(expected["lengths"]),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(np.array(expected["lengths"]) == estimate) + 1
            assert (
                np.abs(ranks - quantile * stint_count).min() <= 0.005 * stint_count + 1
            )


def test_approx_facility_overlap(spark, crowded):
    exact_sql = f"""
        SELECT {c.FACILITY} AS code, list({c.PERSON}) AS persons FROM raw_stints
        WHERE code <> '' AND {c.PERSON} <> '' GROUP BY code ORDER BY count(*) DESC, code LIMIT 30"""
    persons = {
        row["code"]: set(row["persons"])
        for row in run_sql(crowded, exact_sql).to_pylist()
    }
    rows = collect_sorted_tuples(sketches.approx_facility_overlap(spark, crowded))
    assert [row[:2] for row in rows] == sorted(
        (a, b) for a in persons for b in persons if a < b
    )
    for left, right, approx_intersection, approx_union in rows:
        exact_union = len(persons[left] | persons[right])
        assert approx_union == pytest.approx(exact_union, rel=0.05)
        assert approx_intersection == pytest.approx(
            len(persons[left] & persons[right]), rel=0.25, abs=0.005 * exact_union
        )
