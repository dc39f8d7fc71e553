"""Check the query plan properties needed to scale to large extracts."""

import re

import pytest

from spanpanel import columns as c
from spanpanel.queries import histories, population, stays
from tests.support.plans import plan_of, shuffle_keys


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (histories.overlapping_stints, c.PERSON),
        (population.peak_occupancy, c.FACILITY),
        (population.co_detention_exposure, c.FACILITY),
    ],
)
def test_overlap_queries_use_no_joins_and_one_shuffle_key(spark, messy, query, key):
    result_df = query(spark, messy)
    assert "Join" not in plan_of(result_df) and "Cartesian" not in plan_of(result_df)
    assert set(shuffle_keys(result_df)) == {key}


@pytest.mark.parametrize(
    ("query", "read"),
    [
        (histories.overlapping_stints, (*c.BOOKING_KEY, c.BOOK_OUT)),
        (stays.length_of_stay, c.raw_columns_through("birth_year")),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, messy, setting, query, read
):
    setting("spark.sql.maxMetadataStringLength", 2000)
    scan = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of(query(spark, messy))
    )
    assert f"IsNotNull({c.PERSON})" in scan[1]
    assert tuple(re.findall(r"(\w+):", scan[2])) == read
