"""Validate the daily panel against hand-computed results and check its query plan."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spanpanel import columns as c
from spanpanel.corrections import ALL_CORRECTIONS
from spanpanel.plans.cleaning.job import clean_stints
from spanpanel.plans.panel import NEXT_FACILITY, Period, daily_panel, observed_period
from spanpanel.queries import panel as panel_queries
from spanpanel.session import MAX_GROUP_ROWS
from spanpanel.sources.checkpoints import checkpoint
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import plan_of, shuffle_keys
from tests.support.rows import FACILITIES, day, make_dataframe, stint

STAY_A = ("01-01 10:00", "01-06 09:00")
STAY_B = ("01-01 08:00", "01-03 12:00")
ROWS = [
    stint("A", "FA", "01-01 10:00", "01-04 08:00", STAY_A),
    stint("A", "FC", "01-04 09:00", "01-04 15:00", STAY_A),
    stint("A", "FB", "01-04 16:00", "01-06 09:00", STAY_A),
    stint("B", "FC", "01-01 08:00", "01-01 09:00", STAY_B),
    stint("B", "FA", "01-01 09:00", "01-02 10:00", STAY_B),
    stint("B", "FB", "01-02 11:00", "01-03 12:00", STAY_B),
    stint("C", "FZ", "01-05 07:00", None),
    stint("D", "FA", "01-07 07:00", None),
]


@pytest.fixture(scope="module")
def clean(spark):
    return checkpoint(
        clean_stints(
            make_dataframe(spark, ROWS),
            make_dataframe(spark, FACILITIES, c.FACILITY_TYPES),
        )
    )


def test_panel_computes_dates_destinations_and_counters(clean):
    columns = (
        c.PERSON,
        "date_id",
        c.FACILITY,
        NEXT_FACILITY,
        "distance_km",
        "in_detention",
    )
    counters = ("days_in_current_detention", "days_in_current_stay")
    expected_km = pytest.approx(111.194927)
    assert collect_sorted_tuples(
        daily_panel(clean, corrections=ALL_CORRECTIONS), *columns, *counters
    ) == [
        ("A", 20240102, "FA", "FB", expected_km, False, 1, 1),
        ("A", 20240103, "FA", "FB", expected_km, False, 2, 2),
        ("A", 20240104, "FB", None, None, False, 1, 3),
        ("A", 20240105, "FB", None, None, False, 2, 4),
        ("A", 20240106, "FB", None, None, False, 3, 5),
        ("B", 20240102, "FB", None, None, False, 1, 1),
        ("B", 20240103, "FB", None, None, False, 2, 2),
        ("C", 20240105, "FZ", None, None, True, 1, 1),
        ("C", 20240106, "FZ", None, None, True, 2, 2),
    ]
    assert all(
        stint_days == stay_days
        for stint_days, stay_days in collect_sorted_tuples(
            daily_panel(clean), *counters
        )
    )


def test_explicit_period_includes_late_open_stints(clean):
    panel_df = daily_panel(clean, Period(day("01-06"), day("01-07")))
    assert collect_sorted_tuples(
        panel_df, c.PERSON, "date_id", "days_in_current_detention"
    ) == [
        ("A", 20240106, 1),
        ("C", 20240106, 1),
        ("C", 20240107, 2),
        ("D", 20240107, 1),
    ]


def test_same_day_stint_starts_period_only_without_same_day_successor(clean):
    assert observed_period(clean) == Period(day("01-02"), day("01-06"))
    no_successor_df = clean.where(f"{c.FACILITY} <> 'FA'")
    assert observed_period(no_successor_df) == Period(day("01-01"), day("01-06"))


def test_panel_is_empty_when_all_book_outs_are_null(clean):
    assert daily_panel(clean.where(f"{c.BOOK_OUT} IS NULL")).isEmpty()


def test_no_shuffle_or_sort_after_day_expansion(clean):
    after_expansion = plan_of(daily_panel(clean)).split("Generate")[0]
    assert "Exchange" not in after_expansion and "Sort" not in after_expansion


def test_stints_are_shuffled_once(clean):
    assert shuffle_keys(daily_panel(clean, corrections=ALL_CORRECTIONS)) == [c.PERSON]


def test_sort_order_is_preserved_for_skewed_person_keys(clean, setting):
    expected = collect_sorted_tuples(daily_panel(clean), c.PERSON, c.DAY)
    setting(MAX_GROUP_ROWS, 2)
    assert (
        list(map(tuple, daily_panel(clean).select(c.PERSON, c.DAY).collect()))
        == expected
    )


def test_output_files_are_sorted_by_person_and_date(spark, messy, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    panel_queries.daily_panel(spark, messy, str(tmp_path))
    files = sorted((tmp_path / "daily_panel.parquet").glob("part-*"))
    keys = pa.concat_tables(
        pq.read_table(file, columns=[c.PERSON, c.DAY]) for file in files
    )
    assert len(files) > 1
    assert keys.equals(keys.sort_by([(c.PERSON, "ascending"), (c.DAY, "ascending")]))
