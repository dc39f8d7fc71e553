"""Test that streaming results match batch despite late data, duplicates, restarts and crashes."""

from itertools import count

import pytest

from spanpanel import columns as c
from spanpanel.queries import streams
from spanpanel.queries.definitions import render_definition
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.rows import add_file, make_arrow_table, at, load, stint

STREAMED_TABLES = {
    "latest_stints": "stint_updates",
    "custody_roster": "stint_updates",
    "daily_bookings": "raw_stints",
    "intake_waves": "raw_stints",
    "transfer_matches": "raw_stints",
    "conflict_alerts": "raw_stints",
}


def test_late_event_merges_two_intake_waves_across_midnight(spark, tmp_path):
    def process_batch(*book_in_times):
        rows = [stint("P", "FA", time, None) for time in book_in_times]
        add_file(tmp_path, "raw_stints", make_arrow_table(rows, c.RAW_STINT_TYPES))
        return collect_sorted_tuples(
            streams.stream_intake_waves(spark, str(tmp_path), str(tmp_path / "out"))
        )

    assert len(process_batch("01-01 23:00", "01-02 01:00")) == 2
    assert process_batch("01-02 00:00:59") == [
        ("FA", at("01-01 23:00"), at("01-02 01:00"), 3)
    ]


def test_single_file_table_can_be_streamed(spark, sample):
    expected = run_sql(sample, render_definition("daily_bookings"))
    assert_same_rows(streams.stream_daily_bookings(spark, sample), expected)
