"""Timezone-aware timestamps are converted using an explicit time zone, never the session's."""

import pytest
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.plans.cleaning.job import clean_stints, consolidate_extracts
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import FACILITIES, at, day, make_dataframe, stint

TIMESTAMP_COLUMNS = (c.BOOK_IN, c.BOOK_OUT, c.STAY_START, c.STAY_END)


def to_utc_instants(df):
    utc_strings = {
        name: F.concat(F.col(name).cast("string"), F.lit("Z"))
        for name in TIMESTAMP_COLUMNS
    }
    return df.withColumns(
        {name: column.cast("timestamp") for name, column in utc_strings.items()}
    )


@pytest.fixture
def facilities(spark):
    return make_dataframe(spark, FACILITIES, c.FACILITY_TYPES)


def test_cleaning_reads_instants_in_utc_by_default(spark, facilities):
    raw_df = to_utc_instants(
        make_dataframe(spark, [stint("P", "FA", "03-10 02:30", "03-11 00:00")])
    )
    clean_df = clean_stints(raw_df, facilities)
    assert collect_sorted_tuples(clean_df, c.BOOK_IN, c.BOOK_OUT_DATE) == [
        (at("03-10 02:30"), day("03-11"))
    ]


def test_consolidation_converts_time_zone_only_for_instants(
    spark, facilities, tmp_path
):
    """P's two instants fall in the DST overlap; Q's string timestamp falls in the DST gap."""
    instant_rows = [
        stint("P", "FA", f"10-27 0{hour}:30", "10-27 23:30") for hour in (0, 1)
    ]
    dst_gap_df = make_dataframe(spark, [stint("Q", "FA", "03-31 02:30", "04-01")])
    extracts = {
        "instants": to_utc_instants(make_dataframe(spark, instant_rows)),
        "texts": dst_gap_df.withColumns(
            {name: F.col(name).cast("string") for name in TIMESTAMP_COLUMNS}
        ),
    }
    clean_df = consolidate_extracts(
        extracts, facilities, "Europe/Berlin", str(tmp_path)
    )
    assert collect_sorted_tuples(
        clean_df, c.PERSON, c.BOOK_IN, c.BOOK_OUT_DATE, c.STAY_END_DATE
    ) == [
        ("P", at("10-27 02:30"), day("10-28"), day("10-27")),
        ("Q", at("03-31 02:30"), day("04-01"), day("04-01")),
    ]
