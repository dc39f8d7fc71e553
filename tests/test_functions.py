"""Tests for column expressions against known expected values."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from spanpanel.functions import cells, clock, keys, text


@pytest.fixture
def evaluate(spark):
    return lambda column: spark.range(1).select(column).toArrow()[0][0].as_py()


def time(value):
    return F.lit(value).cast("timestamp_ntz")


def string(value):
    return F.lit(value).cast("string")


@pytest.mark.parametrize(
    "minute", ["2024-03-10 02:30", "2024-11-03 01:30", "1969-12-31 23:59"]
)
def test_preserves_wall_clock_times_across_dst_and_before_epoch(evaluate, minute):
    floored = clock.floor_to_minute(time(f"{minute}:59.9"))
    assert evaluate(floored) == datetime.fromisoformat(minute)
    assert evaluate(
        clock.from_epoch_minutes(clock.to_epoch_minutes(floored))
    ) == evaluate(floored)
    digest = hashlib.sha256(f"Pé_F1_{minute}:00.000".encode()).hexdigest()
    assert evaluate(keys.stint_id(F.lit("Pé"), F.lit("F1"), floored)) == digest


def test_minutes_between_ignores_dst_gap(evaluate):
    assert (
        evaluate(
            clock.minutes_between(time("2024-03-10 01:30"), time("2024-03-10 02:30"))
        )
        == 60
    )


def test_stay_id_is_null_if_a_key_component_is_null(evaluate):
    assert evaluate(keys.stay_id(F.lit("P1"), F.lit(date(2024, 1, 1)))).startswith(
        "69920dcf"
    )
    assert evaluate(keys.stay_id(F.lit("P1"), clock.date_literal(None))) is None


@pytest.mark.parametrize(
    "value",
    [
        "2024",
        "2024-2-03",
        "2023-02-29",
        "0000-01-01",
        "2024-02-03 ",
        "2024-02-03 10:00:60",
    ],
)
def test_parse_iso_time_returns_null_for_invalid_input(evaluate, value):
    assert evaluate(clock.parse_iso_time(F.lit(value))) is None


@pytest.mark.parametrize(
    ("charge", "expected"),
    [
        ("OVERSTAY 12(A)(ii)", "overstay 12(A)(ii)"),
        ("PRIOR (Sec 14(C) Amended) É", "prior (sec 14(C) amended) é"),
        ("GROUND 9A) X\n(B\nC) 7(D", "ground 9a) x\n(B\nC) 7(d"),
        (None, None),
    ],
)
def test_lower_charge_preserves_case_of_codes(evaluate, charge, expected):
    assert evaluate(text.lower_charge(string(charge), keep_codes=True)) == expected


@pytest.mark.parametrize(
    ("answer", "by_fragment", "by_word"),
    [
        ("OLD\xa0 RITE\tA ", "old rite\ta ", "old rite\ta "),
        ("Sundrian", None, "sundrian"),
        ("énot", None, "énot"),
        ("NO  RELIGION", None, None),
        ("Not-given", None, None),
    ],
)
def test_clean_religion_maps_unknown_values_to_null(
    evaluate, answer, by_fragment, by_word
):
    assert evaluate(text.clean_religion(string(answer))) == by_fragment
    assert evaluate(text.clean_religion(string(answer), whole_words=True)) == by_word


@pytest.mark.parametrize(
    ("serial", "date_1904", "expected"),
    [
        ("1", False, datetime(1900, 1, 1)),
        ("61", False, datetime(1900, 3, 1)),
        ("0", True, datetime(1904, 1, 1)),
        ("45291.9999999", False, datetime(2024, 1, 1)),
        ("1e300", False, None),
        ("NaN", False, None),
    ],
)
def test_converts_excel_serial_dates_to_timestamps(
    evaluate, serial, date_1904, expected
):
    assert evaluate(cells.serial_to_time(F.lit(serial), F.lit(date_1904))) == expected
