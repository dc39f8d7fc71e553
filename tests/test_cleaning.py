"""Tests for the cleaning rules and corrections, using histories with hand-computed results."""

import pytest
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.corrections import Corrections
from spanpanel.operators.schema import SchemaError
from spanpanel.plans.cleaning.job import RULE_NUMBER, clean_stints, label_excluded_rows
from spanpanel.plans.cleaning.rules import ExclusionRule
from spanpanel.queries import audit, inputs
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import plan_of, shuffle_keys
from tests.support.rows import FACILITIES, at, day, make_dataframe, stint

WEEK = ("01-01", "01-08")


def make_release_reasons(stay_reason, stint_reason=None):
    return {c.STAY_REASON: stay_reason, c.STINT_REASON: stint_reason}


def row(*args, **overrides):
    """Return a factory that builds a stint at facility FA for a given person."""
    return lambda person: stint(person, "FA", *args, **overrides)


# Each history maps to its row factories and expected exclusion rules (None if a row is retained).
HISTORIES = {
    "two ends": (
        [row("01-01", "01-02 10:00"), row("01-01", "01-02 11:00")],
        [ExclusionRule.CONFLICTING_STAY_ENDS] * 2,
    ),
    "two ends within a minute": (
        [row("01-01", "01-02 10:00:10"), row("01-01", "01-02 10:00:50")],
        [None, ExclusionRule.SUPERSEDED_VERSION],
    ),
    "two ends without a start": (
        [row(*WEEK, (None, "01-02")), row(*WEEK, (None, None)), row("02-01", "02-02")],
        [ExclusionRule.CONFLICTING_STAY_ENDS] * 3,
    ),
    "no start": (
        [row(*WEEK, (None, "01-08")), row("02-01", "02-02")],
        [None, ExclusionRule.NO_STAY_START],
    ),
    "two end dates": (
        [
            row(*WEEK),
            row(*WEEK, stay_book_out_date=day("01-09")),
            row("02-01", "02-02"),
        ],
        [
            None,
            ExclusionRule.CONFLICTING_END_DATES,
            ExclusionRule.CONFLICTING_END_DATES,
        ],
    ),
    "overlapping stays": (
        [row(*WEEK), row("01-07", "01-09")],
        [ExclusionRule.OVERLAPPING_STAYS] * 2,
    ),
    "touching stays": ([row(*WEEK), row("01-08", "01-09")], [None, None]),
    "no book-in": ([row(None, "01-08", WEEK)], [ExclusionRule.NO_BOOKING_KEY]),
    "within a minute": (
        [row("01-01 10:00:05", "01-01 10:00:55")],
        [ExclusionRule.ZERO_LENGTH],
    ),
    "across a minute": ([row("01-01 10:00:55", "01-01 10:01:05")], [None]),
    "negative length": ([row("01-03", "01-02", WEEK)], [None]),
    "two open stays": (
        [row("01-01", None), row("01-10", None)],
        [ExclusionRule.SEVERAL_OPEN_STAYS] * 2,
    ),
    "two transfers": (
        [
            row(*WEEK, **make_release_reasons("Transferred")),
            row("02-01", "02-02", **make_release_reasons("Transferred")),
        ],
        [ExclusionRule.SEVERAL_TRANSFERRED_STAYS] * 2,
    ),
    "one transfer repaired": (
        [
            row(*WEEK, **make_release_reasons("Transferred", "Paroled")),
            row("02-01", "02-02", **make_release_reasons("Transferred")),
        ],
        [None, None],
    ),
    "open inner stint": (
        [row("01-01", None, WEEK), row("01-03", "01-08", WEEK), row("02-01", "02-02")],
        [None, ExclusionRule.OPEN_INNER_STINT, ExclusionRule.OPEN_INNER_STINT],
    ),
    "open earlier stay": (
        [row("01-01", None, WEEK), row("02-01", "02-02")],
        [ExclusionRule.OPEN_EARLIER_STAY] * 2,
    ),
    "stint runs into next stay": (
        [row("01-01", "02-02", WEEK), row("02-01", "02-03")],
        [ExclusionRule.OVERLAPPING_STINTS] * 2,
    ),
    "birth year and none": (
        [row(*WEEK, birth_year=1980), row("02-01", "02-02")],
        [ExclusionRule.SEVERAL_BIRTH_YEARS] * 2,
    ),
}

# For each correction flag: a history, a column, and its ordered values with the flag off and on.
CORRECTION_CASES = {
    "reconcile_gender": (
        [row(*WEEK, gender="Male"), row("02-01", "02-02")],
        ("gender", ["Male", None], ["Male", "Male"]),
    ),
    "keep_charge_codes": (
        [row(*WEEK, final_charge="OVERSTAY 12(A)")],
        ("final_charge", ["overstay 12(a)"], ["overstay 12(A)"]),
    ),
    "search_stay_for_reason": (
        [
            row(
                "01-01", "01-03", WEEK, **make_release_reasons("Transferred", "Paroled")
            ),
            row(
                "01-03",
                "01-08",
                WEEK,
                **make_release_reasons("Transferred", "Transferred"),
            ),
        ],
        (c.STAY_REASON, [None, None], ["Paroled", "Paroled"]),
    ),
    "unknown_is_not_removed": (
        [
            row(*WEEK, **make_release_reasons("Removed")),
            row("02-01", "02-02", **make_release_reasons(None)),
            row("03-01", None),
        ],
        ("previously_removed", [False, True, None], [False, True, True]),
    ),
    "recount_merged_stays": (
        [row(*WEEK, **make_release_reasons("Transferred")), row("02-01", None)],
        ("first_stay", [], [True, True]),
    ),
    "whole_word_unknowns": (
        [row(*WEEK, religion="Sundrian")],
        ("religion", [None], ["sundrian"]),
    ),
}


@pytest.fixture(scope="module")
def facilities(spark):
    return make_dataframe(spark, FACILITIES, c.FACILITY_TYPES)


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        make_row(name)
        for name, (factories, _) in HISTORIES.items()
        for make_row in factories
    ]
    rows += [stint(None, "FA", *WEEK), stint("", "FA", *WEEK)]
    return collect_sorted_tuples(
        label_excluded_rows(make_dataframe(spark, rows), keep=[c.PERSON]),
        c.PERSON,
        RULE_NUMBER,
    )


@pytest.mark.parametrize("name", HISTORIES)
def test_labels_rows_with_expected_exclusion_rule(verdicts, name):
    assert [rule for person, rule in verdicts if person == name] == HISTORIES[name][1]


def test_excludes_rows_with_null_or_empty_person_id(verdicts):
    assert [rule for person, rule in verdicts if not person] == [
        ExclusionRule.NO_PERSON
    ] * 2


@pytest.mark.parametrize("switch", CORRECTION_CASES)
def test_each_correction_changes_only_its_own_case(spark, facilities, switch):
    raw_df = make_dataframe(
        spark,
        [
            make_row(name)
            for name, (factories, _) in CORRECTION_CASES.items()
            for make_row in factories
        ],
    )
    clean_table = (
        clean_stints(raw_df, facilities, Corrections.of([switch]))
        .toArrow()
        .sort_by(c.BOOK_IN)
    )
    for name, (_, (column, uncorrected, corrected)) in CORRECTION_CASES.items():
        values = [
            record[column]
            for record in clean_table.to_pylist()
            if record[c.PERSON] == name
        ]
        assert values == (corrected if name == switch else uncorrected), name


def test_merges_transferred_stay_and_clips_its_stints(spark, facilities):
    rows = [
        stint(
            "P",
            "FA",
            "01-01",
            "01-12",
            WEEK,
            **make_release_reasons("Transferred", "Transferred"),
        ),
        stint(
            "P", "FZ", "01-10", "01-15", **make_release_reasons("Removed", "Paroled")
        ),
    ]
    clean_df = clean_stints(make_dataframe(spark, rows), facilities)
    columns = (
        "rn",
        "city",
        c.BOOK_OUT,
        c.STINT_REASON,
        c.STAY_NUMBER,
        c.STAY_START,
        c.STAY_END,
    )
    assert collect_sorted_tuples(clean_df, *columns) == [
        (1, None, at("01-15"), "Removed", 1, at("01-01"), at("01-15")),
        (2, "Aton", at("01-10"), "Transferred", 1, at("01-01"), at("01-15")),
    ]


def test_preserves_extra_columns_and_drops_uninformative_ones(spark, facilities):
    extra_types = {
        "unit no. (a)": "string",
        "seen_time": "timestamp_ntz",
        "state": "string",
    }
    values = dict(zip(extra_types, ["7", at("01-02 03:04:05"), "calm"]))
    raw_df = make_dataframe(
        spark, [stint("P", "FA", *WEEK, **values)], c.RAW_STINT_TYPES | extra_types
    )
    clean_row = clean_stints(raw_df, facilities).toArrow().to_pylist()[0]
    assert set(c.RAW_STINT_COLUMNS) & set(clean_row) == set(c.STANDARD_COLUMNS)
    assert (clean_row["unit no. (a)"], clean_row["seen_time"]) == (
        "7",
        at("01-02 03:04"),
    )
    assert (clean_row["state_raw"], clean_row["state"]) == ("calm", "North")


def test_schema_error_lists_missing_and_mistyped_columns(spark, facilities):
    raw_df = make_dataframe(spark, [stint("P", "FA", *WEEK)])
    with pytest.raises(SchemaError, match="missing: stay_book_out_date, gender"):
        clean_stints(raw_df.drop(c.STAY_END_DATE, "gender"), facilities)
    with pytest.raises(SchemaError, match=f"{c.BOOK_IN} is string"):
        clean_stints(raw_df.withColumn(c.BOOK_IN, F.lit("2024")), facilities)


def test_plan_shuffles_stints_once_and_has_no_python_udfs(spark, messy):
    clean_df = clean_stints(
        inputs.raw_stints(spark, messy), inputs.facilities(spark, messy)
    )
    assert sorted(shuffle_keys(clean_df)) == [c.FACILITY, c.PERSON]
    assert "BroadcastHashJoin" in plan_of(clean_df)
    assert "Python" not in plan_of(clean_df)


def test_excluded_rows_are_quarantined_unchanged(spark, messy, tmp_path):
    audit_df = audit.exclusion_ledger(spark, messy, str(tmp_path))
    excluded_df = spark.read.parquet(str(tmp_path / "excluded_stints.parquet"))
    assert excluded_df.count() == audit_df.agg(F.sum("rows_removed")).first()[0]
    assert (
        excluded_df.drop(RULE_NUMBER)
        .exceptAll(inputs.raw_stints(spark, messy))
        .isEmpty()
    )
