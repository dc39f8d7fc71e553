"""Validate each report against hand-computed results on small edge-case inputs."""

from datetime import date

import pytest
from pytest import approx

from spanpanel import columns as c
from spanpanel.queries.catalog import all_queries
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import FACILITIES, add_file, make_arrow_table, at, day, stint
from tests.support.spreadsheets import make_workbook_rows, facility_sheet, workbook

# Distance from FA to FB: one degree of longitude at the equator.
KM_PER_DEGREE = 111.194927
FIRST = date(2025, 1, 7)
SECOND = date(2025, 1, 14)
TRANSFERRED = {c.STAY_REASON: "Transferred"}
REMOVED = {c.STAY_REASON: "Removed"}
PANEL_START_STINT = stint("Z", "FC", "01-01 08:00", "01-01 09:00")

BOOKING_VERSIONS = [
    stint("P", "FA", "01-01 10:00:10", "01-02"),
    stint("P", "FA", "01-01 10:00:50", None),
    stint("Q", "FA", "01-01", "01-02"),
    stint("Q", "FA", "01-01", "01-03"),
    stint("R", "FA", "01-01", "01-02 10:00:10"),
    stint("R", "FA", "01-01", "01-02 10:00:50"),
]
TOUCHING_THEN_OVERLAPPING = [
    stint("P", "FA", "01-01", "01-03 10:00"),
    stint("P", "FB", "01-03 10:00", "01-05 10:01"),
    stint("P", "FC", "01-05 10:00", None),
    stint("P", "FA", "01-07", "01-08"),
]
COLOCATED_STINTS = [
    stint("P", "FA", "01-01 10:00", "01-01 11:00"),
    stint("Q", "FA", "01-01 11:00", "01-01 12:00"),
    stint("R", "FA", "01-01 10:30", None),
]
STAY_A = ("01-29 10:00", "02-02 09:00")
PERSON_A_ATTRIBUTES = {
    **REMOVED,
    c.FINAL_ORDER: "YES",
    "final_order_date": day("01-29"),
    "birth_year": 1999,
}
PERSON_B_FINAL_ORDER = {c.FINAL_ORDER: "YES", "final_order_date": day("02-28")}
# The panel for these rows covers 30 January through 1 March.
THREE_PERSONS = [
    stint("A", "FA", "01-29 10:00", "01-31 08:00", STAY_A, **PERSON_A_ATTRIBUTES),
    stint("A", "FB", "01-31 09:00", "02-02 09:00", STAY_A, **PERSON_A_ATTRIBUTES),
    stint("B", "FB", "01-29 20:00", "01-30 08:00", birth_year=2000),
    stint("B", "FA", "02-29 10:00", None, birth_year=2000, **PERSON_B_FINAL_ORDER),
    stint("C", "FC", "01-31 10:00", "03-01 10:00"),
]


def make_updates(*entries):
    """Build update records with sequential IDs from (release date, row) pairs."""
    return [
        {
            "withdrawn": False,
            **row,
            "update_id": update_id,
            "release_date": release_date,
        }
        for update_id, (release_date, row) in enumerate(entries)
    ]


BASE_EXTRACT = [stint("P", "FA", "01-01", None), stint("Q", "FA", "01-01", "01-02")]
UPDATES = make_updates(
    (FIRST, stint("P", "FA", "01-01", "01-09")),
    (FIRST, stint("P", "FA", "01-01 00:00:30", "01-03")),
    (FIRST, stint("Q", "FA", "01-01", "01-02")),
    (FIRST, stint("R", "FA", "01-01", None, withdrawn=True)),
    (SECOND, stint("Q", "FA", "01-01", None, withdrawn=True)),
    (SECOND, stint("R", "FA", "01-01", "01-02")),
    (SECOND, stint("S", "FA", "01-03", None)),
)


def make_open_stay(person, *bookings):
    """Build the stints of one open stay from (facility, book-in time) pairs."""
    return [
        stint(person, code, book_in, None, (bookings[0][1], None))
        for code, book_in in bookings
    ]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, rows, *columns, where="true", updates=()):
        add_file(tmp_path, "raw_stints", make_arrow_table(rows, c.RAW_STINT_TYPES))
        add_file(tmp_path, "stint_updates", make_arrow_table(updates, c.UPDATE_TYPES))
        add_file(
            tmp_path, "facility_list", make_arrow_table(FACILITIES, c.FACILITY_TYPES)
        )
        return collect_sorted_tuples(
            all_queries()[name](spark, str(tmp_path)).where(where), *columns
        )

    return run_report


def test_latest_version_prefers_open_stint_over_closed(report):
    columns = (c.PERSON, c.BOOK_OUT, "versions", "distinct_book_outs")
    assert report("latest_stint_versions", BOOKING_VERSIONS, *columns) == [
        ("P", None, 2, 2),
        ("Q", at("01-03"), 2, 2),
        ("R", at("01-02 10:00"), 2, 1),
    ]


def test_conflicting_stays_treats_null_as_distinct_and_ignores_seconds(report):
    assert report("conflicting_stays", BOOKING_VERSIONS) == [
        ("P", day("01-01"), 2, 1, 2, 2, 2),
        ("Q", day("01-01"), 2, 1, 2, 2, 1),
    ]


def test_stays_do_not_overlap_when_adjacent_or_after_open_stay(report):
    assert report("overlapping_stays", TOUCHING_THEN_OVERLAPPING) == [
        ("P", at("01-03 10:00"), at("01-05 10:01"), at("01-05 10:00"), None, 1, False)
    ]


def test_stints_do_not_overlap_when_adjacent_or_after_open_stint(report):
    assert report("overlapping_stints", TOUCHING_THEN_OVERLAPPING) == [
        ("P", "FC", at("01-05 10:00"), at("01-05 10:01"), "FB", 1)
    ]


def test_open_stint_becomes_stale_at_next_booking(report):
    assert report("stale_open_stints", TOUCHING_THEN_OVERLAPPING) == [
        ("P", "FC", at("01-05 10:00"), at("01-07"), "FA", 1, 1)
    ]


def test_custody_spells_merge_only_consecutive_dates(report):
    rows = [stint("P", "FA", "01-01", "01-02"), stint("P", "FB", "01-03", "01-04")]
    rows += [stint("P", "FA", "01-06", None), stint("Q", "FA", "01-07", "01-07 12:00")]
    assert report("custody_spells", rows) == [
        ("P", day("01-01"), day("01-04"), 4, 2, 2),
        ("P", day("01-06"), day("01-07"), 2, 1, 1),
        ("Q", day("01-07"), day("01-07"), 1, 1, 1),
    ]


def test_person_profiles_use_latest_known_values(report):
    rows = [
        stint("P", "FA", None, None, ethnicity="X", gender="A"),
        stint("P", "FA", "01-01", None, marital_status="Single", birth_year=1990),
        stint("P", "FA", "01-02", None, marital_status="Unknown", gender="M"),
        stint("P", "FB", "01-02", None, gender="F", ethnicity=""),
    ]
    assert report("person_profiles", rows) == [
        ("P", "F", "X", "Single", None, None, 2, 3, 1, 2, at("01-01"), at("01-02"))
    ]


def test_transfer_chains_span_gaps_and_flag_unmatched_transfers(report):
    rows = [
        stint("P", "FA", "01-01", "01-02", **TRANSFERRED),
        stint("P", "FB", "06-01", "06-02"),
    ]
    rows.append(stint("P", "FA", "06-03", "06-04", **TRANSFERRED))
    assert report("transfer_chains", rows) == [
        ("P", 1, day("01-01"), day("06-02"), 2, False),
        ("P", 2, day("06-03"), day("06-04"), 1, True),
    ]


def test_stay_summary_computes_duration_route_and_distance(report):
    columns = (
        c.PERSON,
        c.STAY_NUMBER,
        "stay_days",
        "stints",
        "route",
        "total_km",
        "unknown_legs",
    )
    assert report("stay_summary", THREE_PERSONS, *columns) == [
        ("A", 1, 5, 2, "FA>FB", approx(KM_PER_DEGREE), 0),
        ("B", 1, 2, 1, "FB", 0, 0),
        ("B", 2, None, 1, "FA", 0, 0),
        ("C", 1, 31, 1, "FC", 0, 0),
    ]


def test_length_of_stay_percentiles_are_not_interpolated(report):
    rows = [
        stint(f"P{days}", "FA", "01-01", f"01-{days:02} 12:00")
        for days in (1, 2, 3, 10)
    ]
    assert report("length_of_stay", rows) == [
        (day("01-01"), "Released", 4, 4.0, 2, 10, 10)
    ]


def test_censored_stay_is_at_risk_through_last_day(report):
    rows = [
        PANEL_START_STINT,
        stint("Q", "FA", "01-01", "01-03"),
        stint("R", "FA", "01-03", None),
    ]
    assert report("release_survival", [*rows, stint("S", "FA", "01-01", "01-05")]) == [
        (False, 0, 4, 1, 0, approx(0.75)),
        (False, 2, 3, 1, 1, approx(0.5)),
        (False, 4, 1, 1, 0, 0),
    ]


def test_rebooking_window_includes_day_30(report):
    assert report("rebooking_rates", THREE_PERSONS) == [("Released", 30, 1, 1, 1.0)]


def test_second_age_band_starts_at_25(report):
    age_rollup_filter = "gender = '(all)' AND citizenship_country = '(all)'"
    columns = ("age_band", "stays", "removed_stays")
    assert report("outcome_cube", THREE_PERSONS, *columns, where=age_rollup_filter) == [
        ("(all)", 3, 1),
        ("(missing)", 1, 0),
        ("25-34", 1, 1),
        ("under 25", 1, 0),
    ]


def test_final_order_on_first_day_counts_as_during_stay(report):
    actual = report(
        "final_order_timing", THREE_PERSONS, c.PERSON, "timing", "days_after_order"
    )
    assert actual == [("A", "during", 4), ("B", "before", 1)]


def test_census_assigns_transfer_day_to_destination_facility(report):
    columns = (c.FACILITY, c.DAY, "persons", "persons_first_day", "persons_final_order")
    january_filter = f"month({c.DAY}) = 1"
    assert report(
        "facility_daily_census", THREE_PERSONS, *columns, where=january_filter
    ) == [
        ("FA", day("01-30"), 1, 1, 1),
        ("FB", day("01-30"), 1, 1, 0),
        ("FB", day("01-31"), 1, 1, 1),
        ("FC", day("01-31"), 1, 1, 0),
    ]


def test_exit_is_counted_on_day_after_release(report):
    assert report(
        "daily_stock_and_flow", THREE_PERSONS, where=f"{c.DAY} <= '2024-02-03'"
    ) == [
        (day("01-30"), 2, 2, 0, 0, 2.0),
        (day("01-31"), 2, 1, 1, 1, 2.0),
        (day("02-01"), 2, 0, 0, 0, 2.0),
        (day("02-02"), 2, 0, 0, 0, 2.0),
        (day("02-03"), 1, 0, 1, 0, 1.8),
    ]


def test_partial_month_is_averaged_over_panel_dates(report):
    columns = (
        "report_month",
        "bed_days",
        "persons",
        "average_population",
        "peak_population",
    )
    total_filter = "area_level = 'total'"
    assert report(
        "average_daily_population", THREE_PERSONS, *columns, where=total_filter
    ) == [
        (day("01-01"), 4, 3, 2.0, 2),
        (day("02-01"), 32, 3, 32 / 29, 2),
        (day("03-01"), 2, 2, 2.0, 2),
    ]


def test_surge_ratio_and_increase_thresholds_are_inclusive(report):
    rows = [stint(person, "FA", "01-01", "01-31") for person in "ABC"]
    rows += [stint(person, "FA", "01-29", "01-30") for person in "DEF"]
    surge_date = day("01-29")
    assert report("facility_surges", [PANEL_START_STINT, *rows]) == [
        ("FA", surge_date, surge_date, 3.0, 6, surge_date)
    ]


def test_first_time_held_band_includes_day_30(report):
    columns = ("snapshot_date", "type_grouped", "up_to_30", "up_to_90", "max_days")
    assert report("time_held_snapshots", THREE_PERSONS, *columns) == [
        (day("01-31"), "Center", 1, 0, 1),
        (day("01-31"), "Hold Room", 1, 0, 3),
        (day("02-29"), "Center", 1, 0, 30),
        (day("02-29"), "Jail", 1, 0, 1),
    ]


def test_exactly_12_hours_is_not_an_overstay(report):
    assert report("hold_room_overstays", THREE_PERSONS) == [
        ("FB", day("01-01"), 2, 1, 0, 48.0, 1)
    ]


def test_peak_occupancy_nets_same_minute_departure_and_arrival(report):
    assert report("peak_occupancy", COLOCATED_STINTS) == [
        ("FA", 2, at("01-01 10:30"), 90, 120)
    ]


def test_co_detention_exposure_excludes_adjacent_stints(report):
    columns = (c.PERSON, "overlapping_stints", "shared_minutes", "mean_others")
    actual = report("co_detention_exposure", COLOCATED_STINTS, *columns)
    assert actual == [("P", 1, 30, 0.5), ("Q", 1, 60, 1.0), ("R", 2, 90, 1.0)]


def test_population_count_is_settled_despite_membership_changes(report):
    assert report("panel_changes_by_release", BASE_EXTRACT, updates=UPDATES) == [
        (FIRST, day("01-02"), 2, 2, 0, 0, False, True),
        (FIRST, day("01-03"), 0, 1, 1, 0, True, False),
        (SECOND, day("01-02"), 2, 2, 1, 1, False, True),
        (SECOND, day("01-03"), 1, 2, 1, 0, False, True),
    ]


def test_normalized_text_and_flags_count_as_repairs(report):
    raw_values = [
        ("Sunni", "Theft (A)", "YES"),
        ("Catholic", "theft", "yes"),
        ("quaker", None, None),
    ]
    columns = ("religion", "final_charge", c.FINAL_ORDER)
    rows = [
        stint(values[0], "FA", "01-01", "01-02", **dict(zip(columns, values)))
        for values in raw_values
    ]
    assert report("cleaning_repairs", rows, where="unchanged < 3") == [
        (c.STINT_REASON, 0, 3, 0, 0),
        ("final_charge", 2, 0, 0, 1),
        (c.FINAL_ORDER, 1, 1, 0, 1),
        ("religion", 1, 0, 1, 1),
    ]


def test_merged_stay_gap_is_zero_for_consecutive_dates(report):
    rows = [stint(person, "FA", "01-01", "01-05", **TRANSFERRED) for person in "PQR"]
    rows += [
        stint(person, "FB", f"01-0{n} 10:00", "01-10")
        for person, n in zip("PQR", (5, 6, 9))
    ]
    assert report("merged_stay_gaps", rows, c.PERSON, "gap_days") == [
        ("P", 0),
        ("Q", 0),
        ("R", 3),
    ]


def test_open_stint_before_closed_stint_double_counts_days(report):
    rows = [PANEL_START_STINT, stint("P", "FA", "01-05", "01-06", ("01-01", "01-02"))]
    rows.append(stint("P", "FB", "01-04", None))
    assert report("double_counted_days", rows) == [
        ("P", day("01-05"), 2),
        ("P", day("01-06"), 2),
    ]


def test_peers_include_only_persons_held_past_transfer_date(report):
    stay = ("01-01", "01-20")
    rows = [
        PANEL_START_STINT,
        stint("moved", "FA", "01-01", "01-11", stay, **REMOVED),
        stint("moved", "FB", "01-11", "01-20", stay, **REMOVED),
        stint("leaves next day", "FA", "01-01", "01-11"),
        stint("removed at the horizon", "FA", "01-10", "04-09", **REMOVED),
        stint("stays on", "FA", "01-01", None),
        stint("leaves that day", "FA", "01-01", "01-10"),
        stint("has an order", "FA", "01-01", None, **{c.FINAL_ORDER: "YES"}),
    ]
    transfer_columns = ("transfer_date", "days_held", "removed")
    peer_columns = ("peers", "peer_days_held", "peer_removed_share")
    actual = report("transfer_peer_outcomes", rows, *transfer_columns, *peer_columns)
    assert actual == [(day("01-10"), 10, True, 3, 181 / 3, 1 / 3)]


def test_panel_undercount_reports_excluded_and_unidentified_persons(report):
    rows = [PANEL_START_STINT, stint("K", "FA", "01-02", "01-02 12:00")]
    rows += make_open_stay("two open stints", ("FA", "01-01"), ("FB", "01-01 10:00"))
    rows += [
        stint(person, None, "01-02", None, eid_case=7)
        for person in (None, "", "(b)(6)")
    ]
    assert report("panel_undercount", rows) == [
        (day("01-01"), 1, 1, 0, 1, 0, 1 / 2),
        (day("01-02"), 1, 1, 0, 1, 1, 1 / 3),
    ]


def test_facility_list_update_reports_changed_added_and_removed_distances(
    report, tmp_path
):
    changed_fields = {"longitude": 3.0, "city": None}
    added_fields = {c.FACILITY: "FD"}
    new_facilities = [
        FACILITIES[0],
        FACILITIES[1] | changed_fields,
        FACILITIES[1] | added_fields,
    ]
    workbook_rows = make_workbook_rows(workbook(facility_sheet(new_facilities)))
    add_file(
        tmp_path,
        "facility_workbooks",
        make_arrow_table(workbook_rows, c.WORKBOOK_TYPES),
    )
    stay = ("01-01", "01-05")
    rows = [PANEL_START_STINT]
    for code in ("FB", "FC", "FD"):
        rows.append(stint(code, "FA", "01-01", "01-03", stay))
        rows.append(stint(code, code, "01-03", "01-05", stay))

    def approx_km(*degrees):
        return (approx(angle * KM_PER_DEGREE) for angle in degrees)

    assert report("facility_list_changes", rows) == [
        ("FA", "same", None, 0, 3, 3, *approx_km(91, 4, 93), 1, 1),
        (
            "FB",
            "changed",
            "city,longitude",
            *approx_km(2),
            1,
            1,
            *approx_km(1, 3, 2),
            0,
            0,
        ),
        ("FC", "removed", None, None, 2, 1, *approx_km(90, 0, 90), 0, 1),
        ("FD", "added", None, None, 1, 1, *approx_km(0, 1, 1), 1, 0),
    ]
