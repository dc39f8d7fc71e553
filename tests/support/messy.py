"""Generators for small random tables with a high rate of edge cases.

All data is synthetic, and the text is deliberately malformed. Timestamps are coarse-grained and
there are few facilities, so ties, adjacent intervals and boundary values occur frequently.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from spanpanel import columns as c
from tests.support.rows import FACILITIES, add_file, make_arrow_table

SHARED_PERSON = "(b)(6)"

# Histories begin shortly before a year end, a DST gap or a study period boundary.
BASE_DATES = [
    datetime(*day)
    for day in [(2023, 9, 27), (2023, 12, 29), (2024, 3, 9), (2024, 9, 26)]
]
STINT_HOURS = [0, 0.5, 1, 2, 12, 24, 24, 48, 72, 84, 168, 400, 2400]
FACILITY_CODES = [
    "FA",
    "FA",
    "FA",
    "FB",
    "FB",
    "FC",
    "FD",
    "FE",
    "FÉ",
    "FZ",
    "fa",
    "FB ",
]
REASONS = [
    "Transferred",
    "Removed",
    "Removed",
    "Released",
    "Released",
    "removed",
    "",
    None,
]
ATTRIBUTES = {
    "final_charge": [
        "LATE 1(A)(ii)",
        "late 1(a)(II)",
        "A (B (C) D) É",
        "OPEN (X",
        ")(",
        "",
        None,
    ],
    "ethnicity": ["Hill", "Coast", "Unknown", "", None],
    "gender": ["Female", "Male", "", None],
    "marital_status": ["Single", "Married", "Unknown", "unknown", "", None],
    "religion": [
        "OLD \xa0RITE",
        "Sundrian",
        "not_given",
        "Not  Given",
        "A\tB",
        " ",
        "",
        None,
    ],
    c.FINAL_ORDER: ["YES", "NO", "NO", "yes", None],
    c.CONVICTION: ["12", "", None],
    "citizenship_country": ["Arland", "Borland", "Ärland", None],
    "final_order_date": [date(2020, 1, 1), date(2024, 1, 5), date(2025, 6, 1), None],
    "case_note": ["(b)(6)", "B(7) line\nbreak", "seen", "", None],
    "bond_amount": [1500.5, None],
    "eid_case": [1, 2, None],
    "case_ref": ["(B)", "", None],
}
TYPE_OVERRIDES = {
    c.BOOK_OUT: "string",
    c.STAY_END: "date",
    c.STAY_END_DATE: "string",
    "birth_year": "string",
    c.CONVICTION: "bigint",
    "bond_amount": "bigint",
}
DATE_TEXTS = [
    "2024-03-10",
    "2024-03-10 02:30:15",
    "2024-02-30",
    "2024-03-10 24:00:00",
    "2024-03-10T02:30:15",
    "2024-03-10\n",
    " 2024-03-10",
    "2024",
    "",
    None,
]


def write_messy_tables(data_dir: Path, seed: int, num_persons: int = 500) -> None:
    """Write the raw stints, retyped stints, updates and facility list to ``data_dir``."""
    rng = Random(seed)
    person_ids = [SHARED_PERSON if n % 20 == 0 else f"P{n}" for n in range(num_persons)]
    raw_rows = [
        row
        for person in [*person_ids, "p1", "P2 "]
        for row in _generate_history(rng, person)
    ]
    rng.shuffle(raw_rows)
    add_file(data_dir, "raw_stints", make_arrow_table(raw_rows, c.RAW_STINT_TYPES))
    add_file(
        data_dir,
        "stint_updates",
        make_arrow_table(_generate_updates(rng, raw_rows), c.UPDATE_TYPES),
    )
    add_file(
        data_dir,
        "retyped_stints",
        make_arrow_table(
            _make_retyped_rows(raw_rows), c.RAW_STINT_TYPES | TYPE_OVERRIDES
        ),
    )
    add_file(
        data_dir,
        "facility_list",
        make_arrow_table(_make_facility_rows(), c.FACILITY_TYPES),
    )


def _generate_history(rng: Random, person: str) -> Iterator[dict]:
    stay_start = rng.choice(BASE_DATES) + timedelta(minutes=30 * rng.randrange(100))
    birth_year = rng.choice([1960, 1974, 1989, 1999, 2004, None])
    num_stays = rng.choice([1, 1, 2, 3, 4])
    for stay_index in range(num_stays):
        bounds = [stay_start]
        for _ in range(rng.choice([1, 2, 2, 3, 5])):
            bounds.append(bounds[-1] + timedelta(hours=rng.choice(STINT_HOURS)))
        is_open = rng.random() < (0.3 if stay_index == num_stays - 1 else 0.03)
        stay = {
            c.PERSON: person,
            c.STAY_START: stay_start,
            c.STAY_END: None if is_open else bounds[-1],
            c.STAY_END_DATE: None if is_open else bounds[-1].date(),
            c.STAY_REASON: rng.choice(REASONS),
            "birth_year": birth_year,
        }
        # Backdate the book-in of an open single-stint stay so that it overlaps earlier stays.
        if is_open and len(bounds) == 2 and rng.random() < 0.6:
            bounds[0] -= timedelta(days=rng.choice([30, 150]))
        for book_in, book_out in zip(bounds, [*bounds[1:-1], stay[c.STAY_END]]):
            booking = {
                c.FACILITY: rng.choice(FACILITY_CODES),
                c.BOOK_IN: book_in,
                c.BOOK_OUT: book_out,
            }
            for _ in range(rng.choice([1] * 8 + [2, 3])):
                yield from [_corrupt_row(rng, stay | booking)] * rng.choice(
                    [1] * 20 + [2]
                )
        stay_start = bounds[-1] + timedelta(days=rng.choice([0, 1, 2, 30, 31, 90]))


def _corrupt_row(rng: Random, row: dict) -> dict:
    row = row | {name: rng.choice(values) for name, values in ATTRIBUTES.items()}
    row[c.STINT_REASON] = rng.choice(["Transferred"] * 12 + REASONS)
    shift_probabilities = {
        c.BOOK_IN: 0.04,
        c.BOOK_OUT: 0.12,
        c.STAY_START: 0.01,
        c.STAY_END: 0.01,
    }
    for name, probability in shift_probabilities.items():
        if row[name] and rng.random() < probability:
            row[name] += timedelta(hours=rng.choice([-96, -48, -1, 1, 24, 96]))
        if row[name] and rng.random() < 0.3:
            row[name] = row[name].replace(second=rng.randrange(60))
    for name in (*shift_probabilities, c.STAY_END_DATE, "birth_year"):
        if rng.random() < 0.008:
            row[name] = None
    for name in (c.PERSON, c.FACILITY):
        if rng.random() < 0.01:
            row[name] = rng.choice(["", None])
    if rng.random() < 0.05:
        row[c.STAY_REASON] = rng.choice(REASONS)
    return row


def _generate_updates(rng: Random, raw_rows: list[dict]) -> list[dict]:
    new_person_rows = [
        row
        for n in range(len(raw_rows) // 200)
        for row in _generate_history(rng, f"N{n}")
    ]
    bookings = raw_rows[: len(raw_rows) // 20] + new_person_rows
    updates = []
    for update_id in range(3 * len(bookings)):
        row, withdrawn = rng.choice(bookings), rng.random() < 0.2
        row = _corrupt_row(rng, row) if rng.random() < 0.7 else row
        values = {name: row[name] for name in c.BOOKING_KEY} if withdrawn else row
        release_date = date(2025, 1, 7 * rng.randint(1, 3))
        metadata = {
            "update_id": update_id,
            "release_date": release_date,
            "withdrawn": withdrawn,
        }
        updates.append(values | metadata)
    updates += updates[::15]
    rng.shuffle(updates)
    return updates


def _make_retyped_rows(raw_rows: list[dict]) -> list[dict]:
    overrides = {c.STAY_END: date(2024, 3, 10), c.CONVICTION: 12, "bond_amount": 1500}
    return [
        row | overrides | {c.BOOK_OUT: text, c.STAY_END_DATE: text, "birth_year": text}
        for row, text in zip(raw_rows, DATE_TEXTS)
    ]


def _make_facility_rows() -> list[dict]:
    edge_cases = [
        {**FACILITIES[0], "city": None},
        {**FACILITIES[2], "latitude": 12.5, "longitude": 179.5},
        {
            c.FACILITY: "FD",
            "latitude": 13.0,
            "longitude": -179.5,
            "type_grouped": "Hold Room",
        },
        {c.FACILITY: "FE", "latitude": 1.0, "state": "", "type_grouped": ""},
        {c.FACILITY: "UNUSED"},
        {c.FACILITY: ""},
        {c.FACILITY: None, "city": "Nowhere"},
    ]
    return FACILITIES + FACILITIES[:1] + edge_cases
