"""Column names and schemas of the booking tables.

A *person* has *stays* (continuous periods in custody) and a stay has *stints* (one booking at
one facility). Timestamps are timezone-naive wall-clock values, and a null end means "still open".
"""

PERSON = "unique_identifier"
FACILITY = "detention_facility_code"

BOOK_IN = "detention_book_in_date_time"
BOOK_OUT = "detention_book_out_date_time"
BOOK_IN_DATE = "detention_book_in_date"
BOOK_OUT_DATE = "detention_book_out_date"
STINT_REASON = "detention_release_reason"
STINT_ID = "detention_id"

STAY_START = "stay_book_in_date_time"
STAY_END = "stay_book_out_date_time"
STAY_START_DATE = "stay_book_in_date"
STAY_END_DATE = "stay_book_out_date"
STAY_REASON = "stay_release_reason"
STAY_ID = "stay_id"
STAY_NUMBER = "stay_number"

FINAL_ORDER = "final_order_yes_no"
CONVICTION = "msc_charge_code"

FIRST_DAY = "first_day"
LAST_DAY = "last_day"
DAY = "detention_date"

# The natural key of a booking, and the sort key that totally orders a person's clean stints.
BOOKING_KEY = (PERSON, FACILITY, BOOK_IN)
STINT_ORDER = (BOOK_IN, STINT_ID)

# Release reasons with special handling. They require an exact match.
TRANSFERRED = "Transferred"
REMOVED = "Removed"

# Placeholder for nulls in the grouping columns of a report.
MISSING = "(missing)"

RAW_STINT_TYPES = {
    PERSON: "string",
    FACILITY: "string",
    BOOK_IN: "timestamp_ntz",
    BOOK_OUT: "timestamp_ntz",
    STAY_START: "timestamp_ntz",
    STAY_END: "timestamp_ntz",
    STAY_END_DATE: "date",
    STINT_REASON: "string",
    STAY_REASON: "string",
    "final_charge": "string",
    "birth_year": "bigint",
    "ethnicity": "string",
    "gender": "string",
    "marital_status": "string",
    "religion": "string",
    FINAL_ORDER: "string",
    CONVICTION: "string",
    "citizenship_country": "string",
    "final_order_date": "date",
    "case_note": "string",
    "bond_amount": "double",
    "eid_case": "bigint",
    "case_ref": "string",
    "birth_date": "string",
    "officer_code": "string",
}
RAW_STINT_COLUMNS = tuple(RAW_STINT_TYPES)


def raw_columns_through(last_column: str) -> tuple[str, ...]:
    """Return the raw stint columns up to and including ``last_column``."""
    return RAW_STINT_COLUMNS[: RAW_STINT_COLUMNS.index(last_column) + 1]


# Cleaning cannot run without the required columns, and never drops the standard ones.
REQUIRED_COLUMNS = raw_columns_through(FINAL_ORDER)
STANDARD_COLUMNS = raw_columns_through("case_note")

UPDATE_TYPES = {
    "update_id": "bigint",
    "release_date": "date",
    "withdrawn": "boolean",
    **RAW_STINT_TYPES,
}

FACILITY_TYPES = {
    FACILITY: "string",
    "latitude": "double",
    "longitude": "double",
    "city": "string",
    "state": "string",
    "type_detailed": "string",
    "type_grouped": "string",
}
FACILITY_DETAILS = tuple(FACILITY_TYPES)[1:]

WORKBOOK_TYPES = {"workbook_id": "bigint", "file_name": "string", "content": "binary"}
