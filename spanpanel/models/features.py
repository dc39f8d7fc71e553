"""Features and inputs shared across models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.plans import bookings

INDICATORS = ("final_order", "conviction")


def indicators() -> list[Column]:
    """Return two 0/1 aggregates: whether any row has a final order, and any has a conviction."""
    conditions = (F.col(c.FINAL_ORDER).eqNullSafe("YES"), F.isnotnull(c.CONVICTION))
    return [
        F.max(cond.cast("double")).alias(name)
        for name, cond in zip(INDICATORS, conditions)
    ]


def completed_stints(raw: DataFrame) -> DataFrame:
    """Return closed bookings of positive duration, with ``log_hours`` and the indicators."""
    rows = bookings.select_booking_rows(raw, c.BOOK_OUT, c.FINAL_ORDER, c.CONVICTION)
    return bookings.get_completed_stints(
        bookings.collapse_versions(rows, *indicators())
    )


def is_held_out() -> Column:
    """Return whether the row's person is in the fixed 25% holdout set excluded from training."""
    return F.sha2(c.PERSON, 256) < "4"
