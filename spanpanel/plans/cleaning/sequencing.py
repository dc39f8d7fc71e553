"""Order stints and ensure that no closed stint overlaps the next."""

from __future__ import annotations

from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_of
from spanpanel.operators import measures as m
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.cleaning.rules import ExclusionRule

NEXT_BOOK_IN = "next_book_in_date_time"


def sequence_stints(stints: Timelines, **extra_measures: m.Measure) -> Timelines:
    """Order and clip the stints of merged stays, and apply rules 11 to 13.

    ``extra_measures`` are computed in the same ordered pass over each stay's stints.
    """
    return exclude_inconsistent_histories(
        clip_overlaps(order_within_stays(stints, **extra_measures))
    )


def order_within_stays(stints: Timelines, **extra_measures: m.Measure) -> Timelines:
    """Add a reverse row number (``rn``) and the next book-in within each stay, and apply rule 11.

    The last stint ends the stay, so it inherits the stay's release reason if there is one.
    """
    is_open = F.isnull(c.BOOK_OUT)
    stints = stints.scan(
        {
            "_place": m.position(),
            "_stints": m.count_rows(),
            "_open": m.count_rows(is_open),
            "_open_at_end": m.last_value(is_open.cast("int")),
            NEXT_BOOK_IN: m.next_value(c.BOOK_IN),
            **extra_measures,
        },
        within=[c.STAY_ID],
        order=c.STINT_ORDER,
    )
    stints = stints.exclude(
        F.col("_open") > F.col("_open_at_end"), ExclusionRule.OPEN_INNER_STINT
    )
    reverse_rank = F.col("_stints") - F.col("_place") + 1
    return stints.with_columns(
        {
            "rn": reverse_rank.cast("int"),
            c.STINT_REASON: F.coalesce(
                F.when(reverse_rank == 1, F.col(c.STAY_REASON)), c.STINT_REASON
            ),
            "next_book_in_date": date_of(NEXT_BOOK_IN),
        }
    )


def clip_overlaps(stints: Timelines) -> Timelines:
    """Cap each book-out at the next book-in of the same stay."""
    book_out = F.col(c.BOOK_OUT)
    next_book_in = F.col(NEXT_BOOK_IN)
    clipped = F.when(next_book_in < book_out, next_book_in).otherwise(book_out)
    return stints.with_columns({c.BOOK_OUT: clipped, c.BOOK_OUT_DATE: date_of(clipped)})


def exclude_inconsistent_histories(stints: Timelines) -> Timelines:
    """Apply rules 12 and 13: only the last stay may be open, and stays must not overlap."""
    open_in_earlier_stay = F.isnull(c.BOOK_OUT) & (
        F.col(c.STAY_NUMBER) < F.col("total_num_stays")
    )
    stints = stints.scan(
        {
            "_left_open": m.any_row(open_in_earlier_stay),
            "_booked_again": m.next_value(c.BOOK_IN),
        },
        order=c.STINT_ORDER,
    )
    stints = stints.exclude(F.col("_left_open"), ExclusionRule.OPEN_EARLIER_STAY)
    overlaps = F.col("_booked_again") < F.col(c.BOOK_OUT)
    return stints.exclude_groups(overlaps, ExclusionRule.OVERLAPPING_STINTS)
