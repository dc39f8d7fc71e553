"""Number each person's stays, repair their release reasons, and merge stays linked by a transfer.

Stay-level values are computed directly on the stint rows. A separate stays table would have to
be joined back, which would shuffle every stint again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.corrections import Corrections
from spanpanel.functions.clock import date_of
from spanpanel.functions.text import sentinel_to_null
from spanpanel.operators import measures as m
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.cleaning.rules import ExclusionRule

_OUTCOME = "_outcome"


def number(stints: Timelines, corrections: Corrections) -> Timelines:
    """Repair and number the stays of screened stints, and apply rules 9 and 10.

    A null or ``Transferred`` stay reason is replaced by the final release reason of its stints.
    A person may then have at most one open stay and one stay that still ends in a transfer.
    """
    final_reason = m.last_value(
        _non_transfer_reason(c.STINT_REASON), corrections.search_stay_for_reason
    )
    stints = _mark_stay_boundaries(
        stints, c.STAY_START_DATE, _closing=final_reason
    ).with_columns(
        {
            n: F.coalesce(_non_transfer_reason(n), "_closing", n)
            for n in (c.STAY_REASON, _OUTCOME)
        }
    )
    stints = _add_stay_history_columns(
        stints,
        c.STAY_START_DATE,
        corrections,
        _several_open=m.varies(c.STAY_START_DATE, among=F.isnull(c.STAY_END_DATE)),
        _several_transferred=m.varies(c.STAY_START_DATE, among=_is_transferred()),
    )
    stints = stints.exclude(F.col("_several_open"), ExclusionRule.SEVERAL_OPEN_STAYS)
    return stints.exclude(
        F.col("_several_transferred"), ExclusionRule.SEVERAL_TRANSFERRED_STAYS
    )


def merge(stints: Timelines, corrections: Corrections) -> Timelines:
    """Merge rows whose stay ended in a transfer into the person's next stay, and renumber stays.

    The merged stay has the earlier start, and the later stay's ID, end and reason. If the last
    stay ends in a transfer, there is no stay to merge into, so its reason is set to null.
    """
    target_stay_id = F.when(_is_transferred(), F.col("next_stay_id"))
    stints = stints.with_columns(
        {
            c.STAY_ID: F.coalesce(target_stay_id, c.STAY_ID),
            c.STAY_REASON: _non_transfer_reason(c.STAY_REASON),
        }
    )
    end_measures = {
        name: m.last_value(name)
        for name in (c.STAY_END, c.STAY_END_DATE, c.STAY_REASON)
    }
    stints = stints.scan(
        {c.STAY_START: m.overall(F.min, c.STAY_START), **end_measures},
        within=[c.STAY_ID],
        order=[c.STAY_NUMBER, *c.STINT_ORDER],
    ).with_columns({c.STAY_START_DATE: date_of(c.STAY_START)})
    if corrections.recount_merged_stays:
        return _add_stay_history_columns(
            _mark_stay_boundaries(stints, c.STAY_START), c.STAY_START, corrections
        )
    stints = stints.scan({"_number": m.dense_rank(c.STAY_START)}, order=[c.STAY_START])
    return stints.with_columns({c.STAY_NUMBER: F.col("_number").cast("int")})


def _mark_stay_boundaries(
    stints: Timelines, start_column: str, **extra_measures: m.Measure
) -> Timelines:
    """Add the row number, stint count and outcome within each stay, keyed by ``start_column``.

    The outcome is the first stint's stay reason. ``extra_measures`` are computed in the same pass.
    """
    measures = {"_place": m.position(), "_stints": m.count_rows()}
    measures[_OUTCOME] = m.first_value(c.STAY_REASON)
    return stints.scan(
        {**measures, **extra_measures}, within=[start_column], order=c.STINT_ORDER
    )


def _add_stay_history_columns(
    stints: Timelines,
    start_column: str,
    corrections: Corrections,
    **extra_measures: m.Measure,
) -> Timelines:
    """Add per-person stay history columns to the output of ``_mark_stay_boundaries``.

    Adds ``stay_number``, ``total_num_stays``, ``first_stay``, ``previously_removed`` and
    ``next_stay_id``. ``extra_measures`` are computed in the same pass over the person's rows.
    """
    stay_start = F.col(start_column)
    outcome = F.col(_OUTCOME)
    row_number = F.col("_place")
    is_first = row_number == 1
    is_last = row_number == F.col("_stints")
    stints = stints.scan(
        {
            "_number": m.running(F.sum, is_first.cast("int")),
            "_stays": m.count_rows(is_first),
            "_first_removal": m.overall(
                F.min, F.when(outcome == c.REMOVED, stay_start)
            ),
            "_stay_before": m.preceding(F.max, F.when(is_last, stay_start)),
            "_last_unknown": m.preceding(
                F.max, F.when(is_last & outcome.isNull(), stay_start)
            ),
            "next_stay_id": m.next_known(F.when(is_first, F.col(c.STAY_ID))),
            **extra_measures,
        },
        order=[start_column, *c.STINT_ORDER],
    )
    was_removed = F.coalesce(F.col("_first_removal") < stay_start, F.lit(False))
    if not corrections.unknown_is_not_removed:
        was_removed = F.when(
            F.col("_stay_before") == F.col("_last_unknown"), None
        ).otherwise(was_removed)
    return stints.with_columns(
        {
            c.STAY_NUMBER: F.col("_number").cast("int"),
            "first_stay": F.col("_number") == 1,
            "previously_removed": was_removed,
            "total_num_stays": F.col("_stays").cast("int"),
        }
    )


def _is_transferred() -> Column:
    return F.col(c.STAY_REASON) == c.TRANSFERRED


def _non_transfer_reason(reason_column: str) -> Column:
    """Return the release reason, or null if it is ``Transferred``."""
    return sentinel_to_null(reason_column, c.TRANSFERRED)
