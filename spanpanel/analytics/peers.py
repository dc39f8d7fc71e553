"""Compare outcomes of transferred persons with peers who remained at the origin facility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.analytics.moves import DESTINATION, ORIGIN
from spanpanel.operators.intervals import daily_counts
from spanpanel.operators.joins import lookup_join
from spanpanel.plans.panel import NEXT_FACILITY
from spanpanel.sources.checkpoints import checkpoint

_PEER_GROUP_KEYS = (c.FACILITY, c.FINAL_ORDER)


def transfer_peer_outcomes(ranges: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Compute remaining days held and removal outcomes for each transfer and its peers.

    Peers are stints with the same facility and final order flag that continue past the transfer
    date. Both outcomes are measured over ``horizon_days``, so transfers without a full follow-up
    period are excluded.
    """
    required_cols = (
        *_PEER_GROUP_KEYS,
        c.FIRST_DAY,
        c.LAST_DAY,
        c.STAY_END_DATE,
        c.STAY_REASON,
        NEXT_FACILITY,
    )
    ranges = checkpoint(ranges.select(c.STINT_ID, "distance_km", *required_cols))
    has_full_follow_up = (
        F.date_add(c.LAST_DAY, horizon_days) <= ranges.agg(F.max(c.LAST_DAY)).scalar()
    )
    transfers = ranges.where(
        (F.col(NEXT_FACILITY) != F.col(c.FACILITY)) & has_full_follow_up
    )
    remaining_days = F.datediff(c.STAY_END_DATE, c.LAST_DAY)
    peer_count = F.col("peers")
    is_removed = (F.col(c.STAY_REASON) == c.REMOVED) & (remaining_days <= horizon_days)
    return lookup_join(
        transfers, _peer_totals(ranges, horizon_days), [*_PEER_GROUP_KEYS, c.LAST_DAY]
    ).select(
        c.STINT_ID,
        F.col(c.LAST_DAY).alias("transfer_date"),
        F.col(c.FACILITY).alias(ORIGIN),
        F.col(NEXT_FACILITY).alias(DESTINATION),
        "distance_km",
        F.greatest(F.least(remaining_days, F.lit(horizon_days)), F.lit(0)).alias(
            "days_held"
        ),
        is_removed.eqNullSafe(True).alias("removed"),
        F.zeroifnull(peer_count).alias("peers"),
        F.try_divide("peer_days", peer_count).alias("peer_days_held"),
        F.try_divide("removals", peer_count).alias("peer_removed_share"),
    )


def _peer_totals(ranges: DataFrame, horizon_days: int) -> DataFrame:
    """Aggregate ``peers``, ``peer_days`` and ``removals`` by facility, final order flag and date.

    Avoids joining transfers to individual peers. A stint's capped remaining days are piecewise
    linear: equal to the horizon at first, then decreasing until the stay ends, then zero. Each
    segment is a date range, and the total for the decreasing one is
    ``sum(end dates) - date * count``.
    """
    first_day = F.col(c.FIRST_DAY)
    last_peer_day = F.date_sub(c.LAST_DAY, 1)
    stay_end = F.col(c.STAY_END_DATE)
    horizon_start = F.when(
        stay_end.isNotNull(), F.greatest(first_day, F.date_sub(stay_end, horizon_days))
    )
    decreasing_range = (horizon_start, F.least(last_peer_day, stay_end))
    metric_ranges = {
        "peers": (first_day, last_peer_day),
        "staying_on": (first_day, F.least(last_peer_day, F.date_sub(horizon_start, 1))),
        "leaving": decreasing_range,
        "end_dates": decreasing_range,
        "removals": (
            F.when(F.col(c.STAY_REASON) == c.REMOVED, horizon_start),
            last_peer_day,
        ),
    }
    daily_totals = daily_counts(
        ranges,
        _PEER_GROUP_KEYS,
        metric_ranges,
        c.LAST_DAY,
        {"end_dates": F.unix_date(stay_end)},
    )
    total_days_to_end = F.col("end_dates") - F.col("leaving") * F.unix_date(c.LAST_DAY)
    peer_days = (F.col("staying_on") * horizon_days + total_days_to_end).alias(
        "peer_days"
    )
    return daily_totals.select(
        *_PEER_GROUP_KEYS, c.LAST_DAY, "peers", peer_days, "removals"
    )
