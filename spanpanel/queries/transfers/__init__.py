"""Reports on transfer destinations, frequency and peer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.analytics import peers
from spanpanel.analytics.repairs import with_recorded_values
from spanpanel.plans.cleaning.job import clean_histories
from spanpanel.plans.panel import build_day_ranges
from spanpanel.queries.inputs import (
    NEXT_FACILITY_INPUT_COLUMNS,
    load_cleaning_input,
    facilities,
    raw_stints,
    load_stints_and_period,
)


def transfer_peer_outcomes(
    spark: SparkSession, folder: str, horizon_days: int = 90
) -> DataFrame:
    """Compare outcomes after each transfer with those of peers not transferred that day."""
    stints_and_period = load_stints_and_period(
        spark, folder, *NEXT_FACILITY_INPUT_COLUMNS, c.STAY_REASON, c.FINAL_ORDER
    )
    return peers.transfer_peer_outcomes(
        build_day_ranges(*stints_and_period).rows(), horizon_days
    )
