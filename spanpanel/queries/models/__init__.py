"""Fitted models and their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.models import clusters, fixed_effects, forecast, hazard, prediction
from spanpanel.plans.panel import get_stints_with_days
from spanpanel.queries.inputs import facilities, raw_stints, load_stints_and_period


def release_hazard_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model the daily odds that a stay ends, by time held, final order and prior removal."""
    columns = (c.STAY_ID, c.STAY_END_DATE, c.FINAL_ORDER, "previously_removed")
    return hazard.release_hazard(
        get_stints_with_days(*load_stints_and_period(spark, folder, *columns))
    )


def stint_length_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Regress stint length on final order and conviction, with facility and month fixed effects."""
    return fixed_effects.stint_length_effects(raw_stints(spark, folder))


def stint_length_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict stint length at book-in for people held out from training."""
    return prediction.predict_stint_lengths(
        raw_stints(spark, folder), facilities(spark, folder)
    )


def missing_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a stay with no usable release reason ended in removal."""
    return prediction.predict_removals(
        raw_stints(spark, folder), facilities(spark, folder)
    )


def facility_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster facilities into four groups by observed usage."""
    return clusters.facility_clusters(raw_stints(spark, folder))


def arrival_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily arrivals per facility for the latest four weeks."""
    return forecast.arrival_forecast(raw_stints(spark, folder))
