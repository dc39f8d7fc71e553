"""Forecast daily arrivals per facility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_literal, date_of
from spanpanel.plans.bookings import select_booking_rows
from spanpanel.sources.checkpoints import checkpoint


def arrival_forecast(
    raw: DataFrame, weeks: int = 4, half_life_days: int = 90
) -> DataFrame:
    """Backtest the latest ``weeks``, returning forecasts from earlier data alongside actuals.

    Most facilities have too few arrivals to model individually, so the forecast is top-down. It
    allocates the system-wide volume of the preceding ``weeks`` by long-run facility and weekday
    shares, exponentially weighted with a half-life of ``half_life_days``.
    """
    days = 7 * weeks
    daily = checkpoint(
        select_booking_rows(raw)
        .distinct()
        .groupBy(c.FACILITY, date_of(c.BOOK_IN).alias("forecast_date"))
        .agg(F.count("*").alias("arrivals"))
    )
    first_date = F.date_sub(
        date_literal(daily.agg(F.max("forecast_date")).first()[0]), days - 1
    )
    age = F.datediff(first_date, "forecast_date")
    weekday = F.weekday("forecast_date")
    weight = F.col("arrivals") * F.pow(0.5, age / half_life_days)
    history = daily.where(age > 0)
    totals = history.agg(
        F.struct(
            F.sum(F.when(age <= days, F.col("arrivals"))).alias("volume"),
            F.sum(weight).alias("weight"),
            F.array(*(F.sum(F.when(weekday == day, weight)) for day in range(7))).alias(
                "weekdays"
            ),
        )
    ).scalar()

    facility_share = F.try_divide(F.col("weight"), totals["weight"])
    weekday_share = F.try_divide(totals["weekdays"][weekday], totals["weight"])
    forecast = F.zeroifnull(totals["volume"] / weeks * weekday_share * facility_share)
    dates = F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.date_add(first_date, k)
    )
    return (
        history.groupBy(c.FACILITY)
        .agg(F.sum(weight).alias("weight"))
        .withColumn("forecast_date", F.explode(dates))
        .join(daily.where(age <= 0), [c.FACILITY, "forecast_date"], "left")
        .select(
            c.FACILITY,
            "forecast_date",
            F.zeroifnull("arrivals").alias("arrivals"),
            forecast.alias("forecast_arrivals"),
        )
    )
