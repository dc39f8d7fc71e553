"""Stay-level duration and outcome metrics, computed from clean stints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_literal, month_of
from spanpanel.functions.geo import haversine_km
from spanpanel.functions.text import or_missing
from spanpanel.operators import measures as m
from spanpanel.operators.intervals import count_days_inclusive
from spanpanel.operators.timelines import Timelines
from spanpanel.sources.checkpoints import checkpoint


def stay_summary(stints: Timelines) -> DataFrame:
    """Return one row per stay with its length, route, distance travelled and outcome."""
    stints = stints.scan(
        {"_visit": m.position()}, within=[c.STAY_ID, c.FACILITY], order=[c.BOOK_IN]
    ).scan(
        {
            f"_next_{name}": m.next_value(name)
            for name in (c.FACILITY, "latitude", "longitude")
        },
        within=[c.STAY_ID],
        order=c.STINT_ORDER,
    )
    leg_km = haversine_km("latitude", "longitude", "_next_latitude", "_next_longitude")
    stay_cols = (c.STAY_NUMBER, c.STAY_START, c.STAY_END, c.STAY_REASON)
    measures = {
        **{name: m.overall(F.max, name) for name in stay_cols},
        "stay_days": m.overall(
            F.max, count_days_inclusive(c.STAY_START_DATE, c.STAY_END_DATE)
        ),
        "stints": m.count_rows(),
        "facilities": m.count_rows(F.col("_visit") == 1),
        "first_facility": m.first_value(c.FACILITY),
        "last_facility": m.last_value(c.FACILITY),
        "route": m.joined(c.FACILITY, ">"),
        "total_km": m.overall(F.sum, F.zeroifnull(leg_km)),
        "unknown_legs": m.count_rows(
            F.isnotnull(f"_next_{c.FACILITY}") & leg_km.isNull()
        ),
    }
    stays = stints.summarize(measures, order=c.STINT_ORDER, within=[c.STAY_ID])
    return stays.select(c.STAY_ID, c.PERSON, *measures)


def length_of_stay(clean: DataFrame) -> DataFrame:
    """Compute the exact distribution of completed stay lengths by release month and reason.

    Quantiles come from a histogram of whole days, which stays small regardless of the stay count.
    """
    days, stay_count = F.col("days"), F.col("count")
    histogram = (
        _last_stints(clean)
        .withColumn("days", count_days_inclusive(c.STAY_START_DATE, c.STAY_END_DATE))
        .where(days >= 1)
        .groupBy(month_of(c.STAY_END_DATE).alias("release_month"), _stay_reason(), days)
        .count()
    )
    window = Window.partitionBy("release_month", c.STAY_REASON)
    histogram = histogram.withColumns(
        {
            "within": F.sum(stay_count).over(window.orderBy(days)),
            "total": F.sum(stay_count).over(window),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("within") * 100 >= F.col("total") * percent, days))

    return histogram.groupBy("release_month", c.STAY_REASON).agg(
        F.sum(stay_count).alias("stays"),
        (F.sum(stay_count * days) / F.sum(stay_count)).alias("mean_days"),
        quantile(50).alias("median_days"),
        quantile(90).alias("p90_days"),
        F.max(days).alias("max_days"),
    )


def release_survival(clean: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of time in custody, with and without a final order.

    Includes stays starting between the earliest and latest book-out, right-censored at the latest.
    """
    stays, first_date, last_date = _stays_with_date_bounds(
        clean, F.bool_or(c.FINAL_ORDER).alias("final_order")
    )
    has_ended = F.coalesce(F.col(c.STAY_END_DATE) <= last_date, F.lit(False))
    duration = F.datediff(F.least(c.STAY_END_DATE, last_date), c.STAY_START_DATE)
    survival_window = Window.partitionBy("final_order").orderBy("duration_days")
    at_risk_window = Window.partitionBy("final_order").orderBy(F.desc("duration_days"))
    return (
        stays.where(
            F.col(c.STAY_START_DATE).between(first_date, last_date) & (duration >= 0)
        )
        .groupBy("final_order", duration.alias("duration_days"))
        .agg(
            F.count_if(has_ended).alias("ended"),
            F.count_if(~has_ended).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(F.col("ended") + F.col("censored")).over(at_risk_window)
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("ended") / F.col("at_risk")).over(survival_window),
        )
        .select(
            "final_order", "duration_days", "at_risk", "ended", "censored", "survival"
        )
    )


def rebooking_rates(
    stints: Timelines, horizons: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Compute the share of stays followed by a new stay within each horizon, by release reason.

    Horizons run from the stay's end, and count only if they end on or before the latest book-out.
    """
    stays = stints.per_group(_stays).checkpoint()
    _, last_date = _date_bounds(stays.rows())
    return (
        stays.per_group(_with_days_away)
        .rows()
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .where(F.date_add(c.STAY_END_DATE, "horizon_days") <= last_date)
        .groupBy(_stay_reason(), "horizon_days")
        .agg(
            F.count("*").alias("observed_stays"),
            F.count_if(F.col("days_away") <= F.col("horizon_days")).alias(
                "rebooked_stays"
            ),
        )
        .withColumn("rebooking_rate", F.col("rebooked_stays") / F.col("observed_stays"))
    )


def outcome_cube(clean: DataFrame) -> DataFrame:
    """Count completed stays and removals over a cube of gender, age band and citizenship."""
    age = F.try_subtract(
        F.year(c.STAY_START_DATE), F.col("birth_year").try_cast("bigint")
    )
    age_band = (
        F.when(age < 25, "under 25")
        .when(age < 35, "25-34")
        .when(age < 50, "35-49")
        .when(age >= 50, "50+")
    )
    dimensions = {
        "gender": or_missing("gender"),
        "age_band": or_missing(age_band),
        "citizenship_country": or_missing("citizenship_country"),
    }
    return (
        _last_stints(clean)
        .where(F.isnotnull(c.STAY_END_DATE))
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            F.count("*").alias("stays"),
            F.count_distinct(c.PERSON).alias("persons"),
            F.count_if(F.col(c.STAY_REASON) == c.REMOVED).alias("removed_stays"),
        )
        .fillna("(all)")
        .withColumn("removed_share", F.col("removed_stays") / F.col("stays"))
    )


def final_order_timing(clean: DataFrame) -> DataFrame:
    """Return the order's timing and the days in custody after it, for stays with a final order."""
    stays, _, last_date = _stays_with_date_bounds(
        clean,
        F.bool_or(c.FINAL_ORDER).alias("final_order"),
        F.min(F.when(F.col(c.FINAL_ORDER), F.col("final_order_date"))).alias(
            "order_date"
        ),
    )
    order_date = F.col("order_date")
    timing = (
        F.when(order_date.isNull(), "undated")
        .when(order_date < F.col(c.STAY_START_DATE), "before")
        .when(order_date > F.col(c.STAY_END_DATE), "after")
        .otherwise("during")
    )
    last_day = F.coalesce(c.STAY_END_DATE, last_date)
    days = F.when(
        order_date.isNotNull(),
        F.datediff(last_day, F.greatest(order_date, c.STAY_START_DATE)),
    )
    return stays.where(F.col("final_order")).select(
        c.STAY_ID,
        c.PERSON,
        order_date,
        timing.alias("timing"),
        F.when(days < 0, 0).otherwise(days).alias("days_after_order"),
    )


def _last_stints(clean: DataFrame) -> DataFrame:
    """Return one row per stay without aggregating, since every stint has the stay-level columns."""
    return clean.where(F.col("rn") == 1)


def _stays_with_date_bounds(
    clean: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Column, Column]:
    """Return one row per stay with ``aggregates``, plus the global min and max book-out dates."""
    stays = checkpoint(_stays(clean, *aggregates))
    return stays, *_date_bounds(stays)


def _stays(clean: DataFrame, *aggregates: Column) -> DataFrame:
    stay_cols = (
        c.PERSON,
        c.STAY_ID,
        c.STAY_NUMBER,
        c.STAY_START_DATE,
        c.STAY_END_DATE,
        c.STAY_REASON,
    )
    bounds = F.min(c.BOOK_OUT_DATE).alias("_earliest"), F.max(c.BOOK_OUT_DATE).alias(
        "_latest"
    )
    return clean.groupBy(*stay_cols).agg(*bounds, *aggregates)


def _date_bounds(stays: DataFrame) -> tuple[Column, Column]:
    first_date, last_date = stays.agg(F.min("_earliest"), F.max("_latest")).first()
    return date_literal(first_date), date_literal(last_date)


def _with_days_away(stays: DataFrame) -> DataFrame:
    """Add ``days_away``, the days from the end of each stay to the start of the person's next."""
    # Unpivot each stay into start and end events, then find the next start after each end. An end
    # never sorts chronologically before its own start, so it can only match a later stay.
    # A person has at most one stay id per date, so the date range bounds the window partition size.
    end_event_date = F.greatest(c.STAY_START_DATE, c.STAY_END_DATE)
    events = F.stack(
        F.lit(2), c.STAY_START_DATE, F.lit(False), end_event_date, F.lit(True)
    )
    lookahead_window = Window.partitionBy(c.PERSON).orderBy(
        *map(F.desc, ("place", c.STAY_NUMBER, "is_end"))
    )
    next_start = F.min(F.when(~F.col("is_end"), F.col("place"))).over(lookahead_window)
    return (
        stays.select("*", events.alias("place", "is_end"))
        .withColumn("days_away", F.datediff(next_start, c.STAY_END_DATE))
        .where(F.col("is_end"))
    )


def _stay_reason() -> Column:
    return or_missing(c.STAY_REASON).alias(c.STAY_REASON)
