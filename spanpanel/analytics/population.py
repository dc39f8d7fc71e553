"""Daily custody population reports.

These reports summarize the daily panel without materializing it. They count the boundaries of the
day ranges from ``plans.panel.get_stints_with_days``, so their cost scales with the number of stints
rather than person-days. Window functions here process at most one row per group and date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import month_of, month_sequence
from spanpanel.functions.text import blank_to_null, or_missing
from spanpanel.operators.intervals import daily_counts, count_days_inclusive
from spanpanel.operators.measures import preceding
from spanpanel.operators.timelines import Timelines
from spanpanel.sources.checkpoints import checkpoint

# Inclusive upper bounds of the days-held buckets.
TIME_HELD_BANDS = (30, 90, 180, 365)


def facility_daily_census(ranges: Timelines) -> DataFrame:
    """Count distinct persons per facility and day.

    Includes counts of new arrivals, persons under a final order and persons previously removed.
    """
    last_day = F.col(c.LAST_DAY)
    metric_end_dates = {
        "persons": last_day,
        "persons_first_day": F.col(c.FIRST_DAY),
        "persons_final_order": F.when(F.col(c.FINAL_ORDER), last_day),
        "persons_previously_removed": F.when(F.col("previously_removed"), last_day),
    }
    detail_cols = ["state", "type_grouped"]
    counts = _persons_per_facility_day(ranges, metric_end_dates, detail_cols)
    return counts.select(c.FACILITY, c.DAY, *detail_cols, *metric_end_dates)


def daily_stock_and_flow(ranges: Timelines) -> DataFrame:
    """Compute the system-wide daily population, entries, exits and transfers."""
    coverage_measures = {"_covered": preceding(F.max, c.LAST_DAY)}
    order_cols = [c.FIRST_DAY]
    ranges = ranges.scan(coverage_measures, order=order_cols).with_columns(
        {
            "held_from": _first_uncovered_day("_covered", c.FIRST_DAY),
            "kept_from": _first_uncovered_consecutive_day("_covered"),
        }
    )
    ranges = ranges.scan(coverage_measures, within=[c.FACILITY], order=order_cols)
    ranges = ranges.with_columns(
        {"unmoved_from": _first_uncovered_consecutive_day("_covered")}
    )
    # Count a person as unmoved only once, even if recorded in two facilities on both days.
    ranges = ranges.scan(coverage_measures, order=["unmoved_from"])
    metric_ranges = {
        "persons": ("held_from", c.LAST_DAY),
        "kept": ("kept_from", c.LAST_DAY),
        "unmoved": (_first_uncovered_day("_covered", "unmoved_from"), c.LAST_DAY),
    }
    date_window = Window.orderBy(c.DAY)
    retained_count = F.col("kept")
    return daily_counts(ranges.rows(), [], metric_ranges, c.DAY).select(
        c.DAY,
        "persons",
        (F.col("persons") - retained_count).alias("entered"),
        (F.lag("persons", 1, 0).over(date_window) - retained_count).alias("exited"),
        (retained_count - F.col("unmoved")).alias("moved"),
        F.avg("persons")
        .over(date_window.rowsBetween(-6, 0))
        .alias("persons_7_day_mean"),
    )


def average_daily_population(ranges: Timelines) -> DataFrame:
    """Roll up monthly bed days, persons, mean and peak population by facility, state and total."""
    area_cols = ["state", c.FACILITY]
    ranges = ranges.select(c.PERSON, *area_cols, c.FIRST_DAY, c.LAST_DAY).checkpoint()
    area_level = F.element_at(
        F.lit(["facility", "state", "total"]),
        F.grouping("state") + F.grouping(c.FACILITY) + 1,
    ).alias("area_level")

    grouping_sets = [[c.DAY, *area_cols], [c.DAY, "state"], [c.DAY]]
    bed_counts = daily_counts(
        ranges.rows(), area_cols, {"beds": (c.FIRST_DAY, c.LAST_DAY)}, c.DAY
    )
    occupied_days = bed_counts.where(F.col("beds") > 0)
    bed_counts = occupied_days.groupingSets(grouping_sets, c.DAY, *area_cols).agg(
        area_level, F.sum("beds").alias("beds")
    )
    group_keys = ["report_month", "area_level", *area_cols]
    person_months = ranges.per_group(_monthly_areas).rows()
    person_counts = person_months.groupBy(*group_keys).agg(
        F.count(c.PERSON).alias("persons")
    )

    date_bounds = (
        ranges.rows().agg(F.array(F.min(c.FIRST_DAY), F.max(c.LAST_DAY))).scalar()
    )
    month = F.col("report_month")
    observed_days = count_days_inclusive(
        F.greatest(month, date_bounds[0]), F.least(F.last_day(month), date_bounds[1])
    )
    return (
        bed_counts.withColumn("report_month", month_of(c.DAY))
        .unionByName(person_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("beds").alias("bed_days"),
            F.max("persons").alias("persons"),
            F.max("beds").alias("peak_population"),
        )
        .withColumn("average_population", F.col("bed_days") / observed_days)
        .select(
            *group_keys, "bed_days", "persons", "average_population", "peak_population"
        )
    )


def facility_surges(
    ranges: Timelines, baseline_days: int = 28, factor: int = 2, margin: int = 3
) -> DataFrame:
    """Find runs of consecutive days on which a facility's population surges.

    A surge is at least ``factor`` times the trailing mean and at least ``margin`` above it.
    Dates with fewer than ``baseline_days`` of prior panel history are skipped.
    """
    census_df = checkpoint(
        _persons_per_facility_day(ranges, {"persons": F.col(c.LAST_DAY)}, [])
    )
    first_eligible_date = census_df.agg(
        F.date_add(F.min(c.DAY), baseline_days)
    ).scalar()
    date_window = Window.partitionBy(c.FACILITY).orderBy(F.unix_date(c.DAY))
    trailing_sum = F.zeroifnull(
        F.sum("persons").over(date_window.rangeBetween(-baseline_days, -1))
    )
    # Scale both sides by baseline_days to keep the comparison in integer arithmetic.
    threshold = F.greatest(
        F.col("recent") * factor, F.col("recent") + margin * baseline_days
    )
    return (
        census_df.withColumn("recent", trailing_sum)
        .where(
            (F.col(c.DAY) >= first_eligible_date)
            & (F.col("persons") * baseline_days >= threshold)
        )
        .withColumn("run", F.date_sub(c.DAY, F.row_number().over(date_window)))
        .groupBy(c.FACILITY, "run")
        .agg(
            F.min(c.DAY).alias("surge_start"),
            F.max(c.DAY).alias("surge_end"),
            (F.min_by("recent", c.DAY) / baseline_days).alias("baseline"),
            F.max("persons").alias("peak_population"),
            F.min(F.struct(-F.col("persons"), c.DAY))[c.DAY].alias("peak_date"),
        )
        .drop("run")
    )


def time_held_snapshots(ranges: DataFrame) -> DataFrame:
    """Compute the distribution of days held for persons in custody at month end, by facility type."""
    month_ends = F.transform(
        month_sequence(c.FIRST_DAY, c.LAST_DAY), lambda m: F.last_day(m)
    )
    days_held = F.col("days_held")
    bucket_counts = [
        F.count_if((days_held > lower) & (days_held <= upper)).alias(f"up_to_{upper}")
        for lower, upper in zip((0, *TIME_HELD_BANDS), TIME_HELD_BANDS)
    ]
    return (
        ranges.withColumn("snapshot_date", F.explode(month_ends))
        .where(F.col("snapshot_date") <= F.col(c.LAST_DAY))
        .withColumn(
            "days_held",
            F.greatest(
                count_days_inclusive(c.STAY_START_DATE, "snapshot_date"), F.lit(1)
            ),
        )
        .groupBy(
            "snapshot_date",
            or_missing(blank_to_null("type_grouped")).alias("type_grouped"),
        )
        .agg(
            F.count("*").alias("held"),
            *bucket_counts,
            F.count_if(days_held > TIME_HELD_BANDS[-1]).alias(
                f"over_{TIME_HELD_BANDS[-1]}"
            ),
            F.avg(days_held).alias("mean_days"),
            F.max(days_held).alias("max_days"),
        )
    )


def _monthly_areas(ranges: DataFrame) -> DataFrame:
    """Return one row per person, month and area they were held in (facility, state or total).

    Uses ``stack`` because grouping sets would hide the existing partitioning by person from Spark.
    """
    null_col = F.lit(None)
    areas = F.stack(
        F.lit(3),
        *(F.lit("facility"), "state", c.FACILITY),
        *(F.lit("state"), "state", null_col),
        *(F.lit("total"), null_col, null_col),
    ).alias("area_level", "state", c.FACILITY)
    monthly_df = ranges.withColumn(
        "report_month", F.explode(month_sequence(c.FIRST_DAY, c.LAST_DAY))
    )
    return monthly_df.select(c.PERSON, "report_month", areas).distinct()


def _persons_per_facility_day(
    ranges: Timelines, metric_end_dates: dict[str, Column], detail_cols: list[str]
) -> DataFrame:
    """Count distinct persons per facility and occupied day, from ``first_day`` through each end date.

    Each range is trimmed to exclude days covered by earlier ranges for the same person and
    facility. The trimmed ranges are disjoint, so counting them gives a distinct person count.
    """
    coverage_measures = {
        f"_covered_{name}": preceding(F.max, end)
        for name, end in metric_end_dates.items()
    }
    coverage_df = ranges.scan(
        coverage_measures, within=[c.FACILITY], order=[c.FIRST_DAY]
    ).rows()
    metric_ranges = {
        name: (_first_uncovered_day(f"_covered_{name}", c.FIRST_DAY), end)
        for name, end in metric_end_dates.items()
    }
    return daily_counts(
        coverage_df, [c.FACILITY, *detail_cols], metric_ranges, c.DAY
    ).where(F.col("persons") > 0)


def _first_uncovered_day(covered_until_col: str, start_col: str) -> Column:
    """Return the later of ``start_col`` and the day after ``covered_until_col``."""
    return F.greatest(start_col, F.date_add(covered_until_col, 1))


def _first_uncovered_consecutive_day(covered_until_col: str) -> Column:
    """Return a range's first uncovered day whose previous day is covered or within the range."""
    is_contiguous = F.date_add(covered_until_col, 1) >= F.col(c.FIRST_DAY)
    return F.date_add(
        F.when(is_contiguous, F.col(covered_until_col)).otherwise(F.col(c.FIRST_DAY)), 1
    )
