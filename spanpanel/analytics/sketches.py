"""Approximate statistics from fixed-size sketches, mergeable across partitions and runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import month_of
from spanpanel.plans import bookings

MONTH = "book_in_month"


def person_sketches(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the persons booked per facility and month.

    The default size has a standard error of 0.8 percent.
    """
    return (
        bookings.select_booking_rows(raw)
        .groupBy(c.FACILITY, month_of(c.BOOK_IN).alias(MONTH))
        .agg(F.hll_sketch_agg(c.PERSON, lg_config_k).alias("sketch"))
    )


def distinct_persons(sketches: DataFrame) -> DataFrame:
    """Estimate distinct persons per facility and month, per facility, per month and in total."""
    levels = F.lit(["facility_month", "facility", "month", "total"])
    return (
        sketches.cube(c.FACILITY, MONTH)
        .agg(
            levels[F.grouping_id().cast("int")].alias("group_level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("persons"),
        )
        .select("group_level", c.FACILITY, MONTH, "persons")
    )


def stint_quantiles(raw: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 stint minutes per facility, with rank error up to ``1 / accuracy``."""
    percents = (50, 90, 99)
    stints = bookings.get_completed_stints(
        bookings.collapse_versions(bookings.select_booking_rows(raw, c.BOOK_OUT))
    )
    quantiles = F.percentile_approx(
        "minutes", [percent / 100 for percent in percents], accuracy
    )
    return stints.groupBy(c.FACILITY).agg(
        F.count("*").alias("stints"),
        *(
            quantiles[index].alias(f"p{percent}_minutes")
            for index, percent in enumerate(percents)
        ),
    )


def facility_overlap(
    raw: DataFrame, top_n: int = 30, lg_nom_entries: int = 14
) -> DataFrame:
    """Estimate the persons shared by each pair of the ``top_n`` facilities by row count.

    Pairs are compared using one theta sketch per facility, so that cost is independent of data size.
    """
    rows = bookings.select_complete_rows(raw, [c.PERSON, c.FACILITY])
    ranked_facilities = (
        rows.groupBy(c.FACILITY).count().orderBy(F.desc("count"), c.FACILITY)
    )
    sketches = (
        rows.join(F.broadcast(ranked_facilities.limit(top_n)), c.FACILITY, "left_semi")
        .groupBy(c.FACILITY)
        .agg(F.theta_sketch_agg(c.PERSON, lg_nom_entries).alias("sketch"))
        .agg(F.sort_array(F.collect_list(F.struct(c.FACILITY, "sketch"))).alias("all"))
    )

    def estimate_overlap(left: Column, right: Column) -> Column:
        sketch_pair = left["sketch"], right["sketch"]
        intersection_size = F.theta_sketch_estimate(F.theta_intersection(*sketch_pair))
        union_size = F.theta_sketch_estimate(
            F.theta_union(*sketch_pair, lg_nom_entries)
        )
        return F.struct(
            left[c.FACILITY], right[c.FACILITY], intersection_size, union_size
        )

    def compare_with_remaining(left: Column, index: Column) -> Column:
        return F.transform(
            F.slice("all", index + 2, top_n),
            lambda right: estimate_overlap(left, right),
        )

    return (
        sketches.select(F.inline(F.flatten(F.transform("all", compare_with_remaining))))
        .toDF("facility_a", "facility_b", "shared_persons", "either_persons")
        .withColumn("shared_persons", F.least("shared_persons", "either_persons"))
    )
