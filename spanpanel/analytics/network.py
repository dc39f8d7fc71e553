"""Graph analytics on the facility and person networks formed by transfers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.analytics.moves import DESTINATION, ORIGIN, moves, stay_bookings, visits
from spanpanel.functions.clock import to_epoch_minutes, from_epoch_minutes
from spanpanel.operators.dedupe import keep_first_per_key
from spanpanel.operators.graphs import (
    connected_components,
    earliest_arrivals,
    solve_linear,
)
from spanpanel.operators.joins import lookup_join
from spanpanel.sources.checkpoints import checkpoint


def facility_transfer_rank(raw_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each facility's PageRank, with edges weighted by transfer count.

    Random restarts and dangling nodes add the same constant to every node, so it is enough to
    solve the system with that constant set to 1 and normalize the result.
    """
    flows = _flows(raw_df)
    facilities = _node_totals(flows).where(F.col("moves_in") + F.col("moves_out") > 0)
    edges = lookup_join(
        _filter_transfers(flows), facilities.withColumnRenamed("node", ORIGIN), [ORIGIN]
    ).select(
        F.col(c.FACILITY).alias("node"),
        F.col(ORIGIN).alias("source"),
        (F.col("count") * damping / F.col("moves_out")).alias("weight"),
    )
    node_values = solve_linear(facilities.withColumn("constant", F.lit(1.0)), edges)
    score = F.col("value") / node_values.agg(F.sum("value")).scalar()
    return facilities.join(node_values, "node").select(
        F.col("node").alias(c.FACILITY), "moves_in", "moves_out", score.alias("score")
    )


def expected_onward_moves(raw_df: DataFrame) -> DataFrame:
    """Compute the expected remaining transfers per facility from observed transition rates."""
    flows = _flows(raw_df)
    facilities = _node_totals(flows)
    edges = lookup_join(
        _filter_transfers(flows), facilities.withColumnRenamed("node", ORIGIN), [ORIGIN]
    ).select(
        F.col(ORIGIN).alias("node"),
        F.col(c.FACILITY).alias("source"),
        (F.col("count") / F.col("visits")).alias("weight"),
    )
    move_probability = F.col("moves_out") / F.col("visits")
    node_values = solve_linear(
        facilities.withColumn("constant", move_probability), edges
    )
    expected_moves = F.when(F.col("moves_out") > 0, F.col("value")).otherwise(0.0)
    return facilities.join(node_values, "node").select(
        F.col("node").alias(c.FACILITY),
        "visits",
        "moves_out",
        expected_moves.alias("expected_moves"),
    )


def feeder_systems(raw_df: DataFrame) -> DataFrame:
    """Group facilities into connected components by linking each to its top destination."""
    flows = _filter_transfers(_flows(raw_df))
    fallback_rows = flows.select(c.FACILITY, F.lit(None), F.lit(0))
    candidates = flows.union(fallback_rows).toDF("node", "main_destination", "count")
    main_destinations = checkpoint(
        keep_first_per_key(candidates, ["node"], [F.desc("count"), "main_destination"])
    )
    components = connected_components(
        main_destinations.select("node", F.coalesce("main_destination", "node"))
    )
    return (
        main_destinations.join(components, "node")
        .select("node", "main_destination", "component", "size")
        .toDF(c.FACILITY, "main_destination", "system_id", "system_size")
    )


def earliest_transfer_reach(raw_df: DataFrame, start: datetime) -> DataFrame:
    """Find each facility's earliest arrival via transfers from the busiest one after ``start``."""
    start_minute = to_epoch_minutes(F.lit(start.isoformat()).cast("timestamp_ntz"))
    book_in_minute = to_epoch_minutes(c.BOOK_IN)
    is_edge = (F.col(ORIGIN) != F.col(c.FACILITY)) & (book_in_minute > start_minute)
    # A single aggregation yields both the distinct temporal edges and the bookings per facility.
    booking_counts = checkpoint(
        stay_bookings(raw_df)
        .rows()
        .groupBy(
            c.FACILITY, F.when(is_edge, book_in_minute), F.when(is_edge, F.col(ORIGIN))
        )
        .count()
        .toDF("node", "time", "source", "count")
    )
    facility_counts = booking_counts.groupBy("node").agg(F.sum("count").alias("count"))
    source_node = (
        facility_counts.orderBy(F.desc("count"), "node")
        .limit(1)
        .withColumn("time", start_minute)
    )
    edges = booking_counts.where(F.isnotnull("source"))
    return (
        earliest_arrivals(edges, source_node)
        .select("node", from_epoch_minutes("time"), "source", "hops")
        .toDF(c.FACILITY, "reached_at", "reached_from", "hops")
    )


def travel_cohorts(raw_df: DataFrame) -> DataFrame:
    """Group persons linked, directly or transitively, by a shared route and arrival hour.

    Each passenger is linked only to the smallest person id on the trip, which avoids pairwise
    edges. Persons who always travelled alone are left out of the graph and form singleton cohorts.
    """
    trip_keys = [ORIGIN, DESTINATION, "hour"]
    passengers = moves(stay_bookings(raw_df)).withColumn(
        "hour", F.floor(to_epoch_minutes("moved_at") / 60)
    )
    passengers = checkpoint(passengers.select(*trip_keys, c.PERSON))
    min_person_ids = passengers.groupBy(*trip_keys).agg(F.min(c.PERSON).alias("anchor"))
    edges = lookup_join(passengers, min_person_ids, trip_keys).where(
        F.col(c.PERSON) != F.col("anchor")
    )
    cohorts = connected_components(edges.select(c.PERSON, "anchor").distinct())
    return (
        passengers.select(F.col(c.PERSON).alias("node"))
        .distinct()
        .join(cohorts, "node", "left")
        .select("node", F.coalesce("component", "node"), F.coalesce("size", F.lit(1)))
        .toDF(c.PERSON, "cohort_id", "cohort_size")
    )


def _flows(raw_df: DataFrame) -> DataFrame:
    """Count visits per origin and facility. First visits have a null origin."""
    return checkpoint(
        visits(stay_bookings(raw_df)).rows().groupBy(ORIGIN, c.FACILITY).count()
    )


def _filter_transfers(flows: DataFrame) -> DataFrame:
    return flows.where(F.isnotnull(ORIGIN))


def _node_totals(flows: DataFrame) -> DataFrame:
    """Sum the visits, inbound transfers and outbound transfers per facility (``node``)."""
    count, zero = F.col("count"), F.lit(0)
    inbound_df = flows.select(c.FACILITY, count, F.nvl2(ORIGIN, count, zero), zero)
    outbound_df = _filter_transfers(flows).select(ORIGIN, zero, zero, count)
    metric_cols = ("visits", "moves_in", "moves_out")
    combined_df = inbound_df.union(outbound_df).toDF("node", *metric_cols)
    return checkpoint(
        combined_df.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )
    )
