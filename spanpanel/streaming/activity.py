"""Streaming jobs that maintain arrival, departure and transfer tables from raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import (
    date_of,
    minutes_between,
    month_sequence,
    add_minutes,
)
from spanpanel.operators.intervals import label_contiguous_runs
from spanpanel.operators.joins import filter_by_keys
from spanpanel.operators.measures import next_known
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.bookings import select_booking_rows, select_complete_rows
from spanpanel.sources.checkpoints import checkpoint
from spanpanel.sources.tables import CompletionMarker
from spanpanel.sources.versioned import AppendedTable, KeyedTable, by_month
from spanpanel.streaming.runner import StreamJob, deduplicate_stream

DEPARTURE_KEY = (c.PERSON, "from_facility", "departed_at")

_MULTI_MONTH_PARTITION = "several"


def daily_bookings(raw: DataFrame, out: str) -> StreamJob:
    """Count distinct arrivals and departures per facility and date into ``daily_bookings``."""
    key = [c.FACILITY, "activity_date"]
    table = KeyedTable(
        raw.sparkSession, f"{out}/daily_bookings", key, by_month("activity_date")
    )

    def merge_counts(events: DataFrame, progress: CompletionMarker) -> None:
        arrival_flag = F.col("is_arrival").cast("bigint")
        counts = events.select(
            c.FACILITY, date_of("at"), arrival_flag, 1 - arrival_flag
        )
        counts = counts.toDF(*key, "arrivals", "departures")
        if table.version():
            counts = counts.unionByName(table.read(only=counts.select(*key)))
        totals = (F.sum(name).alias(name) for name in ("arrivals", "departures"))
        table.merge(counts.groupBy(*key).agg(*totals), progress)

    return StreamJob(deduplicate_stream(_extract_events(raw)), table, merge_counts, out)


def intake_waves(raw: DataFrame, out: str, gap_minutes: int = 60) -> StreamJob:
    """Sessionize arrivals per facility into ``intake_waves``, with gaps of up to ``gap_minutes``.

    New arrivals are merged with nearby stored waves, so a late arrival can bridge two waves. Waves
    are partitioned by month; the few that cross a month boundary go to a dedicated partition.
    """
    key = [c.FACILITY, "wave_start"]
    start_month = by_month("wave_start")
    end_month = by_month("wave_end")
    partition_expr = (
        f"if({start_month} = {end_month}, {start_month}, '{_MULTI_MONTH_PARTITION}')"
    )
    table = KeyedTable(raw.sparkSession, f"{out}/intake_waves", key, partition_expr)

    def merge_waves(arrivals: DataFrame, progress: CompletionMarker) -> None:
        book_in = F.col(c.BOOK_IN)
        intervals = arrivals.groupBy(
            c.FACILITY, book_in.alias("wave_start"), book_in.alias("wave_end")
        )
        intervals = intervals.agg(F.count("*").alias("arrivals"))
        replaced = None
        if table.version():
            months = _get_nearby_month_partitions(arrivals, c.BOOK_IN, gap_minutes) | {
                _MULTI_MONTH_PARTITION
            }
            replaced = checkpoint(
                _filter_nearby_waves(
                    table.read_partitions(months), arrivals, gap_minutes
                )
            )
            intervals = intervals.unionByName(replaced)
        runs = label_contiguous_runs(
            Timelines.of(checkpoint(intervals), c.FACILITY),
            start="wave_start",
            end="wave_end",
            reach=lambda time: add_minutes(time, gap_minutes),
            label="run",
        )
        waves = runs.rows().groupBy(c.FACILITY, F.col("run").alias("wave_start"))
        waves = waves.agg(
            F.max("wave_end").alias("wave_end"), F.sum("arrivals").alias("arrivals")
        )
        table.merge(waves, progress, clear=replaced)

    return StreamJob(
        deduplicate_stream(select_booking_rows(raw)), table, merge_waves, out
    )


def transfer_matches(raw: DataFrame, out: str, max_days: int = 2) -> StreamJob:
    """Maintain ``transfer_matches``, pairing each transfer out with the next arrival elsewhere.

    Events can arrive out of order, so all of them are stored in ``events``. For each new event,
    only that person's departures in the preceding ``max_days`` are rematched, and only the nearby
    monthly partitions are read.
    """
    spark = raw.sparkSession
    event_log = AppendedTable(spark, f"{out}/events", by_month("at"))
    table = KeyedTable(
        spark, f"{out}/transfer_matches", DEPARTURE_KEY, by_month("departed_at")
    )

    def update_matches(events: DataFrame, progress: CompletionMarker) -> None:
        if event_log.progress() != progress:
            event_log.append(events, progress)
        if table.version():
            nearby = event_log.read_partitions(
                _get_nearby_month_partitions(events, "at", max_days * 24 * 60)
            )
            candidates = checkpoint(
                _filter_by_event_day_offset(nearby, "at", events, -max_days, max_days)
            )
            matches = match_transfers(candidates, max_days)
            matches = _filter_by_event_day_offset(
                matches, "departed_at", events, -max_days, 0
            )
        else:
            matches = match_transfers(events, max_days)
        table.merge(matches, progress)

    transfer_time = F.when(F.col(c.STINT_REASON) == c.TRANSFERRED, F.col(c.BOOK_OUT))
    new_events = deduplicate_stream(
        _extract_events(raw.withColumn(c.BOOK_OUT, transfer_time))
    )
    return StreamJob(new_events, table, update_matches, out)


def match_transfers(events: DataFrame, max_days: int) -> DataFrame:
    """Match each departure to the person's first arrival at another facility within ``max_days``.

    The match is the next arrival or, if the person is first booked back into the same facility, the
    first later arrival at a different one. Two lookahead scans avoid a range join.
    """
    order = ["at", "is_arrival", c.FACILITY]
    is_arrival = F.col("is_arrival")
    arrival = F.when(is_arrival, F.struct("at", c.FACILITY))
    facility_change = F.when(
        F.col("next")[c.FACILITY] != F.col(c.FACILITY), F.col("next")
    )
    timelines = Timelines.of(events, c.PERSON).scan(
        {"next": next_known(arrival)}, order=order
    )
    timelines = timelines.scan(
        {"change": next_known(F.when(is_arrival, facility_change))}, order=order
    )
    candidate = F.coalesce(facility_change, "change")
    within_max_days = candidate["at"] <= add_minutes("at", max_days * 24 * 60)
    return (
        timelines.rows()
        .where(~is_arrival)
        .withColumn("match", F.when(within_max_days, candidate))
        .select(c.PERSON, c.FACILITY, "at", f"match.{c.FACILITY}", "match.at")
        .toDF(*DEPARTURE_KEY, "to_facility", "arrived_at")
        .withColumn("transit_minutes", minutes_between("departed_at", "arrived_at"))
    )


def _extract_events(raw: DataFrame) -> DataFrame:
    """Unpivot book-ins and book-outs into rows of person, facility, ``at`` and ``is_arrival``."""
    rows = select_complete_rows(raw, [c.PERSON, c.FACILITY], c.BOOK_IN, c.BOOK_OUT)
    stacked = F.stack(F.lit(2), c.BOOK_IN, F.lit(True), c.BOOK_OUT, F.lit(False))
    events = rows.select(c.PERSON, c.FACILITY, stacked.alias("at", "is_arrival"))
    return events.where(F.isnotnull("at"))


def _get_nearby_month_partitions(
    df: DataFrame, time_col: str, minutes: int
) -> set[str]:
    """Return the names of the monthly partitions within ``minutes`` of any ``time_col`` value."""
    start_date, end_date = (
        date_of(add_minutes(time_col, offset)) for offset in (-minutes, minutes)
    )
    months = df.select(
        F.explode(month_sequence(start_date, end_date)).alias("month")
    ).distinct()
    return {name for (name,) in months.selectExpr(by_month("month")).collect()}


def _filter_nearby_waves(
    waves: DataFrame, arrivals: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the waves within ``gap_minutes`` of a date with new ``arrivals`` at their facility."""
    first_day = F.unix_date(date_of(add_minutes("wave_start", -gap_minutes)))
    last_day = F.unix_date(date_of(add_minutes("wave_end", gap_minutes)))
    wave_days = waves.withColumn("day", F.explode(F.sequence(first_day, last_day)))
    arrival_days = arrivals.withColumn("day", F.unix_date(date_of(c.BOOK_IN)))
    return (
        filter_by_keys(wave_days, arrival_days, [c.FACILITY, "day"])
        .drop("day")
        .distinct()
    )


def _filter_by_event_day_offset(
    df: DataFrame, time_col: str, events: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Return rows dated ``min_offset`` to ``max_offset`` days from an event for the same person."""
    day = F.unix_date(date_of("at"))
    days = events.select(
        c.PERSON, F.explode(F.sequence(day + min_offset, day + max_offset)).alias("day")
    )
    with_day = df.withColumn("day", F.unix_date(date_of(time_col)))
    return filter_by_keys(with_day, days, [c.PERSON, "day"]).drop("day")
