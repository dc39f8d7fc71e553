"""Changes in the daily population between consecutive editions of the panel.

Edition 0 is the panel of the base extract, and each release adds an edition. Editions are never
materialized. Instead, a person has one *version* for the base and one for each release that updates
them, valid from edition ``since`` (inclusive) to ``until`` (exclusive). All versions are cleaned in
one pass, and only the days that differ between consecutive versions are counted.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.corrections import NO_CORRECTIONS, Corrections
from spanpanel.functions.clock import date_literal, floor_to_minute
from spanpanel.operators.dedupe import keep_first_per_key
from spanpanel.operators.intervals import daily_counts, segment_ranges
from spanpanel.operators.joins import lookup_join
from spanpanel.operators.measures import any_row, next_value
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.cleaning.job import apply_rules, build_raw_histories
from spanpanel.plans.releases import with_booking_key
from spanpanel.sources.checkpoints import checkpoint

_VERSION_COLUMNS = ("since", "until")


def panel_changes_by_release(
    raw: DataFrame, updates: DataFrame, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Return the old and new population and the persons added and dropped, per release and date.

    Covers the date ranges of both editions. ``newly_covered`` flags dates outside the previous
    edition's range, and ``settled`` flags dates whose population no later release changes.
    """
    releases = sorted(
        day for (day,) in updates.select("release_date").distinct().collect()
    )
    versions = build_raw_histories(
        _versioned_rows(raw, updates, releases), apart=_VERSION_COLUMNS
    )
    is_open = F.isnull(c.BOOK_OUT_DATE)
    measures = {
        "booked_again": next_value(c.BOOK_IN_DATE),
        "any_open": any_row(is_open),
    }
    stints = (
        apply_rules(versions, corrections).scan(measures, order=c.STINT_ORDER).rows()
    )
    stints = checkpoint(
        stints.select(
            c.PERSON, *_VERSION_COLUMNS, c.BOOK_IN_DATE, c.BOOK_OUT_DATE, *measures
        )
    )
    ends = _date_bound_per_edition(stints, F.max(c.BOOK_OUT_DATE), max, len(releases))
    ranges = _versioned_day_ranges(stints, ends)
    starts = _date_bound_per_edition(ranges, F.min(c.BOOK_OUT_DATE), min, len(releases))
    return _compare_editions(_daily_changes(ranges, starts, ends), starts, releases)


def _versioned_rows(
    raw: DataFrame, updates: DataFrame, releases: list[date]
) -> DataFrame:
    """Replicate each raw or updated row for every person version that includes it.

    Columns after ``birth_year`` are pruned because no cleaning rule reads them.
    """
    names = c.raw_columns_through("birth_year")
    end_edition = F.lit(len(releases) + 1)
    edition = F.array_position(_date_array(releases), F.col("release_date")).cast("int")
    metadata_cols = ("withdrawn", "update_id", edition.alias("from"))
    versioned = with_booking_key(updates).select(*names, *metadata_cols)
    deduped = checkpoint(
        keep_first_per_key(versioned, [*c.BOOKING_KEY, "from"], [F.desc("update_id")])
    )

    next_edition = F.lead("from").over(
        Window.partitionBy(*c.BOOKING_KEY).orderBy("from")
    )
    updated = deduped.withColumn("replaced", next_edition).where(~F.col("withdrawn"))
    base = raw.select(*names).withColumns(
        {c.BOOK_IN: floor_to_minute(c.BOOK_IN), "from": F.lit(0)}
    )
    first_updates = deduped.groupBy(*c.BOOKING_KEY).agg(F.min("from").alias("replaced"))
    rows = lookup_join(base, first_updates, c.BOOKING_KEY)
    rows = rows.unionByName(updated.select(*rows.columns))

    person_editions = deduped.groupBy(c.PERSON).agg(
        F.sort_array(F.collect_set("from")).alias("touches")
    )
    boundaries = F.coalesce("touches", F.array())
    version_ranges = F.arrays_zip(
        F.array_prepend(boundaries, 0).alias("since"),
        F.array_append(boundaries, end_edition).alias("until"),
    )
    is_current = F.col("since").between(
        F.col("from"), F.coalesce("replaced", end_edition) - 1
    )
    unused_cols = c.REQUIRED_COLUMNS[len(names) :]
    return (
        lookup_join(rows, person_editions, [c.PERSON])
        .select("*", F.inline(version_ranges))
        .where(is_current)
        .select(
            *names,
            *_VERSION_COLUMNS,
            *(F.lit(None).cast("string").alias(name) for name in unused_cols),
        )
    )


def _date_bound_per_edition(
    df: DataFrame,
    bound_agg: Column,
    combine: Callable[..., date | None],
    num_releases: int,
) -> list[date | None]:
    """Return the minimum or maximum date across the versions in each edition."""
    bounds = df.groupBy(*_VERSION_COLUMNS).agg(bound_agg).dropna().collect()
    return [
        combine(
            (day for since, until, day in bounds if since <= edition < until),
            default=None,
        )
        for edition in range(num_releases + 1)
    ]


def _versioned_day_ranges(stints: DataFrame, ends: list[date | None]) -> DataFrame:
    """Add ``last_day`` and keep stints with at least one day, without clipping to a start date.

    An open stint extends to the end of each edition, so its person gets one version per edition.
    """
    since = F.col("since")
    any_open = F.col("any_open")
    editions = F.sequence(since, F.when(any_open, F.col("until") - 1).otherwise(since))
    end_date = F.coalesce(c.BOOK_OUT_DATE, _date_array(ends)[since])
    last_day = F.date_sub(end_date, F.equal_null("booked_again", end_date).cast("int"))
    return (
        stints.withColumn("since", F.explode(editions))
        .withColumn("until", F.when(any_open, since + 1).otherwise(F.col("until")))
        .withColumns({c.BOOK_OUT_DATE: end_date, c.LAST_DAY: last_day})
        .where(F.col(c.BOOK_IN_DATE) <= F.col(c.LAST_DAY))
    )


def _daily_changes(
    ranges: DataFrame, starts: list[date | None], ends: list[date | None]
) -> DataFrame:
    """Count persons ``gained`` and ``lost`` per ``edition`` and date, over all editions' dates."""
    earliest = date_literal(min(filter(None, starts), default=None))
    latest = date_literal(max(filter(None, ends), default=None))
    is_new = F.col("is_new")
    first_day = F.greatest(c.BOOK_IN_DATE, earliest)
    boundaries = F.stack(F.lit(2), "since", F.lit(True), "until", F.lit(False))
    events = ranges.select("*", boundaries.alias("edition", "is_new")).where(
        F.col("edition") < len(ends)
    )
    layers = {
        "new": (F.when(is_new, first_day), c.LAST_DAY),
        "old": (F.when(~is_new, first_day), c.LAST_DAY),
    }
    keys = [c.PERSON, "edition"]
    grouped = Timelines.of(
        events.select(*keys, "is_new", c.BOOK_IN_DATE, c.LAST_DAY), *keys
    )
    segments = grouped.transform(
        lambda df: segment_ranges(df, keys, layers, c.FIRST_DAY, c.LAST_DAY)
    )
    calendars = ranges.sparkSession.range(len(ends)).select(
        F.col("id").cast("int").alias("edition"),
        earliest.alias(c.FIRST_DAY),
        latest.alias(c.LAST_DAY),
    )
    conditions = {
        "gained": F.col("new") & ~F.col("old"),
        "lost": F.col("old") & ~F.col("new"),
        "calendar": F.isnull(c.PERSON),
    }
    day_ranges = {
        name: (F.when(cond, F.col(c.FIRST_DAY)), c.LAST_DAY)
        for name, cond in conditions.items()
    }
    combined = segments.rows().unionByName(calendars, allowMissingColumns=True)
    return daily_counts(combined, ["edition"], day_ranges, c.DAY)


def _compare_editions(
    changes: DataFrame, starts: list[date | None], releases: list[date]
) -> DataFrame:
    """Compare each edition with the previous one. All windows run on one row per edition and date."""
    edition = F.col("edition")
    day = F.col(c.DAY)
    after = F.col("persons_after")
    day_window = Window.partitionBy(day).orderBy(edition)
    edition_window = Window.partitionBy(edition)
    forward_window = day_window.rowsBetween(0, Window.unboundedFollowing)
    has_begun = (day >= _date_array(starts)[edition]).eqNullSafe(True)
    running_total = F.sum(F.col("gained") - F.col("lost")).over(day_window)
    population = {
        "has_begun": has_begun,
        "persons_after": F.when(has_begun, running_total).otherwise(0),
    }
    populated_day = F.when(after > 0, day)
    editions = changes.withColumns(population).withColumns(
        {
            "first": F.min(populated_day).over(edition_window),
            "last": F.max(populated_day).over(edition_window),
        }
    )
    prev = F.col("older")
    compared = editions.withColumns(
        {
            "older": F.lag(
                F.struct("has_begun", "persons_after", "first", "last")
            ).over(day_window),
            "settled": F.min(after).over(forward_window)
            == F.max(after).over(forward_window),
        }
    )
    in_both = F.col("has_begun") & prev["has_begun"]
    before = prev["persons_after"]
    in_range = day.between(
        F.least("first", prev["first"]), F.greatest("last", prev["last"])
    )
    return compared.where((edition > 0) & in_range).select(
        F.get(_date_array(releases), edition - 1).alias("release_date"),
        day,
        before.alias("persons_before"),
        after,
        F.when(in_both, F.col("gained")).otherwise(after).alias("persons_added"),
        F.when(in_both, F.col("lost")).otherwise(before).alias("persons_dropped"),
        (~day.between(prev["first"], prev["last"]).eqNullSafe(True)).alias(
            "newly_covered"
        ),
        "settled",
    )


def _date_array(dates: list[date | None]) -> Column:
    return F.array(*map(date_literal, dates)).cast("array<date>")
