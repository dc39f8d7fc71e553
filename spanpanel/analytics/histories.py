"""Data quality checks and summaries on raw, uncleaned custody histories.

Unlike the cleaning job, these reports do not exclude any persons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_of, to_epoch_minutes, minutes_between
from spanpanel.functions.text import sentinel_to_null
from spanpanel.operators import measures as m
from spanpanel.operators.dedupe import count_distinct_with_null, nulls_last_sort_key
from spanpanel.operators.intervals import count_days_inclusive, label_contiguous_runs
from spanpanel.operators.timelines import Timelines
from spanpanel.plans import bookings


def latest_stint_versions(raw_df: DataFrame) -> DataFrame:
    """Deduplicate bookings, returning the latest version's book-out and the version count."""
    book_out_versions = (
        bookings.select_booking_rows(raw_df, c.BOOK_OUT, c.STINT_REASON)
        .groupBy(*c.BOOKING_KEY, c.BOOK_OUT)
        .agg(
            F.min(c.STINT_REASON).alias(c.STINT_REASON), F.count("*").alias("versions")
        )
    )
    latest_version = F.max(F.struct(F.isnull(c.BOOK_OUT), c.BOOK_OUT, c.STINT_REASON))
    return book_out_versions.groupBy(*c.BOOKING_KEY).agg(
        latest_version[c.BOOK_OUT].alias(c.BOOK_OUT),
        latest_version[c.STINT_REASON].alias(c.STINT_REASON),
        F.sum("versions").alias("versions"),
        F.count("*").alias("distinct_book_outs"),
    )


def conflicting_stays(raw_df: DataFrame) -> DataFrame:
    """Find stays whose rows have conflicting start, end, end date or reason values."""
    distinct_count_cols = {
        "starts": c.STAY_START,
        "ends": c.STAY_END,
        "end_dates": c.STAY_END_DATE,
        "reasons": c.STAY_REASON,
    }
    stay_rows = bookings.select_stay_rows(
        raw_df, c.STAY_END, c.STAY_END_DATE, c.STAY_REASON
    )
    stays = Timelines.of(stay_rows, c.PERSON, c.STAY_START_DATE)
    variants = stays.transform(lambda df: df.groupBy(*df.columns).count())
    # Distinct counts are expensive, so compute them only for the few stays with differing rows.
    return (
        variants.scan({"variants": m.count_rows()})
        .rows()
        .where(F.col("variants") > 1)
        .groupBy(c.PERSON, c.STAY_START_DATE)
        .agg(
            F.sum("count").alias("row_count"),
            *(
                count_distinct_with_null(source_col).alias(name)
                for name, source_col in distinct_count_cols.items()
            ),
        )
    )


def overlapping_stays(raw_df: DataFrame) -> DataFrame:
    """Find stays that end after the same person's next stay starts."""
    stay_rows = bookings.select_complete_rows(
        raw_df, [c.PERSON, c.STAY_START], c.STAY_END
    )
    stays = Timelines.of(stay_rows, c.PERSON).transform(lambda df: df.distinct())
    stays = stays.scan(
        {
            "next_stay_start": m.next_value(c.STAY_START),
            "next_stay_end": m.next_value(c.STAY_END),
        },
        order=[c.STAY_START, nulls_last_sort_key(c.STAY_END)],
    )
    return (
        stays.rows()
        .where(F.col(c.STAY_END) > F.col("next_stay_start"))
        .withColumns(
            {
                "overlap_minutes": minutes_between("next_stay_start", c.STAY_END),
                "same_start_date": date_of(c.STAY_START) == date_of("next_stay_start"),
            }
        )
    )


def overlapping_stints(raw_df: DataFrame) -> DataFrame:
    """Find bookings that start before an earlier booking for the same person has ended."""
    book_out_sort_key = F.struct(
        _desc_nulls_last_key(c.BOOK_OUT), c.FACILITY, c.BOOK_OUT
    )
    stints = bookings.group_stints_by(raw_df, c.PERSON).scan(
        {"cover": m.preceding(F.min, book_out_sort_key)}, order=[c.BOOK_IN, c.FACILITY]
    )
    covered_until = F.col("cover")[c.BOOK_OUT]
    overlap_minutes = minutes_between(c.BOOK_IN, F.least(covered_until, c.BOOK_OUT))
    return (
        stints.rows()
        .where(F.col(c.BOOK_IN) < covered_until)
        .select(
            *c.BOOKING_KEY,
            covered_until.alias("covered_until"),
            F.col("cover")[c.FACILITY].alias("other_facility"),
            F.greatest(overlap_minutes, F.lit(0)).alias("overlap_minutes"),
        )
    )


def stale_open_stints(raw_df: DataFrame) -> DataFrame:
    """Find open bookings of persons who were booked again, and the days they would overcount."""
    stints = bookings.group_stints_by(raw_df, c.PERSON)
    last_date = date_of(bookings.latest_book_out(stints))
    order_cols = [c.BOOK_IN, c.FACILITY]
    stints = stints.scan(
        {
            "place": m.position(),
            "stints": m.count_rows(),
            "before": m.previous_value(c.BOOK_IN),
        },
        order=order_cols,
    )
    first_stint_in_minute = F.when(
        ~F.equal_null("before", c.BOOK_IN), F.struct(*order_cols, "place")
    )
    stints = stints.scan(
        {"later": m.next_known(first_stint_in_minute)}, order=order_cols
    )
    next_stint = F.col("later")
    overcounted_days = F.datediff(last_date, date_of(next_stint[c.BOOK_IN]))
    return (
        stints.rows()
        .where(F.isnull(c.BOOK_OUT) & next_stint.isNotNull())
        .select(
            *c.BOOKING_KEY,
            next_stint[c.BOOK_IN].alias("next_book_in"),
            next_stint[c.FACILITY].alias("next_facility"),
            (F.col("stints") - next_stint["place"] + 1).alias("later_stints"),
            F.greatest(overcounted_days, F.lit(0)).alias("phantom_days"),
        )
    )


def person_profiles(raw_df: DataFrame) -> DataFrame:
    """Return each person's latest non-null attributes, with distinct counts to detect conflicts."""
    attribute_cols = ("gender", "ethnicity", "marital_status", "citizenship_country")
    person_rows = bookings.select_complete_rows(
        raw_df, [c.PERSON], c.BOOK_IN, c.STAY_START, "birth_year", *attribute_cols
    )
    person_rows = person_rows.withColumns(
        {
            "marital_status": sentinel_to_null("marital_status"),
            "recency": _desc_nulls_last_key(c.BOOK_IN),
        }
    )
    latest_attributes = person_rows.groupBy(c.PERSON).agg(
        *(
            F.min(F.when(F.isnotnull(name), F.struct("recency", name)))[name].alias(
                name
            )
            for name in attribute_cols
        )
    )
    birth_year_count = count_distinct_with_null("birth_year")
    person_stats = person_rows.groupBy(c.PERSON).agg(
        F.when(birth_year_count == 1, F.max("birth_year")).alias("birth_year"),
        birth_year_count.alias("birth_years"),
        F.count_distinct("gender").alias("genders"),
        F.count_distinct("ethnicity").alias("ethnicities"),
        F.count_distinct(date_of(c.STAY_START)).alias("stays"),
        F.min(c.BOOK_IN).alias("first_book_in"),
        F.max(c.BOOK_IN).alias("last_book_in"),
    )
    return latest_attributes.join(person_stats, c.PERSON)


def transfer_chains(raw_df: DataFrame) -> DataFrame:
    """Group consecutive stays linked by transfers, returning one row per chain."""
    stays = (
        bookings.select_stay_rows(raw_df, c.STAY_END_DATE, c.STAY_REASON)
        .groupBy(c.PERSON, c.STAY_START_DATE)
        .agg(
            F.bool_or(F.col(c.STAY_REASON).eqNullSafe(c.TRANSFERRED)).alias(
                "handed_on"
            ),
            bookings.latest_end(c.STAY_END_DATE).alias(c.STAY_END_DATE),
        )
    )
    # A person has at most one stay per date, so partition size is bounded by the number of dates.
    preceding_window = Window.partitionBy(c.PERSON).orderBy(c.STAY_START_DATE)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_chain_count = F.count_if(~F.col("handed_on")).over(preceding_window)
    return (
        stays.withColumn("chain_number", (prior_chain_count + 1).cast("int"))
        .groupBy(c.PERSON, "chain_number")
        .agg(
            F.min(c.STAY_START_DATE).alias("chain_start"),
            F.max_by(c.STAY_END_DATE, c.STAY_START_DATE).alias("chain_end"),
            F.count("*").alias("stays"),
            F.bool_and("handed_on").alias("dangling"),
        )
    )


def custody_spells(raw_df: DataFrame) -> DataFrame:
    """Merge bookings into spells of consecutive days in custody, ignoring the stay columns."""
    stints = bookings.group_stints_by(raw_df, c.PERSON)
    end_time = F.coalesce(c.BOOK_OUT, bookings.latest_book_out(stints))
    ranges = stints.with_columns(
        {c.FIRST_DAY: date_of(c.BOOK_IN), c.LAST_DAY: date_of(end_time)}
    )
    ranges = ranges.where(F.col(c.FIRST_DAY) <= F.col(c.LAST_DAY))
    spells = label_contiguous_runs(
        ranges, c.FIRST_DAY, c.LAST_DAY, lambda day: day + 1, "spell_start"
    )
    return (
        spells.rows()
        .groupBy(c.PERSON, "spell_start")
        .agg(
            F.max(c.LAST_DAY).alias("spell_end"),
            count_days_inclusive("spell_start", F.max(c.LAST_DAY)).alias("spell_days"),
            F.count("*").alias("stints"),
            F.count_distinct(c.FACILITY).alias("facilities"),
        )
    )


def _desc_nulls_last_key(timestamp_col: str) -> Column:
    """Build a sort key that orders timestamps from latest to earliest, with nulls last."""
    return F.coalesce(-to_epoch_minutes(timestamp_col), F.lit(2**62))
