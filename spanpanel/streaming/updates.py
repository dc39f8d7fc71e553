"""Process a feed of booking updates with duplicate and out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import to_epoch_minutes
from spanpanel.plans.bookings import select_booking_rows, collapse_versions
from spanpanel.plans.releases import UPDATE_ORDER
from spanpanel.sources.tables import CompletionMarker, bind_folder_to_extract
from spanpanel.sources.versioned import KeyedTable, by_hash, by_month
from spanpanel.streaming.runner import StreamJob


def latest_stints(updates: DataFrame, out: str) -> StreamJob:
    """Upsert the latest version of each booking into ``latest_stints``; delete withdrawn ones."""
    value_cols = (c.BOOK_OUT, c.STAY_END, c.STINT_REASON, c.STAY_REASON)
    spark = updates.sparkSession
    table = KeyedTable(
        spark, f"{out}/latest_stints", c.BOOKING_KEY, by_month(c.BOOK_IN)
    )

    def upsert_batch(batch: DataFrame, progress: CompletionMarker) -> None:
        _upsert(table, batch, ["update_id", "release_date", *value_cols], progress)

    return StreamJob(
        _get_latest_updates(updates, *value_cols), table, upsert_batch, out
    )


def custody_roster(raw: DataFrame, updates: DataFrame, out: str) -> StreamJob:
    """Maintain a ``roster`` of persons whose latest booking is open, initialized from the extract.

    The ``bookings`` table holds the current book-out time of every booking. Each batch updates it,
    then rebuilds the roster entries of only the affected persons. Both tables are partitioned by
    person. Raises ``ValueError`` if ``out`` was initialized from a different extract.
    """
    bind_folder_to_extract(raw, out)
    partition_expr = by_hash(raw.sparkSession, c.PERSON)
    bookings = KeyedTable(
        raw.sparkSession, f"{out}/bookings", c.BOOKING_KEY, partition_expr
    )
    roster = KeyedTable(raw.sparkSession, f"{out}/roster", [c.PERSON], partition_expr)
    if not roster.version():
        bookings.overwrite(collapse_versions(select_booking_rows(raw, c.BOOK_OUT)), {})
        roster.overwrite(_build_roster(bookings.read()), {})

    def update_roster(batch: DataFrame, progress: CompletionMarker) -> None:
        if bookings.progress() != progress:
            _upsert(bookings, batch, [c.BOOK_OUT], progress)
        changed_keys = batch.select(c.PERSON).distinct()
        roster.merge(
            _build_roster(bookings.read(only=changed_keys)),
            progress,
            clear=changed_keys,
        )

    return StreamJob(
        _get_latest_updates(updates, c.BOOK_OUT), roster, update_roster, out
    )


def _get_latest_updates(updates: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest update for each booking.

    Withdrawals remain in state as tombstones, so they supersede older updates that arrive late.
    """
    fields = (*UPDATE_ORDER, "withdrawn", *value_cols)
    grouped = select_booking_rows(updates, *fields).groupBy(*c.BOOKING_KEY)
    return grouped.agg(F.max(F.struct(*fields)).alias("latest")).select(
        *c.BOOKING_KEY, "latest.*"
    )


def _upsert(
    table: KeyedTable,
    batch: DataFrame,
    value_cols: list[str],
    progress: CompletionMarker,
) -> None:
    is_withdrawn = F.col("withdrawn")
    upserts = batch.where(~is_withdrawn).select(*c.BOOKING_KEY, *value_cols)
    table.merge(upserts, progress, clear=batch.where(is_withdrawn))


def _build_roster(bookings: DataFrame) -> DataFrame:
    is_open = F.isnull(c.BOOK_OUT)
    latest_first = F.struct(
        -to_epoch_minutes(c.BOOK_IN), c.FACILITY, c.BOOK_IN, is_open.alias("open")
    )
    current = F.col("current")
    return (
        bookings.groupBy(c.PERSON)
        .agg(
            F.min(latest_first).alias("current"),
            F.count_if(is_open).alias("open_stints"),
        )
        .where(current["open"])
        .select(
            c.PERSON,
            *(current[n].alias(n) for n in (c.FACILITY, c.BOOK_IN)),
            "open_stints",
        )
    )
