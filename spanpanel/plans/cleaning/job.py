"""The cleaning job and its audit variant, which retains excluded rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.corrections import NO_CORRECTIONS, Corrections
from spanpanel.functions.names import column, resolve_name_collisions
from spanpanel.operators.joins import enrich
from spanpanel.operators.profiling import drop_columns_matching, drop_redacted_columns
from spanpanel.operators.schema import (
    to_wall_clock_time,
    require_columns,
    require_types,
    select_columns,
    union_harmonized,
    cast_temporal_columns,
)
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.cleaning import attributes, details, screening, sequencing, stays
from spanpanel.plans.cleaning.rules import ExclusionRule
from spanpanel.sources.tables import write_table

RULE_NUMBER = "rule_number"

# Columns that cleaning appends to the input schema.
ADDED_COLUMNS = (
    *screening.DATE_SOURCES,
    c.STINT_ID,
    c.STAY_ID,
    c.STAY_NUMBER,
    "first_stay",
    *c.FACILITY_DETAILS,
    "previously_removed",
    "rn",
    sequencing.NEXT_BOOK_IN,
    "next_book_in_date",
)

# Birth years are only compared with each other, so harmonized extracts may store them as strings.
_REQUIRED_TYPES = {
    n: c.RAW_STINT_TYPES[n] for n in c.REQUIRED_COLUMNS if n != "birth_year"
}


def clean_stints(
    raw: DataFrame,
    facilities: DataFrame,
    corrections: Corrections = NO_CORRECTIONS,
    time_zone: str = "UTC",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per valid stint. ``facilities`` must have one row per facility code.

    Instants are converted to wall-clock time in ``time_zone``, regardless of the session time zone.
    ``keep`` lists the input columns to retain and defaults to ``get_useful_columns(raw)``.
    """
    require_columns(raw, c.REQUIRED_COLUMNS)
    retained = set(keep or get_useful_columns(raw))
    tiebreak_order = details.order_tiebreak_columns(raw.columns)
    # Unselected columns can still break ties, so only prune those after the last retained column.
    pruned = tiebreak_order[max(map(tiebreak_order.index, retained)) + 1 :]
    stints = clean_histories(
        to_wall_clock_time(raw.drop(*pruned), time_zone), facilities, corrections
    )
    name_map = map_clean_column_names(raw.drop(*pruned).columns)
    return stints.rows().drop(
        *(alias for name, alias in name_map.items() if name not in retained)
    )


def consolidate_extracts(
    extracts: Mapping[str, DataFrame],
    facilities: DataFrame,
    time_zone: str,
    out: str,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Union the named extracts, clean the result, and overwrite ``clean_stints`` in ``out``.

    Temporal columns in any extract may hold instants, wall-clock times, dates or ISO strings.
    Instants are converted to wall-clock time in ``time_zone`` before deriving IDs and dates or
    applying rules.
    """
    combined = union_harmonized(extracts, "_extract", time_zone).drop("_extract")
    clean = clean_stints(
        cast_temporal_columns(combined, c.RAW_STINT_TYPES), facilities, corrections
    )
    return write_table(clean, out, "clean_stints")


def get_useful_columns(raw: DataFrame) -> list[str]:
    """List all columns except bond, case-number, and empty or fully redacted non-standard ones."""
    return drop_redacted_columns(
        drop_columns_matching(raw), protected=c.STANDARD_COLUMNS
    ).columns


def map_clean_column_names(raw_columns: Sequence[str]) -> dict[str, str]:
    """Map input column names to output names, adding ``_raw`` to names reserved by cleaning."""
    renames = resolve_name_collisions(
        raw_columns, (*ADDED_COLUMNS, "total_num_stays", "next_stay_id")
    )
    return {name: renames.get(name, name) for name in raw_columns}


def clean_histories(
    raw: DataFrame,
    facilities: DataFrame | None = None,
    corrections: Corrections = NO_CORRECTIONS,
) -> Timelines:
    """Return clean stints with all columns of ``raw``, still grouped by person for downstream use.

    Joins facility details if ``facilities`` is given. Names follow ``map_clean_column_names``.
    """
    raw = raw.toDF(*map_clean_column_names(raw.columns).values())
    stints = apply_rules(build_raw_histories(raw), corrections).transform(
        details.unpack
    )
    stints = attributes.normalize_text_attributes(stints, corrections)
    if facilities is not None:
        facility_lookup = select_columns(facilities, c.FACILITY_TYPES)
        stints = stints.transform(lambda df: enrich(df, facility_lookup, [c.FACILITY]))
    existing = set(stints.schema.names)
    return stints.select(
        *(column(n) for n in (*raw.columns, *ADDED_COLUMNS) if n in existing)
    )


def build_raw_histories(raw: DataFrame, apart: Sequence[str] = ()) -> Timelines:
    """Validate the schema, drop rows without a person ID, pack details and group by person.

    ``apart`` lists additional grouping keys that split a person's rows into separate histories.
    """
    require_columns(raw, c.REQUIRED_COLUMNS)
    require_types(raw, _REQUIRED_TYPES)
    return Timelines.of(
        details.pack_details(raw.where(_has_person()), apart), c.PERSON, *apart
    )


def apply_rules(raw: Timelines, corrections: Corrections) -> Timelines:
    """Run the stages that implement rules 2 to 14, in order."""
    stints = screening.screen_stints(raw)
    stints = stays.number(stints, corrections)
    stints = stays.merge(stints, corrections)
    stints = sequencing.sequence_stints(
        stints, **attributes.stay_attribute_measures(stints)
    )
    return attributes.reconcile_attributes(stints, corrections)


def label_excluded_rows(
    raw: DataFrame, keep: Sequence[str], corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Label each raw row with the ``rule_number`` that excludes it, or null if none does.

    The columns in ``keep`` are passed through with their original values.
    """
    require_columns(raw, c.REQUIRED_COLUMNS)
    # The rules overwrite the leading columns, so copy the requested ones into the details struct.
    copies = {
        name: f"_supplied_{name}" for name in keep if name in details.LEADING_COLUMNS
    }
    histories = build_raw_histories(
        raw.withColumns({copy: F.col(name) for name, copy in copies.items()})
    )
    labeled = apply_rules(
        histories.recording_exclusions(RULE_NUMBER), corrections
    ).rows()
    originals = [
        details.get_packed_column(copies.get(name, name)).alias(name) for name in keep
    ]
    missing_person = raw.where(~_has_person()).select(
        *map(column, keep), F.lit(ExclusionRule.NO_PERSON)
    )
    return labeled.select(*originals, RULE_NUMBER).union(missing_person)


def _has_person() -> Column:
    return F.isnotnull(c.PERSON) & (F.col(c.PERSON) != "")
