"""Row-level validation of a raw extract before cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_of, floor_to_minute
from spanpanel.functions.text import blank_to_null
from spanpanel.operators.joins import lookup_join
from spanpanel.operators.schema import require_types, select_columns
from spanpanel.sources.tables import write_table


def validate_extract(
    raw_df: DataFrame, facilities_df: DataFrame, out: str
) -> DataFrame:
    """Split an extract into the ``valid_stints`` and ``quarantined_stints`` tables in ``out``.

    Returns row and distinct person counts per validation error, plus totals for all invalid rows
    (``any``) and all valid rows (``none``).
    """
    flagged_df = flag_validation_errors(raw_df, facilities_df)
    has_errors = F.size("faults") > 0
    invalid_df = write_table(flagged_df.where(has_errors), out, "quarantined_stints")
    valid_df = write_table(
        flagged_df.where(~has_errors).drop("faults"), out, "valid_stints"
    )

    errors_df = invalid_df.select(
        c.PERSON, F.explode(F.array_append("faults", "any")).alias("fault")
    )
    counts_df = (
        errors_df.union(valid_df.select(c.PERSON, F.lit("none")))
        .groupBy("fault")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(blank_to_null(c.PERSON)).alias("persons"),
        )
    )
    error_types_df = raw_df.sparkSession.tvf.explode(
        F.lit([*_build_validation_checks(), "any", "none"])
    )
    return error_types_df.toDF("fault").join(counts_df, "fault", "left").fillna(0)


def flag_validation_errors(raw_df: DataFrame, facilities_df: DataFrame) -> DataFrame:
    """Add a ``faults`` array column listing the checks that each row fails."""
    require_types(
        raw_df, {name: c.RAW_STINT_TYPES[name] for name in c.REQUIRED_COLUMNS}
    )
    facility_codes_df = select_columns(facilities_df, [c.FACILITY]).distinct()
    errors = F.array(
        *(
            F.when(condition, name)
            for name, condition in _build_validation_checks().items()
        )
    )
    flagged_df = lookup_join(
        raw_df, facility_codes_df.withColumn("_listed", F.lit(True)), [c.FACILITY]
    )
    flagged_df = flagged_df.withColumn("faults", F.array_compact(errors))
    return select_columns(flagged_df, [*raw_df.columns, "faults"])


def _build_validation_checks() -> dict[str, Column]:
    facility = blank_to_null(c.FACILITY)
    book_in, book_out, stay_start, stay_end = map(
        floor_to_minute, (c.BOOK_IN, c.BOOK_OUT, c.STAY_START, c.STAY_END)
    )
    return {
        "no_person": blank_to_null(c.PERSON).isNull(),
        "no_facility": facility.isNull(),
        "no_book_in": F.isnull(c.BOOK_IN),
        "no_stay_start": F.isnull(c.STAY_START),
        "unlisted_facility": facility.isNotNull() & F.isnull("_listed"),
        "zero_length": book_out == book_in,
        "negative_length": book_out < book_in,
        "before_stay": book_in < stay_start,
        "after_stay": book_out > stay_end,
        "end_date_mismatch": ~F.equal_null(c.STAY_END_DATE, date_of(c.STAY_END)),
    }
