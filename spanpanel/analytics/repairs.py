"""Reports on the values that cleaning modifies in retained stints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.corrections import NO_CORRECTIONS, Corrections
from spanpanel.functions.clock import date_of
from spanpanel.operators.schema import normalize_value
from spanpanel.plans.cleaning.job import clean_histories

# Columns that cleaning normalizes or imputes from the person's other rows.
REPAIRED_COLUMNS = (
    c.BOOK_OUT,
    c.STAY_START,
    c.STAY_END,
    c.STAY_END_DATE,
    c.STINT_REASON,
    c.STAY_REASON,
    "ethnicity",
    "gender",
    "marital_status",
    "final_charge",
    "religion",
    c.FINAL_ORDER,
)


def cleaning_repairs(
    raw: DataFrame, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Count unchanged, filled, erased and replaced values per repaired column of the clean stints.

    The final order counts as unchanged when the boolean flag matches the raw ``YES`` or ``NO``.
    """
    change_cols = []
    for name in REPAIRED_COLUMNS:
        before = F.col("recorded")[name]
        after = F.col(name)
        if name == c.FINAL_ORDER:
            after = F.when(after, "YES").otherwise("NO")
        change = (
            F.when(before.eqNullSafe(after), "unchanged")
            .when(before.isNull(), "filled")
            .when(after.isNull(), "erased")
            .otherwise("replaced")
        )
        change_cols.append(change.alias(name))
    change_types = ("unchanged", "filled", "erased", "replaced")
    return (
        clean_histories(with_recorded_values(raw), corrections=corrections)
        .rows()
        .select(*change_cols)
        .unpivot([], list(REPAIRED_COLUMNS), "column_name", "change")
        .groupBy("column_name")
        .agg(
            *(
                F.count_if(F.col("change") == label).alias(label)
                for label in change_types
            )
        )
    )


def merged_stay_gaps(
    raw: DataFrame, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Return each merged stay with the gap in days between its two source stays.

    Stays are merged regardless of the gap, which then counts towards the length of stay.
    The gap is zero if the second stay starts on the day the first ends or on the next day.
    """
    gap_days = F.datediff("resumed_on", "transferred_on") - 1
    recorded_start = date_of(F.col("recorded")[c.STAY_START])
    return (
        clean_histories(with_recorded_values(raw), corrections=corrections)
        .rows()
        .groupBy(c.STAY_ID, c.PERSON, c.STAY_START_DATE)
        .agg(
            F.min_by(F.col("recorded")[c.STAY_END_DATE], recorded_start).alias(
                "transferred_on"
            ),
            F.max(recorded_start).alias("resumed_on"),
        )
        .where(F.col("resumed_on") > F.col(c.STAY_START_DATE))
        .withColumn("gap_days", F.when(gap_days < 0, 0).otherwise(gap_days))
    )


def with_recorded_values(raw: DataFrame) -> DataFrame:
    """Snapshot the repaired columns in a ``recorded`` struct that cleaning leaves unchanged."""
    values = (
        normalize_value(F.col(n), raw.schema[n].dataType).alias(n)
        for n in REPAIRED_COLUMNS
    )
    return raw.withColumn("recorded", F.struct(*values))
