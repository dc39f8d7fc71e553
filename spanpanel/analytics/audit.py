"""Audit reports on records dropped or changed by cleaning and panel construction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_of
from spanpanel.functions.names import column
from spanpanel.functions.text import blank_to_null, or_missing
from spanpanel.operators.intervals import daily_counts, count_days_inclusive
from spanpanel.operators.measures import next_value
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.cleaning.job import RULE_NUMBER
from spanpanel.plans.cleaning.rules import ExclusionRule
from spanpanel.plans.panel import Period, assign_days
from spanpanel.sources.checkpoints import checkpoint
from spanpanel.sources.tables import write_table

# Sentinel rule number, one past the last rule, for rows that pass every exclusion rule.
_PASSED_ALL_RULES = len(ExclusionRule) + 1


def exclusion_audit(flagged_df: DataFrame, output_dir: str) -> DataFrame:
    """Count excluded rows per person and rule, and flag whether the person has any rows left.

    Also writes the excluded rows to the ``excluded_stints`` table in ``output_dir``.
    """
    is_removed = F.isnotnull(RULE_NUMBER)
    removed_row = F.when(is_removed, F.struct(*map(column, flagged_df.columns)))
    flagged_df = checkpoint(
        flagged_df.select(c.PERSON, RULE_NUMBER, removed_row.alias("row"))
    )
    write_table(
        flagged_df.where(is_removed).select("row.*"), output_dir, "excluded_stints"
    )
    return (
        _counts_by_person_and_rule(flagged_df)
        .where(F.col(RULE_NUMBER) < _PASSED_ALL_RULES)
        .select(
            c.PERSON,
            RULE_NUMBER,
            "rows_removed",
            (F.col("furthest_rule") == _PASSED_ALL_RULES).alias("person_kept"),
        )
    )


def cleaning_attrition(flagged_df: DataFrame) -> DataFrame:
    """Report each rule's input and output row counts, and the rows and persons it removes."""
    all_rules = flagged_df.sparkSession.range(1, _PASSED_ALL_RULES + 1, numPartitions=1)
    is_furthest_rule = F.col(RULE_NUMBER) == F.col("furthest_rule")
    rule_counts = (
        _counts_by_person_and_rule(flagged_df)
        .groupBy(RULE_NUMBER)
        .agg(
            F.sum("rows_removed").alias("rows_removed"),
            F.count(c.PERSON).alias("persons_affected"),
            F.count(F.when(is_furthest_rule, F.col(c.PERSON))).alias("persons_lost"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per rule.
    rows_in = F.sum("rows_removed").over(Window.orderBy(F.desc(RULE_NUMBER)))
    return (
        all_rules.select(F.col("id").cast("int").alias(RULE_NUMBER))
        .join(rule_counts, RULE_NUMBER, "left")
        .fillna(0)
        .select(
            RULE_NUMBER,
            rows_in.alias("rows_in"),
            "rows_removed",
            (rows_in - F.col("rows_removed")).alias("rows_out"),
            "persons_affected",
            "persons_lost",
        )
        .where(F.col(RULE_NUMBER) < _PASSED_ALL_RULES)
    )


def _counts_by_person_and_rule(flagged_df: DataFrame) -> DataFrame:
    """Count rows per person and rule, and add the highest rule number each person's rows reach."""
    rule_number = F.coalesce(RULE_NUMBER, F.lit(_PASSED_ALL_RULES))
    return (
        flagged_df.groupBy(
            blank_to_null(c.PERSON).alias(c.PERSON), rule_number.alias(RULE_NUMBER)
        )
        .agg(F.count("*").alias("rows_removed"))
        .withColumn(
            "furthest_rule", F.max(RULE_NUMBER).over(Window.partitionBy(c.PERSON))
        )
    )


def exclusion_bias(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Compute person retention after cleaning by gender, ethnicity, citizenship and stay count.

    Each person is grouped by their most frequent raw value, with ties broken by the smallest value.
    """
    dimensions = {
        name: blank_to_null(name)
        for name in ("gender", "ethnicity", "citizenship_country")
    }
    dimensions["stays"] = date_of(c.STAY_START).cast("string")
    frequency_sort_key = F.struct(-F.col("count"), "value")
    person_attributes = (
        raw_df.where(F.col(c.PERSON) != "")
        .withColumns(dimensions)
        .unpivot(c.PERSON, list(dimensions), "dimension", "value")
        .groupBy(c.PERSON, "dimension", "value")
        .count()
        .groupBy(c.PERSON, "dimension")
        .agg(
            F.min(F.when(F.isnotnull("value"), frequency_sort_key))["value"].alias(
                "usual"
            ),
            F.count("value").alias("values"),
        )
    )
    group_value = (
        F.when(F.col("dimension") != "stays", or_missing("usual"))
        .when(F.col("values") >= 3, "3+")
        .otherwise(F.col("values").cast("string"))
    )
    retained_persons = (
        clean_df.select(c.PERSON).distinct().withColumn("kept", F.lit(True))
    )
    return (
        person_attributes.join(retained_persons, c.PERSON, "left")
        .groupBy("dimension", group_value.alias("group_value"))
        .agg(F.count("*").alias("persons"), F.count("kept").alias("persons_kept"))
        .withColumn("kept_share", F.col("persons_kept") / F.col("persons"))
    )


def correction_differences(default_df: DataFrame, corrected_df: DataFrame) -> DataFrame:
    """Diff two clean tables, returning stints that are missing from one or whose values differ."""
    join_keys = [c.STINT_ID, c.PERSON]
    value_cols = sorted(set(default_df.columns) - set(join_keys))
    value_struct = F.struct(*map(column, value_cols))
    old, new = F.col("old"), F.col("new")
    changed_cols = F.concat_ws(
        ",", *(F.when(~F.equal_null(old[name], new[name]), name) for name in value_cols)
    )
    change_type = (
        F.when(new.isNull(), "only_default")
        .when(old.isNull(), "only_corrected")
        .otherwise("changed")
    )
    return (
        default_df.select(*join_keys, value_struct.alias("old"))
        .join(
            corrected_df.select(*join_keys, value_struct.alias("new")),
            join_keys,
            "full",
        )
        .where(~F.equal_null(old, new))
        .select(
            *join_keys,
            change_type.alias("difference"),
            F.when(change_type == "changed", changed_cols).alias("changed_columns"),
        )
    )


def panel_day_gaps(ranges: Timelines) -> DataFrame:
    """Find date gaps within each stay that none of its day ``ranges`` covers."""
    ranges_with_next = ranges.scan(
        {"_resumes": next_value(c.FIRST_DAY), "facility_after": next_value(c.FACILITY)},
        within=[c.STAY_ID],
        order=c.STINT_ORDER,
    )
    gap_start = F.date_add(c.LAST_DAY, 1)
    gap_end = F.date_sub("_resumes", 1)
    return (
        ranges_with_next.rows()
        .where(gap_start <= gap_end)
        .select(
            c.STAY_ID,
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            count_days_inclusive(gap_start, gap_end).alias("gap_days"),
            c.PERSON,
            F.col(c.FACILITY).alias("facility_before"),
            "facility_after",
        )
    )


def stints_missing_from_panel(stints: Timelines, period: Period) -> DataFrame:
    """Count clean stints with no days assigned in ``period``, by facility and reason."""
    missing_reason = (
        F.when(F.isnull(c.BOOK_OUT), "open")
        .when(F.col(c.BOOK_OUT) < F.col(c.BOOK_IN), "negative")
        .when(F.col(c.BOOK_OUT_DATE) == F.col(c.BOOK_IN_DATE), "same_day")
        .otherwise("other")
    )
    in_panel = F.col(c.FIRST_DAY) <= F.col(c.LAST_DAY)
    return (
        assign_days(stints, period)
        .rows()
        .withColumn("kind", F.when(in_panel, None).otherwise(missing_reason))
        .groupBy(c.FACILITY)
        .agg(
            F.count("*").alias("stints"),
            F.count("kind").alias("missing"),
            *(
                F.count_if(F.col("kind") == reason).alias(f"missing_{reason}")
                for reason in ("open", "negative", "same_day", "other")
            ),
        )
        .withColumn("missing_share", F.col("missing") / F.col("stints"))
    )


def double_counted_days(ranges: DataFrame) -> DataFrame:
    """Find person-days that the panel double-counts because their day ``ranges`` overlap."""
    overlapping_ranges = ranges.where(F.col("shares_days"))
    person_days = daily_counts(
        overlapping_ranges, [c.PERSON], {"panel_rows": (c.FIRST_DAY, c.LAST_DAY)}, c.DAY
    )
    return person_days.where(F.col("panel_rows") > 1)
