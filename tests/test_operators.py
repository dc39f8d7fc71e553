"""Tests for schema handling, deduplication, joins and date ranges."""

import logging

import pytest
from pyspark.sql import functions as F

from spanpanel.operators import joins, schema
from spanpanel.operators.dedupe import dedupe_by_key
from spanpanel.operators.intervals import daily_counts, expand_days
from spanpanel.operators.schema import SchemaError
from spanpanel.sources.tables import write_table
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import plan_of
from tests.support.rows import at, day


def test_column_names_are_normalized_and_rename_rejects_missing_columns(spark):
    normalized_df = schema.normalize_names(
        spark.sql("SELECT 1 AS `Book In`, 2 AS `Code (MSC)`")
    )
    assert schema.rename_columns(normalized_df, {"code_(msc)": "code"}).columns == [
        "book_in",
        "code",
    ]
    with pytest.raises(SchemaError, match="book_out"):
        schema.rename_columns(normalized_df, {"book_out": "end"})


def test_union_harmonized_casts_multiple_dataframes_to_common_types(spark, caplog):
    dfs = {
        "one": spark.sql("SELECT DATE '2024-01-02' AS at, 1 AS amount, 7 AS code"),
        "two": spark.sql(
            "SELECT TIMESTAMP_NTZ '2024-03-10 02:30' at, 1.5D amount, 8 code"
        ),
        "three": spark.sql("SELECT '2024' AS at, 2L AS amount, 'x' AS code"),
    }
    with caplog.at_level(logging.WARNING):
        union_df = schema.union_harmonized(dfs)
    assert collect_sorted_tuples(union_df) == [
        ("one", at("01-02"), 1.0, "7"),
        ("three", None, 2.0, "x"),
        ("two", at("03-10 02:30"), 1.5, "8"),
    ]
    assert "Recast in two: code to string" in caplog.text


@pytest.mark.parametrize(
    ("other", "message"),
    [
        ("SELECT 1 AS b, 1 AS a", "order differ"),
        ("SELECT DATE '2024' AS a, 1 AS b", "Column a"),
    ],
)
def test_union_harmonized_rejects_incompatible_schemas(spark, other, message):
    with pytest.raises(SchemaError, match=message):
        schema.union_harmonized(
            {"one": spark.sql("SELECT 1 AS a, 1 AS b"), "two": spark.sql(other)}
        )


def test_deduplication_is_deterministic_and_limits_rows_before_shuffle(spark):
    rows = [
        ("k", None, {"a": 1}),
        ("k", 2, {"a": 2}),
        ("k", 2, {"a": 1}),
        (None, 5, None),
    ]
    deduped_df = dedupe_by_key(
        spark.createDataFrame(rows, "k string, v int, m map<string,int>"), ["k"]
    )
    assert collect_sorted_tuples(deduped_df) == [(None, 5, None), ("k", 2, [("a", 1)])]
    assert "Partial" in plan_of(deduped_df).split("Exchange")[1]


def test_enrich_broadcasts_only_small_lookup_tables(spark, setting, tmp_path):
    lookup_df = write_table(
        spark.range(3).withColumn("v", F.lit("new")), str(tmp_path), "table"
    )
    df = spark.range(2, 4).withColumn("v", F.lit("own"))
    assert "Broadcast" in plan_of(joins.enrich(df, lookup_df, ["id"]))
    setting("spark.sql.autoBroadcastJoinThreshold", 10)
    enriched_df = joins.enrich(df, lookup_df, ["id"])
    assert "Broadcast" not in plan_of(enriched_df)
    assert collect_sorted_tuples(enriched_df, "id", "v", "v_right") == [
        (2, "own", "new"),
        (3, "own", None),
    ]


def test_lookup_join_checks_aggregate_size_before_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", 10_000)
    df = spark.range(100_000).withColumn("key", F.col("id") % 3)
    counts_df = df.groupBy("key").count()
    assert "Broadcast" in plan_of(joins.lookup_join(df, counts_df, ["key"]))
    assert "Broadcast" not in plan_of(
        joins.lookup_join(df, df.groupBy("id").count(), ["id"])
    )


def test_null_keys_are_never_excluded(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    exclusions_df = df.where("k IS DISTINCT FROM 'b'")
    assert collect_sorted_tuples(joins.exclude_groups(df, exclusions_df, ["k"])) == [
        (None,),
        ("b",),
    ]


@pytest.fixture
def ranges(spark):
    bounds = [
        ("02-28", "03-01"),
        ("03-01", "03-01"),
        ("03-03", "03-03"),
        ("03-09", "03-08"),
    ]
    rows = [(day(start), day(end)) for start, end in bounds]
    return spark.createDataFrame(rows, "first date, last date")


def test_expand_days_drops_empty_ranges_unless_keep_empty(ranges):
    assert expand_days(ranges, "first", "last", "day", "n").count() == 5
    rows = collect_sorted_tuples(
        expand_days(ranges, "first", "last", "day", "n", keep_empty=True), "day", "n"
    )
    assert rows[:3] == [(None, 0), (day("02-28"), 1), (day("02-29"), 2)]


def test_daily_counts_zero_fills_missing_dates(ranges):
    counts = collect_sorted_tuples(
        daily_counts(ranges, [], {"n": ("first", "last")}, "day")
    )
    assert counts[0][0] == day("02-28")
    assert [count for _, count in counts] == [1, 1, 2, 0, 1]
