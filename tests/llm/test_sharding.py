"""Tests for shard balance, group co-location and contiguous row numbering."""

import zlib
from collections import defaultdict
from random import Random

import pandas as pd
import pytest

from spanpanel.llm.queries import shard_assignments
from spanpanel.llm.sharding import assign_shards, with_shard_metrics, write_shards
from tests.llm.corpus import documents, collect_checked_rows, add_clashing_columns
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import load


def make_shard_input(spark, rows):
    pdf = pd.DataFrame(rows, columns=["text_group", "size", "n_tokens"])
    return spark.createDataFrame(pdf.rename_axis("doc_id").reset_index())


def collect_shard_assignments(sharded_df):
    rows = pd.DataFrame(collect_checked_rows(sharded_df))
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    return rows


def relative_skew(totals):
    return (totals.max() - totals.min()) / totals.mean()


def test_assigns_each_group_to_shard_with_highest_dot_product(spark):
    """The first group's shard has more free bytes but lacks token capacity for the third group."""
    rows = [(0, 10, 100), (1, 45, 15), (2, 10, 75), (3, 45, 10)]
    sharded_df = assign_shards(make_shard_input(spark, rows), 2)
    assert collect_sorted_tuples(sharded_df, "doc_id", "shard") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_balances_bytes_tokens_and_rows_regardless_of_partitioning(spark):
    rng = Random(1)
    groups = [
        (n, int(rng.lognormvariate(7, 1)), rng.randint(1, 500)) for n in range(6000)
    ]
    docs = make_shard_input(spark, groups + groups[:300] + [groups[0]] * 100)
    rows = collect_shard_assignments(assign_shards(docs, 8))
    totals = rows.groupby("shard").agg(
        {"size": "sum", "n_tokens": "sum", "doc_id": "count"}
    )
    assert len(totals) == 8 and relative_skew(totals).max() < 0.03
    assert rows.groupby("text_group")["shard"].nunique().max() == 1
    repartitioned_rows = collect_sorted_tuples(
        assign_shards(docs.repartition(3), 8), "doc_id", "shard", "slot"
    )
    assert repartitioned_rows == sorted(
        zip(rows["doc_id"], rows["shard"], rows["slot"])
    )


@pytest.mark.parametrize(("size", "shards_taken"), [(1000, 6), (8, 1)])
def test_balances_bytes_with_skewed_group(spark, size, shards_taken):
    rng = Random(2)
    other_rows = [
        (n, doc_size := rng.randint(100, 2000), doc_size // 6) for n in range(1, 4001)
    ]
    rows = collect_shard_assignments(
        assign_shards(
            make_shard_input(spark, [(0, size, size // 10)] * 2000 + other_rows), 6
        )
    )
    assert relative_skew(rows.groupby("shard")["size"].sum()) < 0.02
    assert rows[rows["text_group"] == 0]["shard"].nunique() == shards_taken


def test_edge_case_rows_are_written_exactly_once(spark, tmp_path):
    long_text = "z " * 100_000
    input_rows = [
        (None, None),
        (None, None),
        (1, ""),
        (2, "é x"),
        (2, "é x"),
        (2, "y"),
        (3, long_text),
    ]
    sharded_df = assign_shards(
        with_shard_metrics(
            add_clashing_columns(documents(spark, input_rows), "shard", "slot")
        ),
        10,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(collect_shard_assignments(written_df)["size"]) == [
        8,
        8,
        8,
        9,
        12,
        12,
        200_008,
    ]
    assert collect_sorted_tuples(written_df, "doc_id", "text") == collect_sorted_tuples(
        documents(spark, input_rows)
    )


def test_handles_null_metrics_and_empty_input(spark):
    null_metrics = "CAST(NULL AS long) AS size", "CAST(NULL AS long) AS n_tokens"
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "CAST(NULL AS string) AS text_group", *null_metrics
    )
    assert collect_sorted_tuples(assign_shards(docs, 2), "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]
    assert assign_shards(docs.limit(0), 2).count() == 0


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, sample):
    rows = collect_shard_assignments(shard_assignments(spark, sample)).set_index(
        "doc_id"
    )
    shards_by_text = defaultdict(set)
    for doc in load(sample, "documents").to_pylist():
        row = rows.loc[doc["doc_id"]]
        text_bytes = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        shards_by_text[text_bytes].add(row["shard"])
    assert max(map(len, shards_by_text.values())) == 1
    sizes = rows.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24)) and relative_skew(sizes) < 0.05
