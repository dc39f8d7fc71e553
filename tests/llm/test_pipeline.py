"""Test the corpus pipeline stages. A made-up word stands in for toxic content."""

from collections import Counter
from functools import partial
from random import Random

import pyarrow as pa
import pytest

import corpus_pipeline
from spanpanel.llm.bpe import BytePairCodec, read_ranks
from spanpanel.sources.checkpoints import checkpoint
from spanpanel.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    collect_checked_rows,
    random_sentence,
    add_clashing_columns,
)
from tests.support.plans import plan_of
from tests.support.rows import add_file, make_arrow_table

TYPES = {"doc_id": "bigint", "text": "string", "source": "string", "n_chars": "bigint"}
RESULT_NAMES = ("_extra_4", "is_toxic", "deleted_lines", "size", "repeats", "target")
PASSAGE, OWN, NEAR, LONG = (
    random_sentence(Random(-n), n) for n in (60, 20, 40, 30_000)
)
EDGE_CASE_DOCS = [
    (200, PASSAGE, "a"),
    (201, f"{OWN}\n{PASSAGE}", "a"),
    (202, PASSAGE, "b"),
    (203, NEAR, None),
    (203, NEAR, None),
    (204, f"{NEAR} More.", "b"),
    (205, None, "a"),
    (206, "", "b"),
    (207, LONG, "b"),
    (None, "Nobody numbered this.", "a"),
]


def write_tables(data_dir, docs, labels):
    rows = [dict(zip(TYPES, (*doc, len(doc[1]) if doc[1] else None))) for doc in docs]
    add_file(data_dir, "documents", make_arrow_table(rows, TYPES))
    label_types = dict.fromkeys(["doc_id", "quality", "toxic"], "bigint")
    add_file(data_dir, "labels", make_arrow_table(labels, label_types))
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return each stage's output rows for 200 labelled documents plus ``EDGE_CASE_DOCS``."""
    rng = Random(1)
    docs = [
        (n, random_sentence(rng, 30) + " zorklish" * (n % 4 == 0), "ab"[n % 2])
        for n in range(200)
    ]
    labels = [{"doc_id": n, "quality": 1, "toxic": int(n % 4 == 0)} for n in range(200)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("corpus"), docs + EDGE_CASE_DOCS, labels
    )
    input_df = current_df = add_clashing_columns(
        read_table(spark, data_dir, "documents"), *RESULT_NAMES
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == input_df.dtypes
        current_df = checkpoint(stage(spark, current_df, data_dir))
        rows_by_stage[name] = collect_checked_rows(current_df)
        assert all(
            row[column] == column
            for row in rows_by_stage[name]
            for column in RESULT_NAMES
        )
    return rows_by_stage


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_removes_toxic_documents(results):
    non_toxic_ids = [n for n in range(200) if n % 4] + [
        doc_id for doc_id, *_ in EDGE_CASE_DOCS
    ]
    assert ids(results["toxicity"]) == Counter(non_toxic_ids)


def test_removes_repeated_passages_and_drops_emptied_documents(results):
    assert ids(results["toxicity"]) - ids(results["line_dedup"]) == Counter([202])
    texts = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in results["line_dedup"]
    }
    assert (texts[200][0], texts[201], texts[205]) == (
        PASSAGE,
        (OWN, len(OWN)),
        (None, None),
    )


def test_keeps_one_document_per_near_duplicate_cluster(results):
    assert ids(results["line_dedup"]) - ids(results["near_duplicates"]) == Counter(
        [203, 204]
    )


def test_source_mixing_upsamples_word_count_by_50_percent(results):
    words_before, words_after = (
        sum(len((row["text"] or "").split()) for row in results[name])
        for name in ("near_duplicates", "source_mixing")
    )
    counts = ids(results["source_mixing"])
    assert set(counts.values()) == {1, 2} and not counts.keys() & {205, 206}
    assert (
        words_before < words_after
        and abs(words_after - 1.5 * words_before) < len(LONG.split()) / 2
    )


def test_token_ids_decode_to_source_mixing_output(results):
    tokens = read_ranks()
    decoded = Counter(
        (
            row["doc_id"],
            b"".join(tokens[token_id] for token_id in row["token_ids"]).decode(),
        )
        for row in results["byte_pair_encoding"]
    )
    assert decoded == Counter(
        (row["doc_id"], row["text"]) for row in results["source_mixing"]
    )


def test_every_encoded_document_round_trips(results):
    assert {row["round_trips"] for row in results["byte_pair_encoding"]} == {True}


def test_flags_round_trip_mismatches(spark, tmp_path, monkeypatch):
    # Force a mismatch with a split pattern that drops uppercase letters.
    monkeypatch.setattr(
        corpus_pipeline, "BytePairCodec", partial(BytePairCodec, pattern="[^A-Z]+")
    )
    docs_df = documents(spark, enumerate([None, "", "größe 漢字 🙂\r\n", "Capital"]))
    rows = collect_checked_rows(
        corpus_pipeline.encode_tokens(spark, docs_df, str(tmp_path))
    )
    flags = {row["doc_id"]: row["round_trips"] for row in rows}
    assert flags == {0: True, 1: True, 2: True, 3: False}


def test_encoding_and_decoding_share_one_python_worker(spark, tmp_path):
    encoded_df = corpus_pipeline.encode_tokens(
        spark, documents(spark, [(1, OWN)]), str(tmp_path)
    )
    assert plan_of(encoded_df).count("ArrowEvalPython") == 1


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    encoded = corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).toArrow()
    assert (
        encoded.num_rows == 0
        and encoded.schema.field("token_ids").type.value_type == pa.int32()
    )
