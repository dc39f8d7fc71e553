"""Test byte-pair encoding for parity with tiktoken and lossless round trips."""

import hashlib
import os
import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spanpanel.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    TextEditor,
    TextEncoder,
    read_ranks,
)
from spanpanel.llm.bpe_prefixes import PrefixTable, Vocabulary
from spanpanel.llm.queries import token_round_trip
from tests.llm.corpus import (
    documents,
    collect_checked_rows,
    random_sentence,
    add_clashing_columns,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import load

BYTES = [bytes([value]) for value in range(256)]
FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ing",
    " ",
    "\n",
    "'s",
    "=",
    "-",
    "0",
    "é",
    "語",
    "🙂",
    "\xa0",
    "\x1c",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


def reference_encoder(tokens, pattern=SPLIT_PATTERN):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    """Return a vocabulary and its tiktoken encoders, with and without pre-tokenization."""
    tokens = read_ranks(Path(os.environ["TOKENIZER_DIR"], request.param))
    return (
        Vocabulary(tokens),
        reference_encoder(tokens),
        reference_encoder(tokens, r"(?s).+"),
    )


@HYPOTHESIS_SETTINGS
@given(text=TEXTS | st.text())
def test_encoding_matches_tiktoken(encoders, text):
    vocabulary, encode, _ = encoders
    assert TextEncoder(vocabulary).encode(pa.array([text])).to_pylist() == [
        encode(text)
    ]


@HYPOTHESIS_SETTINGS
@given(start=TEXTS, more=TEXTS)
def test_append_matches_tiktoken_and_preserves_prefix_encodings(encoders, start, more):
    vocabulary, _, encode_unsplit = encoders
    table = PrefixTable(vocabulary)
    table.append(start.encode())
    table.append(more.encode())
    assert table.tokens() == encode_unsplit(start + more)
    assert table.tokens(len(start.encode())) == encode_unsplit(start)


def test_replace_matches_tiktoken_and_recomputes_only_near_the_edit(encoders):
    vocabulary, _, encode_unsplit = encoders
    rng, table = Random(2), PrefixTable(vocabulary)
    table.append("".join(rng.choices("etaoin sh", k=5000)).encode())
    for _ in range(50):
        start = rng.randrange(len(table.data))
        replacement = "".join(rng.choices("etaoin", k=rng.randint(0, 5))).encode()
        assert table.replace(start, start + rng.randint(0, 5), replacement) < 30
        assert table.tokens() == encode_unsplit(table.data.decode())


@pytest.fixture(scope="module", params=[SPLIT_PATTERN, r"(?s).{1,7}"])
def editors(request):
    """Return a ``TextEditor`` and a tiktoken encoder with the same split pattern."""
    tokens = read_ranks()
    return TextEditor(tokens, request.param), reference_encoder(tokens, request.param)


@HYPOTHESIS_SETTINGS
@given(head=TEXTS, old=TEXTS, new=TEXTS, tail=TEXTS)
def test_incremental_edit_matches_full_reencoding(editors, head, old, new, tail):
    editor, encode = editors
    edited_ids = editor.replace(
        encode(head + old + tail), len(head), len(head + old), new
    )
    assert edited_ids.tolist() == encode(head + new + tail)


def test_reencodes_only_edited_words(monkeypatch):
    tokens = read_ranks()
    encoded_texts = []
    original_packed_ids = TextEncoder.packed_ids

    def spy_packed_ids(encoder, text):
        encoded_texts.append(text)
        return original_packed_ids(encoder, text)

    monkeypatch.setattr(TextEncoder, "packed_ids", spy_packed_ids)
    TextEditor(tokens).replace(
        reference_encoder(tokens)("word " * 10_000), 5001, 5002, "ei"
    )
    assert encoded_texts == [" weird"]


def test_append_and_replace_handle_edge_cases(spark):
    long_text = "some words " * 20_000
    cases = [
        (None, None, None, None, ""),
        (None, 3, 9, "new", "new"),
        ("token", None, None, "izer", "tokenizer"),
        ("token", None, None, "izer", "tokenizer"),
        ("a 🙂 b", 2, 3, None, "a  b"),
        ("one two", -4, 99, "all", "all"),
        ("one two", 3, 1, "'s", "one's two"),
        (long_text, 5, 10, "thing", "some thing" + long_text[10:]),
    ]
    tokens = read_ranks()
    codec = BytePairCodec(spark, tokens)
    encode = reference_encoder(tokens)
    edits_df = spark.createDataFrame(
        [(text and encode(text), *edit) for text, *edit, _ in cases],
        "ids array<int>, start int, stop long, new string",
    )
    output_columns = {
        "edited": codec.replace("ids", "start", "stop", "new"),
        "longer": codec.append("ids", "new"),
    }
    rows = collect_checked_rows(
        add_clashing_columns(edits_df.coalesce(1)).withColumns(output_columns)
    )
    for row, (text, _, _, new_text, edited_text) in zip(rows, cases, strict=True):
        assert row["edited"] == encode(edited_text)
        assert row["longer"] == encode((text or "") + (new_text or ""))
    assert collect_checked_rows(edits_df.limit(0).withColumns(output_columns)) == []


def test_equal_ranks_merge_from_the_left():
    table = PrefixTable(Vocabulary([*BYTES, b"aa"]))
    table.append(b"aaaaa")
    assert table.tokens() == [256, 256, ord("a")]


def test_vocabulary_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="Rank 256"):
        Vocabulary([*BYTES, b"abc"])


def test_round_trip_handles_edge_cases(spark):
    texts = [None, "", "same", "same", "<|endoftext|>", " \n\n  x  ", "\x00é🙂"]
    texts += ["ab" * 15_000, random_sentence(Random(3), 2000) * 50]
    tokens = read_ranks()
    codec = BytePairCodec(spark, tokens)
    encode = reference_encoder(tokens)

    def round_trip(docs_df):
        encoded_df = add_clashing_columns(docs_df).withColumn(
            "ids", codec.encode("text")
        )
        return collect_checked_rows(
            encoded_df.withColumn("decoded", codec.decode("ids"))
        )

    rows = round_trip(documents(spark, [(None, text) for text in texts]).coalesce(2))
    assert [row["ids"] for row in rows] == [encode(text or "") for text in texts]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert round_trip(documents(spark, [])) == []
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
    assert collect_sorted_tuples(null_ids_df.select(codec.decode("ids"))) == [(b"",)]


def test_round_trip_query_on_sample_corpus(spark, sample):
    encode = reference_encoder(read_ranks())
    expected = []
    for row in load(sample, "documents").to_pylist():
        ids = encode(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(token_round_trip(spark, sample)) == expected
