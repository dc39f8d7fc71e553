"""Test line deduplication against a brute-force search over all runs of consecutive lines."""

from random import Random

import pytest

from spanpanel.llm.line_dedup import delete_repeated_runs
from tests.llm.corpus import (
    documents,
    collect_checked_rows,
    random_sentence,
    split_words,
    add_clashing_columns,
)


def brute_force(texts, min_lines, min_words):
    seen, deleted_by_doc = set(), []
    for text in texts:
        lines = [
            (i, line.strip()) for i, line in enumerate(text.split("\n")) if line.strip()
        ]
        deleted_lines = set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[start:stop])
                meets_threshold = (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                )
                if meets_threshold and run in seen:
                    deleted_lines.update(range(lines[start][0], lines[stop - 1][0] + 1))
                seen.add(run)
        deleted_by_doc.append(sorted(deleted_lines))
    return deleted_by_doc


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 6), (5, 9)])
def test_removes_only_repeated_runs_that_meet_a_threshold(spark, min_lines, min_words):
    rng = Random(min_lines)
    pool = ["a", "b", " b\r", "c d", "e f g", "", "  ", "h i j k l m"]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(80)]
    result_df = delete_repeated_runs(
        documents(spark, enumerate(texts)), min_lines, min_words
    )
    rows = sorted(collect_checked_rows(result_df), key=lambda row: row["doc_id"])
    assert [row["deleted_lines"] for row in rows] == brute_force(
        texts, min_lines, min_words
    )
    for row, text in zip(rows, texts):
        retained_lines = [
            line
            for i, line in enumerate(text.split("\n"))
            if i not in row["deleted_lines"]
        ]
        assert row["text"] == "\n".join(retained_lines)


def test_handles_edge_cases_and_threshold_boundaries(spark, setting, only_jvm):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng, run = Random(1), "one\ntwo\nthree"
    at_threshold = random_sentence(rng, 50)
    below_threshold = random_sentence(rng, 49)
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    cases = [
        (None, f"{run}\nno id", "no id"),
        (
            1,
            f"{run}\n{below_threshold}\nmine\n{at_threshold}",
            f"{run}\n{below_threshold}\nmine\n{at_threshold}",
        ),
        (
            1,
            f"{run}\n{below_threshold}\nmine\n{at_threshold}",
            f"{run}\n{below_threshold}\nmine\n{at_threshold}",
        ),
        (
            2,
            f"{at_threshold}\n{below_threshold}\none\ntwo",
            f"{below_threshold}\none\ntwo",
        ),
        (2, "\none\n\ntwo\nthree\n\nend", "\n\nend"),
        (3, run, ""),
        (4, None, None),
        (5, "", ""),
        (6, long_text, long_text),
        (7, f"head\n{long_text}\ntail", "head\ntail"),
    ]
    docs_df = add_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "deleted_lines"
    )
    only_jvm.append(result_df := delete_repeated_runs(docs_df))
    actual = [(row["doc_id"], row["text"]) for row in collect_checked_rows(result_df)]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, text) for doc_id, _, text in cases), key=str
    )


def test_keeps_only_first_occurrence_of_frequent_short_line(spark, only_jvm):
    rows = [
        (n, f"Home\n Home\r\nown {n}" + "\nrarer\nrarer" * (n > 0)) for n in range(100)
    ]
    # Duplicate rows and repeats within a text must not raise the document count of "rarer" to 100.
    rows.append(rows[-1])
    only_jvm.append(result_df := delete_repeated_runs(documents(spark, rows)))
    actual = sorted(
        (row["doc_id"], row["text"], row["deleted_lines"])
        for row in collect_checked_rows(result_df)
    )
    expected_rest = [(n, f"own {n}\nrarer\nrarer", [0, 1]) for n, _ in rows[1:]]
    assert actual == [(0, "Home\nown 0", [1]), *expected_rest]


def test_handles_empty_input(spark):
    result_df = delete_repeated_runs(documents(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "text", "deleted_lines"],
        0,
    )
