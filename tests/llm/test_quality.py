"""Tests for quality rules on hand-written lines and for metrics against a reference implementation."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from spanpanel.llm.quality import QualityRules, evaluate_quality, with_quality_metrics
from spanpanel.llm.queries import quality_verdicts
from spanpanel.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    collect_checked_rows,
    random_sentence,
    split_words,
    add_clashing_columns,
)
from tests.support.compare import collect_sorted_tuples

LINES = {
    "A plain sentence.": None,
    "They said “stop.”": None,
    "A sentence ends here. And one is cut sh": None,
    "The list reads as follows:": None,
    "これは文です。": None,
    "The prices rose by 5% to $12 | a record in the long history of this small market.": None,
    "We read the privacy policy, "
    + "and then we read it again, " * 8
    + "to no avail.": None,
    "": None,
    "Home | News | About us.": "navigation",
    "Home > Shop > Shoes": "navigation",
    "Read more...": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Nobody.": "boilerplate",
    "a line that never ends": "punctuation",
    "see example.org for more": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_each_line_fails_the_expected_rule(spark):
    lines_df = documents(spark, enumerate(LINES))
    result_df = lines_df.select("text", QualityRules().failed_rule(F.col("text")))
    assert dict(collect_sorted_tuples(result_df)) == LINES


def test_metrics_match_reference_implementation(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A",
        "é🙂",
        "#<",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x00",
        "x" * 8,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(400)]
    metrics_df = with_quality_metrics(
        documents(spark, enumerate(texts)).coalesce(2)
    ).drop("text")
    assert collect_sorted_tuples(metrics_df) == [
        (n, *reference_metrics(text)) for n, text in enumerate(texts)
    ]


def test_evaluate_quality_handles_thresholds_and_edge_cases(spark):
    rng = Random(2)
    valid_text = " ".join(f"w{number:05}" for number in range(100)) + "."
    half_repeated = f"{valid_text[:175]}{valid_text[:175]}{valid_text[350:]}"
    cases = [
        (None, "", False),
        ("", "", False),
        (valid_text[350:], valid_text[350:], True),
        (valid_text[357:], valid_text[357:], False),
        (half_repeated, half_repeated, True),
        (half_repeated[:-8] + ".", half_repeated[:-8] + ".", False),
        (f"{'x' * 300}\n\n{valid_text}", f"\n{valid_text}", True),
        (f"{'x' * 300}\n\n{valid_text}", f"\n{valid_text}", True),
        (f"{'x' * 301}\n{valid_text}", valid_text, False),
        (
            long_text := "\n".join(random_sentence(rng, 6) for _ in range(20_000)),
            long_text,
            True,
        ),
    ]
    docs = documents(spark, [(None, case[0]) for case in cases]).coalesce(2)
    rows = collect_checked_rows(
        evaluate_quality(add_clashing_columns(docs, "kept", "n_words", "clean_text"))
    )
    assert [(row["text"], row["clean_text"], row["kept"]) for row in rows] == cases
    assert evaluate_quality(docs.limit(0)).count() == 0


def test_quality_verdicts_match_sample_corpus_labels(spark, sample):
    labelled_df = quality_verdicts(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    results = collect_sorted_tuples(
        labelled_df.where("NOT base_failed"), "kept", "quality"
    )
    assert (
        sum(predicted == label for predicted, label in results)
        > 0.99 * len(results)
        > 300
    )
