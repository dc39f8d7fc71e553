"""Quality filtering: remove low-quality lines, then evaluate documents by the fraction removed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel.functions.names import column
from spanpanel.llm.batches import (
    mix64,
    split_words,
    expand_run_lengths,
    text_slices,
    window_hashes,
)
from spanpanel.llm.expressions import (
    SPACES,
    evaluate_once,
    split_lines,
    strip,
    text_or_empty,
)
from spanpanel.llm.frames import with_struct_fields

SYMBOLS = "#*$%&|<>"
RULE_NAMES = ("navigation", "boilerplate", "punctuation")

# Characters that separate the entries of menus and breadcrumb trails.
MENU_SEPARATOR = r"[|•·›→]| [>»/] "
# Menu and page control labels, matched against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Phrases found in legal footers, consent banners, prompts and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]|:$"""
_NOISE = f"[{SYMBOLS}]|[!?](?=[!?])|(?<=[!?])[!?]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks."""

    max_chars_per_menu_entry: int = 30
    max_boilerplate_chars: int = 200
    max_noise_share: float = 0.1
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def failed_rule(self, line: Column) -> Column:
        """Return the first of ``RULE_NAMES`` a trimmed line fails, or null if it is valid or blank.

        * Navigation: a known label, or three or more short entries between separators.
        * Boilerplate: a short line with a known phrase. The length limit exempts longer prose.
        * Punctuation: no sentence terminator, or a high ratio of symbols and sequences like "!!".
        """
        length = F.length(line)
        n_separators = F.regexp_count(line, F.lit(MENU_SEPARATOR))
        is_short = length <= self.max_boilerplate_chars
        lowercased = F.lower(line)
        is_label = is_short & F.btrim(lowercased, F.lit(" .!:…<>«»")).isin(
            *NAVIGATION_LABELS
        )
        is_menu = (n_separators >= 2) & (
            length <= (n_separators + 1) * self.max_chars_per_menu_entry
        )
        is_noisy = F.regexp_count(line, F.lit(_NOISE)) > length * self.max_noise_share
        return (
            F.when(line == "", F.lit(None))
            .when(is_label | is_menu, "navigation")
            .when(
                is_short & lowercased.rlike("|".join(BOILERPLATE_PHRASES)),
                "boilerplate",
            )
            .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add each document's cleaned text, quality metrics and ``kept`` flag.

    ``clean_text`` excludes lines that fail a rule. ``n_navigation_lines`` and similar columns count
    those lines, and ``lost_share`` is their fraction of all characters, excluding line breaks. The
    metrics from ``with_quality_metrics`` describe the original text, and ``base_failed`` flags it
    as too short or too repetitive. A document is kept unless ``base_failed`` is true or
    ``lost_share`` exceeds ``max_lost_share``. Values exactly at a threshold pass.

    Rows are evaluated independently, so IDs are ignored and duplicate rows get the same result. A
    null or empty text has an empty ``clean_text``, zero for every metric, and fails the length check.
    """
    evaluated = with_struct_fields(
        with_quality_metrics(docs, text), _clean_lines(text_or_empty(text), rules)
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return evaluated.withColumns({"base_failed": base_failed, "kept": is_kept})


def with_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add five quality metrics, all zero for a null text.

    They are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    in ``SYMBOLS``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the words covered by a trigram that occurs more than once.
    """

    @F.arrow_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    )
    def compute_batch_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_compute_metrics, text_slices(batches))

    return with_struct_fields(docs, compute_batch_metrics(column(text)))


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        failure = evaluate_once(strip(line), rules.failed_rule).alias("failure")
        return F.struct(
            line.alias("line"), F.length(line).cast("long").alias("chars"), failure
        )

    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines["chars"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    def summarize(lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return F.size(F.filter(lines, lambda line: line["failure"] == rule))

        valid_lines = F.filter(lines, lambda line: line["failure"].isNull())
        failed_lines = F.filter(lines, lambda line: line["failure"].isNotNull())
        return F.struct(
            F.array_join(valid_lines["line"], "\n").alias("clean_text"),
            *(count_failures(rule).alias(f"n_{rule}_lines") for rule in RULE_NAMES),
            (
                count_chars(failed_lines) / F.greatest(count_chars(lines), F.lit(1))
            ).alias("lost_share"),
        )

    return evaluate_once(F.transform(split_lines(text), evaluate_line), summarize)


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    words = split_words(texts)
    # Excluding UTF-8 continuation bytes leaves exactly one byte per code point.
    excluded_bytes = SPACES.encode() + bytes(range(0x80, 0xC0))
    lines_per_doc = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": [len(text.translate(None, excluded_bytes)) for text in encoded],
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS.encode())) for text in encoded
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": _count_repeated_ngram_words(
            words.hashes, words.counts, width=3
        ),
    }
    arrays = [pa.array(values, pa.int64()) for values in metrics.values()]
    return pa.StructArray.from_arrays(arrays, list(metrics))


def _count_repeated_ngram_words(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> np.ndarray:
    doc_indices, positions = expand_run_lengths(word_counts)
    starts = np.flatnonzero(positions + width <= word_counts[doc_indices])
    ngram_hashes = window_hashes(hashes, width)[starts] + mix64(
        doc_indices[starts].astype(np.uint64)
    )
    order = np.argsort(ngram_hashes)
    dup_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    dup_starts = starts[np.concatenate([order[dup_indices], order[dup_indices + 1]])]
    is_covered = np.zeros(len(hashes), dtype=bool)
    for offset in range(width):
        is_covered[dup_starts + offset] = True
    return np.bincount(doc_indices[is_covered], minlength=len(word_counts))
