"""Deduplicate runs of lines across the corpus using winnowing.

A run is *significant* once it has ``min_lines`` lines or ``min_words`` words. Each line starts a
window covering the shortest significant run from that line, and the window's minimum line hash is
its fingerprint (Schleimer, Wilkerson and Aiken, 2003). Every significant run contains a full
window, so all its copies select the same line and no duplicate is missed.

Only positions with a duplicate fingerprint are extended, by up to ``min_lines - 1`` lines in each
direction. Longer runs are unions of these short ones. Identical extensions are then grouped rather
than compared pairwise, so a passage with a million copies produces a million rows. Everything runs
in the JVM.

Headers and footers are often shorter than a window, so each line's document frequency is also
counted. A line that occurs in at least ``min_documents`` documents is a significant run by itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel.functions.names import column
from spanpanel.llm.expressions import SPACE_RUN, evaluate_once, split_lines, strip
from spanpanel.llm.frames import join_lookup, document_key
from spanpanel.operators.joins import lookup_join
from spanpanel.sources.checkpoints import checkpoint, checkpoint_scope


def delete_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    min_documents: int = 100,
) -> DataFrame:
    """Remove significant runs of lines from ``text`` when an identical run starts earlier.

    Earlier means at a lower line number in the same document, or in a document with a smaller ID.
    Every row is returned, with the zero-based numbers of its ``deleted_lines``. The first
    occurrence of a line is always kept. Lines are trimmed and compared by 64-bit hash. Blank lines
    neither count toward nor interrupt a run, and are removed only inside a deleted run.

    Null and empty texts are unchanged, and a text with all lines removed becomes empty. Null IDs
    sort last, and different texts with the same ID are ordered by hash. Rows with the same ID and
    text count as one document: they get the same result and are not deduplicated against each other.
    """
    if min(min_lines, min_words, min_documents) < 1:
        raise ValueError("min_lines, min_words and min_documents must be at least 1.")
    winnowing = _Winnowing(min_lines, min_words)
    key = document_key(doc_id, text)
    with checkpoint_scope(docs.sparkSession) as keep:
        doc_lines = checkpoint(
            docs.select(key.alias("key"), winnowing.outline(text).alias("lines"))
        )
        common_lines = _common_lines(doc_lines, min_documents)
        runs = checkpoint(
            _extend_matches(doc_lines, winnowing).unionByName(common_lines)
        )
        deletions = keep(_duplicate_lines(runs))

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        deleted = lookup_row["deleted"]
        return {
            text: F.when(deleted.isNull(), column(text)).otherwise(
                _remove_lines(text, deleted)
            ),
            "deleted_lines": F.coalesce(deleted, F.array().cast("array<int>")),
        }

    # The deletions grow with the corpus, so they are never broadcast. They are much smaller than
    # the texts in each partition, so use a shuffle hash join to avoid sorting the texts.
    return join_lookup(docs, key, deletions.hint("shuffle_hash"), build_output_columns)


@dataclass(frozen=True)
class _Winnowing:
    """Winnowing expressions over a document's line metadata (``number``, ``hash``, ``words``)."""

    min_lines: int
    min_words: int

    def outline(self, text: str) -> Column:
        """Return metadata for each non-blank line, with word counts capped at ``min_words``."""

        def build_line_metadata(line: Column, number: Column) -> Column:
            n_words = F.size(F.split(line, SPACE_RUN, self.min_words)).alias("words")
            entry = F.struct(
                number.alias("number"), F.xxhash64(line).alias("hash"), n_words
            )
            return F.when(line != "", entry)

        return F.array_compact(
            F.transform(F.transform(split_lines(text), strip), build_line_metadata)
        )

    def fingerprint_positions(self, lines: Column) -> Column:
        """Return the distinct positions of the windows' minimum hashes, leftmost on a tie."""

        def find_min_hash_position(_: Column, start: Column) -> Column:
            candidates = []
            for length in range(1, self.min_lines + 1):
                window = _line_window(lines, start, length)
                hashes = F.array(*(line["hash"] for line in window))
                position = (
                    start
                    + F.array_position(hashes, F.array_min(hashes)).cast("int")
                    - 1
                )
                candidates.append(F.when(self._is_significant(window), position))
            return F.coalesce(*candidates)

        return F.array_distinct(
            F.array_compact(F.transform(lines, find_min_hash_position))
        )

    def extensions(self, lines: Column, positions: Column) -> Column:
        """Return the short significant runs that start at or just before any of ``positions``."""
        # Allow at least two lines so that blank lines inside a duplicate run are covered.
        max_length = max(self.min_lines, 2)

        def get_start_positions(position: Column) -> Column:
            return F.sequence(position - max_length + 1, position)

        def build_runs(start: Column) -> Column:
            runs = []
            for run in (
                _line_window(lines, start, length)
                for length in range(1, max_length + 1)
            ):
                run_struct = F.struct(
                    F.xxhash64(*(line["hash"] for line in run)).alias("content"),
                    run[0]["number"].alias("first"),
                    run[-1]["number"].alias("last"),
                )
                runs.append(F.when(self._is_significant(run), run_struct))
            return F.array_compact(F.array(*runs))

        starts = F.array_distinct(
            F.flatten(F.transform(positions, get_start_positions))
        )
        return F.flatten(F.transform(starts, build_runs))

    def _is_significant(self, run: list[Column]) -> Column:
        """Check the line and word thresholds; null if the run is out of the document's bounds."""
        n_words = reduce(add, (line["words"] for line in run))
        return n_words >= (1 if len(run) >= self.min_lines else self.min_words)


def _line_window(lines: Column, start: Column, length: int) -> list[Column]:
    return [F.get(lines, start + offset) for offset in range(length)]


def _extend_matches(doc_lines: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return the runs around each position whose fingerprint is selected more than once."""
    lines = F.col("lines")
    fingerprint_structs = F.transform(
        winnowing.fingerprint_positions(lines),
        lambda pos: F.struct(
            pos.alias("position"), lines[pos]["hash"].alias("fingerprint")
        ),
    )
    fingerprints = doc_lines.select("key", F.inline(fingerprint_structs))
    duplicates = (
        fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    matches = (
        lookup_join(fingerprints, duplicates, ["fingerprint"], "left_semi")
        .groupBy("key")
        .agg(F.collect_set("position").alias("positions"))
    )
    matched_docs = lookup_join(doc_lines, matches, ["key"], "inner")
    return matched_docs.select(
        "key", F.inline(winnowing.extensions(lines, F.col("positions")))
    )


def _common_lines(doc_lines: DataFrame, min_documents: int) -> DataFrame:
    """Return a one-line run per occurrence of a line in at least ``min_documents`` documents."""
    number = F.col("number")
    lines = doc_lines.select("key", F.inline("lines")).select(
        "key",
        F.xxhash64("hash").alias("content"),
        number.alias("first"),
        number.alias("last"),
    )
    doc_frequencies = (
        lines.select("key", "content").distinct().groupBy("content").count()
    )
    common_hashes = doc_frequencies.where(F.col("count") >= min_documents).drop("count")
    return lookup_join(lines, common_hashes, ["content"], "left_semi")


def _duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return the line numbers to delete per document, keeping each run's first occurrence."""
    position = F.struct("key", "first")
    first_occurrences = (
        runs.groupBy("content")
        .agg(F.min(position).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return (
        lookup_join(runs, first_occurrences, ["content"], "inner")
        .where(position > F.col("original"))
        .select("key", F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("line")).alias("deleted"))
    )


def _remove_lines(text: str, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return evaluate_once(split_lines(text), join_remaining_lines)
