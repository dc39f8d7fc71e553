"""Column expressions for the words, lines and shingles of a text. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanpanel.functions.names import ColumnOrName, column

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column(text), F.lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Return the word count as a long, or 0 for null text."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def split_lines(text: ColumnOrName) -> Column:
    """Split on line feeds, keeping empty lines. Null text returns null."""
    return F.split(column(text), "\n")


def strip(line: Column) -> Column:
    """Trim leading and trailing whitespace from ``line``."""
    return F.btrim(line, F.lit(SPACES))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates expressions referenced in a lambda for every element, and may inline a
    column's definition there. For an array derived from a long text, that takes quadratic time.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def shingle_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash per ``width``-word shingle. Shorter or empty arrays give one hash."""

    def hash_shingles(word_array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(word_array) - width, F.lit(0)))
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(word_array, start + i) for i in range(width))
            ),
        )

    return evaluate_once(words, hash_shingles)
