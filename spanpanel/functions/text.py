"""Column expressions for cleaning free text, sentinel values and redaction markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanpanel.columns import MISSING
from spanpanel.functions.names import ColumnOrName, column

# Matches redaction markers such as "(b)(6)" or "B(7)".
REDACTION_MARKER = r"\([bB]\)|[bB]\([0-9]\)"

# Patterns for unknown or no religion: a substring match and a whole-word match.
UNKNOWN_FRAGMENTS = "un|not|none|relig|known"
UNKNOWN_WORDS = r"(?<![\p{L}\p{Nd}_])(unknown|none|not|no religion)(?![\p{L}\p{Nd}_])"

# Matches a case-sensitive code inside a charge, such as "(A)" or "(ii)".
CHARGE_CODE = r"\([^()]*\)"


def sentinel_to_null(text: ColumnOrName, sentinel: str = "Unknown") -> Column:
    """Replace values that exactly equal ``sentinel`` with null."""
    return F.nullif(column(text), F.lit(sentinel))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return sentinel_to_null(text, "")


def or_missing(text: ColumnOrName) -> Column:
    """Fill nulls with the ``MISSING`` display label."""
    return F.coalesce(column(text), F.lit(MISSING))


def is_redacted(text: ColumnOrName, pattern: str = REDACTION_MARKER) -> Column:
    """Return whether ``text`` contains a redaction marker."""
    return column(text).rlike(pattern)


def null_if_matches(text: ColumnOrName, pattern: str) -> Column:
    """Replace values that contain a match for ``pattern`` with null."""
    text = column(text)
    return F.when(~text.rlike(pattern), text)


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of two or more Unicode whitespace characters with a single space."""
    return F.regexp_replace(column(text), r"(?U)\s{2,}", " ")


def yes_flag(text: ColumnOrName, true_value: str = "YES") -> Column:
    """Return true where ``text`` equals ``true_value`` and false otherwise, including for null."""
    return column(text).eqNullSafe(true_value)


def normalize_religion(text: ColumnOrName) -> Column:
    """Lowercase a religion value and collapse repeated whitespace."""
    return collapse_whitespace(F.lower(column(text)))


def clean_religion(text: ColumnOrName, whole_words: bool = False) -> Column:
    """Normalize a religion value, returning null if it matches the "unknown" pattern."""
    pattern = UNKNOWN_WORDS if whole_words else UNKNOWN_FRAGMENTS
    return null_if_matches(normalize_religion(text), pattern)


def charge_codes(text: ColumnOrName) -> Column:
    """Extract a charge's codes and concatenate them in order, or return null if it has none."""
    codes = F.regexp_extract_all(column(text), F.lit(CHARGE_CODE), 0)
    return blank_to_null(F.array_join(codes, ""))


def lower_charge(text: ColumnOrName, keep_codes: bool = False) -> Column:
    """Lowercase a charge, optionally preserving the case of its codes."""
    if not keep_codes:
        return F.lower(column(text))
    segments = F.regexp_extract_all(column(text), F.lit(rf"{CHARGE_CODE}|\(|[^(]+"), 0)

    def lower_unless_code(segment: Column) -> Column:
        return F.when(segment.like("(%)"), segment).otherwise(F.lower(segment))

    return F.array_join(F.transform(segments, lower_unless_code), "")
