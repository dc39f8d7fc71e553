"""Hash-based surrogate keys and content checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel.functions.names import ColumnOrName, column


def hashed_id(first_col: ColumnOrName, *other_cols: ColumnOrName) -> Column:
    """Return the hex SHA-256 of the values joined by underscores, or null if any value is null."""
    parts = [column(first_col).cast("string")]
    for col in other_cols:
        parts += [F.lit("_"), column(col).cast("string")]
    return F.sha2(F.concat(*parts), 256)


def stint_id(
    person: ColumnOrName, facility: ColumnOrName, book_in: ColumnOrName
) -> Column:
    """Hash the booking key into an id, with the book-in formatted as ``yyyy-MM-dd HH:mm:ss.000``."""
    return hashed_id(
        person, facility, F.concat(column(book_in).cast("string"), F.lit(".000"))
    )


def stay_id(person: ColumnOrName, start_date: ColumnOrName) -> Column:
    """Hash the person and start date into a stay id. A person starts at most one stay per date."""
    return hashed_id(person, start_date)


def rows_digest(df: DataFrame) -> Column:
    """Return the ``content_digest`` of whole rows, serialized as JSON so null positions matter."""
    return content_digest(
        F.to_json(F.struct(*map(column, df.columns)), {"timeZone": "UTC"})
    )


def content_digest(*cols: ColumnOrName) -> Column:
    """Return an order-independent aggregate checksum for comparing sets of rows."""
    hash_sum = F.sum(F.xxhash64(*cols).cast("decimal(38, 0)"))
    return F.concat_ws("_", F.count("*").cast("string"), hash_sum.cast("string"))
