"""Helpers for column names that come from spreadsheets and may contain any character."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return ``value`` as a Column. Names are literal, so a dot does not access a nested field."""
    return F.expr(quote_identifier(value)) if isinstance(value, str) else value


def resolve_name_collisions(
    names: Sequence[str], reserved_names: Iterable[str], suffix: str = "_raw"
) -> dict[str, str]:
    """Return a rename mapping for ``names`` that collide with ``reserved_names``, ignoring case.

    ``suffix`` is appended repeatedly until each new name is unique.
    """
    reserved = {name.lower() for name in reserved_names}
    used = reserved | {name.lower() for name in names}
    renamed = {}
    for name in (name for name in names if name.lower() in reserved):
        renamed[name] = name + suffix
        while renamed[name].lower() in used:
            renamed[name] += suffix
        used.add(renamed[name].lower())
    return renamed


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(
        f"{quote_identifier(name)} {sql_type}" for name, sql_type in types.items()
    )
