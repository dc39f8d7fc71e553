"""Carrying the descriptive columns through cleaning as one value.

Every window and sort copies each row field by field, but most rules read only a booking's keys,
times and reasons. The other columns travel in a single struct, which is copied as one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanpanel import columns as c
from spanpanel.functions.names import column, quote_identifier
from spanpanel.operators.dedupe import to_sortable
from spanpanel.operators.schema import normalize_value

LEADING_COLUMNS = c.raw_columns_through(c.STAY_REASON)

_DETAILS = "_details"


def order_tiebreak_columns(names: Sequence[str]) -> list[str]:
    """The order in which columns settle ties: the known ones first, then any extras."""
    present = set(names)
    return [
        name
        for name in dict.fromkeys([*c.RAW_STINT_COLUMNS, *names])
        if name in present
    ]


def pack_details(raw: DataFrame, beside: Sequence[str] = ()) -> DataFrame:
    """The leading columns and those ``beside`` them, and all others in one struct."""
    unpacked = (*LEADING_COLUMNS, *beside)
    others = [
        column(name)
        for name in order_tiebreak_columns(raw.columns)
        if name not in unpacked
    ]
    return raw.select(*unpacked, F.struct(*others).alias(_DETAILS))


def get_packed_column(name: str) -> Column:
    """The packed column ``name``, untouched."""
    return F.expr(f"{_DETAILS}.{quote_identifier(name)}")


def values(schema: StructType, *names: str) -> dict[str, Column]:
    """The normalized values of the packed columns, or of just the named ones."""
    return {
        field.name: normalize_value(get_packed_column(field.name), field.dataType)
        for field in schema[_DETAILS].dataType
        if field.name in names or not names
    }


def sort_keys(schema: StructType) -> list[Column]:
    """The packed columns in their order, in a form that rows can be sorted by."""
    types = schema[_DETAILS].dataType
    return [
        to_sortable(value, types[name].dataType)
        for name, value in values(schema).items()
    ]


def unpack(stints: DataFrame) -> DataFrame:
    """Restore the packed columns, except those that have been given new values meanwhile."""
    present = set(stints.columns)
    restored = {
        name: value
        for name, value in values(stints.schema).items()
        if name not in present
    }
    return stints.withColumns(restored).drop(_DETAILS)
