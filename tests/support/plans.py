"""Helpers for inspecting physical plans."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame


def plan_of(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as text, with the final operator first."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def shuffle_keys(df: DataFrame) -> list[str]:
    """Return the first partitioning key of each shuffle in the plan."""
    return re.findall(r"Exchange (?:hash|range)partitioning\((\w+)", plan_of(df))
