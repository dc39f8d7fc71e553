"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support.plans import plan_of


@pytest.fixture
def only_jvm(monkeypatch: pytest.MonkeyPatch) -> Iterator[list[DataFrame]]:
    """Fail if a DataFrame written to Parquet or added to the yielded list uses Python workers."""
    dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    yield dfs
    plans = "".join(map(plan_of, dfs))
    assert dfs and not any(node in plans for node in ("Python", "Pandas", "InArrow"))
