from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.texts import CLASHING_NAMES, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[Iterable], DataFrame]:
    """Build a DataFrame from (doc_id, text) pairs, or from plain texts with IDs assigned from 0."""

    def create_df(rows: Iterable) -> DataFrame:
        rows_with_ids = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return frame("doc_id long, text string", rows_with_ids)

    return create_df


@pytest.fixture(scope="session")
def odd_documents(documents) -> DataFrame:
    """Return EDGE_CASE_ROWS in several partitions, with columns that collide with operators' internal or output names."""
    return (
        documents(EDGE_CASE_ROWS)
        .withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("theirs")))
        .repartition(3)
    )
