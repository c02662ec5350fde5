"""Checks and conversions shared by the vector operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: str) -> Column:
    """Whether a vector has a direction: not null, all numbers finite, not all zero."""
    broken = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(embedding, lambda x: x != 0), F.lit(False))


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch for each length of ``embedding``: only equally long ones compare."""
    lengths = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield int(length), batch.filter(pa.array(lengths == length))


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
