"""Shared vector validation and conversion helpers for the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from eventweir.functions.columns import ColumnOrName, to_column
from eventweir.llm.ragged import RaggedArray


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Check that a vector is not null, empty or all zeros, and has no null, infinite or NaN elements."""
    is_finite = forall(to_column(vector), lambda value: F.abs(value) < float("inf"))
    return coalesce(
        is_finite & exists(to_column(vector), lambda value: value != 0), lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding shorter vectors to `dimensions`."""
    values, lengths = RaggedArray.from_lists(vectors)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return matrix
