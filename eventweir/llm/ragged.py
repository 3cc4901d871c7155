"""Ragged arrays: variable-length sequences stored in two flat arrays for vectorised NumPy operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """Variable-length sequences stored as concatenated `values` and per-sequence `lengths`."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_binary(
        cls, strings: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
    ) -> RaggedArray:
        """Build from an Arrow binary array, reading each value as a sequence of `dtype`. Nulls are not supported."""
        strings = to_contiguous_array(strings)
        offsets = np.frombuffer(strings.buffers()[1], np.int32)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        return cls(data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize)

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from an Arrow array of numeric lists, treating null lists as empty."""
        lists = to_contiguous_array(lists)
        return cls(
            lists.flatten().to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    @classmethod
    def concatenate(cls, arrays: Iterable[RaggedArray]) -> RaggedArray:
        return cls(*map(np.concatenate, zip(*arrays)))

    def to_binary(self) -> pa.Array:
        offsets = pa.array(
            lengths_to_offsets(self.lengths) * self.values.itemsize, pa.int32()
        )
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(self.lengths), buffers)

    def to_lists(self, value_type: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(self.lengths), pa.int32()),
            pa.array(self.values, value_type),
        )

    def sums(self) -> np.ndarray:
        """Return the 64-bit sum of each sequence, or 0 for an empty sequence."""
        totals = np.zeros(len(self.lengths), np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values,
            lengths_to_offsets(self.lengths)[:-1][non_empty],
            dtype=totals.dtype,
        )
        return totals

    def joined(self, group_sizes: np.ndarray) -> RaggedArray:
        """Concatenate consecutive sequences in groups: the first `group_sizes[0]`, the next `group_sizes[1]`, and so on."""
        return RaggedArray(self.values, RaggedArray(self.lengths, group_sizes).sums())

    def chunks(self, chunk_size: int) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield one or more (slice, chunk) pairs of about `chunk_size` values each, without splitting a sequence."""
        offsets = lengths_to_offsets(self.lengths)
        for span in spans(self.lengths, chunk_size):
            yield span, RaggedArray(
                self.values[offsets[span.start] : offsets[span.stop]],
                self.lengths[span],
            )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def spans(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Batch items into one or more contiguous slices, each exceeding `target_size` by at most its last item."""
    boundaries = [
        0,
        *(
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1
        ).tolist(),
        len(sizes),
    ]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]
