"""Split words at boundaries no token can span, so very long words are as cheap to process as short ones.

A *merge boundary* lies between two bytes that are never adjacent in any vocabulary token. Every
segmentation splits there, so the segments on either side can be processed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from eventweir.llm.ragged import RaggedArray


class MergeBoundaries:
    """Lookup table of the byte pairs that are merge boundaries for a vocabulary's `tokens`."""

    def __init__(self, tokens: Iterable[bytes]) -> None:
        token_bytes = RaggedArray.from_binary(pa.array(tokens, pa.binary()))
        self._is_seam = np.ones(1 << 16, bool)
        self._is_seam[_byte_pairs(token_bytes)[~_is_last_byte(token_bytes)]] = False

    def cut(self, words: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Split words at merge boundaries. Return the segments, all non-empty, and the segment count per word."""
        is_end = _is_last_byte(words) | self._is_seam.take(_byte_pairs(words))
        return (
            RaggedArray(words.values, np.diff(np.flatnonzero(is_end), prepend=-1)),
            RaggedArray(is_end, words.lengths).sums(),
        )


def _byte_pairs(words: RaggedArray) -> np.ndarray:
    return words.values.astype(np.uint16) << 8 | np.roll(words.values, -1)


def _is_last_byte(words: RaggedArray) -> np.ndarray:
    is_last = np.zeros(len(words.values), bool)
    is_last[np.cumsum(words.lengths[words.lengths > 0]) - 1] = True
    return is_last
