"""Vectorised byte-pair encoding (BPE) merges for a batch of words.

Words are stored in a single ragged array. Each iteration merges all occurrences of each word's
lowest-ranked pair and removes words with no remaining merges from the array. A merge only creates
pairs that were learned after it, so the result is the same as merging one pair at a time. Words are
split at merge boundaries and the parts are merged independently, so long words need few iterations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventweir.llm.ragged import RaggedArray, lengths_to_offsets
from eventweir.llm.vocabularies import NO_MERGE, BytePairVocabulary

# Sized so that the working arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


def merge_words(words: pa.Array, vocabulary: BytePairVocabulary) -> RaggedArray:
    """Apply BPE merges and return the token ids of each byte string."""
    chunks = RaggedArray.from_binary(words).chunks(_CHUNK_BYTES)
    return RaggedArray.concatenate(
        _merge_chunk(chunk, vocabulary) for _, chunk in chunks
    )


def _merge_chunk(words: RaggedArray, vocabulary: BytePairVocabulary) -> RaggedArray:
    parts, _ = vocabulary.seams.cut(words)
    symbols = vocabulary.byte_ids[parts.values]
    lengths = parts.lengths
    byte_offsets = np.arange(len(symbols), dtype=np.int32)
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    token_ids = np.full(len(symbols), -1, np.int32)
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = NO_MERGE
        min_rank_per_part = np.minimum.reduceat(ranks, offsets[:-1])
        min_ranks = np.repeat(min_rank_per_part, lengths)
        is_finished = min_ranks == NO_MERGE
        token_ids[byte_offsets[is_finished]] = symbols[is_finished]

        is_active = ~is_finished
        left_idx = _drop_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks) & is_active)
        )
        symbols[left_idx] = vocabulary.merges[
            vocabulary.look_up(symbols[left_idx], symbols[left_idx + 1]), 2
        ]
        ranks[left_idx] = -1
        is_active[left_idx + 1] = False
        lengths = np.add.reduceat(is_active, offsets[:-1], dtype=np.int32)[
            min_rank_per_part != NO_MERGE
        ]
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        byte_offsets = byte_offsets[active_idx]
        ranks = ranks[active_idx]

        # Only the pairs on either side of a merged symbol need their ranks recomputed.
        merged_idx = np.flatnonzero(ranks < 0)
        changed_idx = np.concatenate((merged_idx - 1, merged_idx))
        ranks[changed_idx] = vocabulary.ranks(
            symbols[changed_idx], symbols.take(changed_idx + 1, mode="wrap")
        )
    has_token = token_ids >= 0
    return RaggedArray(
        token_ids[has_token], RaggedArray(has_token, words.lengths).sums()
    )


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs (e.g. a repeated symbol)."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(left_idx, prepend=-2) > 1, left_idx, 0)
    )
    return left_idx[(left_idx - run_starts) % 2 == 0]
