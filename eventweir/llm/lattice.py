"""Vectorised lattices of all subword segmentations for a batch of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from eventweir.llm.ragged import RaggedArray, lengths_to_offsets
from eventweir.llm.seams import MergeBoundaries

_CHUNK_BYTES = 1 << 17
# Shift in the Zipf-Mandelbrot law, where rank r has probability proportional to 1 / (r + shift).
_ZIPF_SHIFT = 2.7


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model of distinct byte string pieces and their natural log probabilities.

    Every single byte is a piece, so any word can be segmented. Words are prefixed with a space.
    """

    pieces: tuple[bytes, ...]
    scores: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramModel:
        """Load a SentencePiece `.model` file, normalising the scores so the probabilities sum to 1.

        Unigram files store log probabilities. BPE files store integer scores that only rank pieces
        by frequency, so these are converted to probabilities using Zipf's law. Bytes missing from
        the vocabulary get the probability of the rarest piece.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(id_) for id_ in ids])
        if (scores == np.round(scores)).all():
            scores = -np.log(
                pd.Series(scores).rank(ascending=False).to_numpy() + _ZIPF_SHIFT
            )
        pieces = (
            model.id_to_piece(id_).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for id_ in ids
        )
        score_by_piece = {bytes([byte]): scores.min() for byte in range(256)} | dict(
            zip(pieces, scores)
        )
        scores = np.array(list(score_by_piece.values()))
        return cls(tuple(score_by_piece), scores - np.logaddexp.reduce(scores))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's log likelihood, marginalised over all segmentations."""
        totals = []
        for _, parts, parts_per_word in self._cut(words):
            part_scores = [
                lattice.forward()[lattice.ends] for _, lattice in self._lattices(parts)
            ]
            totals.append(
                RaggedArray(np.concatenate(part_scores), parts_per_word).sums()
            )
        return np.concatenate(totals)

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations of `words`, weighted by `counts`."""
        piece_counts = np.zeros(len(self.pieces))
        for word_slice, parts, parts_per_word in self._cut(words):
            part_counts = np.repeat(counts[word_slice], parts_per_word)
            for part_slice, lattice in self._lattices(parts):
                piece_counts += lattice.expected_uses(part_counts[part_slice])
        return piece_counts

    def _cut(self, words: pa.Array) -> Iterator[tuple[slice, RaggedArray, np.ndarray]]:
        """Prefix words with a space and split at merge boundaries. Yield (slice, parts, parts per word) per chunk."""
        for span, chunk in RaggedArray.from_binary(words).chunks(_CHUNK_BYTES // 2):
            prefixed = RaggedArray(
                np.insert(
                    chunk.values, lengths_to_offsets(chunk.lengths)[:-1], ord(" ")
                ),
                chunk.lengths + 1,
            )
            yield span, *self._seams.cut(prefixed)

    def _lattices(self, parts: RaggedArray) -> Iterator[tuple[slice, _Lattice]]:
        for span, chunk in parts.chunks(_CHUNK_BYTES):
            yield span, _Lattice(chunk, self)

    @cached_property
    def _seams(self) -> MergeBoundaries:
        return MergeBoundaries(self.pieces)

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """The trie's transitions (node * 256 + byte) and each node's piece id. Transition n leads to node n + 1."""
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_by_node = np.full(len(transitions) + 1, -1, np.int32)
        piece_by_node[terminal_nodes] = np.arange(len(terminal_nodes))
        return pd.Index(np.fromiter(transitions, np.int64)), piece_by_node


class _Lattice:
    """A segmentation lattice with one state before each byte and a final state for each word.

    `arcs[n, state]` is the id of the piece of n + 1 bytes ending at that state, or -1 if there is none.
    """

    def __init__(self, words: RaggedArray, model: UnigramModel) -> None:
        self.states_per_word = words.lengths + 1
        offsets = lengths_to_offsets(self.states_per_word)
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self.size = offsets[-1]
        self.scores = np.append(model.scores, -np.inf)
        self.arcs = self._find_arcs(words, *model.trie)
        self.spans = np.arange(1, len(self.arcs) + 1)[:, None]

    def _find_arcs(
        self, words: RaggedArray, transitions: pd.Index, piece_by_node: np.ndarray
    ) -> np.ndarray:
        """Find the arcs by traversing the trie from all states at once, advancing one byte per iteration."""
        next_byte = np.insert(
            words.values.astype(np.int64), lengths_to_offsets(words.lengths)[1:], -1
        )
        states = np.flatnonzero(next_byte >= 0)
        nodes, arcs = np.zeros(len(states), np.int64), []
        while len(states) or not arcs:
            nodes = transitions.get_indexer(nodes * 256 + next_byte[states]) + 1
            states = states + 1
            arcs.append(np.full(self.size, -1, np.int32))
            arcs[-1][states] = piece_by_node[nodes]
            is_active = (nodes > 0) & (next_byte[states] >= 0)
            nodes = nodes[is_active]
            states = states[is_active]
        return np.stack(arcs)

    def _columns(self, backwards: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each positive byte offset with the states at that offset from the start of their word."""
        order = np.argsort(self.states_per_word)
        starts = self.starts[order]
        sizes = self.states_per_word[order]
        offsets = range(1, sizes.max(initial=0))
        for offset in reversed(offsets) if backwards else offsets:
            yield offset, starts[sizes.searchsorted(offset, "right") :] + offset

    def _arrivals(
        self, log_alpha: np.ndarray, states: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return the log probability of reaching each state through an incoming arc of each length."""
        return (
            log_alpha[states - self.spans[:offset]]
            + self.scores[self.arcs[:offset, states]]
        )

    def forward(self) -> np.ndarray:
        """Return each state's forward log probability, marginalised over all paths from the start of its word."""
        log_alpha = np.zeros(self.size)
        for offset, states in self._columns():
            incoming_scores = self._arrivals(log_alpha, states, offset)
            max_scores = incoming_scores.max(axis=0)
            log_alpha[states] = max_scores + np.log(
                np.exp(incoming_scores - max_scores).sum(axis=0)
            )
        return log_alpha

    def expected_uses(self, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts in a backward pass that splits word counts by arc posterior probability."""
        log_alpha = self.forward()
        state_counts = np.zeros(self.size)
        arc_counts = np.zeros(self.arcs.shape)
        state_counts[self.ends] = counts
        for offset, states in self._columns(backwards=True):
            incoming_counts = state_counts[states] * np.exp(
                self._arrivals(log_alpha, states, offset) - log_alpha[states]
            )
            arc_counts[:offset, states] = incoming_counts
            state_counts[states - self.spans[:offset]] += incoming_counts
        has_arc = self.arcs >= 0
        return np.bincount(
            self.arcs[has_arc], arc_counts[has_arc], len(self.scores) - 1
        )
