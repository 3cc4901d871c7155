"""Text scoring with a subword unigram model, marginalising over all segmentations instead of taking the best.

Each text is tokenised into lowercase words followed by an end token. Pieces never cross word
boundaries, so a text's lattice is the concatenation of its word lattices and its probability is
the product of theirs. The forward algorithm therefore runs once per distinct word in the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventweir.functions.columns import zero_if_null
from eventweir.llm.lattice import UnigramModel
from eventweir.llm.other_columns import PassthroughColumns
from eventweir.llm.ragged import RaggedArray
from eventweir.llm.texts import split_lowercase_words
from eventweir.llm.word_exchange import (
    BLOCK_COLUMN,
    BLOCK_BYTES,
    TextLookupResults,
    WordExchange,
)
from eventweir.llm.workers import share
from eventweir.sources.scratch import materialize_with_metrics

_RESULT_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "train_tokens": "long",
    "base_score": "double",
    "score": "double",
}
_WORD_STATS_DTYPE = np.dtype([("count", np.int64), ("log_likelihood", np.float64)])


def score_texts(
    docs: DataFrame,
    vocabulary: UnigramModel,
    training: Column,
    text: str = "text",
    adaptation_steps: int = 1,
    prior_pieces: float = 10_000.0,
    smoothing: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the `text` column with the log10 probability of the full text and supporting statistics.

    - `score`: the marginal log probability under the subword model. Piece scores are first adapted
      to the rows where `training` is true by `adaptation_steps` iterations of expectation
      maximisation (EM), using the original scores as a prior with `prior_pieces` total pseudocounts.
      With 0 steps the original scores are used. The set of pieces never changes.
    - `base_score`: the log probability under a word-level unigram model, with `smoothing` added to
      every training count (additive smoothing).
    - `n_tokens`, `n_known`, `train_tokens`: the text's token count, how many of those tokens occur
      in the training data, and the total number of training tokens.

    Returns one row per input row. Duplicate rows each count towards training. A null or empty
    text consists of only the end token. A null in `training` is treated as false. If there are no
    training rows, the vocabulary's scores are unchanged.
    """
    training = training.cast("boolean")
    exchange = WordExchange(
        docs,
        text,
        _split_words,
        PassthroughColumns(docs, text, BLOCK_COLUMN, *_RESULT_FIELDS),
        training,
        block_bytes,
    )
    counts, metrics = materialize_with_metrics(
        exchange.word_counts(), words=zero_if_null(F.sum("count"))
    )
    n_end_tokens = docs.filter(training).count()
    n_train_tokens = metrics["words"] + n_end_tokens
    n_distinct_tokens = metrics["count"] + (n_end_tokens > 0)

    model, total_pieces = vocabulary, metrics["words"]
    for _ in range(adaptation_steps):
        piece_counts = _expected_piece_counts(counts, model)
        total_pieces = piece_counts.sum()
        adapted_probs = (piece_counts + prior_pieces * np.exp(vocabulary.scores)) / (
            total_pieces + prior_pieces
        )
        model = UnigramModel(vocabulary.pieces, np.log(adapted_probs))
    # Reserve probability mass for the end token, which is an additional outcome alongside the pieces.
    end_prob = (
        (n_end_tokens + 1) / (total_pieces + n_end_tokens + 2)
        if n_end_tokens
        else 1 / len(model.pieces)
    )
    broadcast_model = share(
        docs.sparkSession,
        UnigramModel(model.pieces, model.scores + math.log1p(-end_prob)),
    )

    def compute_word_stats(words: pa.Array, word_counts: np.ndarray) -> pa.Array:
        records = np.rec.fromarrays(
            [word_counts, broadcast_model.value.log_likelihoods(words)],
            _WORD_STATS_DTYPE,
        )
        return RaggedArray(records, np.ones(len(words), np.int64)).to_binary()

    def compute_base_score(count: np.ndarray | int) -> np.ndarray:
        return np.log10(
            (count + smoothing) / (n_train_tokens + smoothing * (n_distinct_tokens + 1))
        )

    def compute_text_stats(texts: TextLookupResults) -> list[pa.Array]:
        word_stats = RaggedArray.from_binary(texts.answers, _WORD_STATS_DTYPE).values[
            texts.slots
        ]

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return RaggedArray(word_values, texts.words_per_text).sums()

        return [
            pa.array(texts.words_per_text.astype(np.int64) + 1),
            pa.array(sum_per_text(word_stats["count"] > 0) + (n_end_tokens > 0)),
            pa.array(np.full(len(texts.words_per_text), n_train_tokens)),
            pa.array(
                sum_per_text(compute_base_score(word_stats["count"]))
                + compute_base_score(n_end_tokens)
            ),
            pa.array(
                (sum_per_text(word_stats["log_likelihood"]) + math.log(end_prob))
                / math.log(10)
            ),
        ]

    return exchange.resolve(
        compute_word_stats,
        compute_text_stats,
        ", ".join(map(" ".join, _RESULT_FIELDS.items())),
    ).drop(BLOCK_COLUMN)


def _split_words(text: str) -> pa.Array:
    return pa.array(split_lowercase_words(text), pa.binary())


def _expected_piece_counts(counts: DataFrame, model: UnigramModel) -> np.ndarray:
    """Compute expected piece counts from word counts (E-step). Only one row per piece is collected to the driver."""
    broadcast_model = share(counts.sparkSession, model)

    def sum_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(broadcast_model.value.pieces))
        for batch in batches:
            piece_counts += broadcast_model.value.expected_uses(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_sums = counts.mapInArrow(sum_piece_counts, "piece long, uses double")
    # Sum as decimals so the result does not depend on task completion order.
    totals = (
        partial_sums.groupBy("piece")
        .agg(F.sum(col("uses").cast("decimal(28, 9)")).cast("double"))
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(model.pieces))
