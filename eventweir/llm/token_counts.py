"""Count byte-level BPE tokens in a single pass, without emitting the tokens or shuffling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from eventweir.functions.columns import ColumnOrName
from eventweir.llm.merging import merge_words
from eventweir.llm.ragged import RaggedArray, spans
from eventweir.llm.texts import empty_if_null
from eventweir.llm.vocabularies import BytePairVocabulary
from eventweir.llm.workers import share

_BATCH_BYTES = 8 << 20


def token_count(
    spark: SparkSession, text: ColumnOrName, vocabulary: BytePairVocabulary
) -> Column:
    """Count the tokens in a text without truncation, returning 0 for null or empty text.

    Each special token in the text counts as one, and no extra tokens are added. Texts are processed in
    batches of a few megabytes, with BPE merges applied to a batch's distinct pre-tokens as one ragged
    array. A text's count is the total number of symbols left in its pre-tokens after merging.
    """
    broadcast_vocabulary = share(spark, vocabulary)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        batches = (
            texts[span].to_pylist()
            for span in spans(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
        )
        return pa.array(
            np.concatenate(
                [_count(batch, broadcast_vocabulary.value) for batch in batches]
            ),
            pa.int64(),
        )

    return count_tokens(empty_if_null(text))


def _count(texts: list[str], vocabulary: BytePairVocabulary) -> np.ndarray:
    segments_by_text = [vocabulary.between_special_strings(text) for text in texts]
    pre_tokens = [
        vocabulary.pre_tokens(segment)
        for segments in segments_by_text
        for segment in segments
    ]
    dict_encoded = (
        pa.chunked_array(pre_tokens, pa.binary()).combine_chunks().dictionary_encode()
    )
    merged_lengths = merge_words(dict_encoded.dictionary, vocabulary).lengths[
        dict_encoded.indices.to_numpy()
    ]
    tokens_per_segment = RaggedArray(
        merged_lengths, np.fromiter(map(len, pre_tokens), np.int64)
    ).sums()
    segment_counts = np.fromiter(map(len, segments_by_text), np.int64)
    special_token_counts = segment_counts - 1
    return RaggedArray(tokens_per_segment, segment_counts).sums() + special_token_counts
