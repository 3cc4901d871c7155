"""Byte-level BPE: encode text by shuffling its distinct words, and decode token ids with a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    first,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from eventweir.functions.columns import alias_columns
from eventweir.llm.merging import merge_words
from eventweir.llm.other_columns import PassthroughColumns
from eventweir.llm.ragged import RaggedArray
from eventweir.llm.vocabularies import BytePairVocabulary
from eventweir.llm.word_exchange import (
    BLOCK_COLUMN,
    BLOCK_BYTES,
    TextLookupResults,
    WordExchange,
)
from eventweir.llm.workers import share
from eventweir.operators.frames import create_small_dataframe
from eventweir.sources.scratch import materialize

_IDS_PER_RUN = 16
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace `text_column` with `token_ids`, the encoding of the full text without special tokens.

    BPE merges run once per distinct pre-token in the corpus, and the ids are joined back to every
    occurrence (see `word_exchange`). The result is partitioned by an added `text_block` column.
    Returns one row per input row, including duplicates, and requires no key column. Null or empty
    text produces no ids.
    """
    shared_vocabulary = share(docs.sparkSession, vocabulary)
    # Ids that fit in 16 bits are shuffled as signed shorts (with wraparound) until the texts are reassembled.
    fits_16_bits = max(vocabulary.tokens) < 1 << 16
    id_type = np.int16 if fits_16_bits else np.int32

    def encode_words(words: pa.Array, _: np.ndarray) -> pa.Array:
        ids = merge_words(words, shared_vocabulary.value)
        return RaggedArray(ids.values.astype(id_type), ids.lengths).to_binary()

    def assemble_token_ids(results: TextLookupResults) -> list[pa.Array]:
        ids = RaggedArray.from_binary(results.answers.take(results.slots), id_type)
        return [
            ids.joined(results.words_per_text).to_lists(pa.from_numpy_dtype(id_type))
        ]

    passthrough = PassthroughColumns(docs, text_column, "token_ids", BLOCK_COLUMN)
    exchange = WordExchange(
        docs,
        text_column,
        lambda text: shared_vocabulary.value.pre_tokens(text),
        passthrough,
        block_bytes=block_bytes,
    )
    encoded = exchange.resolve(
        encode_words,
        assemble_token_ids,
        f"token_ids array<{'short' if fits_16_bits else 'int'}>",
    )
    unsigned_ids = transform(
        "token_ids", lambda id_: id_.cast("int").bitwiseAND(0xFFFF)
    )
    return encoded.withColumn("token_ids", unsigned_ids) if fits_16_bits else encoded


def decode(
    encoded: DataFrame,
    vocabulary: BytePairVocabulary,
    ids_column: str = "token_ids",
    *,
    keep_ids: bool = False,
    partitioned_by: str | None = None,
) -> DataFrame:
    """Replace the token ids in `ids_column` with the binary column `decoded`. Cast it to string to get the text.

    The ids are exploded, joined to a broadcast lookup table with one row per vocabulary token, and
    reassembled by position. The input is shuffled once up front, unless `partitioned_by` names a
    column that Spark already knows it is partitioned by.

    Returns one row per input row. A null or empty array decodes to empty bytes, and a null or
    unknown id decodes to U+FFFD.
    """
    token_bytes = create_small_dataframe(
        encoded.sparkSession, vocabulary.tokens.items(), "id int, bytes binary"
    )
    token_bytes = broadcast(materialize(token_bytes))
    passthrough = PassthroughColumns(
        encoded, "decoded", *([] if keep_ids else [ids_column])
    )
    partition_key = (
        col(partitioned_by)
        if partitioned_by
        else xxhash64(ids_column, spark_partition_id())
    )
    rows = encoded.select(
        *alias_columns(
            part=partition_key, others=passthrough.packed, ids=col(ids_column)
        )
    )
    rows = (rows if partitioned_by else rows.repartition("part")).select(
        "*",
        *alias_columns(
            row=monotonically_increasing_id(), size=greatest(size("ids"), lit(0))
        ),
    )

    # Extra joins are much cheaper than extra rows, so explode to one row per run of ids and join once per offset.
    run_starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(_IDS_PER_RUN))
    runs = rows.withColumn("start", explode(run_starts))
    byte_columns = []
    for n in range(_IDS_PER_RUN):
        position = col("start") + n
        runs = runs.join(
            token_bytes.toDF(f"id_{n}", f"bytes_{n}"),
            get("ids", position) == col(f"id_{n}"),
            "left",
        )
        byte_columns.append(
            when(
                position < col("size"),
                coalesce(f"bytes_{n}", lit(_REPLACEMENT_CHAR_BYTES)),
            ).otherwise(lit(b""))
        )
    first_run_passthrough = when(col("start") == 0, col("others"))
    decoded_runs = runs.select(
        "part",
        "row",
        "start",
        *alias_columns(others=first_run_passthrough, bytes=concat(*byte_columns)),
    )
    decoded = decoded_runs.groupBy("part", "row").agg(
        first("others", ignorenulls=True).alias("others"),
        expr("listagg(bytes) WITHIN GROUP (ORDER BY start)").alias("decoded"),
    )
    return decoded.select(*passthrough.unpacked("others"), "decoded")
