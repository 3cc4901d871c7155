"""Compute a result once per distinct word in a corpus and map it back to each occurrence.

Shuffling one row per word occurrence would move several times the size of the corpus and skew
every occurrence of "the" onto one task. Occurrences are therefore pre-aggregated:

1. Each task splits a *block* of several megabytes of text into words and dictionary-encodes them,
   storing the block's distinct words and a dictionary index for each position.
2. The distinct words are hash-partitioned into *shards*, where each distinct word in the corpus is
   looked up once. Even the most frequent word is shuffled only once per block.
3. The results are joined back to the blocks and expanded by position. The blocks are bucketed,
   so positions are never shuffled.

The words sent from one block to one shard are packed into a single row, a *shard message*
(`parcels` in the code), as are their results. The number of shards scales with the measured word
count, which bounds memory per task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    inline_outer,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from eventweir.functions.columns import alias_columns, zero_if_null
from eventweir.llm.other_columns import PassthroughColumns
from eventweir.llm.ragged import RaggedArray, spans, to_contiguous_array
from eventweir.llm.texts import empty_if_null
from eventweir.llm.workers import prepare_workers
from eventweir.session import get_parallelism
from eventweir.sources.scratch import materialize_bucketed

BLOCK_COLUMN = "text_block"
BLOCK_BYTES = 10 << 20

# Blocks are hashed into buckets, so using more buckets than cores balances the load.
_BUCKETS_PER_CORE, _MAX_BUCKETS = 4, 100_000
_WORDS_PER_SHARD = 500_000
_WORD_BATCH_SIZE = 250_000
_PARTS_PER_BLOCK = 8
_ROW_BYTES = 64
_SHARD_MESSAGE_SCHEMA = (
    f"shard int, {BLOCK_COLUMN} long, content binary, lengths array<int>"
)
_PARQUET_ENCODINGS = {
    "word": "DELTA_BYTE_ARRAY",
    "count": "BYTE_STREAM_SPLIT",
    "slot": "BYTE_STREAM_SPLIT",
}


@dataclass(frozen=True)
class TextLookupResults:
    """Lookup results for a batch of a block's texts. The word at position p maps to `answers[slots[p]]`."""

    answers: pa.Array
    slots: np.ndarray
    words_per_text: np.ndarray


SplitFn = Callable[[str], pa.Array]
LookupFn = Callable[[pa.Array, np.ndarray], pa.Array]
AssembleFn = Callable[[TextLookupResults], Sequence[pa.Array]]


class WordExchange:
    """Splits the texts in `df` into byte strings using `split` and materializes them as blocks.

    The `passthrough` columns are carried through to the result. Word occurrences are counted only
    in rows where `counted` is true.
    """

    def __init__(
        self,
        df: DataFrame,
        text: str,
        split: SplitFn,
        passthrough: PassthroughColumns,
        counted: Column | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        prepare_workers(df.sparkSession)
        counted = lit(False) if counted is None else coalesce(counted, lit(False))
        texts_df = df.select(
            *alias_columns(
                text=empty_if_null(text), counted=counted, kept=passthrough.packed
            )
        )
        block_schema = StructType.fromDDL(
            "words binary, slots binary, words_per_text array<int>, distinct_words int"
        )
        block_schema.add(
            "kept", ArrayType(texts_df.schema["kept"].dataType.toNullable())
        )
        blocks_df = texts_df.mapInArrow(
            partial(_split_into_blocks, split=split, block_bytes=block_bytes),
            block_schema,
        )

        self._kept = passthrough.schema
        self._buckets = min(
            _BUCKETS_PER_CORE * get_parallelism(df.sparkSession), _MAX_BUCKETS
        )
        self._blocks, metrics = materialize_bucketed(
            blocks_df.withColumn(BLOCK_COLUMN, monotonically_increasing_id()),
            BLOCK_COLUMN,
            self._buckets,
            words=zero_if_null(F.sum("distinct_words")),
        )
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        self._shards = max(math.ceil(metrics["words"] / _WORDS_PER_SHARD), num_cores)

    def word_counts(self) -> DataFrame:
        """Return each `word` and its `count` across the rows where `counted` is true."""
        return self._by_shard().applyInArrow(
            lambda parcels: _count_shard_words(parcels), "word binary, count long"
        )

    def resolve(
        self, answer: LookupFn, assemble: AssembleFn, output_ddl: str
    ) -> DataFrame:
        """Return one row per input row with its passthrough columns, the `output_ddl` columns and `BLOCK_COLUMN`.

        `answer(words, counts)` takes distinct words and their corpus-wide counts and returns one byte
        string per word. `assemble(texts)` builds the `output_ddl` columns from a batch of lookup results.
        Spark knows that the result is partitioned by block, so grouping by it needs no shuffle.
        """
        results_df = self._by_shard().applyInArrow(
            lambda parcels: _look_up_shard_words(parcels, answer), _SHARD_MESSAGE_SCHEMA
        )
        messages = collect_list(struct("shard", "content", "lengths")).alias("parcels")
        block_results_df = (
            results_df.repartition(self._buckets, BLOCK_COLUMN)
            .groupBy(BLOCK_COLUMN)
            .agg(messages)
        )
        schema = StructType([*self._kept, *StructType.fromDDL(output_ddl)]).toNullable()
        shards = self._shards

        # Each group has one row. Unlike a scalar UDF, an aggregate UDF preserves the known partitioning.
        @arrow_udf(ArrayType(schema))
        def reassemble(block: pa.Array) -> pa.Scalar:
            return _reassemble_block(block[0], shards, assemble, schema.names)

        rows = reassemble(
            struct("words", "slots", "words_per_text", "kept", "parcels")
        ).alias("rows")
        blocks_df = (
            self._blocks.join(block_results_df, BLOCK_COLUMN, "left")
            .groupBy(BLOCK_COLUMN)
            .agg(rows)
        )
        return blocks_df.select(inline_outer("rows"), BLOCK_COLUMN)

    def _by_shard(self) -> GroupedData:
        emit = partial(_emit_shard_messages, shards=self._shards)
        messages_df = self._blocks.select(BLOCK_COLUMN, "words").mapInArrow(
            emit, f"{_SHARD_MESSAGE_SCHEMA}, counts array<int>"
        )
        return messages_df.repartitionById(self._shards, "shard").groupBy("shard")


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], split: SplitFn, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of about `block_bytes`. A task's last block may be 1.5x that size to avoid a tiny remainder."""
    parts: list[_BlockPart] = []
    for batch in filter(len, batches):
        row_bytes = (
            pc.binary_length(batch["text"]).to_numpy()
            + _ROW_BYTES
            + batch["kept"].nbytes // len(batch)
        )
        for span in spans(row_bytes, max(block_bytes // _PARTS_PER_BLOCK, 1)):
            parts.append(_BlockPart(batch[span], split, int(row_bytes[span].sum())))
            if sum(sizes := [part.size for part in parts]) > 1.5 * block_bytes:
                first_span = spans(np.array(sizes), block_bytes)[0]
                yield _build_block(parts[first_span])
                del parts[first_span]
    if parts:
        yield _build_block(parts)


class _BlockPart:
    """A batch of texts split into dictionary-encoded words."""

    def __init__(self, texts: pa.RecordBatch, split: SplitFn, size: int) -> None:
        word_arrays = [split(text.as_py()) for text in texts["text"]]
        self.words = pa.concat_arrays(word_arrays).dictionary_encode()
        self.size = size
        # Copy rather than slice so that the source batch and its text can be freed.
        rows = texts.select(["counted", "kept"]).take(np.arange(len(texts)))
        self.rows = rows.append_column(
            "words", pa.array(map(len, word_arrays), pa.int32())
        )


def _with_memory_release(function: Callable) -> Callable:
    """Release unused Arrow memory after each call, as reused workers would otherwise retain their peak allocation."""

    @wraps(function)
    def wrapper(*args):
        result = function(*args)
        pa.default_memory_pool().release_unused()
        return result

    return wrapper


@_with_memory_release
def _build_block(parts: list[_BlockPart]) -> pa.RecordBatch:
    texts = pa.Table.from_batches([part.rows for part in parts])
    encoded = (
        pa.chunked_array([part.words for part in parts]).unify_dictionaries().chunks
    )
    vocab = encoded[0].dictionary
    ids_by_part = [chunk.indices.to_numpy() for chunk in encoded]
    count_masks = (
        np.repeat(*(part.rows[name].to_numpy(False) for name in ("counted", "words")))
        for part in parts
    )
    counts = sum(
        np.bincount(ids[mask], minlength=len(vocab))
        for ids, mask in zip(ids_by_part, count_masks)
    )
    frequencies = sum(np.bincount(ids, minlength=len(vocab)) for ids in ids_by_part)

    # To improve compression, give frequent words the smallest indices and break ties by word.
    words = pa.table({"word": vocab, "count": counts, "uses": frequencies})
    order = pc.sort_indices(
        words, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    id_to_slot = np.argsort(order).astype(np.int32)
    return pa.record_batch(
        {
            "words": [_serialize_table(words.drop_columns("uses").take(order))],
            "slots": [
                _serialize_table(
                    pa.table(
                        {
                            "slot": pa.chunked_array(
                                [id_to_slot[ids] for ids in ids_by_part]
                            )
                        }
                    )
                )
            ],
            "words_per_text": [texts["words"].to_numpy()],
            "distinct_words": pa.array([len(vocab)], pa.int32()),
            "kept": pa.ListArray.from_arrays(
                [0, len(texts)], to_contiguous_array(texts["kept"])
            ),
        }
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    encodings = {name: _PARQUET_ENCODINGS[name] for name in table.column_names}
    pq.write_table(
        table, sink, compression="zstd", use_dictionary=False, column_encoding=encodings
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(serialized: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(serialized.as_buffer())).read(
        use_threads=False
    )


def _hash_to_shards(words: pa.ChunkedArray, shards: int) -> np.ndarray:
    return (
        np.fromiter(map(xxhash.xxh32_intdigest, words.to_numpy()), np.int64, len(words))
        % shards
    )


def _encode_payloads(
    strings: pa.Array, strings_per_message: np.ndarray
) -> dict[str, pa.Array]:
    flat = RaggedArray.from_binary(strings)
    lengths = RaggedArray(flat.lengths, strings_per_message)
    return {
        "content": flat.joined(strings_per_message).to_binary(),
        "lengths": lengths.to_lists(pa.int32()),
    }


def _decode_payloads(parcels: pa.Table) -> pa.Array:
    content = RaggedArray.from_binary(parcels["content"])
    lengths = RaggedArray.from_lists(parcels["lengths"])
    return RaggedArray(content.values, lengths.values).to_binary()


def _emit_shard_messages(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, serialized in zip(batch[BLOCK_COLUMN], batch["words"]):
            words = _deserialize_table(serialized)
            shard_ids = _hash_to_shards(words["word"], shards)
            words = words.take(np.argsort(shard_ids, kind="stable"))
            target_shards, words_per_message = np.unique(shard_ids, return_counts=True)
            yield pa.record_batch(
                {
                    "shard": pa.array(target_shards, pa.int32()),
                    BLOCK_COLUMN: pa.repeat(block_id, len(target_shards)),
                    **_encode_payloads(words["word"], words_per_message),
                    "counts": RaggedArray(
                        words["count"].to_numpy(), words_per_message
                    ).to_lists(pa.int32()),
                }
            )


def _encode_and_count_words(parcels: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a shard's dictionary-encoded words and the total count of each distinct word."""
    encoded = _decode_payloads(parcels).dictionary_encode()
    counts = np.bincount(
        encoded.indices.to_numpy(), RaggedArray.from_lists(parcels["counts"]).values
    )
    return encoded, counts.astype(np.int64)


@_with_memory_release
def _count_shard_words(parcels: pa.Table) -> pa.Table:
    encoded, counts = _encode_and_count_words(parcels)
    return pa.table({"word": encoded.dictionary, "count": counts}).filter(counts > 0)


@_with_memory_release
def _look_up_shard_words(parcels: pa.Table, answer: LookupFn) -> pa.Table:
    encoded, counts = _encode_and_count_words(parcels)
    results = answer(encoded.dictionary, counts).take(encoded.indices)
    words_per_message = pc.list_value_length(parcels["lengths"]).to_numpy()
    return pa.table(
        {
            "shard": parcels["shard"],
            BLOCK_COLUMN: parcels[BLOCK_COLUMN],
            **_encode_payloads(results, words_per_message),
        }
    )


@_with_memory_release
def _reassemble_block(
    block: pa.StructScalar, shards: int, assemble: AssembleFn, names: list[str]
) -> pa.ListScalar:
    """Return a block's output rows as a list, recomputing the shard order to match results to their words."""
    shard_order = np.argsort(
        _hash_to_shards(_deserialize_table(block["words"])["word"], shards),
        kind="stable",
    )
    results = pa.array([], pa.binary())
    if len(shard_order):
        messages = pa.Table.from_struct_array(block["parcels"].values)
        results = _decode_payloads(messages.sort_by("shard")).take(
            np.argsort(shard_order)
        )
    texts = RaggedArray(
        _deserialize_table(block["slots"])["slot"].to_numpy(),
        block["words_per_text"].values.to_numpy(),
    )
    columns = zip(
        *(
            assemble(TextLookupResults(results, *chunk))
            for _, chunk in texts.chunks(_WORD_BATCH_SIZE)
        )
    )
    rows = pa.StructArray.from_arrays(
        [*block["kept"].values.flatten()[:-1], *map(pa.concat_arrays, columns)], names
    )
    return pa.ListArray.from_arrays([0, len(rows)], rows)[0]
