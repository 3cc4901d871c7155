"""Test token counts, encoding and decoding against the reference tokenizer libraries."""

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm import bpe
from eventweir.llm.merging import merge_words
from eventweir.llm.other_columns import PassthroughColumns
from eventweir.llm.queries import document_round_trips, document_token_counts
from eventweir.llm.ragged import RaggedArray
from eventweir.llm.token_counts import token_count
from eventweir.llm.vocabularies import (
    SPLIT_PATTERN,
    BytePairVocabulary,
    resolve_tokenizer_path,
)
from eventweir.llm.word_exchange import WordExchange
from tests.helpers import get_executed_plan, read_rows, collect_rows, session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_dataframe,
    make_long_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def merges():
    return BytePairVocabulary.from_json(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ranks():
    return BytePairVocabulary.from_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def count_by_library():
    tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def make_tiktoken_encoder(vocabulary):
    token_to_id = {token: id_ for id_, token in vocabulary.tokens.items()}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=token_to_id, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_vectorized_merge_matches_sequential_bpe(file):
    vocabulary = BytePairVocabulary.from_ranks(resolve_tokenizer_path(file))
    encode = make_tiktoken_encoder(vocabulary)
    encoded_tokens = merge_words(
        pa.array(vocabulary.tokens.values(), pa.binary()), vocabulary
    )
    assert encoded_tokens.values.tolist() == [
        id_ for id_, token in vocabulary.tokens.items() if token
    ]

    @settings(deadline=None, max_examples=200, database=None, derandomize=True)
    @given(
        st.text(st.characters(exclude_categories=["Cs"]))
        | st.text("ab e'\n0.", max_size=80)
    )
    def assert_matches_tiktoken(text):
        assert merge_words(
            vocabulary.pre_tokens(text), vocabulary
        ).values.tolist() == encode(text)

    assert_matches_tiktoken()


def test_pre_tokenization_matches_reference_for_all_letters_and_digits(
    ranks, merges, count_by_library
):
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    text = "".join(f"{character}'s " for character in characters)
    assert merge_words(
        ranks.pre_tokens(text), ranks
    ).values.tolist() == make_tiktoken_encoder(ranks)(text)
    assert len(merge_words(merges.pre_tokens(text), merges).values) == count_by_library(
        text
    )


def test_long_word_is_merged_in_small_chunks(merges):
    word = "".join(random.Random(0).choices(string.ascii_letters, k=300_000))
    words = merges.pre_tokens(word)
    chunks, chunks_per_word = merges.seams.cut(RaggedArray.from_binary(words))
    assert (
        chunks_per_word.tolist() == [len(chunks.lengths)]
        and chunks.lengths.max() < 1_000
    )
    tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    assert (
        merge_words(words, merges).values.tolist()
        == tokenizer.encode(word, add_special_tokens=False).ids
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairVocabulary.from_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_counts_tokens_in_edge_case_and_long_texts(spark, merges, count_by_library):
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    docs_df = with_conflicting_columns(documents(spark, texts), "n_tokens", "count")
    counts_by_id = collect_by_key(
        docs_df.withColumn("n_tokens", token_count(spark, "text", merges)), "doc_id"
    )
    assert [counts_by_id[n]["n_tokens"] for n in range(len(texts))] == list(
        map(count_by_library, texts)
    )
    assert documents(spark, []).select(token_count(spark, "text", merges)).count() == 0


def test_sample_token_counts_match_reference(spark, small, count_by_library):
    counts_by_id = collect_by_key(document_token_counts(spark, small), "doc_id")
    for doc in read_rows(small, "documents"):
        n_tokens = count_by_library(doc["text"])
        expected = {
            "n_bytes": len(doc["text"].encode()),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > 512,
        }
        assert counts_by_id.pop(doc["doc_id"]) == {"doc_id": doc["doc_id"], **expected}
    assert not counts_by_id


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_encodes_and_decodes_edge_case_and_long_texts(spark, ranks, block_bytes):
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    encode = make_tiktoken_encoder(ranks)
    conflicting_columns = (
        "token_ids",
        "decoded",
        "block",
        "row",
        "position",
        "id",
        "kept",
        "words",
    )
    docs_df = with_conflicting_columns(documents(spark, texts), *conflicting_columns)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 700}):
        result = collect_by_key(
            bpe.decode(
                bpe.encode(docs_df, ranks, block_bytes=block_bytes),
                ranks,
                keep_ids=True,
            ),
            "doc_id",
        )
    for doc_id, text in enumerate(texts):
        assert result[doc_id]["token_ids"] == encode(text or "")
        assert result[doc_id]["decoded"] == (text or "").encode()
        assert result[doc_id]["block"] == result[doc_id]["a.b c"] == "extra"


def test_encoding_handles_duplicate_or_missing_keys_and_empty_input(spark, ranks):
    rows = [{"doc_id": 1, "text": "one"}] * 2 + [
        {"doc_id": 1, "text": "two"},
        {"text": "three"},
        {},
    ]
    decoded = collect_rows(
        bpe.decode(bpe.encode(make_dataframe(spark, rows), ranks), ranks)
    )
    assert Counter(
        (row["doc_id"], row["decoded"].decode()) for row in decoded
    ) == Counter((row.get("doc_id"), row.get("text", "")) for row in rows)
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []).select("text"), ranks), ranks
        ).count()
        == 0
    )


def test_supports_token_ids_wider_than_16_bits(spark, ranks):
    tokens = {id_ + 100_000: token for id_, token in ranks.tokens.items()}
    offset_vocabulary = BytePairVocabulary(
        tokens, ranks.merges + np.int32([100_000, 100_000, 100_000, 0])
    )
    (row,) = collect_rows(
        bpe.decode(
            bpe.encode(documents(spark, ["wide ids"]), offset_vocabulary),
            offset_vocabulary,
            keep_ids=True,
        )
    )
    assert [id_ - 100_000 for id_ in row["token_ids"]] == make_tiktoken_encoder(ranks)(
        "wide ids"
    )
    assert row["decoded"] == b"wide ids"


def test_decodes_null_and_unknown_ids(spark, ranks):
    ids_df = spark.sql(
        "VALUES (0, NULL), (1, array()), (2, array(64, NULL, 99999, -1, 65)) AS ids(n, token_ids)"
    )
    decoded = collect_by_key(bpe.decode(ids_df, ranks), "n")
    assert [decoded[n]["decoded"].decode() for n in range(3)] == ["", "", "a���b"]


def test_round_trips_on_sample_data(spark, small, ranks):
    result_df = document_round_trips(spark, small)
    encode = make_tiktoken_encoder(ranks)
    shuffles = re.findall(r"Exchange (?!Hashed)(\w+)", get_executed_plan(result_df))
    assert len(shuffles) == 2, "only the distinct words and their ids are shuffled"
    digests = collect_by_key(result_df, "doc_id")
    for doc in read_rows(small, "documents"):
        ids = encode(doc["text"])
        assert digests.pop(doc["doc_id"]) == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
    assert not digests


def test_resolves_each_distinct_word_once_across_blocks(spark):
    docs_df = documents(spark, [f"same{n % 3}" for n in range(60)])
    exchange = WordExchange(
        docs_df,
        "text",
        lambda text: pa.array([text], pa.binary()),
        PassthroughColumns(docs_df),
        block_bytes=300,
    )

    def assign_random_ids(words, counts):
        return RaggedArray(
            np.random.default_rng().integers(1 << 62, size=len(words)),
            np.ones(len(words), int),
        ).to_binary()

    resolved_rows = collect_rows(
        exchange.resolve(
            assign_random_ids,
            lambda block: [block.answers.take(block.slots)],
            "ticket binary",
        )
    )
    assert len(resolved_rows) == 60
    assert len({(row["text"], row["ticket"]) for row in resolved_rows}) == 3
