"""Test lattice likelihoods against a brute-force enumeration of all segmentations."""

import base64
import math
import random
import re
import struct
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from eventweir.llm.lattice import UnigramModel
from eventweir.llm.lattice_model import score_texts
from eventweir.llm.queries import document_likelihoods
from eventweir.llm.vocabularies import resolve_tokenizer_path
from tests.helpers import read_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_dataframe,
    make_long_text,
    make_text,
    with_conflicting_columns,
)

END_TOKEN = None


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def segmentations(vocabulary):
    """Return a function that lists every segmentation of a byte string as (probability, pieces)."""
    piece_probs = dict(zip(vocabulary.pieces, np.exp(vocabulary.scores)))

    @cache
    def segment(remaining):
        prefixes = [
            remaining[:n]
            for n in range(1, len(remaining) + 1)
            if remaining[:n] in piece_probs
        ]
        paths = [
            (piece_probs[prefix] * p, (prefix, *tail))
            for prefix in prefixes
            for p, tail in segment(remaining[len(prefix) :])
        ]
        return paths if remaining else [(1.0, ())]

    return segment


def tokens(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END_TOKEN,
    ]


def assert_word_model(scored, texts, train_ids):
    counts = Counter(token for id_ in train_ids for token in tokens(texts[id_]))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert scored.keys() == texts.keys()
    for id_, text in texts.items():
        row, token_counts = scored[id_], [counts[token] for token in tokens(text)]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts)
        )
        assert -math.inf < row["score"] < 0


def test_forward_algorithm_sums_all_segmentations(vocabulary, segmentations):
    words = [
        word.encode()
        for word in ("the", "", "unbelievable", "aaaaaaaaa", "straße", "🙂\x00", "日本")
    ]
    counts = np.arange(1, len(words) + 1)
    assert np.exp(vocabulary.scores).sum() == pytest.approx(1)
    likelihoods = [
        sum(prob for prob, _ in segmentations(b" " + word)) for word in words
    ]
    assert vocabulary.log_likelihoods(pa.array(words)) == pytest.approx(
        np.log(likelihoods)
    )

    expected = Counter()
    for word, count, likelihood in zip(words, counts, likelihoods):
        for prob, pieces in segmentations(b" " + word):
            for piece in pieces:
                expected[piece] += count * prob / likelihood
    piece_counts = vocabulary.expected_uses(pa.array(words), counts)
    assert np.allclose(piece_counts, [expected[piece] for piece in vocabulary.pieces])


def test_long_word_matches_single_forward_pass(vocabulary):
    word = base64.b64encode(random.Random(0).randbytes(105_000))
    scores = dict(zip(vocabulary.pieces, vocabulary.scores))
    prefixed_word = b" " + word
    forward = [0.0]
    max_piece_length = max(map(len, scores))
    for end in range(1, len(prefixed_word) + 1):
        starts = [
            start
            for start in range(max(end - max_piece_length, 0), end)
            if prefixed_word[start:end] in scores
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + scores[prefixed_word[start:end]] for start in starts]
            )
        )
    words = pa.array([b"a", word, b"bc"])
    assert vocabulary.log_likelihoods(words)[1] == pytest.approx(forward[-1], rel=1e-9)
    bytes_covered = vocabulary.expected_uses(words, np.array([5, 2, 7])) @ list(
        map(len, vocabulary.pieces)
    )
    assert bytes_covered == pytest.approx(
        5 * len(" a") + 2 * len(prefixed_word) + 7 * len(" bc"), rel=1e-9
    )


def test_loading_unigram_model_preserves_probability_ratios(tmp_path):
    def encode_field(content):
        return b"\x0a" + bytes([len(content)]) + content

    # Build a synthetic model in protobuf wire format. Each piece has a score and a type (1 = normal, 2 = unknown).
    pieces = [
        ("<unk>", 0, 2),
        ("\u2581a", -1.25, 1),
        ("\u2581", -2.5, 1),
        ("a", -3.75, 1),
    ]
    records = (
        encode_field(piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in pieces
    )
    (tmp_path / "unigram.model").write_bytes(b"".join(map(encode_field, records)))
    model = UnigramModel.from_sentencepiece(tmp_path / "unigram.model")
    word_prob, space_prob, letter_prob = np.exp([-1.25, -2.5, -3.75]) / (
        np.exp([-1.25, -2.5, -3.75]) @ [1, 1, 255]
    )
    assert model.log_likelihoods(pa.array([b"a"])) == pytest.approx(
        [math.log(word_prob + space_prob * letter_prob)]
    )


def test_text_score_marginalizes_over_full_lattice(spark, vocabulary, segmentations):
    (row,) = collect_rows(
        score_texts(
            documents(spark, ["To  be\nor"]), vocabulary, lit(None), adaptation_steps=0
        )
    )
    end_prob = 1 / len(vocabulary.pieces)
    likelihood = sum(
        prob * (1 - end_prob) ** len(pieces) * end_prob
        for prob, pieces in segmentations(b" to be or")
    )
    assert row["score"] == pytest.approx(math.log10(likelihood))
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (4, 0, 0, 0)


def test_scores_edge_case_and_long_texts_in_small_blocks(spark, vocabulary):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, make_long_text(), "x" * 20_000]))
    docs_df = with_conflicting_columns(
        documents(spark, texts.values()), "score", "count", "word", "counted"
    )
    scored = collect_by_key(
        score_texts(docs_df, vocabulary, col("doc_id") % 4 > 0, block_bytes=300),
        "doc_id",
    )
    assert_word_model(scored, texts, [id_ for id_ in texts if id_ % 4])
    assert (
        scored[0]["score"] == scored[1]["score"] == scored[3]["score"]
        and scored[0]["word"] == "extra"
    )


def test_adaptation_favours_held_out_text_in_training_language(spark, vocabulary):
    docs_df = documents(
        spark,
        [
            make_text("ka", 200, -1),
            make_text("zu", 200, -1),
            *(make_text("ka", 500, n) for n in range(40)),
        ],
    )
    baseline, adapted = (
        collect_by_key(
            score_texts(docs_df, vocabulary, col("doc_id") > 1, adaptation_steps=n),
            "doc_id",
        )
        for n in (0, 2)
    )
    assert (
        adapted[0]["score"] > 0.6 * baseline[0]["score"]
        and adapted[1]["score"] < baseline[1]["score"]
    )


def test_handles_empty_input_and_all_null_rows(spark, vocabulary):
    assert score_texts(make_dataframe(spark, []), vocabulary, lit(True)).count() == 0
    scored = collect_rows(
        score_texts(make_dataframe(spark, [{}, {}]), vocabulary, lit(True))
    )
    assert [
        (row["n_tokens"], row["n_known"], row["train_tokens"]) for row in scored
    ] == [(1, 1, 2)] * 2


def test_document_likelihoods_on_sample_data(spark, tiny):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(tiny, "documents")}
    train_ids = [id_ for id_ in texts if zlib.crc32(str(id_).encode()) % 10]
    scored = collect_by_key(document_likelihoods(spark, tiny), "doc_id")
    assert_word_model(scored, texts, train_ids)
    assert sorted(id_ for id_, row in scored.items() if not row["held_out"]) == sorted(
        train_ids
    )
