"""Integration tests for the corpus pipeline. All PII in these documents is synthetic."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from eventweir.llm.vocabularies import BytePairVocabulary, resolve_tokenizer_path
from tests.helpers import collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_dataframe,
    make_long_text,
    make_text,
    with_conflicting_columns,
)
from tests.test_lost_executors import losing_executor_data


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {n: make_text(("ka", "zu")[n % 2], 150, n) for n in range(60)}
    texts |= {
        60: texts[0],
        61: make_long_text(4_000),
        62: make_long_text(4_000) + " ka",
        63: f"{make_text('zu', 150, 63)} jo@made-up.example",
    }
    texts |= {
        64: None,
        65: "",
        66: "12 34",
        67: "Совсем другой язык, которого никто не учил",
    }
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": ("ka", "zu")[n % 2] if n < 60 else None,
            "source": ("a", "b", None)[n % 3],
            "n_chars": -1,
        }
        for n, text in texts.items()
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, [*rows, rows[5], {}]),
        "row",
        "size",
        "position",
        "entities",
        "fingerprint",
        "shard",
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = pq.read_table(tmp_path / name).to_pylist()
    ids = {name: [row["doc_id"] for row in result] for name, result in results.items()}

    assert sorted(ids["language_id"]) == sorted([*range(64), 5])
    assert (
        sorted(ids["simhash_near_dedup"]) == sorted(ids["pii"]) == [*range(60), 61, 63]
    )
    (redacted,) = [row for row in results["pii"] if row["text"] != texts[row["doc_id"]]]
    assert (
        redacted["doc_id"] == 63
        and "made-up" not in redacted["text"]
        and redacted["n_chars"] == len(redacted["text"])
    )
    assert (
        set(Counter(ids["mixing"]).values()) == {1, 2} and ids["mixing"].count(63) == 2
    )

    tokens = BytePairVocabulary.from_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    ).tokens
    encoded_rows = sorted(
        results["bpe"], key=lambda row: (row["shard"], row["shard_row"])
    )
    for row, mixed_row in zip(encoded_rows, results["mixing"], strict=True):
        assert b"".join(map(tokens.get, row["token_ids"])) == mixed_row["text"].encode()
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(mixed_row["text"].encode()).hexdigest()
        )


def test_language_stage_trains_on_all_labelled_documents(spark):
    rows = [
        {"doc_id": n, "text": make_text("ka", 150, n), "lang": "ka"} for n in range(40)
    ]
    # All documents in the rare language fall in the 25% holdout split used by `document_languages`.
    rare_lang_ids = [n for n in range(40, 80) if zlib.crc32(str(n).encode()) % 4 == 2][
        :3
    ]
    rows += [
        {"doc_id": n, "text": "Редкий язык, на котором мало кто пишет", "lang": "ru"}
        for n in rare_lang_ids
    ]
    filtered_rows = collect_rows(
        corpus_pipeline.keep_known_languages(spark, make_dataframe(spark, rows), "")
    )
    assert Counter(row["lang"] for row in filtered_rows) == {"ka": 40, "ru": 3}


def test_all_stages_handle_null_and_duplicate_rows(spark):
    docs = make_dataframe(spark, [{}, {}, {"text": "ka ki ko"}, {"text": "ka ki ko"}])
    assert [stage(spark, docs, "").count() for _, stage in corpus_pipeline.STAGES] == [
        2,
        2,
        4,
        3,
        4,
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_tokens_are_unchanged_after_shuffle_output_loss(spark, tiny):
    def run_pipeline():
        return Counter(
            (row["doc_id"], row["ids_sha256"])
            for row in collect_rows(corpus_pipeline.run(spark, tiny))
        )

    baseline = run_pipeline()
    with losing_executor_data(spark, seconds_apart=2):
        assert run_pipeline() == baseline
    assert len(baseline) > 100
