"""Tests for language identification: held-out accuracy and rejection of unknown languages."""

import zlib

import numpy as np
import pytest

from eventweir.llm.language_id import (
    LanguageSettings,
    drop_unknown_languages,
    fit_languages,
    predict_language,
)
from eventweir.llm.queries import document_languages
from tests.helpers import read_rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_key,
    documents,
    make_dataframe,
    make_text,
    with_conflicting_columns,
)

LABELLED_ROWS = [
    {"text": make_text(lang, 2 + n * n // 8, n), "lang": lang}
    for lang in SYLLABLES
    for n in range(60)
]
UNUSABLE_ROWS = [
    {"text": None, "lang": "xx"},
    {"text": "123", "lang": "xx"},
    {"text": "unlabelled", "lang": None},
]
SETTINGS = LanguageSettings(sample_per_language=40)


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        make_dataframe(spark, LABELLED_ROWS + UNUSABLE_ROWS), settings=SETTINGS
    )


def test_held_out_accuracy_on_sample_data(spark, small):
    predictions = collect_by_key(document_languages(spark, small), "doc_id")
    docs = read_rows(small, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )
    assert np.mean([row["rejected"] for row in predictions.values()]) <= 0.01
    assert len(predictions) == len(docs) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == set(SYLLABLES) and all(
        model.languages.count(lang) > 1 for lang in SYLLABLES
    )
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1)


def test_model_is_independent_of_partitioning(spark, model):
    refit_model = fit_languages(
        make_dataframe(spark, reversed(LABELLED_ROWS), partitions=5), settings=SETTINGS
    )
    assert (
        refit_model.centroids == model.centroids
    ).all() and refit_model.usual == model.usual


def test_handles_edge_cases_unknown_languages_and_long_texts(spark, model):
    unknown_lang_texts = (
        "Съешь же ещё этих мягких булок",
        "The quick brown fox jumps over the lazy dog and hides in his hole",
    )
    mixed_text = make_text("ka", 3_000, 1) + " " + make_text("zu", 60_000, 1)
    texts = [
        None,
        "",
        "12 + 3 \u0301",
        *unknown_lang_texts,
        "Kita",
        make_text("zu", 50, -1).upper(),
        mixed_text,
        mixed_text,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "rejected", "found"
    )
    predictions = collect_by_key(
        docs.select("doc_id", predict_language(spark, "text", model).alias("it")),
        "doc_id",
    )
    predictions = [predictions[n]["it"] for n in range(len(texts))]
    assert [(pred["lang"], pred["score"]) for pred in predictions[:3]] == [
        ("und", 0.0)
    ] * 3
    assert all(pred["lang"] in SYLLABLES for pred in predictions[3:5])
    assert [pred["lang"] for pred in predictions[5:]] == ["ka", "zu", "zu", "zu"]
    filtered_df = drop_unknown_languages(docs, model)
    assert (
        sorted(collect_by_key(filtered_df, "doc_id")) == [5, 6, 7, 8]
        and filtered_df.columns == docs.columns
    )


def test_short_text_containing_api_key_is_not_rejected(model):
    baseline = model.classify("kita nami")
    assert (
        model.classify("kita XQ7ZWVJ2HQPB9FXW nami jo@made-up.example") == baseline
        and not baseline["rejected"]
    )
    assert model.classify("kita2")["lang"] == "ka"


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = fit_languages(
        make_dataframe(
            spark, [{"text": "same text", "lang": lang} for lang in ("b", "a", "b")]
        )
    )
    assert tied_model.classify("same text")["lang"] == "a"


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_languages(make_dataframe(spark, []))
    assert empty_model.classify("some text")["lang"] == "und"
    assert sorted(
        collect_by_key(
            drop_unknown_languages(documents(spark, ["some text", None]), empty_model),
            "doc_id",
        )
    ) == [0]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(
            make_dataframe(spark, LABELLED_ROWS),
            settings=LanguageSettings(max_languages=1),
        )
