"""Language identification using a nearest-centroid classifier over character n-gram TF-IDF vectors.

Each language has multiple centroids to cover different registers, scripts or topics. A text is
rejected as an unknown language if it is much further from its nearest centroid than is typical
for texts of that language and length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    col,
    when,
    xxhash64,
)

from eventweir.functions.columns import ColumnOrName, nested_literal, alias_columns
from eventweir.llm.ragged import RaggedArray
from eventweir.llm.texts import empty_if_null
from eventweir.llm.workers import prepare_workers, share

UNDETERMINED = "und"

_OTHER, _MARK, _LETTER = range(3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Code-like tokens such as addresses, paths and keys carry no language signal.
_CODE_CHAR_PATTERN = re.compile(r"[0-9@/=_]")
_CODE_TOKEN_PATTERN = re.compile(r"(?<![!-~])(?=[!-~]*?[0-9@/=_])[!-~]++")
_CLUSTERING_STEPS = 10
# Clusters below this fraction of a language's sample are treated as outliers and get no centroid.
_MIN_CLUSTER_SHARE = 0.03


@dataclass(frozen=True)
class LanguageSettings:
    """Hyperparameters for fitting a language identification model.

    N-grams of up to `max_ngram` characters are hashed to `feature_bits` bits. Each language gets up
    to `centroids` centroids, clustered from at most `sample_per_language` of its distinct texts;
    all other statistics use the full labelled dataset. A text is rejected if its cosine similarity
    is below `rejection_ratio` times the baseline. Fitting more than `max_languages` languages raises
    an error, which bounds the size of the broadcast model (1 MB per language at the defaults).
    """

    max_ngram: int = 3
    feature_bits: int = 16
    centroids: int = 4
    sample_per_language: int = 1000
    rejection_ratio: float = 0.3
    max_languages: int = 250


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    `centroids` has one unit-norm column per entry of `languages`, in which a language may repeat.
    `usual` holds each language's baseline: length bands (see `_length_band`) and the mean cosine
    similarity of its correctly classified training texts in each band.
    """

    settings: LanguageSettings
    idf: np.ndarray
    languages: tuple[str, ...] = ()
    centroids: np.ndarray | None = None
    usual: dict[str, tuple[list[float], list[float]]] = field(default_factory=dict)

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and L2-normalised TF-IDF weights. Both may be empty."""
        features, counts = _count_ngrams(text, self.settings)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        return features, weights / (np.linalg.norm(weights) or 1)

    def classify(self, text: str) -> dict:
        features, weights = self.vector(text)
        if not len(features) or not self.languages:
            return {
                "lang": UNDETERMINED,
                "score": 0.0,
                "rejected": not len(features),
                "length_band": 0.0,
            }
        similarities = weights @ self.centroids.take(features, axis=0)
        nearest_idx = similarities.argmax()
        band = _length_band(len(features))
        language = self.languages[nearest_idx]
        score = min(float(similarities[nearest_idx]), 1.0)
        baseline = np.interp(band, *self.usual.get(language, ([0], [0])))
        rejected = score == 0 or score < self.settings.rejection_ratio * baseline
        return {
            "lang": language,
            "score": score,
            "rejected": bool(rejected),
            "length_band": band,
        }


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Fit a model on the full text of labelled rows containing a letter. With no such rows, it has no languages."""
    prepare_workers(labelled.sparkSession)
    examples = labelled.select(
        *alias_columns(text=col(text), lang=col(lang).cast("string"))
    )
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    examples = examples.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    counts = (
        examples.groupBy("lang")
        .agg(F.count("*"), approx_count_distinct("draw"))
        .take(settings.max_languages + 1)
    )
    if len(counts) > settings.max_languages:
        raise ValueError(
            f"there are more than max_languages = {settings.max_languages} languages"
        )
    idf = _inverse_document_frequencies(
        examples, {language: n_docs for language, n_docs, _ in counts}, settings
    )
    sample = _sample(
        examples, {language: n_distinct for language, _, n_distinct in counts}, settings
    )
    model = _fit_centroids(LanguageModel(settings, idf), sample)
    return _fit_baseline_cosines(model, examples)


def predict_language(
    spark: SparkSession, text: ColumnOrName, model: LanguageModel
) -> Column:
    """Return a struct column with the nearest centroid's `lang`, the cosine similarity as `score`, and `rejected`.

    Texts are never truncated. Null texts and texts without letters are rejected as `und` with
    score 0. If the model has no languages, all other texts are also `und` but are not rejected, as
    there are no centroids to compare against. Ties are broken alphabetically by language.
    """
    broadcast_model = share(spark, model)
    result_type = pa.struct(
        {
            "lang": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
            "length_band": pa.float64(),
        }
    )

    @arrow_udf(
        "struct<lang: string, score: double, rejected: boolean, length_band: double>"
    )
    def nearest_centroid(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.classify(value.as_py()) for value in texts],
            result_type,
        )

    return nearest_centroid(empty_if_null(text))


def drop_unknown_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Filter out rows whose text the model rejects as an unknown language, leaving the columns unchanged."""
    return docs.filter(~predict_language(docs.sparkSession, text, model)["rejected"])


@cache
def _character_classes() -> np.ndarray:
    characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in ((_MARK, r"\p{M}+"), (_LETTER, r"\p{L}+")):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


def _classify_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    return code_points, _character_classes().take(code_points)


def _count_ngrams(
    text: str, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Count hashed n-grams in the lowercased text, collapsing word separators to a single space.

    Code-like tokens are excluded unless they contain the only letters in the text.
    """
    code_points, classes = _classify_characters(
        _CODE_TOKEN_PATTERN.sub(" ", text) if _CODE_CHAR_PATTERN.search(text) else text
    )
    if classes.max() != _LETTER:
        code_points, classes = _classify_characters(text)
    if classes.max() != _LETTER:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    in_word = classes != _OTHER
    code_points = np.where(in_word, code_points, ord(" "))[
        in_word | np.concatenate(([True], in_word[:-1]))
    ]
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, settings.max_ngram):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ prefix_hashes >> 15 ^ code_points[offset:])
            * _HASH_MULTIPLIER
        )
    # Drop space unigrams, which carry no language signal.
    hashes[0] = hashes[0][code_points != ord(" ")]
    return np.unique(
        np.concatenate(hashes) >> (32 - settings.feature_bits), return_counts=True
    )


def _length_band(distinct_ngrams: int) -> float:
    """Return the log-scaled distinct n-gram count, since similarity grows with n-gram diversity, not raw length."""
    return 2 * float(np.log2(distinct_ngrams))


def _inverse_document_frequencies(
    examples: DataFrame, doc_counts: Mapping[str, int], settings: LanguageSettings
) -> np.ndarray:
    """Compute IDF, weighting languages equally so the majority language is not underweighted in mixed texts."""
    n_features = 1 << settings.feature_bits
    total_docs = sum(doc_counts.values())
    # Integer weights make the sums independent of aggregation order.
    weights = {
        language: 16 * total_docs // n_docs for language, n_docs in doc_counts.items()
    }

    def sum_feature_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_features, np.int64)
        for batch in batches:
            for value, language in zip(batch["text"], batch["lang"].to_pylist()):
                totals[_count_ngrams(value.as_py(), settings)[0]] += weights[language]
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "weight": totals[totals > 0]}
        )

    partial_sums = examples.select("text", "lang").mapInArrow(
        sum_feature_weights, "feature long, weight long"
    )
    features, totals = (
        partial_sums.groupBy("feature").agg(F.sum("weight")).toArrow().columns
    )
    total_weight = sum(
        weights[language] * n_docs for language, n_docs in doc_counts.items()
    )
    doc_frequencies = np.bincount(
        features.to_numpy(), totals.to_numpy(), n_features
    ) / (total_weight or 1)
    return (1 + np.log((1 + total_docs) / (1 + total_docs * doc_frequencies))).astype(
        np.float32
    )


def _sample(
    examples: DataFrame, distinct_counts: Mapping[str, int], settings: LanguageSettings
) -> DataFrame:
    """Sample about 1.5x the target number of distinct texts per language, using the `draw` hash in [0, 1]."""
    fractions = {
        language: 1.5 * settings.sample_per_language / count
        for language, count in distinct_counts.items()
    }
    is_sampled = (
        col("draw") <= nested_literal(fractions, "map<string, double>")[col("lang")]
    )
    return examples.filter(is_sampled).dropDuplicates(["lang", "draw"])


def _fit_centroids(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    broadcast_model = share(sample.sparkSession, model)
    settings = model.settings

    def cluster_texts(group: pa.Table) -> pa.Table:
        texts = group.sort_by("draw")["text"][: settings.sample_per_language]
        centroids = _spherical_k_means(
            [broadcast_model.value.vector(value.as_py()) for value in texts], settings
        )
        return pa.table(
            {
                "lang": group["lang"][:1],
                "centroids": [centroids.astype(np.float32).ravel()],
            }
        )

    centroid_table = (
        sample.groupBy("lang")
        .applyInArrow(cluster_texts, "lang string, centroids array<float>")
        .toArrow()
    )
    centroid_table = centroid_table.sort_by("lang")
    values = RaggedArray.from_lists(centroid_table["centroids"])
    languages = np.repeat(
        centroid_table["lang"].to_numpy(), values.lengths // len(model.idf)
    )
    return replace(
        model,
        languages=tuple(languages),
        centroids=values.values.reshape(-1, len(model.idf)).T.copy(),
    )


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], settings: LanguageSettings
) -> np.ndarray:
    """Return unit-norm centroids, one per row. Round-robin initialisation assumes `vectors` is in random order."""
    features, weights = map(np.concatenate, zip(*vectors))
    lengths = np.array([len(indices) for indices, _ in vectors])
    n_features = 1 << settings.feature_bits
    labels = np.arange(len(vectors)) % settings.centroids
    for _ in range(_CLUSTERING_STEPS):
        cluster_sizes = np.bincount(labels)
        sums = np.bincount(
            np.repeat(labels, lengths) * n_features + features,
            weights,
            len(cluster_sizes) * n_features,
        )
        sums = sums.reshape(-1, n_features)[
            cluster_sizes >= min(_MIN_CLUSTER_SHARE * len(vectors), cluster_sizes.max())
        ]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        labels = np.argmax(
            [
                RaggedArray(centroid[features] * weights, lengths).sums()
                for centroid in centroids
            ],
            axis=0,
        )
    return centroids


def _fit_baseline_cosines(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    predictions = examples.select(
        "lang", predict_language(examples.sparkSession, "text", model).alias("found")
    )
    # Decimal sums are order-independent, so the thresholds do not depend on partitioning.
    score_if_correct = when(col("found.lang") == col("lang"), col("found.score")).cast(
        "decimal(7, 6)"
    )
    means = (
        predictions.groupBy("lang", F.round("found.length_band"))
        .agg(avg(score_if_correct))
        .collect()
    )
    baselines = {language: ([0.0], [0.0]) for language in model.languages}
    for language, band, similarity in sorted(
        row for row in means if row[2] is not None
    ):
        baselines[language][0].append(band)
        baselines[language][1].append(float(similarity))
    return replace(model, usual=baselines)
