"""Queries that run the LLM operators on full tables in a data directory, using production settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding, label), each stored at `<data_dir>/<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    length,
    octet_length,
    sha2,
    size,
)

from eventweir.functions.columns import alias_columns
from eventweir.llm import bpe
from eventweir.llm.embedding_links import link_embeddings
from eventweir.llm.html_extraction import extract_articles
from eventweir.llm.language_id import LanguageModel, fit_languages, predict_language
from eventweir.llm.lattice import UnigramModel
from eventweir.llm.lattice_model import score_texts
from eventweir.llm.mixing import MixSettings, build_round_robin_schedule, plan_mix
from eventweir.llm.neighbours import NeighbourIndex
from eventweir.llm.pii import replace_entities
from eventweir.llm.simhash import find_near_duplicate_groups
from eventweir.llm.texts import empty_if_null, word_count
from eventweir.llm.token_counts import token_count
from eventweir.llm.vocabularies import BytePairVocabulary, resolve_tokenizer_path
from eventweir.llm.word_exchange import BLOCK_COLUMN
from eventweir.sources.archives import spread_single_file
from eventweir.sources.scratch import materialize

# Sampling weights at the start, middle and end of training, assigned to sources round-robin. They
# average 5, 2 and 1: high-weight sources are front-loaded, and low-weight sources ramp up later.
CURRICULUM = ((6, 5, 4), (2, 2, 2), (0.5, 1, 1.5))
MIX = MixSettings(volume=1.5, max_epochs=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = docs.select(
        "doc_id",
        predict_language(spark, "text", fit_language_model(docs)).alias("found"),
    )
    return predictions.select(
        "doc_id",
        *alias_columns(held_out=_in_fold(2, 4), lang_pred=col("found.lang")),
        "found.score",
        "found.rejected",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = "", limit: int = 512
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a context length of `limit` tokens."""
    vocabulary = BytePairVocabulary.from_json(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    size_columns = alias_columns(
        n_bytes=octet_length(empty_if_null("text")).cast("bigint"),
        n_tokens=token_count(spark, "text", vocabulary),
    )
    counts = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", *size_columns
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates, and list the replacements."""
    pseudonymised = replace_entities(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        size("entities").cast("bigint").alias("n_entities"),
        "entities",
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Compute each document's log10 probability over all segmentations. Training excludes the 10% marked `held_out`."""
    vocabulary = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, 10).alias("held_out"), "text"
    )
    return score_texts(docs, vocabulary, training=~col("held_out"))


def document_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    return round_trip_tokenize(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        tokenizer_dir,
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label into connected components at cosine similarity >= 0.98."""
    return link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group, linking at Hamming distance <= 3."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(
        doc_sizes, build_round_robin_schedule(doc_sizes, CURRICULUM), "size", MIX
    )
    usage_columns = alias_columns(
        taken=col("size") * size("positions"), position=get("positions", 0)
    )
    report = plan.select(
        "doc_id", "size", "source_size", "target", *usage_columns, "positions", "source"
    )
    return report.orderBy(asc_nulls_last("position"), "doc_id")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours in the full table for each vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return NeighbourIndex(vectors).search(vectors.filter(col("vec_id") % 100 == 0))


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spread_single_file(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), data_dir, table_name
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on 75% of the documents, holding out the rest to measure accuracy."""
    return fit_languages(docs.filter(~_in_fold(2, 4)))


def round_trip_tokenize(
    docs: DataFrame, tokenizer_dir: str = "", *, keep_ids: bool = False
) -> DataFrame:
    """Encode and decode `text`, replacing it with `n_tokens`, `ids_sha256`, `decoded_sha256` and optionally `token_ids`."""
    vocabulary = BytePairVocabulary.from_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    ids_string = concat_ws(" ", col("token_ids").cast("array<string>"))
    summary_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2(ids_string, 256),
    }
    encoded = bpe.encode(docs, vocabulary).withColumns(summary_columns)
    decoded = bpe.decode(
        encoded, vocabulary, keep_ids=keep_ids, partitioned_by=BLOCK_COLUMN
    )
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "decoded", BLOCK_COLUMN
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by CRC32 of `doc_id`, so other tools can reproduce the split. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
