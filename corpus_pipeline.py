"""Pipeline that turns raw documents into token ids in training order.

Each stage is a function of (spark, docs, sf_dir). Its output is checkpointed to Parquet and read back
as the next stage's `docs`, so an executor failure recomputes at most part of one stage. All stages
except the last preserve their input columns. Every stage handles empty input, nulls, duplicate
rows and extra columns; see each stage's docstring for how such rows are treated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_extract, size, struct, when

from eventweir.functions.columns import alias_columns
from eventweir.llm.language_id import drop_unknown_languages, fit_languages
from eventweir.llm.mixing import (
    build_round_robin_schedule,
    expand_to_training_order,
    plan_mix,
)
from eventweir.llm.pii import replace_entities
from eventweir.llm.queries import (
    CURRICULUM,
    MIX,
    read_corpus_table,
    round_trip_tokenize,
)
from eventweir.llm.simhash import SimHashSettings, drop_near_duplicates
from eventweir.llm.texts import word_count
from eventweir.sources.scratch import IterationCheckpointer, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the labelled documents.

    Texts that are null or contain no letters are dropped. A null or incorrect `lang` does not drop a
    row and is left unchanged. If no documents are labelled, every text containing a letter is kept.
    """
    return drop_unknown_languages(docs, fit_languages(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Identical rows are also deduplicated."""
    return drop_near_duplicates(
        docs, settings=SimHashSettings(shingle_words=3, radius=3)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates and update `n_chars`. Rows without matches are unchanged."""
    replaced = replace_entities(
        docs.select("text", struct("*").withField("text", lit("")).alias("row"))
    )
    n_chars = when(size("entities") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return replaced.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 2 times according to the curriculum, sorted by training position.

    A null source is treated as a separate source. Texts with no words are excluded.
    """
    sized_docs = docs.select(
        "doc_id", "source", *alias_columns(size=word_count("text"), row=struct("*"))
    )
    return expand_to_training_order(
        plan_mix(sized_docs, build_round_robin_schedule(docs, CURRICULUM), "size", MIX)
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `token_ids`, with digests of the ids and of their decoded bytes.

    Sorting by `shard` and `shard_row` restores the training order. A null or empty text has no ids.
    """
    return round_trip_tokenize(
        docs.select(
            "doc_id", "lang", "source", *_get_file_position_columns(docs), "text"
        ),
        keep_ids=True,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Scratch space holds at most two stage outputs at a time."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with scratch_scope():
            docs, _ = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def _get_file_position_columns(docs: DataFrame) -> list[Column]:
    """Return columns for each row's source part file number and row index, or nulls if unavailable."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        file_metadata = lit(None).cast("struct<file_name: string, row_index: bigint>")
    part_number = regexp_extract(
        file_metadata["file_name"], r"^part-(\d+)", 1
    ).try_cast("int")
    return alias_columns(shard=part_number, shard_row=file_metadata["row_index"])
