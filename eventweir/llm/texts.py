"""Shared text helpers. Null text is treated as empty, and words are delimited by ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from eventweir.functions.columns import ColumnOrName, to_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: ColumnOrName) -> Column:
    return coalesce(to_column(text), lit(""))


def word_count(text: ColumnOrName) -> Column:
    return regexp_count(empty_if_null(text), lit(WORD_PATTERN)).cast("bigint")


def split_lowercase_words(text: str) -> list[bytes]:
    """Return the matches of `WORD_PATTERN` as UTF-8 bytes, lowercasing ASCII letters only."""
    return text.encode().lower().split()
