"""Small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two words",
    "It's  they'll WE'VE 'tis   done.\n\n\nNext\tline \n",
    "naïve ÉCOLE Straße İstanbul ǅ ﬁ e\u0301",
    "no\u00a0break\u2003em\u2028line\x85next\x1cfile\u200bzero\x00nul",
    "日本語のテキスト、한국어 и русский 🙂👩\u200d👩\u200d👧",
    "1234567890 3.14 ²³ ½ ٣",
    "a<|endoftext|>b <|endoftext|><|endoftext|> <|endoftext",
    "a" * 1001 + " " + "ab" * 700 + " " + "=" * 333 + " " * 77,
    "repeated row",
    "repeated row",
]
# Two synthetic languages with no syllables in common.
SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni ra ru mi".split(),
    "zu": "zug sch wel fex bly dwe chy gul vep".split(),
}


def make_text(language, num_words, seed):
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_long_text(num_words=60_000):
    return make_text("ka", num_words // 2, 0) + " " + make_text("zu", num_words // 2, 0)


def make_dataframe(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema)).repartition(
        partitions
    )


def documents(spark, texts, partitions=3):
    return make_dataframe(
        spark,
        ({"doc_id": n, "text": text} for n, text in enumerate(texts)),
        partitions=partitions,
    )


def with_conflicting_columns(df, *names):
    """Add string columns that collide with an operator's internal names, one whose name needs quoting, and a map."""
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in (*names, "a.b c")),
        "map('k', 1) AS a_map",
    )


def collect_by_key(df, key):
    return {row[key]: row for row in df.toArrow().to_pylist()}
