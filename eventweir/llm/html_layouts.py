"""Detect a host's page layouts from the names (classes and ids) of its elements.

A name is shared if it appears on the pages of several stories. Other names, such as the id of a
single post, carry no template information and are treated as wildcards. A shared name that appears
in at most half of the host's stories is layout-specific, and the outermost such name on a page
identifies its layout. Pages without one use `DEFAULT_LAYOUT`.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from eventweir.functions.columns import alias_columns
from eventweir.llm.html_articles import MIN_TEMPLATE_PAGES
from eventweir.llm.html_pages import parse_page
from eventweir.llm.wrappers import TEXT
from eventweir.operators.skew import join_lookup
from eventweir.sources.scratch import materialize

# Treated as a name present on every page, nested deeper than all other names.
DEFAULT_LAYOUT = ""
_NAME_OCCURRENCES_TYPE = pa.list_(
    pa.struct({"layout": pa.string(), "depth": pa.int32(), "story": pa.int64()})
)


def find_layouts(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the shared names (`host`, `layout`, `stories`) and per-layout examples for `pages` (`host`, `html`).

    A page is a training example for every layout whose name it contains, so an optional element never
    isolates a few pages in their own training set. It is also an example for the default layout, with
    its layout-specific elements excluded through the `hidden` column.
    """
    pages = _with_digest(pages)
    occurrences = _extract_name_occurrences(pages)
    story_counts = occurrences.groupBy("host", "layout").agg(
        count_distinct("story").alias("stories")
    )
    is_default = col("layout") == DEFAULT_LAYOUT
    shared_names = materialize(
        story_counts.filter(is_default | (col("stories") >= MIN_TEMPLATE_PAGES))
    )
    host_totals = shared_names.filter(is_default).select(
        "host", col("stories").alias("total")
    )
    name_stats = join_lookup(shared_names, host_totals, ["host"], "inner")
    page_layouts = _choose_layouts(
        occurrences,
        name_stats.withColumn(
            "eligible", is_default | (2 * col("stories") <= col("total"))
        ),
    )

    candidates = page_layouts.select(
        "host", "page", explode("candidates").alias("layout")
    )
    active_layouts = (
        page_layouts.select("host", "layout")
        .union(shared_names.filter(is_default).select("host", "layout"))
        .distinct()
    )
    training_layouts = join_lookup(
        candidates, active_layouts, ["host", "layout"], "inner"
    )
    training_layouts = training_layouts.groupBy("host", "page").agg(
        collect_list("layout").alias("layouts")
    )
    examples = join_lookup(
        pages,
        page_layouts.drop("layout").join(training_layouts, ["host", "page"]),
        ["host", "page"],
        "inner",
    )
    examples = examples.withColumn("layout", explode("layouts"))
    return shared_names, examples.withColumn(
        "hidden", when(is_default, col("candidates"))
    )


def with_layouts(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add each page's `layout` and `shared` names. `shared` is null unless the host is split into layouts."""
    shared_names = wrappers.filter(isnotnull("stories"))
    if shared_names.isEmpty():
        return pages.select(
            "*",
            *alias_columns(
                layout=lit(DEFAULT_LAYOUT), shared=lit(None).cast("array<string>")
            ),
        )
    pages = _with_digest(pages)
    split_hosts = shared_names.filter(col("layout") == DEFAULT_LAYOUT).select("host")
    occurrences = _extract_name_occurrences(
        join_lookup(
            pages.select("host", "page", "html"), split_hosts, ["host"], "inner"
        )
    )
    page_layouts = _choose_layouts(
        occurrences, shared_names.withColumn("eligible", isnotnull("wrapper"))
    ).drop("candidates")
    return (
        join_lookup(pages, page_layouts, ["host", "page"], "left")
        .drop("page")
        .fillna({"layout": DEFAULT_LAYOUT})
    )


def _with_digest(pages: DataFrame) -> DataFrame:
    return pages.withColumn("page", unhex(sha2("html", 256)))


def _extract_name_occurrences(pages: DataFrame) -> DataFrame:
    @arrow_udf("array<struct<layout: string, depth: int, story: bigint>>")
    def extract_names(html_docs: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_names(html.as_py()) for html in html_docs],
            _NAME_OCCURRENCES_TYPE,
        )

    return materialize(pages.select("host", "page", inline(extract_names("html"))))


def _extract_page_names(html: str) -> list[tuple[str, int, int]]:
    """Return a (name, minimum depth, story id) tuple for each name on the page."""
    root = parse_page(html).wrapper
    story_id = next((node.story for node in root.walk() if node.label == TEXT), 0)
    depths, level, depth = {}, [root], 0
    while level:
        depths = {node.label: depth for node in level if "." in node.label} | depths
        level, depth = [child for node in level for child in node.parts()], depth + 1
    return [
        (name, min_depth, story_id)
        for name, min_depth in (depths | {DEFAULT_LAYOUT: depth}).items()
    ]


def _choose_layouts(occurrences: DataFrame, shared_names: DataFrame) -> DataFrame:
    """Return each distinct page's `shared` names, eligible `candidates`, and outermost candidate as `layout`."""
    shared_occurrences = join_lookup(
        occurrences,
        shared_names.select("host", "layout", "stories", "eligible"),
        ["host", "layout"],
        "inner",
    )
    sort_key = when(col("eligible"), struct("depth", -col("stories"), "layout"))
    aggregations = alias_columns(
        shared=collect_set("layout"),
        candidates=collect_set(when(col("eligible"), col("layout"))),
        layout=min_by("layout", sort_key),
    )
    return materialize(shared_occurrences.groupBy("host", "page").agg(*aggregations))
