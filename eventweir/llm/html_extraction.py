"""Extract the main text of web pages using a wrapper inferred from all pages of each host.

Inference is a three-stage aggregation, so no single task has to process an entire host. Each task
pre-aggregates its pages by shape, a host's shapes are merged within shards, and the shard wrappers
are merged last. The merge order depends on the shapes, not on the partitioning.
If a host's wrapper grows too large, inference is repeated with one wrapper per layout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
)

from eventweir.functions.columns import ColumnOrName, alias_columns
from eventweir.llm.html_articles import extract_article_text
from eventweir.llm.html_layouts import DEFAULT_LAYOUT, find_layouts, with_layouts
from eventweir.llm.html_pages import parse_page
from eventweir.llm.other_columns import PassthroughColumns
from eventweir.llm.texts import empty_if_null
from eventweir.llm.workers import prepare_workers
from eventweir.llm.wrappers import PAGE, Node, merge_into_wrapper
from eventweir.operators.skew import join_lookup
from eventweir.sources.scratch import materialize

MAX_WRAPPER_NODES = 2_000
_SHARDS_PER_HOST = 1024
_ROW_BATCH_SIZE = 1_000
_SHARD_KEYS = ("host", "layout", "share")
_PARTIAL_WRAPPER_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "layout": pa.string(),
        "share": pa.int64(),
        "shape": pa.int64(),
        "wrapper": pa.binary(),
    }
)
_PARTIAL_WRAPPER_DDL = (
    "host string, layout string, share long, shape long, wrapper binary"
)


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase host name, or an empty string if the URL is null or has no host."""
    return lower(
        regexp_extract(
            empty_if_null(url),
            r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)",
            1,
        )
    )


def infer_wrappers(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    max_nodes: int = MAX_WRAPPER_NODES,
) -> DataFrame:
    """Infer a serialized `wrapper` for each `host` and `layout`.

    Deserialize a wrapper with `Node.from_bytes`, then use `str` to display it as an expression.

    Each host gets one wrapper unless it would exceed `max_nodes`. In that case the host is split into
    layouts (see `html_layouts`), whose wrappers have no size limit. A split host has one row per shared
    name, with its `stories` count. The wrapper is null for names that do not identify a layout.
    """
    prepare_workers(pages.sparkSession)
    host_pages = pages.select(
        *alias_columns(host=extract_host(url_column), html=empty_if_null(html_column))
    )
    null_names = lit(None).cast("array<string>")
    examples = host_pages.select(
        "*",
        *alias_columns(
            layout=lit(DEFAULT_LAYOUT), shared=null_names, hidden=null_names
        ),
    )
    host_wrappers = materialize(_learn_wrappers(examples, max_nodes)).withColumn(
        "stories", lit(None).cast("bigint")
    )
    oversized_hosts = host_wrappers.filter(isnull("wrapper")).select("host")
    if oversized_hosts.isEmpty():
        return host_wrappers
    shared_names, examples = find_layouts(
        join_lookup(host_pages, oversized_hosts, ["host"], "inner")
    )
    layout_wrappers = shared_names.join(
        _learn_wrappers(examples), ["host", "layout"], "left"
    )
    return materialize(
        host_wrappers.filter(isnotnull("wrapper")).unionByName(layout_wrappers)
    )


def extract_articles(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    wrappers: DataFrame | None = None,
) -> DataFrame:
    """Replace `html_column` with `text`, the article and its headline with one block per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, and whitespace within a block is collapsed to a
    single space. If `wrappers` is not provided, it is inferred from `pages`.

    Returns one row per input row. Pages are parsed in full regardless of length or nesting depth.
    Null or empty HTML produces empty text. Pages without a host share one wrapper. Duplicates of a
    page do not cause its text to be classified as template text.
    """
    prepare_workers(pages.sparkSession)
    wrappers = (
        infer_wrappers(pages, url_column, html_column) if wrappers is None else wrappers
    )

    @arrow_udf("string")
    def extract_main_text(
        html_docs: pa.Array, shared_names: pa.Array, stored: pa.Array
    ) -> pa.Array:
        texts = (
            extract_article_text(
                parse_page(html.as_py(), names.as_py()),
                _deserialize_wrapper(wrapper.as_py()),
            )
            for html, names, wrapper in zip(html_docs, shared_names, stored)
        )
        return pa.array(texts, pa.string(), size=len(html_docs))

    passthrough = PassthroughColumns(pages, html_column, "text")
    host_pages = pages.select(
        *alias_columns(
            host=extract_host(url_column),
            html=empty_if_null(html_column),
            others=passthrough.packed,
        )
    )
    wrapper_lookup = wrappers.filter(isnotnull("wrapper")).select(
        "host", "layout", "wrapper"
    )
    host_pages = join_lookup(
        with_layouts(host_pages, wrappers),
        wrapper_lookup,
        ["host", "layout"],
        "left",
        fact_count=pages.count(),
    )
    return host_pages.select(
        *passthrough.unpacked("others"),
        extract_main_text("html", "shared", "wrapper").alias("text"),
    )


@lru_cache(64)
def _deserialize_wrapper(stored: bytes | None) -> Node:
    return Node.from_bytes(stored) if stored else Node(PAGE)


def _learn_wrappers(examples: DataFrame, max_nodes: int | None = None) -> DataFrame:
    """Merge the examples into one `wrapper` per `host` and `layout`, or null if it exceeds `max_nodes`."""

    def merge_by_shard(partial_wrappers: DataFrame) -> DataFrame:
        sorted_wrappers = partial_wrappers.repartition(
            *_SHARD_KEYS
        ).sortWithinPartitions(*_SHARD_KEYS, "shape")
        return sorted_wrappers.mapInArrow(
            partial(_merge_shard_wrappers, max_nodes=max_nodes), _PARTIAL_WRAPPER_DDL
        )

    shape_wrappers = examples.select(
        "host", "layout", "html", "shared", "hidden"
    ).mapInArrow(_aggregate_by_shape, _PARTIAL_WRAPPER_DDL)
    return merge_by_shard(merge_by_shard(shape_wrappers)).select(
        "host", "layout", "wrapper"
    )


def _batch(rows: Iterable[tuple[str, str, int, int, Node | None]]) -> pa.RecordBatch:
    records = [
        dict(
            zip(_PARTIAL_WRAPPER_SCHEMA.names, (*keys, wrapper and wrapper.to_bytes()))
        )
        for *keys, wrapper in rows
    ]
    return pa.RecordBatch.from_pylist(records, _PARTIAL_WRAPPER_SCHEMA)


def _aggregate_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            shape_wrappers: dict[tuple[str, str, int], Node] = {}
            for row in zip(*batch[start : start + _ROW_BATCH_SIZE].columns):
                host, layout, html, shared_names, hidden_names = (
                    value.as_py() for value in row
                )
                wrapper = parse_page(html, shared_names, hidden_names).wrapper
                key = host, layout, xxhash.xxh3_64_intdigest(str(wrapper).encode()) >> 1
                if shape_wrappers.setdefault(key, wrapper) is not wrapper:
                    merge_into_wrapper(shape_wrappers[key], wrapper)
            yield _batch(
                (*keys, shape_hash % _SHARDS_PER_HOST, shape_hash, merged)
                for (*keys, shape_hash), merged in shape_wrappers.items()
            )


def _merge_shard_wrappers(
    batches: Iterator[pa.RecordBatch], max_nodes: int | None
) -> Iterator[pa.RecordBatch]:
    """Merge sorted rows into one wrapper per shard, emitted as a shape in its layout's shard 0 for the next stage."""

    def merge_wrappers(wrappers: Iterator[Node | None]) -> Node | None:
        merged = None
        for wrapper in wrappers:
            if wrapper is None:
                return None
            if merged is None:
                merged = wrapper
            else:
                merge_into_wrapper(merged, wrapper)
            if max_nodes is not None and merged.size() > max_nodes:
                return None
        return merged

    rows = (row for batch in batches for row in batch.to_pylist())
    for (host, layout, shard), shard_rows in groupby(rows, itemgetter(*_SHARD_KEYS)):
        shape_groups = (
            map(itemgetter("wrapper"), shape_rows)
            for _, shape_rows in groupby(shard_rows, itemgetter("shape"))
        )
        shape_wrappers = (
            merge_wrappers(stored and Node.from_bytes(stored) for stored in group)
            for group in shape_groups
        )
        yield _batch([(host, layout, 0, shard, merge_wrappers(shape_wrappers))])
