"""Tests for wrapper induction and article extraction on synthetic sites with known ground truth."""

import html
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm.html_articles import extract_article_text
from eventweir.llm.html_extraction import extract_articles, infer_wrappers
from eventweir.llm.html_pages import parse_page
from eventweir.llm.queries import page_articles
from eventweir.llm.wrappers import PAGE, Node, merge_into_wrapper
from tests.helpers import read_rows, collect_rows
from tests.llm.corpus import (
    collect_by_key,
    make_dataframe,
    make_long_text,
    make_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(9)) + "</ul>"
)
BOILERPLATE_TEXT = (
    "All of this is made up, and every page of the site says so at some length. " * 30
)
TEMPLATES = {
    "semantic": f"""<html><head><title>{{title}}</title></head><body><header><h1>The Site</h1><nav>{MENU}</nav></header>
        <div class="cookie-notice"><p>{{noise}}</p></div><main><article><header><h1>{{title}}</h1></header>{{body}}
        <div class="ad">{{noise}}</div><form><label>Mail</label><input></form></article>
        <section id="comments">{{comments}}</section></main>
        <aside><p>{{noise}}</p></aside><footer>{{noise}}</footer>""",
    "nameless": f"""<div><div>{MENU}</div>
        <div><div><h1>{{title}}</h1><div>{{body}}<p>Thanks for reading!</p></div></div>
        <div>{{comments}}</div></div><div><h4>About</h4><p>{BOILERPLATE_TEXT}</p></div></div>""",
    "tabular": f"""<form><table><tr><td class="c1">{MENU}<td class="c2"><h1>{{title}}</h1>{{body}}
        <div>Printed with care</div><tr><td>{BOILERPLATE_TEXT}</table></form>""",
    "cryptic": f"""<div class="x1">{MENU}</div><div class="x2">{{noise}}</div><div class="x3"><h1>{{title}}</h1>{{body}}
        <div class="x4"><a href="/next">{{noise}}</a></div></div><div class="x5">{{comments}}</div>
        <div class="x6">{BOILERPLATE_TEXT}</div>""",
}


def make_page(site, number):
    rng = random.Random(number)
    title, *blocks = (
        make_text("ka", rng.randint(20, 60), f"{number} {n}")
        for n in range(rng.randint(3, 9))
    )
    markup = ["<p>{}</p>"] * 4 + [
        "<h2>{}</h2>",
        "<blockquote><p>{}</p></blockquote>",
        "<ul><li>{}</ul>",
    ]
    body = "".join(
        (rng.choice(markup) if n else markup[0]).format(block)
        for n, block in enumerate(blocks)
    )
    comments = (
        f"<div><h5>Reader {n}</h5><p>{make_text('zu', 25, f'{number} {n}')}</p></div>"
        for n in range(rng.randint(0, 12))
    )
    source = TEMPLATES[site].format(
        title=title,
        body=body + "<p></p>",
        comments="".join(comments),
        noise=make_text("zu", 9, number),
    )
    return {"url": f"https://{site}.example/{number}", "html": source}, "\n".join(
        [title, *blocks]
    )


def fit_site_wrapper(*sources):
    wrapper, *others = (parse_page(source).wrapper for source in sources)
    for other in others:
        merge_into_wrapper(wrapper, other)
    return wrapper


def alone(source):
    return extract_article_text(parse_page(source), Node(PAGE))


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = fit_site_wrapper(
        "<h1>A</h1><dl><dt>a<dd>1</dl><p>x",
        "<h1>B</h1><h2>b</h2><dl><dt>b<dd>2<dt>c<dd>3</dl><p>y<p>z",
    )
    expected = "<h1>#text</h1>(<h2>#text</h2>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>(<p>#text</p>)+"
    assert str(wrapper) == str(Node.from_bytes(wrapper.to_bytes())) == expected


def test_same_tag_variants_in_repeated_group_match_existing_nodes():
    variants = [
        f"<div><p class='{encode_as_letters(n)}'>Notice {n}</div>" for n in range(20)
    ]
    # The first two variants repeat immediately and again at the end, which puts all variants in one repeated group.
    notices = "".join(variants[:2] + variants * 2 + variants[:2])
    sources = [
        f"<article><p>{make_text('ka', 200, n)}</p>{notices}</article>"
        for n in range(8)
    ]
    wrapper = fit_site_wrapper(*sources)
    assert wrapper.size() == fit_site_wrapper(sources[0]).size()
    assert extract_article_text(parse_page(sources[3]), wrapper) == make_text(
        "ka", 200, 3
    )


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(["pre", "address", "section", "center"]), max_size=9),
        min_size=1,
        max_size=4,
    )
)
def test_wrapper_matches_all_training_pages(pages):
    sources = ["".join(f"<{tag}>#text</{tag}>" for tag in tags) for tags in pages]
    assert all(
        re.fullmatch(str(fit_site_wrapper(*sources)), source) for source in sources
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("just  text,\n no tags < here", "just text, no tags < here"),
        (
            "<P>a &amp;amp; b&nbsp;&#233;&#x41; &lt;p&gt; &#" + "9" * 5000 + ";",
            "a &amp; b éA <p> �",
        ),
        (
            "<p>un<b>broken</b> <a href=x>link</a><svg><g><title>i</title></g></svg> on<br>next",
            "unbroken link on\nnext",
        ),
        (
            "<script>a='</p><p>b'</script><!-- <p>c --><style>p{}</style><p title='1>2'>d",
            "d",
        ),
        (
            "<p hidden>a</p><p>b<span style='display: none'>c<span>d</span>e</span>f</div><p>g<!-- open",
            "bf\ng",
        ),
        ("<div>" * 5000 + "deep<p>down" + "</div>" * 10, "deep\ndown"),
        ("<nav><a href=x>only a menu</a></nav><p <", ""),
    ],
    ids=["plain", "references", "inline", "raw", "hidden", "deep", "no article"],
)
def test_handles_malformed_and_unusual_markup(source, text):
    assert alone(source) == text


@pytest.mark.parametrize("depth", [60, 70, 5_000])
@pytest.mark.parametrize("within", [0, 100])
def test_separates_boilerplate_from_article_at_any_depth(depth, within):
    open_tags = "<div>" * within
    close_tags = "</div>" * within
    source = f"""{"<div>" * depth}<nav>{open_tags}{MENU}</nav><div>Outside</div>
        <article>{open_tags}<h1>Title</h1><p>First</p><div class="ad">{open_tags}Buy{close_tags}</div><p>Second</article>
        <footer>{open_tags}{BOILERPLATE_TEXT}</footer>"""
    assert alone(source) == "Title\nFirst\nSecond"


@pytest.mark.parametrize(
    "unclosed",
    ["<div class='comment'>No", "<aside>No<article><p>No", "<nav><div>No<p>No"],
)
def test_excludes_deeply_nested_unclosed_boilerplate(unclosed):
    source = "<article><h1>Title</h1><p>Text" + unclosed * 2_000
    wrapper = Node.from_bytes(fit_site_wrapper(source, source).to_bytes())
    assert (
        str(wrapper)
        and extract_article_text(parse_page(source), wrapper) == "Title\nText"
    )


def test_fully_extracts_deeply_nested_unclosed_articles():
    source = "".join(f"<article><p>{n}<aside>No</aside>" for n in range(2_000))
    assert alone(source).split() == [str(n) for n in range(2_000)]


def test_extracts_articles_with_and_without_semantic_markup(spark, as_if_large):
    cases = [make_page(site, number) for site in TEMPLATES for number in range(40)]
    pages = make_dataframe(spark, [page for page, _ in cases], PAGE_SCHEMA)
    articles = collect_by_key(extract_articles(pages), "url")
    for page, text in cases:
        assert articles[page["url"]]["text"] == text, page["url"]
    assert sum(alone(page["html"]) != text for page, text in cases) > 80
    assert collect_by_key(infer_wrappers(pages), "host") == collect_by_key(
        infer_wrappers(pages.repartition(7)), "host"
    )


def encode_as_letters(number):
    return "q" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def page_of_many_layouts(number):
    page, text = make_page("nameless" if number < 20 else "cryptic", number)
    layout_name = encode_as_letters(number // 20)
    return (
        page["html"]
        .replace('class="x', f'class="{layout_name}')
        .replace("the site", layout_name),
        text,
    )


def page_with_its_own_names(number):
    page, text = make_page("nameless", number)
    return f"<div id='{encode_as_letters(number)}'>{page['html']}</div>", text


def very_large_page(number):
    page, text = make_page(("nameless", "cryptic")[number % 2], number)
    links = "".join(
        f"<div class='{encode_as_letters(n)}'><a href='/{n}'>Topic {n}</a></div>"
        for n in range(1_100)
    )
    return f"{page['html']}<nav>{links}</nav>", text


@pytest.mark.parametrize(
    ("make", "count"),
    [
        (page_of_many_layouts, 2_000),
        (page_with_its_own_names, 200),
        (very_large_page, 60),
    ],
)
def test_extracts_all_pages_when_host_exceeds_wrapper_size_limit(spark, make, count):
    cases = {f"https://large.example/{number}": make(number) for number in range(count)}
    cases |= {
        page["url"]: (page["html"], text)
        for page, text in (make_page("tabular", n) for n in range(40))
    }
    cases |= {
        "https://large.example/copy": make(0),
        "https://large.example/null": (None, ""),
    }
    pages = make_dataframe(
        spark,
        [{"url": url, "html": source} for url, (source, _) in cases.items()],
        PAGE_SCHEMA,
    )
    wrappers = infer_wrappers(pages)
    articles = collect_rows(extract_articles(pages, wrappers=wrappers))
    assert sorted(row["url"] for row in articles) == sorted(cases)
    assert sum(row["text"] != cases[row["url"]][1] for row in articles) == 0
    assert set(collect_by_key(wrappers.filter("stories IS NOT NULL"), "host")) == {
        "large.example"
    }


def test_handles_two_templates_on_one_split_host(spark, as_if_large):
    cases = [
        make_page(("nameless", "cryptic")[number % 2], number) for number in range(80)
    ]
    rows = [
        {"page_id": n, "url": "https://both.example/", "html": page["html"]}
        for n, (page, _) in enumerate(cases)
    ]
    pages = make_dataframe(spark, rows, PAGE_SCHEMA)
    wrappers = infer_wrappers(pages.filter("page_id < 70"), max_nodes=20)
    articles = collect_by_key(extract_articles(pages, wrappers=wrappers), "page_id")
    assert sum(articles[n]["text"] != text for n, (_, text) in enumerate(cases)) == 0


def test_article_repeated_on_all_host_pages_is_not_boilerplate():
    paragraphs = [make_text("ka", 50, n) for n in range(5)]
    sources = [
        f"<article><p>{'<p>'.join(paragraphs)}<p>Update {n}</article>" for n in range(8)
    ]
    assert extract_article_text(
        parse_page(sources[3]), fit_site_wrapper(*sources)
    ) == "\n".join([*paragraphs, "Update 3"])


def test_handles_null_duplicate_and_oversized_pages(spark):
    duplicate_page = {
        "page_id": 1,
        "url": "http://copies.example/",
        "html": "<h1>Title</h1><p>Same text",
    }
    oversized_page = {
        "page_id": 2,
        "url": "no host",
        "html": f"<p>{make_long_text()}"
        + "".join(f"<h{n % 6 + 1}>x<p>y" for n in range(3_000)),
    }
    rows = [duplicate_page] * 8 + [
        oversized_page,
        {},
        {"page_id": 3, "html": ""},
        {"page_id": 4, "html": "<p>Nowhere"},
    ]
    pages = with_conflicting_columns(
        make_dataframe(spark, rows, PAGE_SCHEMA), "text", "host", "wrapper", "others"
    )
    expected = {
        (1, "Title\nSame text"): 8,
        (2, make_long_text() + "\nx\ny" * 3_000): 1,
        (None, ""): 1,
        (3, ""): 1,
        (4, "Nowhere"): 1,
    }
    for wrappers in (None, infer_wrappers(pages, max_nodes=3)):
        assert (
            Counter(
                (row["page_id"], row["text"])
                for row in collect_rows(extract_articles(pages, wrappers=wrappers))
            )
            == expected
        )
    assert extract_articles(make_dataframe(spark, [], PAGE_SCHEMA)).count() == 0


def test_extracts_articles_from_sample_data(spark, medium):
    articles = collect_by_key(page_articles(spark, medium), "page_id")
    for page in read_rows(medium, "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        assert articles.pop(page["page_id"]) == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
    assert not articles
