"""Fault-tolerant HTML parsing into a balanced stream of block tags and text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import xxhash

from eventweir.llm.wrappers import PAGE, TEXT, Node, collapse_repeats

# Label suffix for elements whose markup identifies them as boilerplate.
BOILERPLATE_MARKER = "!"

# Block elements start a new text block; void elements never have content.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
# Tags, roles and class name keywords that indicate boilerplate such as menus, notices, adverts and comments.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    dialog footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    related replies reply search share sharing sidebar signup social subscribe toolbar widget""".split()
)
# Tags that indicate article content.
_ARTICLE_TAGS = frozenset("article h1 main".split())
# The open elements that each start tag implicitly closes.
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")} | dict.fromkeys(
    ("p", *_HEADING_TAGS), _HEADING_TAGS
)
# Tree traversal is recursive, so the middle levels of deeply nested trees are flattened. A generic element
# with more than this many levels above and below it still splits text into blocks, but adds no node.
_OUTER_LEVELS, _INNER_LEVELS = 64, 32

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|iframe)(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(0*+)(\d{0,8})\d*+")


@dataclass(frozen=True)
class Page:
    """A parsed page: its text `blocks` in document order, their `digests`, and its single-page `wrapper`."""

    blocks: list[str]
    digests: list[int]
    wrapper: Node


def parse_page(
    html: str, shared: Iterable[str] | None = None, hidden: Iterable[str] | None = None
) -> Page:
    """Parse HTML, skipping elements with a `hidden` label. If `shared` is given, other labels get a wildcard name."""
    parser = _PageParser(shared, hidden)
    parts = _MARKUP_PATTERN.split(html)
    parser.text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser.finish()


def get_tag(node: Node) -> str:
    return node.label.removesuffix(BOILERPLATE_MARKER).partition(".")[0]


class _PageParser:
    """Tree builder that infers missing end tags, ignores unmatched ones, and joins text across inline markup."""

    def __init__(
        self, shared: Iterable[str] | None, hidden: Iterable[str] | None
    ) -> None:
        self._shared = None if shared is None else frozenset(shared)
        self._hidden = frozenset(hidden or ())
        self._root = Node(PAGE)
        # Stack of open elements as (tag, node receiving the content). The node is None for hidden content.
        self._open: list[tuple[str, Node | None]] = [("", self._root)]
        self._open_tags: Counter[str] = Counter()
        self._levels_within: Counter[Node] = Counter()
        self._blocks: list[str] = []
        self._digests: list[int] = []
        self._paragraphs: list[int] = []
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
        elif tag in _BLOCK_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._end_block()
            label = self._block_label(tag, attributes)
            parent = self._open[-1][1]
            self._push(tag, label and parent and Node(label))
        elif not attributes.endswith("/") and tag not in ("html", "body"):
            if not _build_label(tag, attributes):
                self._push(tag, None)
            elif self._open_tags[tag]:
                self._push(tag, self._open[-1][1])

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def text(self, text: str) -> None:
        if self._open[-1][1]:
            self._pieces.append(_decode_entities(text) if "&" in text else text)
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def finish(self) -> Page:
        while len(self._open) > 1:
            self._close()
        self._end_block()
        self._root.children = collapse_repeats(self._root.children)
        # Pages with identical paragraphs get the same content hash, regardless of adverts and menus.
        content_hash = hash(tuple(self._paragraphs or self._digests))
        for node in self._root.walk():
            node.story = content_hash if node.label == TEXT else None
        return Page(self._blocks, self._digests, self._root)

    def _block_label(self, tag: str, attributes: str) -> str | None:
        label = _build_label(tag, attributes)
        if not label or label in self._hidden:
            return None
        return (
            label
            if self._shared is None or label in self._shared
            else _with_wildcard(label)
        )

    def _push(self, tag: str, node: Node | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1
        self._open_tags[BOILERPLATE_MARKER] += bool(node) and node.label.endswith(
            BOILERPLATE_MARKER
        )

    def _close(self) -> str:
        self._end_block()
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._open_tags[BOILERPLATE_MARKER] -= bool(node) and node.label.endswith(
            BOILERPLATE_MARKER
        )
        parent = self._open[-1][1]
        if node and node is not parent and node.children:
            if len(self._open) > _OUTER_LEVELS:
                self._attach_deep(node, parent)
            else:
                node.children = collapse_repeats(node.children)
                parent.children.append(node)
            self._in_link = False
        return tag

    def _attach_deep(self, node: Node, parent: Node) -> None:
        """Attach a deeply nested node, limiting tree height while keeping boilerplate and article content distinct.

        If those elements are themselves nested too deeply, nested boilerplate is promoted to a sibling
        of the node, and nested article content is merged into the node.
        """
        height = self._levels_within[node] + 1
        siblings = []
        if (
            height > _INNER_LEVELS
            and not node.label.endswith(BOILERPLATE_MARKER)
            and get_tag(node) not in _ARTICLE_TAGS
        ):
            height -= 1
            node.children[:0] = parent.children
            parent.children = node.children
        else:
            if height > 2 * _INNER_LEVELS:
                height, children, node.children = height - 1, node.children, []
                for child in children:
                    if self._levels_within[child] + 1 < height:
                        node.children.append(child)
                    elif child.label.endswith(BOILERPLATE_MARKER):
                        siblings.append(child)
                    else:
                        node.children += child.children
                self._levels_within[node] = height - 1
            node.children = collapse_repeats(node.children)
            parent.children += [node, *siblings] if node.children else siblings
        self._levels_within[parent] = max(self._levels_within[parent], height)

    def _end_block(self) -> None:
        if not self._pieces or not self._open[-1][1]:
            return
        if text := " ".join("".join(self._pieces).split()):
            digest = xxhash.xxh3_64_intdigest(text.encode())
            link_chars = min(self._link_chars, len(text))
            text_node = Node(
                TEXT, plain_chars=len(text) - link_chars, link_chars=link_chars
            )
            text_node.constants, text_node.blocks = {digest}, [len(self._blocks)]
            self._open[-1][1].children.append(text_node)
            self._blocks.append(text)
            self._digests.append(digest)
            if self._open[-1][0] == "p" and not self._open_tags[BOILERPLATE_MARKER]:
                self._paragraphs.append(digest)
        self._pieces, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Truncate to stay within Python's integer parsing limit. Eight digits already exceed the Unicode range.
        text = _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: f"&#{match[1][:1]}{match[2]}", text
        )
    return unescape(text)


def _with_wildcard(label: str) -> str:
    """Replace the label's name with `*`, keeping the last word if it is a boilerplate keyword."""
    tag, dot, name = label.removesuffix(BOILERPLATE_MARKER).partition(".")
    if not dot:
        return label
    word = name.rpartition("-")[2]
    return f"{tag}.*{word if word in _BOILERPLATE_WORDS else ''}{BOILERPLATE_MARKER if label.endswith(BOILERPLATE_MARKER) else ''}"


@lru_cache(4096)
def _build_label(tag: str, attributes: str) -> str | None:
    """Build a wrapper label from the tag and first class or id, without digits. Return None for hidden elements."""
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    ).split()
    # Classes such as "has-sidebar" or "tag-cookies" describe the content rather than identify the element.
    identifiers = (
        name
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    )
    words = {
        word.lower()
        for name in identifiers
        for word in _NAME_WORD_PATTERN.findall(name)
    }
    hidden = "hidden" in attr_values or _HIDDEN_STYLE_PATTERN.search(
        attr_values.get("style", "")
    )
    if (
        hidden
        or tag in _NON_TEXT_TAGS
        or tag not in _BLOCK_TAGS
        and words & _ADVERT_WORDS
    ):
        return None
    tag = attr_values["role"] if attr_values.get("role") in ("main", "article") else tag
    label = ".".join(
        [tag, *("-".join(_NAME_WORD_PATTERN.findall(name)) for name in names[:1])]
    )
    return (
        label + BOILERPLATE_MARKER
        if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS
        else label
    )
