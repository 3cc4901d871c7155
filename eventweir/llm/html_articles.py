"""Select the wrapper slots that contain the article text.

Each page is aligned with its host's wrapper, which holds per-slot statistics across all pages. The
article is the subtree with most of the non-link text that varies between pages.
"""

from __future__ import annotations

from collections.abc import Iterator

from eventweir.llm.html_pages import BOILERPLATE_MARKER, Page, get_tag
from eventweir.llm.wrappers import TEXT, Node, align_children

# Text is part of the template if at least this many pages, covering more than one story, all have it in the same slot.
MIN_TEMPLATE_PAGES = 5
_MENU_LINK_DENSITY = 0.7
# Fractions of an element's text at which a child is selected in its place, and at which a part is significant.
_DOMINANT_SHARE, _NOTABLE_SHARE = 0.6, 0.15
_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_ARTICLE_CONTENT_TAGS = _PARAGRAPH_TAGS | {"ul", "ol", "dl", "figure", TEXT}


def extract_article_text(page: Page, wrapper: Node) -> str:
    """Return the article's blocks in page order, one per line. Nodes not in the wrapper are scored from this page alone."""
    return "\n".join(
        page.blocks[block]
        for block in sorted(_WrapperMatch(page, wrapper).article_blocks())
    )


class _WrapperMatch:
    """Alignment of a page with a wrapper. `_known` maps page nodes to the wrapper nodes holding their statistics."""

    def __init__(self, page: Page, wrapper: Node) -> None:
        self._page = page
        self._known: dict[Node, Node] = {}
        self._weight: dict[Node, float] = {}
        self._furniture: set[Node] = set()
        self._pair(page.wrapper, wrapper)
        self._trust_template = True
        if not self._weigh(page.wrapper):
            self._trust_template = False
            self._weigh(page.wrapper)

    def article_blocks(self) -> set[int]:
        path = self._path_to_article(self._page.wrapper)
        slots = list(self._content(path[-1], get_tag(path[-1])))
        blocks = {block for slot in slots for block in self._varying_blocks(slot)}
        constant_blocks = {block for slot in slots for block in slot.blocks} - blocks
        avg_length = sum(
            stats.plain_chars / stats.pages
            for stats in map(self._known.get, slots, slots)
        )
        if (
            sum(len(self._page.blocks[block]) for block in constant_blocks)
            >= _DOMINANT_SHARE * avg_length
        ):
            # Keep constant text that makes up most of every article: it is a story republished with minor changes.
            blocks |= constant_blocks
        return blocks | set(self._headline(path, min(blocks))) if blocks else blocks

    def _pair(self, node: Node, wrapper_node: Node) -> None:
        self._known[node] = wrapper_node
        for wrapper_child, page_child in align_children(wrapper_node, node):
            if wrapper_child and page_child:
                self._pair(page_child, wrapper_child)

    def _varying_blocks(self, slot: Node) -> list[int]:
        stats = self._known.get(slot, slot)
        if (
            not self._trust_template
            or stats.pages < MIN_TEMPLATE_PAGES
            or stats.story is not None
        ):
            return slot.blocks
        return [
            block
            for block in slot.blocks
            if self._page.digests[block] not in stats.constants
        ]

    def _weigh(self, node: Node) -> float:
        """Compute a node's weight: its average number of varying, non-link characters per page."""
        stats = self._known.get(node, node)
        if node.label == TEXT:
            weight = (
                stats.plain_chars / stats.pages if self._varying_blocks(node) else 0
            )
        elif node.label.endswith(BOILERPLATE_MARKER) and not _contains_article(node):
            self._furniture.add(node)
            weight = 0
        else:
            weight = sum(map(self._weigh, node.parts()))
            if len(node.parts()) > 1 and get_tag(node) in ("div", "li", "article"):
                # Weight multi-field records, such as comments and teasers, per occurrence rather than in total.
                weight *= stats.pages / stats.uses
        self._weight[node] = weight
        return weight

    def _path_to_article(self, root: Node) -> list[Node]:
        """Return the path from the root to the smallest element containing the article body."""
        article_path = max(
            self._paths_to_tag([root], "article"),
            key=lambda path: self._weight[path[-1]],
            default=None,
        )
        if article_path and (
            self._weight[article_path[-1]] >= _NOTABLE_SHARE * self._weight[root]
            or _contains_tag(article_path[-1], "h1")
        ):
            return article_path
        path = next(self._paths_to_tag([root], "main"), [root])
        while self._weight[path[-1]]:
            total_weight, children = self._weight[path[-1]], path[-1].parts()
            best_child = max(children, key=self._weight.get)
            paragraph_weight = sum(
                self._weight[child] for child in children if get_tag(child) == "p"
            )
            is_dominant = (
                self._weight[best_child] >= _DOMINANT_SHARE * total_weight
                and paragraph_weight < _NOTABLE_SHARE * total_weight
            )
            if not is_dominant or get_tag(best_child) in _ARTICLE_CONTENT_TAGS:
                break
            path.append(best_child)
        return path

    def _paths_to_tag(self, path: list[Node], tag: str) -> Iterator[list[Node]]:
        for child in path[-1].parts():
            if child not in self._furniture:
                yield from (
                    [[*path, child]]
                    if get_tag(child) == tag
                    else self._paths_to_tag([*path, child], tag)
                )

    def _content(self, node: Node, enclosing_tag: str) -> Iterator[Node]:
        """Yield the text slots under a node, excluding boilerplate and menus."""
        stats = self._known.get(node, node)
        if node.label == TEXT:
            is_menu = stats.link_chars >= _MENU_LINK_DENSITY * (
                stats.link_chars + stats.plain_chars
            )
            if enclosing_tag in _PARAGRAPH_TAGS or not is_menu:
                yield node
        elif node not in self._furniture:
            for child in node.parts():
                yield from self._content(child, get_tag(node))

    def _headline(self, path: list[Node], first_block: int) -> list[int]:
        """Return the blocks of the nearest `h1` in or before the body. An `h1` in the page header must vary across pages."""
        for depth in reversed(range(len(path))):
            in_article = any(
                get_tag(node) in ("article", "main") for node in path[: depth + 1]
            )
            for heading in (
                node for node in path[depth].walk() if get_tag(node) == "h1"
            ):
                slots = [node for node in heading.walk() if node.label == TEXT]
                varies = not any(
                    self._known.get(slot, slot).constants for slot in slots
                )
                blocks = [
                    block
                    for slot in slots
                    for block in (
                        slot.blocks if in_article else self._varying_blocks(slot)
                    )
                ]
                in_or_before_body = (
                    depth == len(path) - 1
                    or min(blocks, default=first_block) < first_block
                )
                if (
                    blocks
                    and in_or_before_body
                    and (in_article or varies or heading in self._weight)
                ):
                    return blocks
        return []


def _contains_tag(node: Node, tag: str) -> bool:
    return any(get_tag(descendant) == tag for descendant in node.walk())


def _contains_article(node: Node) -> bool:
    """Check whether a node marked as boilerplate contains the article.

    Some sites wrap the whole page in a `form`, or in an element with a class such as "content-sidebar".
    """
    if get_tag(node) not in ("div", "form", "section", "article", "main"):
        return False
    is_header = node.label.removesuffix(BOILERPLATE_MARKER).endswith(
        ("header", "masthead", "banner")
    )
    return (
        _contains_tag(node, "main")
        or not is_header
        and _contains_tag(node, "h1")
        and _contains_tag(node, "p")
    )
