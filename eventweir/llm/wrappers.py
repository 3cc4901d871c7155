"""Wrapper induction: build and merge union-free regular expressions over page tags and text.

A wrapper is a sequence of nodes. A node is a text slot, a pair of tags around another sequence, or
a group without tags, and any node may be optional or repeated. There is no alternation: an arbitrary
mix of paragraphs and headings is `((p)?(h2)?)+`. Two sequences are aligned left to right, and each
mismatch generalises the wrapper: differing text makes a slot variable, a subsequence missing from
one side becomes optional, and one that occurs consecutively becomes repeated (Crescenzi et al.,
"Towards Automatic Data Extraction from Large Web Sites", 2001).
"""

from __future__ import annotations

import json
import math
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

PAGE, GROUP, TEXT = "#page", "#group", "#text"
Signature = frozenset[tuple[str, str]]

_MAX_GROUP_LENGTH = 4
_SIMILARITY_THRESHOLD = 0.5


@dataclass(slots=True, eq=False)
class Node:
    """A wrapper node with its page count (`pages`) and total occurrence count (`uses`).

    A text slot also tracks character counts inside and outside links, the hashes of the texts it held
    on every page (`constants`), and the `story` identifier those pages share, or None if they differ.
    `blocks` applies only to a single page and lists the text blocks that fill the slot.
    """

    label: str
    children: list[Node] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    uses: int = 1
    plain_chars: int = 0
    link_chars: int = 0
    constants: set[int] | None = None
    story: int | None = None
    blocks: list[int] | None = None

    def walk(self) -> Iterator[Node]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def parts(self) -> list[Node]:
        """Return the children, with groups flattened into their members."""
        return [member for child in self.children for member in _get_members(child)]

    def size(self) -> int:
        return sum(1 for _ in self.walk())

    def __str__(self) -> str:
        """Render the node as an expression, such as `<ul>(<li>#text</li>)+</ul>`."""
        inner = "".join(map(str, self.children))
        body = {TEXT: TEXT, GROUP: inner, PAGE: inner}.get(
            self.label, f"<{self.label}>{inner}</{self.label}>"
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def to_bytes(self) -> bytes:
        return zlib.compress(json.dumps(self._as_list()).encode(), 1)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Node:
        return cls._from_list(json.loads(zlib.decompress(serialized)))

    def _as_list(self) -> list:
        stats = [
            self.optional,
            self.repeated,
            self.pages,
            self.uses,
            self.plain_chars,
            self.link_chars,
        ]
        constants = None if self.constants is None else sorted(self.constants)
        return [
            self.label,
            [child._as_list() for child in self.children],
            stats,
            constants,
            self.story,
        ]

    @classmethod
    def _from_list(cls, serialized: list) -> Node:
        label, children, stats, constants, story = serialized
        constants = None if constants is None else set(constants)
        return cls(label, list(map(cls._from_list, children)), *stats, constants, story)


def collapse_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse each run of similar subsequences in a single page into a repeated node, shortest patterns first."""
    for length in range(1, min(_MAX_GROUP_LENGTH, len(nodes) // 2) + 1):
        collapsed, start = [], 0
        while start < len(nodes):
            pattern = nodes[start : start + length]
            end = start + length
            while end + length <= len(nodes) and all(
                map(_are_nodes_similar, pattern, nodes[end : end + length])
            ):
                end += length
            is_repeated = end > start + length
            collapsed.append(
                _build_repeated_node(nodes[start:end]) if is_repeated else nodes[start]
            )
            start = end if is_repeated else start + 1
        nodes = collapsed
    return _collapse_matching_repeats(nodes, nodes)


def merge_into_wrapper(wrapper: Node, other: Node, *, same_pages: bool = False) -> None:
    """Generalise `wrapper` in place to also match what `other` matches. `other` is mutated and must not be reused.

    Set `same_pages` when both nodes come from the same pages.
    """
    _merge_stats(wrapper, other, same_pages)
    if wrapper.label == TEXT:
        return
    if wrapper.label != GROUP:
        wrapper.children = _collapse_matching_repeats(wrapper.children, other.children)
    pairs = align_children(wrapper, other)
    is_reordered = [right for _, right in pairs if right] != other.children
    for left, right in pairs:
        if left and right:
            merge_into_wrapper(left, right, same_pages=same_pages)
        (left or right).optional |= is_reordered or not (left and right)
    children = [left or right for left, right in pairs]
    wrapper.children = (
        children
        if wrapper.label == GROUP
        else _collapse_matching_repeats(children, children)
    )


def align_children(wrapper: Node, other: Node) -> list[tuple[Node | None, Node | None]]:
    """Align the children of both nodes in order, pairing unmatched children with None.

    Patterns that are repeated in the wrapper are first collapsed in `other` too. On a mismatch, each
    side's node is searched for further ahead in the opposite side, and the shorter gap is skipped.
    """
    if wrapper.label == GROUP:
        return _align_members(wrapper.children, other.children)
    other.children = _collapse_matching_repeats(other.children, wrapper.children)
    left, right = wrapper.children, other.children
    if [node.label for node in left] == [node.label for node in right]:
        return list(zip(left, right))
    left_index = _NodeIndex(left)
    right_index = _NodeIndex(right)
    pairs, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        skip_right = right_index.distance(left[i], j)
        skip_left = left_index.distance(right[j], i)
        if (
            skip_left == 0
            or skip_left == skip_right == math.inf
            and left[i].label == right[j].label
        ):
            pair = left[i], right[j]
            pairs.append(
                pair if left[i].label == right[j].label else tuple(map(_as_group, pair))
            )
            i, j = i + 1, j + 1
        elif (
            skip_left < skip_right
            or skip_left == skip_right
            and not right_index.has_label(left[i].label, j)
        ):
            pairs.append((left[i], None))
            i += 1
        else:
            pairs.append((None, right[j]))
            j += 1
    return (
        pairs
        + [(node, None) for node in left[i:]]
        + [(None, node) for node in right[j:]]
    )


def _align_members(
    left: list[Node], right: list[Node]
) -> list[tuple[Node | None, Node | None]]:
    """Match the members of two groups regardless of order."""
    left_index = _NodeIndex(left)
    matches = {}
    unmatched = []
    for node in right:
        position = left_index.distance(node)
        if position == math.inf or matches.setdefault(position, node) is not node:
            unmatched.append((None, node))
    return [
        (node, matches.get(position)) for position, node in enumerate(left)
    ] + unmatched


def _merge_stats(node: Node, other: Node, same_pages: bool) -> None:
    node.optional |= other.optional
    node.repeated |= other.repeated
    node.uses += other.uses
    node.plain_chars += other.plain_chars
    node.link_chars += other.link_chars
    if node.label == TEXT:
        if not same_pages:
            node.constants &= other.constants
            node.story = node.story if node.story == other.story else None
        elif other.pages == node.pages:
            node.constants |= other.constants
            node.story = other.story if node.story is None else node.story
        elif other.pages > node.pages:
            node.constants, node.story = other.constants, other.story
        if same_pages and node.blocks and other.blocks:
            node.blocks += other.blocks
    node.pages = (
        max(node.pages, other.pages) if same_pages else node.pages + other.pages
    )


def _get_members(node: Node) -> list[Node]:
    return node.children if node.label == GROUP else [node]


def _as_group(node: Node) -> Node:
    return (
        node
        if node.label == GROUP
        else Node(GROUP, [node], pages=node.pages, uses=node.pages)
    )


def _compute_signature(node: Node) -> Signature:
    """Return a structural signature built from the labels of a node's children and grandchildren."""
    return frozenset(
        (child.label, descendant.label)
        for child in node.parts()
        for descendant in (child, *child.parts())
    )


def _are_nodes_similar(one: Node, other: Node) -> bool:
    """Compare nodes by tag and signature. A group matches if any of its members does.

    Equal tags are not enough, since a page may consist entirely of `div` elements.
    """
    if GROUP in (one.label, other.label):
        return any(
            _are_nodes_similar(left, right)
            for left in _get_members(one)
            for right in _get_members(other)
        )
    return one.label == other.label and _are_signatures_similar(
        _compute_signature(one), _compute_signature(other)
    )


def _are_signatures_similar(left: Signature, right: Signature) -> bool:
    return left == right or len(left & right) >= _SIMILARITY_THRESHOLD * len(
        left | right
    )


class _NodeIndex:
    """Indexes node positions by label and signature, so that a search compares each signature only once."""

    def __init__(self, nodes: list[Node]) -> None:
        self._places: dict[str, dict[Signature, list[int]]] = defaultdict(dict)
        for position, node in enumerate(nodes):
            for member in _get_members(node):
                self.add(member, position)

    def add(self, member: Node, position: int) -> None:
        insort(
            self._places[member.label].setdefault(_compute_signature(member), []),
            position,
        )

    def remove(self, member: Node, position: int) -> None:
        positions_by_signature = self._places[member.label]
        signature = _compute_signature(member)
        positions_by_signature[signature].remove(position)
        if not positions_by_signature[signature]:
            del positions_by_signature[signature]

    def has_label(self, label: str, start: int) -> bool:
        return any(positions[-1] >= start for positions in self._places[label].values())

    def distance(self, target: Node, start: int = 0) -> float:
        """Return the distance from `start` to the next node similar to `target`, or infinity if there is none."""
        nearest = math.inf
        for member in _get_members(target):
            target_signature = _compute_signature(member)
            for signature, positions in self._places[member.label].items():
                if (
                    start <= positions[-1]
                    and positions[0] < nearest
                    and _are_signatures_similar(target_signature, signature)
                ):
                    nearest = min(nearest, positions[bisect_left(positions, start)])
        return nearest - start


def _build_repeated_node(nodes: list[Node]) -> Node:
    """Merge a sequence into one repeated node. All members become optional unless they repeat in a strict cycle."""
    distinct = []
    index = _NodeIndex([])
    positions = []
    for member in (member for node in nodes for member in _get_members(node)):
        position = index.distance(member)
        if position == math.inf:
            position = len(distinct)
            distinct.append(member)
        else:
            # Reindex the node, since merging may change its signature.
            index.remove(distinct[position], position)
            merge_into_wrapper(distinct[position], member, same_pages=True)
        index.add(distinct[position], position)
        positions.append(position)
    groups_complete = all(
        len(node.children) == len(distinct) for node in nodes if node.label == GROUP
    )
    if not groups_complete or positions != list(range(len(distinct))) * (
        len(positions) // len(distinct)
    ):
        for member in distinct:
            member.optional = True
    pages = max(node.pages for node in nodes)
    repeated = (
        distinct[0]
        if len(distinct) == 1
        else Node(GROUP, distinct, pages=pages, uses=pages)
    )
    repeated.optional |= all(node.optional for node in nodes)
    repeated.repeated = True
    return repeated


def _collapse_matching_repeats(nodes: list[Node], template: list[Node]) -> list[Node]:
    """For each repeated node in `template`, collapse the span from its first to its last match in `nodes`."""
    for repeated in [node for node in template if node.repeated]:
        matches = [
            i
            for i, node in enumerate(nodes)
            if node is repeated or _are_nodes_similar(node, repeated)
        ]
        if len(matches) > 1:
            nodes = [
                *nodes[: matches[0]],
                _build_repeated_node(nodes[matches[0] : matches[-1] + 1]),
                *nodes[matches[-1] + 1 :],
            ]
    return nodes
