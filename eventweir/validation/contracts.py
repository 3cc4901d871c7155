"""Event contracts: a tree of validation rules for each topic's records."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from eventweir.domains import DOMAINS
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import read_table

ARRAY_ELEMENT = "[]"
ANY_MEMBER = "*"

ALL_TYPES = ("string", "number", "integer", "boolean", "array", "object", "null")
_PATH_STEP = re.compile(r"\[\]|[^.\[\]]+")


@dataclass(eq=False)
class Field:
    """Validation rules for one field of a record. Rules set to None are not enforced.

    A `closed` object allows only the listed `members`. `any_member` applies to the additional
    properties of an open object, and `element` applies to array elements.
    """

    json_types: Sequence[str] = ALL_TYPES
    is_required: bool = False
    const_value: str | None = None
    enum_values: Sequence[str] | None = None
    regex_pattern: str | None = None
    min_length: int | None = None
    max_length: int | None = None
    min_value: float | None = None
    max_value: float | None = None
    text_format: str | None = None
    closed: bool = False
    members: dict[str, Field] = field(default_factory=dict)
    any_member: Field | None = None
    element: Field | None = None

    @property
    def required_members(self) -> list[str]:
        return [name for name, child in self.members.items() if child.is_required]

    @property
    def children(self) -> list[Field]:
        return [
            child
            for child in (*self.members.values(), self.any_member, self.element)
            if child
        ]

    @property
    def depth(self) -> int:
        """The number of nesting levels below this field at which a violation can occur."""
        return max(
            (child.depth + 1 for child in self.children), default=int(self.closed)
        )

    def with_descendants(self) -> Iterator[Field]:
        yield self
        for child in self.children:
            yield from child.with_descendants()

    def child(self, segment: str, rules: Mapping[str, Any]) -> Field:
        """Return the child field for a path segment, creating it from `rules` if it does not exist."""
        if segment == ARRAY_ELEMENT:
            self.element = self.element or Field(**rules, closed=True)
            return self.element
        if segment == ANY_MEMBER:
            self.any_member = self.any_member or Field(**rules)
            return self.any_member
        return self.members.setdefault(segment, Field(**rules))


# Maps each topic to the root field of its contract.
Contracts = Mapping[str, Field]


def build_contracts(rows: Iterable[Mapping[str, Any]]) -> dict[str, Field]:
    """Build contracts from `contract_fields` rows, which use paths such as `items[].sku`."""
    contracts: dict[str, Field] = {}
    for row in sorted(rows, key=lambda row: (row["topic"], row["field_path"])):
        rules = dict(row)
        parent = contracts.setdefault(
            rules.pop("topic"), Field(["object"], closed=True)
        )
        *parent_segments, last_segment = _PATH_STEP.findall(rules.pop("field_path"))
        for segment in parent_segments:
            parent = parent.child(segment, {})
        parent.child(last_segment, rules)
    return contracts


def load_contracts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    needed_topics: Sequence[str] = (),
) -> Contracts:
    """Load the contracts from a data directory. A renamed topic keeps its domain's contract.

    The configured `added_members` are added to every contract as optional, nullable top-level string fields.
    """
    rows = read_table(spark, data_dir, "contract_fields").take(
        settings.max_contract_fields + 1
    )
    if len(rows) > settings.max_contract_fields:
        raise ValueError(
            f"contract_fields has more than max_contract_fields = {settings.max_contract_fields} rows"
        )
    topic_mapping = {domain.topic: settings.topic(domain) for domain in DOMAINS}
    stored_contracts = build_contracts(row.asDict() for row in rows)
    contracts = {
        topic_mapping.get(topic, topic): contract
        for topic, contract in stored_contracts.items()
    }
    for contract in contracts.values():
        for name in settings.added_names:
            contract.child(name, {"json_types": ["string", "null"]})
    missing = [topic for topic in needed_topics if topic not in contracts]
    if missing:
        raise ValueError(f"contract_fields has no contract for {', '.join(missing)}")
    return contracts
