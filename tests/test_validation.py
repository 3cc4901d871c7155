"""Compare contract validation and type casting with a plain Python reference for every kind of violation.

All malformed records in this module are synthetic.
"""

import json
import random

import pytest

from eventweir.domains import ORDER
from eventweir.plans.quality.records import envelope_validity
from eventweir.settings import Settings
from eventweir.validation.contracts import load_contracts
from tests import plain_json
from tests.helpers import parse_utc, example

EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "0",
        "1",
        "-1",
        "-0.0",
        "1.0",
        "1.5",
        "1e2",
        "1.005",
        "2.675",
        "36",
        "37",
        "999",
    ),
    *(
        "1000",
        "1001",
        "9999999999999999.994",
        "9999999999999999.995",
        "123456789012345678901234",
    ),
    *(
        "[]",
        "[1]",
        "[{}]",
        "[null]",
        "{}",
        '{"a":{"b":1}}',
        '{"a":1,"a":1}',
        '{"a":1,"\\u0061":1}',
    ),
    *(
        '""',
        '" "',
        '"1"',
        '"BR"',
        '"BR\\n"',
        '"\\u0042R"',
        '"web"',
        '"WEB"',
        '"é😀"',
        '"a\\"b"',
        '"a\tb"',
    ),
    *(
        f'"{"x" * 64}"',
        f'"{"x" * 65}"',
        f'"{"😀" * 64}"',
        f'"{"é" * 129}"',
        "01",
        "1.",
        "NaN",
        "'web'",
    ),
    *(
        '"2024-02-29"',
        '"2025-02-29"',
        '"2025-04-31T00:00:00Z"',
        '"2025-03-04T24:00:00Z"',
    ),
    *(
        '"2025-03-04T09:30:60Z"',
        '"2025-03-04T23:30:00.123456-03:00"',
        '"2025-03-04T09:30:00.1234567Z"',
    ),
    *('"2025-03-04T09:30:00"', '"2025-03-04 09:30:00Z"', '"0000-01-01T00:00:00Z"'),
]


def to_compact_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def generate_mutations(record):
    """Yield the record as JSON with each top-level or nested field omitted or set to each edge-case value."""
    objects = [record, record["event_properties"]]
    objects += [value[0] for value in record.values() if isinstance(value, list)]
    for parent in objects:
        original = dict(parent)
        for field in [*original, "surplus", "items[]"]:
            parent[field] = "@"
            yield from (
                to_compact_json(record).replace('"@"', value)
                for value in EDGE_CASE_VALUES
            )
            del parent[field]
            yield to_compact_json(record)
            parent.clear()
            parent.update(original)


def generate_corrupted_json(text):
    rng = random.Random(3)
    yield from (
        None,
        "",
        "null",
        "17",
        f"[{text}]",
        f"{text} x",
        f"{text}{text}",
        f"{text},{text}",
    )
    yield from (
        f"{text}]",
        f'{text},{{"a":0}}]',
        f" \n{text}\t",
        f"\ufeff{text}",
        f"{text[:-1]},}}",
    )
    for _ in range(600):
        index = rng.randrange(len(text))
        yield text[:index] + rng.choice(
            ['"', ",", "{", "}", "]", "\\", " ", "0", ""]
        ) + text[index + 1 :]


def assert_same_faults(results, rules, check_formats=True):
    for row in results:
        actual = sorted((fault["field_path"], fault["rule"]) for fault in row["faults"])
        assert actual == plain_json.faults(
            row["record_value"], rules, check_formats
        ), row["record_value"]


def test_missing_contract_raises_and_renamed_topic_keeps_its_contract(spark, tiny):
    with pytest.raises(ValueError, match="no contract for events.refunds.v1"):
        load_contracts(spark, tiny, needed_topics=["events.refunds.v1"])
    contracts = load_contracts(spark, tiny, Settings(order_topic="shop.orders"))
    assert (
        contracts["shop.orders"].members["event_type"].const_value == ORDER.event_type
    )


def test_envelopes_with_blank_or_mistyped_fields_are_invalid(spark, tiny, data):
    cases = [
        *[
            ("trace_id", blank, False)
            for blank in ("", "  ", "\t\x1c", "\u2003\u2028", None, 5)
        ],
        *[("trace_id", text, True) for text in ("\u00a0", "\u2007", "\u200b", " x ")],
        *[
            ("schema_version", version, False)
            for version in (0, -1, 1.5, "1", True, 2**31)
        ],
        *[("schema_version", version, True) for version in (1.0, 1000, 2**31 - 1)],
        *[
            ("event_time", time, False)
            for time in ("2025-03-04", 1741080600, ["2025-03-04T09:30:00Z"])
        ],
    ]
    record = example(tiny, ORDER)
    metadata = {
        "topic": "any",
        "partition_no": 0,
        "record_time": parse_utc("2025-04-01"),
    }
    payloads = [to_compact_json({**record, field: value}) for field, value, _ in cases]
    data.add(
        "topic_records",
        [
            {**metadata, "record_offset": n, "record_value": v}
            for n, v in enumerate(payloads)
        ],
    )
    results = envelope_validity(spark, data.path).orderBy("record_offset").collect()
    assert [row.is_valid for row in results] == [is_valid for _, _, is_valid in cases]
