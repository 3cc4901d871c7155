"""Pure-Python reference implementations of the Spark code for strict parsing, contract validation and type casting."""

import datetime
import decimal
import json
import re

from eventweir.domains import MONEY

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
_FORMATS = {"date": r"\d{4}-\d\d-\d\d", "date-time": _TIMESTAMP_PATTERN}
_TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
_DEFAULTS = {
    "discount_amount": 0,
    "shipping_amount": 0,
    "tax_amount": 0,
    "payment_attempt": 1,
    "threshold_breached": False,
}


def parse_strict_object(text):
    """Parse a JSON object with numbers as exact decimals. Return None if the text is malformed or not an object."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    number_parsers = {
        "parse_float": decimal.Decimal,
        "parse_int": decimal.Decimal,
        "parse_constant": int,
    }
    try:
        value = json.loads(
            text, object_pairs_hook=reject_duplicate_keys, **number_parsers
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def faults(text, rules, check_formats=True):
    """Return sorted (path, rule) violations, given one topic's `contract_fields` rows keyed by field path."""
    if not rules:
        return [("$", "unknown_topic")]
    record = parse_strict_object(text)
    if record is None:
        return [("$", "malformed")]
    return sorted(
        v
        for v in _validate_object(record, "", "", rules)
        if check_formats or v[1] != "format"
    )


def _validate_object(value, path, rule_prefix, rules):
    field_rules = {
        p[len(rule_prefix) :]: r
        for p, r in rules.items()
        if re.fullmatch(re.escape(rule_prefix) + r"\w+", p)
    }
    yield from (
        (path + n, "required")
        for n, r in field_rules.items()
        if r["is_required"] and n not in value
    )
    for name, field_value in value.items():
        if name in field_rules:
            yield from _validate_value(
                field_value, path + name, rule_prefix + name, rules
            )
        else:
            yield path + name, "unknown_field"


def _validate_value(value, path, rule_path, rules):
    violations = list(_find_rule_violations(value, rules[rule_path]))
    yield from ((path, rule) for rule in violations)
    if "type" in violations:
        return
    if isinstance(value, list):
        for index, element in enumerate(value):
            yield from _validate_value(
                element, f"{path}[{index}]", f"{rule_path}[]", rules
            )
    elif isinstance(value, dict) and f"{rule_path}.*" in rules:
        for name, field_value in value.items():
            yield from _validate_value(
                field_value, f"{path}.{name}", f"{rule_path}.*", rules
            )
    elif isinstance(value, dict):
        yield from _validate_object(value, f"{path}.", f"{rule_path}.", rules)


def _find_rule_violations(value, rule):
    is_number = isinstance(value, decimal.Decimal)
    types = {_TYPES.get(type(value), "number")}
    if is_number and value == value.to_integral_value():
        types.add("integer")
    if not types & set(rule["json_types"]):
        yield "type"
    if rule["const_value"] is not None and value != rule["const_value"]:
        yield "const"
    is_allowed_null = value is None and "null" in rule["json_types"]
    if (
        rule["enum_values"] is not None
        and value not in rule["enum_values"]
        and not is_allowed_null
    ):
        yield "enum"
    if is_number and _is_out_of_range(value, rule["min_value"], rule["max_value"]):
        yield "range"
    if isinstance(value, str):
        if rule["regex_pattern"] and not re.fullmatch(rule["regex_pattern"], value):
            yield "pattern"
        if _is_out_of_range(len(value), rule["min_length"], rule["max_length"]):
            yield "length"
        if rule["text_format"] and not _is_valid_datetime(value, rule["text_format"]):
            yield "format"


def _is_out_of_range(value, low, high):
    return (low is not None and value < low) or (high is not None and value > high)


def _is_valid_datetime(text, text_format):
    try:
        return re.fullmatch(
            _FORMATS[text_format], text, re.ASCII
        ) and datetime.datetime.fromisoformat(text)
    except ValueError:
        return False


def to_silver_row(record, schema):
    """Convert a valid record to a silver table row, leaving `event_properties` as a dict."""
    return {
        name: _cast_value(record.get(name, _DEFAULTS.get(name)), name, data_type)
        for name, data_type in schema.items()
    }


def _cast_value(value, name, data_type):
    if name == "event_properties":
        return value or {}
    if not isinstance(data_type, str):
        return [to_silver_row(element, data_type) for element in value or []]
    if value is None or (
        data_type == MONEY and value >= decimal.Decimal("9999999999999999.995")
    ):
        return None
    if data_type == MONEY:
        return decimal.Decimal(value).quantize(
            decimal.Decimal("0.01"), decimal.ROUND_HALF_UP
        )
    converters = {"int": int, "double": float, "date": datetime.date.fromisoformat}
    return {**converters, "timestamp": datetime.datetime.fromisoformat}.get(
        data_type, lambda x: x
    )(value)
