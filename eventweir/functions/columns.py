"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    from_json,
    lit,
    transform,
    try_divide,
    try_element_at,
    when,
)

from eventweir.domains import MONEY, MONEY_TOTAL

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier so that any dots or backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [value.alias(name) for name, value in columns.items()]


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value)), lit(data_type))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often `func` references it."""
    return transform(array(value), func)[0]


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine any number of conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def is_non_empty(text: ColumnOrName) -> Column:
    """Return true if a string is neither null nor empty."""
    return to_column(text).isNotNull() & (to_column(text) != "")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true.

    Avoids array_compact, whose lambda would prevent codegen for all the conditions.
    """
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")


def is_allowed_for_key(
    value: ColumnOrName, key: ColumnOrName, allowed: Mapping[str, Sequence[str]]
) -> Column:
    """Return true if the value is in `allowed[key]`; false for nulls and unknown keys."""
    allowed_values = try_element_at(
        nested_literal(allowed, "map<string, array<string>>"), to_column(key)
    )
    return coalesce(array_contains(allowed_values, to_column(value)), lit(False))


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(to_column(value), lit(0))


def zero_money_if_null(amount: ColumnOrName) -> Column:
    return coalesce(to_column(amount), lit(0).cast(MONEY))


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate amounts into an exact sum, optionally filtered by `where`; 0 if there are none."""
    filtered_amount = (
        to_column(amount) if where is None else when(where, to_column(amount))
    )
    return zero_if_null(F.sum(filtered_amount)).cast(MONEY_TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
