"""As-of joins and range aggregates whose cost is linear in the row count of both inputs.

A naive range join costs O(probes * events) for a hot key. This module unions both inputs into one
timeline instead. The nearest event is a running maximum, and a range sum is the difference
between the prefix sums at its two bounds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from eventweir.functions.columns import alias_columns
from eventweir.operators.frames import union_all
from eventweir.operators.timeline import Timeline, running_max, running_min, running_sum

# Sort order for rows at the same position, chosen so that both range bounds are inclusive.
_FAR_END, _EVENT, _PROBE = range(3)


@dataclass(frozen=True)
class RangeSum:
    """The sum of an event `value` between the probe and `far_end`, an expression over probe columns.

    Both bounds are inclusive. Without `far_end`, the range is unbounded in the join direction.
    """

    value: Column
    far_end: Column | None = None


def join_asof(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    probe_at: Column,
    event_at: Column,
    ahead: bool = False,
    nearest: Mapping[str, Column] | None = None,
    totals: Mapping[str, RangeSum] | None = None,
) -> DataFrame:
    """Enrich each probe row with nearest values and range sums from same-key events at or before it.

    Probe rows must be distinct and positions must be bigints. With `ahead`, events at or after the
    probe are matched instead.

    Each `nearest` expression must sort by position first, such as the event time or a struct that
    starts with it. The probe gets the nearest non-null value.
    """
    nearest, totals = nearest or {}, totals or {}
    bounds = {
        name: total.far_end
        for name, total in totals.items()
        if total.far_end is not None
    }
    # A forward join is a backward join with the sort order reversed.
    to_sort_key, running_nearest = (
        (bitwise_not, running_min) if ahead else (lambda pos: pos, running_max)
    )

    def build_marker(position: Column, rank: int, range_name: str) -> Column:
        return struct(
            *alias_columns(
                _at=to_sort_key(position), _rank=lit(rank), _end_of=lit(range_name)
            )
        )

    markers = [build_marker(probe_at, _PROBE, "")]
    markers += [build_marker(bound, _FAR_END, name) for name, bound in bounds.items()]
    probe_rows = probes.select(
        *keys,
        struct(*probes.columns).alias("_probe"),
        _tie_breaker(probes),
        inline(array(*markers)),
    )
    event_rows = events.select(
        *keys,
        _tie_breaker(events),
        *alias_columns(_at=to_sort_key(event_at), _rank=lit(_EVENT), **nearest),
        *alias_columns(**{name: total.value for name, total in totals.items()}),
    )
    timeline = Timeline.of(
        union_all([probe_rows, event_rows]), keys, ["_at", "_rank", "_tie"]
    )
    marker_rows = timeline.running(
        **{name: running_nearest(name) for name in nearest},
        **{name: running_sum(name) for name in totals},
    ).rows.filter(col("_rank") != _EVENT)
    marker_rows = marker_rows.select("_probe.*", "_end_of", *nearest, *totals)
    if not bounds:
        return marker_rows.drop("_end_of")

    def get_marker_value(range_name: str, name: str) -> Column:
        return F.max(when(col("_end_of") == range_name, col(name)))

    results = {name: get_marker_value("", name) for name in (*nearest, *totals)}
    for name, bound in bounds.items():
        is_empty = to_sort_key(bound) > to_sort_key(probe_at)
        results[name] = when(is_empty, 0).otherwise(
            results[name] - get_marker_value(name, name)
        )
    return marker_rows.groupBy(*probes.columns).agg(*alias_columns(**results))


def _tie_breaker(df: DataFrame) -> Column:
    """Return a hash bucket that lets the timeline split rows at the same position across slices."""
    return pmod(F.hash(*df.columns), lit(4096)).alias("_tie")
