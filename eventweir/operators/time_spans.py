"""Read only the time spans a batch needs, using partition pruning and predicate pushdown."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from eventweir.functions.columns import any_of
from eventweir.functions.times import HOUR, floor_time, utc_date
from eventweir.operators.frames import create_small_dataframe
from eventweir.sources.tables import Table, folder_date

# Above this limit, spans are merged across their shortest gaps to keep the pushed-down filter small.
_MAX_SPANS = 64


class _Bound(NamedTuple):
    micros: int
    date: str


def read_time_spans(
    table: Table, column: str, spans: DataFrame, *, located: bool = False
) -> DataFrame:
    """Read a superset of the rows whose timestamp `column` falls within any of `spans`.

    `spans` has two columns: the inclusive start and end timestamps. The table must be partitioned
    by the date of `column`. Other partitions are pruned without being listed, and because files are
    sorted by time, the scan skips data between the spans.
    """
    merged = _collect_disjoint_spans(spans)
    dates = {folder_date(folder) for folder in table.folders()}
    dates = {
        d
        for d in dates
        if any(_sort_dates(start.date, d, end.date) for start, end in merged)
    }
    bounds = (
        [timestamp_micros(lit(bound.micros)) for bound in span] for span in merged
    )
    return table.read(table.folders(dates), located=located).filter(
        any_of([col(column).between(*b) for b in bounds])
    )


def read_time_span(
    table: Table, column: str, start_micros: int, end_micros: int
) -> DataFrame:
    """Read the rows whose timestamp `column` falls within a single span, bounds included."""
    span = create_small_dataframe(
        table.spark, [(start_micros, end_micros)], "first timestamp, last timestamp"
    )
    return read_time_spans(table, column, span)


def _collect_disjoint_spans(spans: DataFrame) -> list[tuple[_Bound, _Bound]]:
    """Return disjoint spans that cover the input. Collects one row per distinct start hour to the driver."""
    start_col, end_col = spans.columns
    bounds = [
        struct(unix_micros(ts), utc_date(ts).cast("string"))
        for ts in (F.min(start_col), F.max(end_col))
    ]
    hourly = (
        spans.dropna()
        .groupBy(floor_time(start_col, HOUR).alias("hour"))
        .agg(*bounds)
        .drop("hour")
        .collect()
    )
    merged = _merge_adjacent_spans(
        sorted((_Bound(*start), _Bound(*end)) for start, end in hourly), 1
    )
    gaps = sorted(
        (start.micros - end.micros for (_, end), (start, _) in zip(merged, merged[1:])),
        reverse=True,
    )
    return (
        _merge_adjacent_spans(merged, gaps[_MAX_SPANS - 1])
        if len(gaps) >= _MAX_SPANS
        else merged
    )


def _merge_adjacent_spans(
    spans: list[tuple[_Bound, _Bound]], max_gap_micros: int
) -> list[tuple[_Bound, _Bound]]:
    merged = spans[:1]
    for start, end in spans[1:]:
        if start.micros - merged[-1][1].micros <= max_gap_micros:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _sort_dates(*dates: str) -> bool:
    """Return whether the dates are in order, comparing by length first to handle years after 9999."""
    return list(dates) == sorted(dates, key=lambda date: (len(date), date))
