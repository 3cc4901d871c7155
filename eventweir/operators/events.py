"""Deduplicate event deliveries and select the first or latest event per entity.

These operators use aggregations rather than windows. Each task partially aggregates before the shuffle,
so an event with millions of duplicates or an order with millions of events shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, struct, unix_date

from eventweir.functions.columns import ColumnOrName, alias_columns
from eventweir.functions.times import utc_date

# Defines a total order on events. Duplicates tie, but they are identical in every column.
EVENT_ORDER = ("event_time", "ingestion_time", "event_id")


def deduplicate_events(deliveries_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per event with `event_id` and the given columns. Only these columns are shuffled."""
    return deliveries_df.select("event_id", *columns).distinct()


def sortable_event_struct(*columns: ColumnOrName) -> Column:
    """Build a struct of `EVENT_ORDER` and `columns` whose min is the first event and whose max is the latest."""
    return struct(*EVENT_ORDER, *columns)


def get_latest_events(
    events_df: DataFrame,
    keys: Sequence[str],
    *columns: ColumnOrName,
    **aggregates: Column,
) -> DataFrame:
    """Return `EVENT_ORDER` and `columns` from each key's latest event, plus `aggregates` over all its rows."""
    return _select_event_per_key(
        events_df, keys, F.max(sortable_event_struct(*columns)), aggregates
    )


def get_first_events(
    events_df: DataFrame,
    keys: Sequence[str],
    *columns: ColumnOrName,
    **aggregates: Column,
) -> DataFrame:
    """Return `EVENT_ORDER` and `columns` from each key's first event, plus `aggregates` over all its rows."""
    return _select_event_per_key(
        events_df, keys, F.min(sortable_event_struct(*columns)), aggregates
    )


def get_date_range(
    events_df: DataFrame, timestamp_column: str
) -> tuple[Column, Column]:
    """Return the first and last UTC date of a timestamp column as literals. Both are null for empty input."""
    epoch_days = events_df.agg(
        *[unix_date(utc_date(agg_fn(timestamp_column))) for agg_fn in (F.min, F.max)]
    ).first()
    min_date, max_date = (
        date_from_unix_date(lit(day).cast("int")) for day in epoch_days
    )
    return min_date, max_date


def _select_event_per_key(
    events_df: DataFrame,
    keys: Sequence[str],
    event_agg: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    aggregated_df = events_df.groupBy(*keys).agg(
        *alias_columns(_event=event_agg, **aggregates)
    )
    return aggregated_df.select(*keys, "_event.*", *aggregates)
