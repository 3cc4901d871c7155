"""Compute the watermark that applies to events processed in ingestion-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from eventweir.functions.columns import alias_columns
from eventweir.operators.timeline import Timeline, running_max


def aggregate_by_ingestion_time(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate deliveries to one row per `ingestion_time`.

    Each row has the number of `deliveries`, their `oldest` and `newest` event time, and `newest_before`,
    the maximum event time ingested earlier. There may be as many rows as events, so they are
    sorted in slices.
    """
    stats_df = deliveries_df.groupBy("ingestion_time").agg(
        *alias_columns(
            deliveries=count("*"),
            oldest=F.min("event_time"),
            newest=F.max("event_time"),
        )
    )
    timeline = Timeline.of(stats_df, [], ["ingestion_time"])
    return timeline.preceding(newest_before=running_max("newest")).rows
