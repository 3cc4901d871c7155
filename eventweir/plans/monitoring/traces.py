"""Event correlation across the four domains by trace ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_distinct,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from eventweir.domains import DOMAINS
from eventweir.functions.columns import alias_columns
from eventweir.functions.times import seconds_between
from eventweir.jobs import job
from eventweir.sources.archives import read_all_events


@job
def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trace: event counts per domain, duration, and domains ordered by first event time."""
    events = read_all_events(
        spark, data_dir, "event_id", "event_time", "trace_id", "source_system"
    )
    domain_counts, path_entries = {}, []
    for domain in DOMAINS:
        in_domain = col("domain") == domain.name
        domain_counts[f"{domain.name}_count"] = count_if(in_domain)
        domain_start_time = F.min(when(in_domain, col("event_time")))
        path_entry = struct(
            *alias_columns(entered=domain_start_time, domain=lit(domain.name))
        )
        path_entries.append(when(domain_start_time.isNotNull(), path_entry))
    first_time = F.min("event_time")
    last_time = F.max("event_time")
    agg_exprs = alias_columns(
        **domain_counts,
        source_systems=count_distinct("source_system"),
        first_time=first_time,
        last_time=last_time,
        duration_seconds=seconds_between(first_time, last_time),
        domain_path=array_join(sort_array(array(*path_entries))["domain"], ">"),
    )
    return events.distinct().groupBy("trace_id").agg(*agg_exprs)
