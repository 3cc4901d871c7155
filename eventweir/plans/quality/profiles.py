"""Profile the envelopes, free-form properties and regions in the four event archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    when,
)

from eventweir.domains import DOMAINS, ENVELOPE_FIELDS
from eventweir.functions.columns import is_non_empty, alias_columns, safe_divide
from eventweir.functions.envelope import envelope_text
from eventweir.functions.json_values import json_type, members, with_properties
from eventweir.jobs import job
from eventweir.operators.skew import with_group_aggregates
from eventweir.sources.archives import read_all_events
from eventweir.sources.scratch import materialize_with_metrics

# The country that the shop serves, and its regions.
HOME_COUNTRY = "BR"
KNOWN_REGIONS = ("north", "northeast", "midwest", "southeast", "south")


@job
def envelope_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct envelopes across all domains with their delivery count and text representation."""
    envelopes = read_all_events(spark, data_dir, *ENVELOPE_FIELDS)
    envelope_counts = envelopes.groupBy("domain", *ENVELOPE_FIELDS).agg(
        count("*").alias("copies")
    )
    return envelope_counts.select(
        "domain", "event_id", "copies", envelope_text().alias("envelope_text")
    )


@job
def event_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each free-form property key: its JSON types, share of events and value range.

    No contract covers these keys, so analysts use this profile to discover them. Types are not
    coerced: a key sent as both 5 and "5" produces two rows.
    """
    events = read_all_events(spark, data_dir, "event_id", "event_properties").distinct()
    # Keep a null-key row for each event without properties so it counts in the share denominator.
    properties = (
        with_properties(events)
        .select(
            "domain",
            posexplode_outer(members()).alias("index", "property_key", "value"),
        )
        .withColumn("json_type", json_type("value"))
    )

    def cast_if_type(expected_json_type: str, data_type: str) -> Column:
        return when(
            col("json_type") == expected_json_type, col("value").try_cast(data_type)
        )

    group_keys = ["domain", "property_key", "json_type"]
    # The bigint column `whole` distinguishes large integers that are equal as doubles.
    typed_columns = alias_columns(
        text=cast_if_type("string", "string"),
        number=cast_if_type("number", "double"),
        whole=cast_if_type("number", "bigint"),
        truth=cast_if_type("boolean", "boolean"),
    )
    value_counts = properties.groupBy(*group_keys, *typed_columns).agg(
        *alias_columns(
            events=count("*"), first_rows=count_if(coalesce("index", lit(0)) == 0)
        )
    )
    value_frequency = col("events")
    profile = value_counts.groupBy(*group_keys).agg(
        *alias_columns(
            event_count=F.sum("events"),
            first_rows=F.sum("first_rows"),
            distinct_values=count_if(col("json_type") != "null"),
            min_number=F.min("number"),
            max_number=F.max("number"),
            mean_number=F.sum(col("number") * value_frequency) / F.sum("events"),
            true_count=F.sum(col("truth").cast("int") * value_frequency),
        )
    )
    profile = with_group_aggregates(profile, ["domain"], all_events=F.sum("first_rows"))
    return profile.select(
        *group_keys,
        "event_count",
        safe_divide("event_count", "all_events").alias("event_share"),
        "distinct_values",
        "min_number",
        "max_number",
        "mean_number",
        "true_count",
    ).filter("property_key is not null")


@job
def events_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per region for each of the four domains, and flag unknown regions.

    Region names are matched exactly, so each misspelling appears as a separate row.
    """
    region_keys = ["country_code", "region"]
    events = read_all_events(
        spark, data_dir, "event_id", *region_keys, "user_id"
    ).distinct()
    domain_counts = {
        f"{d.name}_count": count_if(col("domain") == d.name) for d in DOMAINS
    }
    user_count = count_distinct(when(is_non_empty("user_id"), col("user_id")))
    regions, totals = materialize_with_metrics(
        events.groupBy(*region_keys).agg(
            *alias_columns(**domain_counts, events=count("*"), users=user_count)
        ),
        events=F.sum("events"),
    )
    is_known = (col("country_code") == HOME_COUNTRY) & col("region").isin(
        *KNOWN_REGIONS
    )
    return regions.select(
        *region_keys,
        *domain_counts,
        safe_divide("events", lit(totals["events"])).alias("event_share"),
        "users",
        is_known.alias("is_known"),
    )
