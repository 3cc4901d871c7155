"""Audits of the raw topic records. Each audit parses a record only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    get,
    get_json_object,
    inline,
    lit,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
    when,
)

from eventweir.domains import DOMAINS, ENVELOPE_FIELDS
from eventweir.functions.business import fill_null_label
from eventweir.functions.columns import (
    alias_columns,
    matching_condition_names,
    zero_if_null,
    safe_divide,
)
from eventweir.functions.envelope import is_valid_envelope, with_envelope
from eventweir.functions.json_values import (
    DOCUMENT,
    is_whole_number,
    json_type,
    members,
    string_member,
    with_document,
)
from eventweir.functions.times import utc_date
from eventweir.jobs import job
from eventweir.operators.frames import with_columns_evaluated_once
from eventweir.operators.skew import with_group_aggregates
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import read_catalog
from eventweir.sources.topics import POSITION_COLUMNS, read_records
from eventweir.validation.contracts import load_contracts
from eventweir.validation.records import Validator, is_valid


def _read_validated_records(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    validator = Validator(load_contracts(spark, data_dir, settings))
    return validator.check(read_records(spark, data_dir, settings))


def _read_parsed_records(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return with_document(read_records(spark, data_dir, settings), "record_value")


def _read_well_formed_records(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return _read_parsed_records(spark, data_dir, settings).filter(
        col(DOCUMENT).isNotNull()
    )


def _first_and_last_seen() -> list[Column]:
    return alias_columns(
        first_seen=F.min("record_time"), last_seen=F.max("record_time")
    )


@job
def envelope_validity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract each record's envelope and flag whether it is valid.

    This is much lighter than contract validation: it checks only for missing, mistyped or blank fields.
    """
    envelopes = with_envelope(_read_parsed_records(spark, data_dir, settings)).select(
        *POSITION_COLUMNS, *ENVELOPE_FIELDS
    )
    return envelopes.withColumn("is_valid", is_valid_envelope())


@job
def contract_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each record's contract violations with the path of the offending field.

    The rules are required, unknown_field, type, const, enum, pattern, length, range and format. A
    record that is malformed or from an unknown topic has a single violation, at the path `$`.
    """
    violations = transform(
        "faults", lambda violation: violation.dropFields("generic_path")
    )
    return _read_validated_records(spark, data_dir, settings).select(
        *POSITION_COLUMNS, inline(array_distinct(violations))
    )


@job
def violation_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize contract violations by topic and producer version, with counts and first/last seen times.

    This identifies the release that needs fixing. `violations` counts each offending array element,
    `records` counts each record once, and `record_share` is relative to all records for that topic
    and version.
    """
    # Records flagged `is_plain` are known to be well-formed, so the faster, lenient parser is safe.
    is_plain = col("is_plain")
    raw_json = col("record_value")
    version = when(is_plain, get_json_object(raw_json, "$.producer_version"))
    version = version.otherwise(string_member("producer_version"))
    violation_types = transform(
        "faults", lambda violation: violation.dropFields("field_path")
    )
    records = with_document(
        _read_validated_records(spark, data_dir, settings), when(~is_plain, raw_json)
    ).select(
        "topic",
        "record_time",
        *alias_columns(
            producer_version=fill_null_label(version), kinds=sort_array(violation_types)
        ),
    )
    # Keep a row with a null `fault` for each valid record so it counts in the share denominator.
    violations = records.select("*", posexplode_outer("kinds").alias("index", "fault"))
    is_duplicate_violation = get("kinds", col("index") - 1).eqNullSafe(col("fault"))
    producer_keys = ["topic", "producer_version"]
    violation_keys = alias_columns(
        field_path=col("fault.generic_path"), rule=col("fault.rule")
    )
    counts = violations.groupBy(*producer_keys, *violation_keys).agg(
        *alias_columns(
            violations=count("*"), records=count_if(~is_duplicate_violation)
        ),
        _count_source_records(),
        *_first_and_last_seen(),
    )
    report = _with_record_share(counts, producer_keys).filter("rule is not null")
    return report.select(
        *producer_keys,
        "field_path",
        "rule",
        "violations",
        "records",
        "record_share",
        "first_seen",
        "last_seen",
    )


def _count_source_records() -> Column:
    """Count each record's first `posexplode_outer` row, so the sum over all groups is the record count."""
    return count_if(coalesce("index", lit(0)) == 0).alias("first_rows")


def _with_record_share(counts: DataFrame, group_keys: list[str]) -> DataFrame:
    counts = with_group_aggregates(counts, group_keys, all_records=F.sum("first_rows"))
    return counts.withColumn("record_share", safe_divide("records", "all_records"))


@job
def schema_drift_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the observed top-level fields and JSON types and compare them with the contracts.

    `drift` is `new_member` for a field missing from the contract and `new_type` for a type the
    contract does not allow. Both are early signs that a producer's schema has changed.
    """
    observed_fields = _read_well_formed_records(spark, data_dir, settings).select(
        "topic",
        "record_time",
        posexplode_outer(members()).alias("index", "member_name", "value"),
    )
    is_integer = (col("kind") == "number") & is_whole_number("value")
    grouped_fields = observed_fields.withColumn("kind", json_type("value")).groupBy(
        "topic",
        "member_name",
        when(is_integer, "integer").otherwise(col("kind")).alias("json_type"),
    )
    profile = grouped_fields.agg(
        count("*").alias("records"), _count_source_records(), *_first_and_last_seen()
    )
    contract_fields = read_catalog(spark, data_dir, "contract_fields").select(
        "topic", col("field_path").alias("member_name"), "json_types"
    )
    contract_fields = contract_fields.replace(
        {d.topic: settings.topic(d) for d in DOMAINS}, subset=["topic"]
    )
    widened_type = when(col("json_type") == "integer", "number").otherwise(
        col("json_type")
    )
    drift = (
        when(col("json_types").isNull(), "new_member")
        .when(arrays_overlap("json_types", array("json_type", widened_type)), "none")
        .otherwise("new_type")
    )
    return (
        _with_record_share(profile, ["topic"])
        .filter("member_name is not null")
        .join(contract_fields, ["topic", "member_name"], "left")
        .select(
            "topic",
            "member_name",
            "json_type",
            "records",
            "record_share",
            "first_seen",
            "last_seen",
            drift.alias("drift"),
        )
    )


@job
def routing_key_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find well-formed records published to the wrong topic or with the wrong key.

    The event type determines the topic. The record key, the event's `partition_key` and the domain's
    entity ID must all match, or per-entity event ordering is lost.
    """
    records = _read_well_formed_records(spark, data_dir, settings).withColumns(
        {name: string_member(name) for name in ("event_type", "partition_key")}
    )
    topics, domain_keys = [], []
    for domain in DOMAINS:
        matches_domain = col("event_type") == domain.event_type
        topics.append(when(matches_domain, settings.topic(domain)))
        domain_keys.append(when(matches_domain, string_member(domain.key)))

    def differs_from_partition_key(key: Column) -> Column:
        return coalesce(key != col("partition_key"), lit(True))

    expected_topic = col("expected_topic")
    violation_conditions = {
        "unknown_type": expected_topic.isNull(),
        "wrong_topic": expected_topic != col("topic"),
        "record_key": differs_from_partition_key(col("record_key")),
        "domain_key": expected_topic.isNotNull()
        & differs_from_partition_key(coalesce(*domain_keys)),
    }
    return records.withColumn("expected_topic", coalesce(*topics)).select(
        *POSITION_COLUMNS,
        explode(matching_condition_names(violation_conditions)).alias("problem"),
        "expected_topic",
    )


@job
def redelivery_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate event IDs in the topic log and classify them as redelivered or conflicting.

    Record values are compared by SHA-256 digest to avoid shuffling the full payloads.
    """
    records = with_columns_evaluated_once(
        _read_parsed_records(spark, data_dir, settings),
        event_id=string_member("event_id"),
    )
    digest = unhex(sha2("record_value", 256))
    payload_stats = (
        records.filter("event_id is not null")
        .groupBy("event_id", digest)
        .agg(
            *alias_columns(records=count("*"), topics=sort_array(collect_set("topic"))),
            *_first_and_last_seen(),
        )
    )
    event_stats = payload_stats.groupBy("event_id").agg(
        *alias_columns(
            records=F.sum("records"),
            topics=size(array_distinct(flatten(collect_set("topics")))).cast("bigint"),
            distinct_values=count("*"),
            first_time=F.min("first_seen"),
            last_time=F.max("last_seen"),
        )
    )
    duplicate_type = when(col("distinct_values") == 1, "redelivered").otherwise(
        "conflicting"
    )
    return event_stats.filter("records > 1").withColumn("repeat_kind", duplicate_type)


@job
def ingest_yield(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count records per topic and day, split into dead letters, duplicates and new events.

    Row counts in the bronze, dead-letter and silver tables must reconcile with these totals. An
    event is counted on the day of its first valid record.
    """
    event_id = when(is_valid(), get_json_object("record_value", "$.event_id"))
    records = _read_validated_records(spark, data_dir, settings)
    by_event_and_date = records.groupBy(
        "topic", *alias_columns(event_id=event_id, record_date=utc_date("record_time"))
    )
    # The window runs after aggregation: each event ID has one row per day, as do a topic's dead letters (null ID).
    first_date = F.min("record_date").over(Window.partitionBy("topic", "event_id"))
    has_event_id = col("event_id").isNotNull()
    valid_count = zero_if_null(F.sum(when(has_event_id, col("count"))))
    new_event_count = count_if(has_event_id & (col("record_date") == col("first_date")))
    metrics = alias_columns(
        records=F.sum("count"),
        dead_letters=F.sum("count") - valid_count,
        repeats=valid_count - new_event_count,
        new_events=new_event_count,
        event_yield=safe_divide(new_event_count, F.sum("count")),
    )
    daily_counts = by_event_and_date.count().withColumn("first_date", first_date)
    return daily_counts.groupBy("topic", "record_date").agg(*metrics)
