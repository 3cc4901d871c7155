"""Gold layer: business metrics per five-minute window, updated as late events arrive.

Each batch appends partial aggregates of its new events for every affected group, and these rows are
merged on read (see `operators.folds`). Distinct counts are also additive and exact, because a batch
counts only the users or sessions that are new to their group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, when

from eventweir.domains import ACTIVITY, MONEY_TOTAL, ORDER, PAYMENT, TELEMETRY, Domain
from eventweir.functions.business import (
    SUCCESSFUL_PAYMENT_STATUSES,
    has_action_type,
    has_order_status,
    has_payment_status,
    success_rate,
)
from eventweir.functions.columns import sum_money, alias_columns, zero_if_null
from eventweir.functions.times import MINUTE, floor_time, shift_time, utc_date
from eventweir.jobs import job
from eventweir.operators.folds import AggregationSpec, read_current_rows, aggregate_each
from eventweir.operators.frames import union_all
from eventweir.operators.time_spans import read_time_spans
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import stream_table
from eventweir.sources.tables import Table
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.following import (
    refresh_derived_table,
    get_source_position,
    require_same_source,
)
from eventweir.streaming.memory import EVENT, FACT, explode_facts, deduplicate_stream
from eventweir.streaming.runner import BatchId, append_once, run_batches

WINDOW_MICROS = 5 * MINUTE


def with_window(events: DataFrame) -> DataFrame:
    return events.withColumn("window_start", floor_time("event_time", WINDOW_MICROS))


def with_window_date(df: DataFrame) -> DataFrame:
    return df.withColumn("window_date", utc_date("window_start"))


@dataclass(frozen=True)
class WindowMetrics:
    """A gold table that aggregates a domain's `inputs` columns into `measures` by window and `keys`.

    `distinct` maps each distinct-count measure to its input columns. `folds` maps each measure to
    the SQL expression that merges its partial aggregates, in table column order.
    """

    name: str
    domain: Domain
    keys: Sequence[str]
    inputs: Sequence[str]
    measures: Callable[[], list[Column]]
    folds: Mapping[str, str]
    distinct: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def event_columns(self) -> list[str]:
        return ["event_id", "event_time", *self.keys, *self.inputs]

    @property
    def fold(self) -> AggregationSpec:
        return AggregationSpec(
            ["window_start", "window_end", *self.keys, "window_date"], self.folds
        )

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table("gold", self.name, "window_date")

    def compute(self, events: DataFrame) -> DataFrame:
        """Aggregate already deduplicated events into window metrics."""
        return self._rows(
            with_window(events),
            {name: count_distinct(*cols) for name, cols in self.distinct.items()},
        )

    def facts(self, events: DataFrame) -> DataFrame:
        """Explode each event into an event row and, per distinct count, a row with its group keys and value."""
        fact_columns = {
            name: ["window_start", *self.keys, *cols]
            for name, cols in self.distinct.items()
        }
        return explode_facts(
            with_window(events.select(*self.event_columns)), **fact_columns
        )

    def changes(self, new_facts: DataFrame) -> DataFrame:
        """Return the partial aggregates to append for previously unseen facts."""
        return self._rows(
            new_facts, {name: count_if(col(FACT) == name) for name in self.distinct}
        )

    def rebuild(self, warehouse: Warehouse, source: Table) -> None:
        """Recompute the whole table from the source event table."""
        require_same_source(self.table(warehouse), source.name)
        self.table(warehouse).overwrite(
            self.compute(source.read()),
            {**get_source_position(source), **self.fold.marks},
        )

    def refresh(self, warehouse: Warehouse, source: Table) -> None:
        """Process new source events incrementally. Only distinct counts need to reread the affected windows."""

        def compute_changes(new_events: DataFrame) -> DataFrame:
            facts = self.facts(new_events)
            if not self.distinct:
                return self.changes(facts)
            upper_bound = shift_time("window_start", WINDOW_MICROS - 1).alias(
                "window_last"
            )
            stored = read_time_spans(
                source,
                "event_time",
                with_window(new_events).select("window_start", upper_bound),
            )
            # The stored events include the new ones, so subtract those. A net count of zero means the value is new.
            signed = union_all(
                [
                    self.facts(stored).withColumn("sign", lit(1)),
                    facts.withColumn("sign", lit(-1)),
                ]
            )
            counts = (
                signed.filter(col(FACT) != EVENT)
                .groupBy(*facts.columns)
                .agg(F.sum("sign").alias("others"))
            )
            return self.changes(
                union_all(
                    [facts.filter(col(FACT) == EVENT), counts.filter("others = 0")]
                )
            )

        refresh_derived_table(
            source,
            self.table(warehouse),
            self.compute,
            compute_changes,
            self.fold.marks,
        )

    def _rows(
        self, windowed: DataFrame, distinct_counts: Mapping[str, Column]
    ) -> DataFrame:
        window_end = shift_time("window_start", WINDOW_MICROS).alias("window_end")
        agg_df = windowed.groupBy("window_start", *self.keys).agg(
            *self.measures(), *alias_columns(**distinct_counts)
        )
        return with_window_date(
            agg_df.select("window_start", window_end, *self.keys, *self.folds)
        )


def _order_measures() -> list[Column]:
    is_created = has_order_status("created")
    return alias_columns(
        event_count=count("event_id"),
        orders=count_if(is_created),
        gross_amount=sum_money("order_amount", is_created),
        net_amount=sum_money("net_amount", is_created),
        units=zero_if_null(F.sum(when(is_created, col("item_count")))),
        cancelled=count_if(has_order_status("cancelled")),
    )


def _payment_measures() -> list[Column]:
    successes = count_if(has_payment_status(*SUCCESSFUL_PAYMENT_STATUSES))
    failures = count_if(has_payment_status("failed"))
    return alias_columns(
        event_count=count("event_id"),
        successes=successes,
        failures=failures,
        success_rate=success_rate(successes, failures),
    )


def _activity_measures() -> list[Column]:
    return alias_columns(
        event_count=count("event_id"),
        purchases=count_if(has_action_type("purchase_complete")),
    )


def build_telemetry_metrics(breach_column: str) -> WindowMetrics:
    """Define the telemetry metrics table, reading the producer-reported breach flag from `breach_column`."""

    def build_measures() -> list[Column]:
        return alias_columns(
            readings=count("event_id"),
            min_value=F.min("metric_value"),
            max_value=F.max("metric_value"),
            mean_value=avg("metric_value"),
            breaches=count_if(breach_column),
        )

    keys = ("device_id", "app_version", "metric_name")
    inputs = ("metric_value", breach_column)
    merge_exprs = {
        "readings": "sum(readings)",
        "min_value": "min(min_value)",
        "max_value": "max(max_value)",
        "mean_value": "if(count(*) = 1, max(mean_value), sum(mean_value * readings) / sum(readings))",
        "breaches": "sum(breaches)",
    }
    return WindowMetrics(
        "gold_device_telemetry_metrics",
        TELEMETRY,
        keys,
        inputs,
        build_measures,
        merge_exprs,
    )


ORDER_METRICS = WindowMetrics(
    name="gold_order_metrics_5m",
    domain=ORDER,
    keys=("region", "order_currency"),
    inputs=("order_status", "order_amount", "net_amount", "item_count"),
    measures=_order_measures,
    folds={
        **aggregate_each("sum({})", "event_count", "orders"),
        **aggregate_each(
            f"CAST(sum({{}}) AS {MONEY_TOTAL})", "gross_amount", "net_amount"
        ),
        **aggregate_each("sum({})", "units", "cancelled"),
    },
)
PAYMENT_METRICS = WindowMetrics(
    name="gold_payment_success_rate",
    domain=PAYMENT,
    keys=("payment_method",),
    inputs=("payment_status",),
    measures=_payment_measures,
    folds={
        **aggregate_each("sum({})", "event_count", "successes", "failures"),
        "success_rate": "try_divide(sum(successes), sum(successes) + sum(failures))",
    },
)
ACTIVITY_METRICS = WindowMetrics(
    name="gold_user_activity_metrics",
    domain=ACTIVITY,
    keys=("region",),
    inputs=("user_id", "session_id", "action_type"),
    measures=_activity_measures,
    folds=aggregate_each(
        "sum({})", "event_count", "active_users", "sessions", "purchases"
    ),
    distinct={"active_users": ["user_id"], "sessions": ["user_id", "session_id"]},
)
TELEMETRY_METRICS = build_telemetry_metrics("threshold_breached")


def _run_window_metrics(
    spark: SparkSession, data_dir: str, settings: Settings, metrics: WindowMetrics
) -> DataFrame:
    warehouse = Warehouse(spark, settings.warehouse)
    gold_table = metrics.table(warehouse)

    def append_batch(new_facts: DataFrame, batch: BatchId) -> None:
        append_once(gold_table, metrics.changes(new_facts), batch, metrics.fold.marks)

    events = stream_table(
        spark, data_dir, metrics.domain.archive, settings.max_files_per_batch
    )
    run_batches(
        gold_table.name,
        deduplicate_stream(metrics.facts(events)),
        append_batch,
        warehouse,
        settings,
    )
    return read_current_rows(gold_table).drop("window_date")


@job
def gold_order_metrics_5m(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the order stream into order counts, amounts and cancellations per window, region and currency.

    An order has many events, so only its `created` event counts towards orders, amounts and units.
    """
    return _run_window_metrics(spark, data_dir, settings, ORDER_METRICS)


@job
def gold_payment_success_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the payment stream into a success rate per window and payment method.

    The rate counts events, not payments. Authorised, captured and settled events are successes,
    failed events are failures, and other statuses do not affect the rate.
    """
    return _run_window_metrics(spark, data_dir, settings, PAYMENT_METRICS)


@job
def gold_user_activity_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the activity stream into exact active user and session counts per window and region.

    A user whose events arrive in several batches still counts once per row.
    """
    return _run_window_metrics(spark, data_dir, settings, ACTIVITY_METRICS)


@job
def gold_device_telemetry_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the telemetry stream into statistics for each metric per window, device and app version.

    Implausible values are included, and `breaches` counts the breaches reported by the producer.
    """
    return _run_window_metrics(spark, data_dir, settings, TELEMETRY_METRICS)
