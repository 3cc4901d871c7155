"""Marketing campaign reach and order attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    unix_micros,
    when,
)

from eventweir.domains import ACTIVITY, ORDER
from eventweir.functions.columns import is_non_empty, alias_columns
from eventweir.functions.sketches import distinct_sketch
from eventweir.functions.times import HOUR, utc_date
from eventweir.jobs import job
from eventweir.operators.events import (
    EVENT_ORDER,
    get_first_events,
    sortable_event_struct,
)
from eventweir.operators.ranges import RangeSum, join_asof
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import read_events
from eventweir.sources.warehouse import Warehouse


def _read_campaign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, ACTIVITY).filter(is_non_empty("campaign_id"))


@job
def campaign_attribution(
    spark: SparkSession, data_dir: str, *, lookback_hours: int = 168
) -> DataFrame:
    """Attribute each order to a campaign using last-touch attribution within the lookback window.

    A touch is an activity event by the same user with a campaign ID, at or before the order's first
    event. One touch can be credited with multiple orders.
    """
    amount_columns = ["order_currency", "order_amount"]
    orders = get_first_events(
        read_events(spark, data_dir, ORDER), ["order_id"], "user_id", *amount_columns
    )
    orders = orders.select(
        "order_id", "user_id", col("event_time").alias("order_time"), *amount_columns
    )
    touches = _read_campaign_events(spark, data_dir).select(
        *EVENT_ORDER, "user_id", "campaign_id", "channel"
    )
    ordered_at = unix_micros("order_time")
    attributed = join_asof(
        orders,
        touches.distinct(),
        ["user_id"],
        probe_at=ordered_at,
        event_at=unix_micros("event_time"),
        nearest={"last_touch": sortable_event_struct("campaign_id", "channel")},
        totals={
            "touches": RangeSum(lit(1), far_end=ordered_at - lookback_hours * HOUR)
        },
    )
    last_touch = when(col("touches") > 0, col("last_touch"))
    return attributed.select(
        *orders.columns,
        "touches",
        last_touch["campaign_id"].alias("campaign_id"),
        *alias_columns(
            touch_channel=last_touch["channel"], touch_time=last_touch["event_time"]
        ),
    )


@job
def campaign_reach_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store daily HyperLogLog sketches of each campaign's users and estimate reach from them.

    Sketches are mergeable, so reach can be estimated for any date range without rescanning events.
    """
    table = Warehouse(spark, settings.warehouse).table(
        "gold", "gold_campaign_user_sketches"
    )
    by_day = _read_campaign_events(spark, data_dir).groupBy(
        "campaign_id", utc_date("event_time").alias("event_date")
    )
    table.overwrite(by_day.agg(distinct_sketch("user_id").alias("users")))
    return estimate_reach_from_sketches(table.read())


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users for each campaign."""
    campaign_window = Window.partitionBy("campaign_id").orderBy(unix_date("event_date"))

    def estimate_reach(window: WindowSpec) -> Column:
        return hll_sketch_estimate(hll_union_agg("users").over(window))

    return sketches.select(
        "campaign_id",
        "event_date",
        *alias_columns(
            first_date=F.min("event_date").over(campaign_window),
            reach_1d=hll_sketch_estimate("users"),
            reach_7d=estimate_reach(campaign_window.rangeBetween(-6, 0)),
            reach_to_date=estimate_reach(campaign_window),
        ),
    )
