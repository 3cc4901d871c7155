"""Retention and active users. Events are first reduced to user-days or user-weeks to limit data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from eventweir.domains import ACTIVITY
from eventweir.functions.columns import alias_columns, zero_if_null, safe_divide
from eventweir.functions.times import utc_date, week_start
from eventweir.jobs import job
from eventweir.operators.events import get_date_range, get_first_events
from eventweir.settings import ALL_DATES, DateRange
from eventweir.sources.archives import filter_by_date_range, read_events

ACTIVE_USER_WINDOW_DAYS = {"users_1d": 1, "users_7d": 7, "users_28d": 28}


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week and channel of first activity."""
    events = read_events(spark, data_dir, ACTIVITY)
    _, last_date = get_date_range(events, "event_time")
    week = week_start(utc_date("event_time"))

    def get_week_offset(monday: Column) -> Column:
        return (datediff(monday, "cohort_week") / 7).cast("int")

    users = get_first_events(events, ["user_id"], "channel", weeks=collect_set(week))
    cohort_keys = ["cohort_week", "first_channel"]
    active_counts = (
        users.select(
            *alias_columns(
                cohort_week=week, first_channel=col("channel"), week=explode("weeks")
            )
        )
        .groupBy(*cohort_keys, get_week_offset(col("week")).alias("week_no"))
        .count()
    )
    counts_by_week = map_from_entries(collect_list(struct("week_no", "count"))).alias(
        "by_week"
    )
    all_weeks = sequence(lit(0), get_week_offset(week_start(last_date)))
    cohort_weeks = (
        active_counts.groupBy(*cohort_keys)
        .agg(counts_by_week)
        .withColumn("week_no", explode(all_weeks))
    )
    weekly_counts = cohort_weeks.select(
        *cohort_keys,
        "week_no",
        element_at("by_week", 0).alias("cohort_users"),
        zero_if_null(try_element_at("by_week", col("week_no"))).alias("active_users"),
    )
    return weekly_counts.withColumn(
        "retention", safe_divide("active_users", "cohort_users")
    )


@job
def rolling_active_users(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Count each region's exact daily, 7-day and 28-day active users for every date.

    For each window, a user-day emits +1 on that day and -1 when the window ends or the user is next
    active, whichever comes first. The counts are running sums of these deltas. Outside the date
    range and its 28-day lookback window, only regions and timestamps are read.
    """
    events = read_events(spark, data_dir, ACTIVITY)
    first_date, last_date = get_date_range(events, "event_time")
    next_day = lead("day").over(Window.partitionBy("region", "user_id").orderBy("day"))
    in_range = read_events(
        spark,
        data_dir,
        ACTIVITY,
        dates.with_days_before(max(ACTIVE_USER_WINDOW_DAYS.values()) - 1),
    )
    user_days = in_range.select(
        "region", "user_id", utc_date("event_time").alias("day")
    ).distinct()

    def build_delta(date: Column, **increments: int) -> Column:
        counts = {
            name: lit(increments.get(name, 0)) for name in ACTIVE_USER_WINDOW_DAYS
        }
        return struct(*alias_columns(since=date, **counts))

    deltas = [build_delta(col("day"), **dict.fromkeys(ACTIVE_USER_WINDOW_DAYS, 1))]
    for name, days in ACTIVE_USER_WINDOW_DAYS.items():
        deltas.append(
            build_delta(least(date_add("day", days), "next_day"), **{name: -1})
        )
    # Add a zero delta so that every region's date series starts on the first date.
    initial_deltas = (
        events.select("region")
        .distinct()
        .select("region", inline(array(build_delta(first_date))))
    )
    net_deltas = (
        user_days.withColumn("next_day", next_day)
        .select("region", inline(array(*deltas)))
        .unionByName(initial_deltas)
        .filter(col("since") <= last_date)
        .groupBy("region", "since")
        .agg(*[F.sum(name).alias(name) for name in ACTIVE_USER_WINDOW_DAYS])
    )
    region_window = Window.partitionBy("region").orderBy("since")
    running_counts = net_deltas.select(
        "region",
        "since",
        coalesce(date_sub(lead("since").over(region_window), 1), last_date).alias(
            "until"
        ),
        *[
            F.sum(name).over(region_window).alias(name)
            for name in ACTIVE_USER_WINDOW_DAYS
        ],
    )
    daily_counts = running_counts.select(
        explode(sequence("since", "until")).alias("event_date"),
        "region",
        *ACTIVE_USER_WINDOW_DAYS,
        safe_divide("users_1d", "users_28d").alias("stickiness"),
    )
    return filter_by_date_range(daily_counts, "event_date", dates)
