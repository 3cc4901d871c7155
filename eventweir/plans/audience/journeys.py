"""User journey reports: page traffic, purchase funnel, search terms and cart abandonment."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    trim,
    unix_micros,
    when,
)

from eventweir.domains import ACTIVITY, ORDER
from eventweir.functions.business import has_action_type, has_order_status
from eventweir.functions.columns import ColumnOrName, alias_columns, safe_divide
from eventweir.functions.json_values import (
    number_member,
    string_member,
    with_properties,
)
from eventweir.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    seconds_between,
    utc_date,
)
from eventweir.jobs import job
from eventweir.operators.events import (
    deduplicate_events,
    get_first_events,
    get_latest_events,
)
from eventweir.operators.frames import with_columns_evaluated_once
from eventweir.operators.ranges import join_asof
from eventweir.operators.skew import join_lookup
from eventweir.operators.timeline import Timeline, running_min
from eventweir.settings import ALL_DATES, DateRange
from eventweir.sources.archives import read_events

SESSION_KEYS = ("user_id", "session_id")
FUNNEL_STEPS = ("page_view", "add_to_cart", "checkout_start", "purchase_complete")


def extract_page_section(page: ColumnOrName) -> Column:
    """Return the first path segment with ASCII letters lowercased, or `home` if there is none."""
    segment = regexp_extract(page, r"^/*([^/?#]*)", 1)
    lowered = translate(segment, string.ascii_uppercase, string.ascii_lowercase)
    return coalesce(nullif(lowered, lit("")), lit("home"))


def normalise_search_term(term: ColumnOrName) -> Column:
    """Lowercase and trim a search term and collapse repeated spaces, preserving accents."""
    return regexp_replace(trim(lower(term)), " +", " ")


@job
def page_section_traffic(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Report the daily traffic, external referrals and scroll depth of each site section."""
    referrer = col("referrer")
    events = deduplicate_events(
        with_properties(read_events(spark, data_dir, ACTIVITY, dates, spread=True)),
        "user_id",
        *alias_columns(
            event_date=utc_date("event_time"),
            section=extract_page_section("page"),
            is_view=has_action_type("page_view"),
            is_external=referrer.startswith("http://")
            | referrer.startswith("https://"),
            scroll_pct=number_member("scroll_depth_pct"),
        ),
    )
    return events.groupBy("event_date", "section").agg(
        *alias_columns(
            event_count=count("*"),
            page_views=count_if("is_view"),
            users=count_distinct("user_id"),
            external_entries=count_if("is_external"),
            mean_scroll_pct=avg("scroll_pct"),
        )
    )


@job
def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per platform that reach page view, cart, checkout and purchase.

    A step is reached at its first event at or after the previous step. Steps cannot be skipped.
    """
    events = read_events(spark, data_dir, ACTIVITY)
    platforms = get_first_events(events, SESSION_KEYS, "platform").select(
        *SESSION_KEYS, "platform"
    )
    sessions = platforms.join(
        _compute_funnel_step_times(events), list(SESSION_KEYS), "left"
    )

    def build_step_metrics(
        step_no: int, action: str, previous_action: str | None
    ) -> Column:
        previous_time = (
            col(previous_action) if previous_action else lit(None).cast("timestamp")
        )
        metrics = alias_columns(
            step_no=lit(step_no),
            action_type=lit(action),
            sessions=count(action),
            step_rate=safe_divide(count(action), count(previous_time)),
            mean_seconds=avg(seconds_between(previous_time, action)),
        )
        return struct(*metrics)

    steps = map(
        build_step_metrics,
        range(1, len(FUNNEL_STEPS) + 1),
        FUNNEL_STEPS,
        (None, *FUNNEL_STEPS),
    )
    funnels = sessions.groupBy("platform").agg(array(*steps).alias("steps"))
    return funnels.select("platform", inline("steps"))


def _compute_funnel_step_times(events: DataFrame) -> DataFrame:
    """Return the time each session reached each funnel step, with one column per step."""
    step_no = array_position(lit(list(FUNNEL_STEPS)), col("action_type")).alias(
        "step_no"
    )
    step_events = events.filter(has_action_type(*FUNNEL_STEPS)).select(
        *SESSION_KEYS, "event_time", step_no
    )
    timeline = Timeline.of(
        step_events.distinct(), SESSION_KEYS, ["event_time", "step_no"]
    )

    def get_step_time(step: int) -> Column:
        reached_previous = (
            col(FUNNEL_STEPS[step - 2]).isNotNull() if step > 1 else lit(True)
        )
        return when((col("step_no") == step) & reached_previous, col("event_time"))

    for step, action in enumerate(FUNNEL_STEPS[:-1], start=1):
        timeline = timeline.running(**{action: running_min(get_step_time(step))})
    step_times = [
        F.min(get_step_time(n)).alias(action)
        for n, action in enumerate(FUNNEL_STEPS, start=1)
    ]
    return timeline.rows.groupBy(*SESSION_KEYS).agg(*step_times)


@job
def search_term_report(
    spark: SparkSession, data_dir: str, *, cart_seconds: int = 600
) -> DataFrame:
    """Report zero-result searches and add-to-cart conversions within `cart_seconds` per search term."""
    events = read_events(spark, data_dir, ACTIVITY)
    searches = with_columns_evaluated_once(
        with_properties(events.filter(has_action_type("search"))),
        search_term=normalise_search_term(string_member("search_term")),
        found_nothing=number_member("results_count") == 0,
    ).filter("search_term != ''")
    with_next_cart_add = join_asof(
        deduplicate_events(
            searches, *SESSION_KEYS, "event_time", "search_term", "found_nothing"
        ),
        events.filter(has_action_type("add_to_cart"))
        .select(*SESSION_KEYS, "event_time")
        .distinct(),
        SESSION_KEYS,
        probe_at=unix_micros("event_time"),
        event_at=unix_micros("event_time"),
        ahead=True,
        nearest={"cart_time": col("event_time")},
    )
    led_to_cart = micros_between("event_time", "cart_time") <= cart_seconds * SECOND
    return with_next_cart_add.groupBy("search_term").agg(
        *alias_columns(
            searches=count("*"),
            users=count_distinct("user_id"),
            zero_result_searches=count_if("found_nothing"),
            cart_searches=count_if(led_to_cart),
        )
    )


@job
def cart_abandonment(
    spark: SparkSession, data_dir: str, *, recovery_hours: int = 72
) -> DataFrame:
    """List abandoned cart products per session, with the order time if ordered within `recovery_hours`.

    A product is abandoned if its latest cart event is an add and no purchase follows in the session.
    """
    events = read_events(spark, data_dir, ACTIVITY)
    cart_events = with_properties(
        events.filter(has_action_type("add_to_cart", "remove_from_cart"))
    )
    cart_events = with_columns_evaluated_once(
        cart_events, sku=string_member("sku")
    ).filter("sku is not null")
    cart_items = (
        get_latest_events(cart_events, [*SESSION_KEYS, "sku"], "action_type")
        .filter(has_action_type("add_to_cart"))
        .select(*SESSION_KEYS, "sku", col("event_time").alias("added_time"))
    )
    purchases = events.filter(has_action_type("purchase_complete")).groupBy(
        *SESSION_KEYS
    )
    last_purchases = purchases.agg(F.max("event_time").alias("last_purchase"))
    abandoned = join_lookup(cart_items, last_purchases, SESSION_KEYS, "left").filter(
        "last_purchase is null or last_purchase < added_time"
    )
    new_orders = read_events(spark, data_dir, ORDER).filter(has_order_status("created"))
    ordered_items = new_orders.select(
        "user_id", explode("items.sku").alias("sku"), "event_time"
    )
    with_next_order = join_asof(
        abandoned.drop("last_purchase"),
        ordered_items.distinct(),
        ["user_id", "sku"],
        probe_at=unix_micros("added_time"),
        event_at=unix_micros("event_time"),
        ahead=True,
        nearest={"order_time": col("event_time")},
    )
    is_recovered = micros_between("added_time", "order_time") <= recovery_hours * HOUR
    recovered_time = when(is_recovered, col("order_time")).alias("recovered_time")
    return with_next_order.select(*SESSION_KEYS, "sku", "added_time", recovered_time)
