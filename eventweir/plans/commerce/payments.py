"""Payment reports: order reconciliation, provider scorecards, merchant settlement and retry chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from eventweir.domains import MONEY, MONEY_TOTAL, ORDER, PAYMENT
from eventweir.functions.business import (
    REVERSED_PAYMENT_STATUSES,
    SUCCESSFUL_PAYMENT_STATUSES,
    fill_null_label,
    has_payment_status,
    success_rate,
)
from eventweir.functions.columns import (
    is_non_empty,
    sum_money,
    alias_columns,
    zero_if_null,
    safe_divide,
)
from eventweir.functions.json_values import number_member, with_properties
from eventweir.functions.times import utc_date
from eventweir.jobs import job
from eventweir.operators.events import get_latest_events
from eventweir.operators.frames import union_all
from eventweir.operators.hierarchy import find_roots
from eventweir.operators.skew import join_lookup, with_group_aggregates
from eventweir.plans.histories import read_histories
from eventweir.settings import ALL_DATES, DateRange
from eventweir.sources.archives import filter_by_date_range, read_events
from eventweir.sources.scratch import materialize_with_count


@job
def order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amount due on each order with the amount paid.

    Uses the latest state of each order and payment. Amounts are never converted, so a payment in
    another currency marks the order as a `currency_mismatch`.
    """
    amount_due = when(
        col("payment_required"), coalesce("net_amount", "order_amount")
    ).otherwise(0)
    orders = get_latest_events(
        read_events(spark, data_dir, ORDER),
        ["order_id"],
        "order_status",
        "order_currency",
        amount_due.cast(MONEY).alias("due"),
    )
    payments = get_latest_events(
        read_events(spark, data_dir, PAYMENT),
        ["payment_id"],
        "order_id",
        "payment_status",
        "payment_amount",
        "currency",
    )
    payment_totals = payments.groupBy("order_id").agg(
        *alias_columns(
            payments=count("*"),
            paid=sum_money("payment_amount", has_payment_status("captured", "settled")),
            refunded=sum_money(
                "payment_amount", has_payment_status(*REVERSED_PAYMENT_STATUSES)
            ),
            currencies=array(F.min("currency"), F.max("currency")),
        )
    )
    difference = col("paid") - col("due")
    status = (
        when(col("order_status").isNull(), "no_order")
        .when(
            exists("currencies", lambda c: c != col("order_currency")),
            "currency_mismatch",
        )
        .when(difference == 0, "matched")
        .when(col("paid") == 0, "unpaid")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.join(payment_totals, "order_id", "full")
        .withColumns(
            {name: zero_if_null(name) for name in ("payments", "paid", "refunded")}
        )
        .select(
            "order_id",
            "order_status",
            "due",
            "payments",
            "paid",
            "refunded",
            *alias_columns(
                difference=difference.cast(MONEY_TOTAL), match_status=status
            ),
        )
    )


@job
def payment_provider_scorecard(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Report provider metrics by payment start date, using the latest state of each non-refund payment.

    Payments that were later refunded or charged back count as approved, since they initially were.
    """
    payments = get_latest_events(
        read_histories(spark, data_dir, PAYMENT, "payment_id", dates),
        ["payment_id"],
        "payment_provider",
        "payment_status",
        "is_refund",
        "failure_reason",
        "event_properties",
        start_date=utc_date(F.min("event_time")),
    ).filter("not is_refund")
    has_reason = has_payment_status("failed") & is_non_empty("failure_reason")
    enriched = with_properties(
        filter_by_date_range(payments, "start_date", dates)
    ).withColumns(
        {
            "payment_provider": fill_null_label("payment_provider"),
            "reason": when(has_reason, col("failure_reason")),
            "latency": number_member("latency_ms"),
        }
    )
    keys = ["start_date", "payment_provider"]
    counts = {
        "payments": count("*"),
        "approved": count_if(
            has_payment_status(*SUCCESSFUL_PAYMENT_STATUSES, *REVERSED_PAYMENT_STATUSES)
        ),
        "failed": count_if(has_payment_status("failed")),
        "chargebacks": count_if(has_payment_status("chargeback")),
    }
    by_reason = enriched.groupBy(*keys, "reason").agg(
        *alias_columns(**counts, latency=F.sum("latency"), timed=count("latency"))
    )
    reason_rank = when(col("reason").isNotNull(), struct(-col("payments"), "reason"))
    return by_reason.groupBy(*keys).agg(
        *alias_columns(
            **{name: F.sum(name) for name in counts},
            approval_rate=success_rate(F.sum("approved"), F.sum("failed")),
            top_failure_reason=min_by("reason", reason_rank),
            mean_latency_ms=safe_divide(F.sum("latency"), F.sum("timed")),
        )
    )


@job
def merchant_settlement_daily(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Report each merchant's daily settlements, refunds, chargebacks and balance per currency.

    A payment is booked once per status, so one that is charged back has both a credit and a debit.
    The running balance needs the full history, so the date range only filters the output.
    """
    account_keys = ["merchant_id", "currency"]
    bookings = get_latest_events(
        read_events(spark, data_dir, PAYMENT).filter(
            has_payment_status("settled", *REVERSED_PAYMENT_STATUSES)
        ),
        ["payment_id", "payment_status"],
        *account_keys,
        "payment_amount",
        coalesce("settlement_date", utc_date("event_time")).alias("booking_date"),
    )
    amount = col("payment_amount")
    daily = bookings.groupBy(*account_keys, "booking_date").agg(
        *alias_columns(
            bookings=count("*"),
            settled_amount=sum_money(amount, has_payment_status("settled")),
            refunded_amount=sum_money(amount, has_payment_status("refunded")),
            chargeback_amount=sum_money(amount, has_payment_status("chargeback")),
            net_amount=sum_money(
                when(has_payment_status("settled"), amount).otherwise(-amount)
            ),
        )
    )
    # Skew is not a concern for this window: even the largest merchant account has one row per day.
    balance = F.sum("net_amount").over(
        Window.partitionBy(*account_keys).orderBy("booking_date")
    )
    return filter_by_date_range(
        daily.withColumn("running_balance", balance.cast(MONEY_TOTAL)),
        "booking_date",
        dates,
    )


@job
def payment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every retry, partial capture and refund back to its original payment, at any depth.

    A chain is `complete` if it ends at a payment without a parent, `broken` if it ends at one whose
    parent is unknown, and a `cycle` if it never ends.
    """
    latest = get_latest_events(
        read_events(spark, data_dir, PAYMENT).withColumnRenamed("payment_id", "node"),
        ["node"],
        nullif("parent_payment_id", lit("")).alias("parent"),
        has_payment_status("failed").alias("failed"),
    )
    payments, payment_count = materialize_with_count(
        latest.select("node", "parent", "failed")
    )
    row_count_bounds = {"fact_count": payment_count, "lookup_count": payment_count}
    children = payments.filter("parent is not null")
    roots = payments.filter("parent is null")

    # Traversal ends at an original payment or at an unknown parent one step beyond the chain's root.
    known_roots = roots.select(*alias_columns(end=col("node"), is_known=lit(True)))
    paths = find_roots(children)
    acyclic_paths = join_lookup(
        paths.filter("end is not null"),
        known_roots,
        ["end"],
        "left",
        **row_count_bounds,
    )
    is_complete = col("is_known").isNotNull()
    child_rows = acyclic_paths.join(children, "node").select(
        "node",
        "failed",
        when(is_complete, "complete").otherwise("broken").alias("chain_status"),
        when(is_complete, col("end"))
        .otherwise(col("before_end"))
        .alias("root_payment_id"),
        (col("steps") - (~is_complete).cast("int")).cast("int").alias("depth"),
    )
    root_rows = roots.select(
        "node",
        "failed",
        *alias_columns(
            chain_status=lit("complete"), root_payment_id=col("node"), depth=lit(0)
        ),
    )
    acyclic_rows = with_group_aggregates(
        child_rows.unionByName(root_rows),
        ["root_payment_id"],
        chain_size=count("*"),
        chain_failures=count_if("failed"),
    )
    cyclic_rows = paths.filter("end is null").select(
        "node", lit("cycle").alias("chain_status")
    )
    return union_all([acyclic_rows, cyclic_rows]).select(
        col("node").alias("payment_id"),
        "chain_status",
        "root_payment_id",
        "depth",
        "chain_size",
        "chain_failures",
    )
