"""Reports over the conversation summary and the landed message table.

Every report is an aggregation with map-side partial combine, so a hot order
or a hot city never funnels its raw rows into one task: only one partial row
per key and map task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions import roles
from chatledger.functions.timeutil import utc_date, whole_seconds_between

TS = "messageSentTime"

# Hash slices per city for the first stage of a per-city top-k.
TOP_K_SLICES = 64


# --- reports over summary rows ----------------------------------------------


def city_daily_conversations(summary: DataFrame) -> DataFrame:
    """Conversations started, messages and answered conversations per city and day."""
    return summary.groupBy(
        F.col("city_code"), utc_date(F.col("conversation_started_at")).alias("start_date")
    ).agg(
        F.count(F.lit(1)).alias("conversations"),
        F.sum(F.col("num_messages_courier") + F.col("num_messages_customer")).alias("messages"),
        F.count("first_responsetime_delay_seconds").alias("answered"),
    )


def response_delay_by_city(summary: DataFrame) -> DataFrame:
    """First-response delay statistics per city over answered conversations."""
    d = F.col("first_responsetime_delay_seconds")
    return (
        summary.where(d.isNotNull())
        .groupBy("city_code")
        .agg(
            F.count(F.lit(1)).alias("answered"),
            F.avg(d).cast("double").alias("avg_delay_seconds"),
            F.min(d).alias("min_delay_seconds"),
            F.max(d).alias("max_delay_seconds"),
        )
    )


def response_delay_quantiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p90 / p99 delay per city from a mergeable sketch.

    ``percentile_approx`` keeps a bounded-size quantile summary per group
    (rank error at most ``1 / accuracy`` of the group) and always returns a
    value present in the data.
    """
    d = F.col("first_responsetime_delay_seconds")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (
        summary.where(d.isNotNull())
        .groupBy("city_code")
        .agg(F.count(F.lit(1)).alias("answered"), q.alias("_q"))
        .select(
            "city_code",
            "answered",
            F.col("_q")[0].cast("bigint").alias("p50_delay_seconds"),
            F.col("_q")[1].cast("bigint").alias("p90_delay_seconds"),
            F.col("_q")[2].cast("bigint").alias("p99_delay_seconds"),
        )
    )


def unanswered_conversations(summary: DataFrame) -> DataFrame:
    """Conversations where exactly one side has written."""
    nc, nu = F.col("num_messages_courier"), F.col("num_messages_customer")
    one_sided = ((nc == 0) & (nu > 0)) | ((nu == 0) & (nc > 0))
    return summary.where(one_sided).select(
        "order_id",
        "city_code",
        F.when(nc > 0, F.lit("Courier")).otherwise(F.lit("Customer")).alias("written_by"),
        F.greatest(nc, nu).alias("messages"),
        "last_message_time",
    )


def opener_share_by_city(summary: DataFrame) -> DataFrame:
    """Conversations per city by who opened them."""
    by = F.col("first_message_by")
    return summary.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.count_if(by == "Courier").alias("courier_opened"),
        F.count_if(by == "Customer").alias("customer_opened"),
        F.count_if(by == "Unknown").alias("unknown_opened"),
    )


def last_stage_distribution(summary: DataFrame) -> DataFrame:
    """Conversations per city and stage at the last message."""
    return summary.groupBy("city_code", "last_message_order_stage").agg(
        F.count(F.lit(1)).alias("conversations")
    )


def slow_first_response(summary: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Conversations whose first reply took longer than the threshold."""
    d = F.col("first_responsetime_delay_seconds")
    return summary.where(d > F.lit(threshold_seconds)).select(
        "order_id",
        "city_code",
        "first_message_by",
        "conversation_started_at",
        "first_responsetime_delay_seconds",
    )


def conversation_duration_by_city(summary: DataFrame) -> DataFrame:
    """How long conversations last per city, first to last message."""
    dur = whole_seconds_between(F.col("conversation_started_at"), F.col("last_message_time"))
    return (
        summary.where(F.col("conversation_started_at").isNotNull())
        .select("city_code", dur.alias("d"))
        .groupBy("city_code")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.avg("d").cast("double").alias("avg_duration_seconds"),
            F.max("d").alias("max_duration_seconds"),
        )
    )


# --- reports over messages ----------------------------------------------------


def order_cities_distinct(orders: DataFrame) -> DataFrame:
    """Distinct (orderId, cityCode) pairs; null city is a value."""
    return orders.select("orderId", "cityCode").distinct()


def top_busy_couriers(messages: DataFrame, orders: DataFrame, top: int = 10) -> DataFrame:
    """Per city, the couriers who sent the most chat messages (top ``top``).

    Messages are first reduced to (orderId, courierId) counts, so the join
    with the order cities moves one row per order and courier, not one per
    message. The final rank is over per-(city, courier) counts.
    """
    per_order = (
        messages.where(roles.is_courier() & F.col("courierId").isNotNull())
        .groupBy("orderId", "courierId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_city = (
        per_order.join(order_cities_distinct(orders), "orderId")
        .groupBy(F.col("cityCode").alias("city_code"), "courierId")
        .agg(F.sum("n").alias("messages"))
    )
    rank_order = [F.col("messages").desc(), F.col("courierId").asc()]
    # Two-stage top-k: a busy city's couriers are first ranked within hash
    # slices of the city and only each slice's top survives, so no task
    # ranks all couriers of one city.
    slice_ = F.pmod(F.xxhash64("courierId"), F.lit(TOP_K_SLICES))
    local = Window.partitionBy("city_code", slice_).orderBy(*rank_order)
    survivors = per_city.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= top).drop("_r")
    w = Window.partitionBy("city_code").orderBy(*rank_order)
    return (
        survivors.withColumn("courier_rank", F.row_number().over(w))
        .where(F.col("courier_rank") <= top)
        .select("city_code", "courier_rank", "courierId", "messages")
    )


def courier_workload(messages: DataFrame) -> DataFrame:
    """Per courier: orders chatted on and messages by each side."""
    ts = F.col(TS)
    return (
        messages.where(F.col("courierId").isNotNull())
        .groupBy("courierId")
        .agg(
            F.count_distinct("orderId").alias("orders"),
            F.count_if(roles.is_courier()).alias("courier_messages"),
            F.count_if(roles.is_customer()).alias("customer_messages"),
            F.min(ts).alias("first_message_time"),
            F.max(ts).alias("last_message_time"),
        )
    )


def customer_activity(messages: DataFrame) -> DataFrame:
    """Per customer: orders with a chat, messages written and chats opened."""
    opened = F.coalesce(F.col("chatStartedByMessage"), F.lit(False)) & roles.is_customer()
    return messages.groupBy("customerId").agg(
        F.count_distinct("orderId").alias("orders"),
        F.count_if(roles.is_customer()).alias("customer_messages"),
        F.count_distinct(F.when(opened, F.col("orderId"))).alias("opened"),
        F.max(TS).alias("last_message_time"),
    )


def hourly_message_volume(messages: DataFrame) -> DataFrame:
    """Messages per UTC hour of day and sender side."""
    return (
        messages.where(F.col(TS).isNotNull())
        .select(F.hour(TS).alias("hour_of_day"), F.explode(roles.sides()).alias("side"))
        .groupBy("hour_of_day", "side")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def conversation_length_histogram(messages: DataFrame) -> DataFrame:
    """How many orders have 1, 2, 3, ... messages."""
    return (
        messages.groupBy("orderId")
        .agg(F.count(F.lit(1)).alias("message_count"))
        .groupBy("message_count")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def stage_funnel_by_city(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per city and stage, the orders that reached that stage in their chat."""
    reached = messages.where(F.col("orderStage").isNotNull()).select("orderId", "orderStage").distinct()
    return (
        reached.join(order_cities_distinct(orders), "orderId")
        .groupBy(F.col("cityCode").alias("city_code"), "orderStage")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def courier_customer_pairs(messages: DataFrame) -> DataFrame:
    """How often each courier and customer pair have chatted."""
    ts = F.col(TS)
    return (
        messages.where(F.col("courierId").isNotNull())
        .groupBy("courierId", "customerId")
        .agg(
            F.count_distinct("orderId").alias("orders"),
            F.count(F.lit(1)).alias("messages"),
            F.min(ts).alias("first_message_time"),
            F.max(ts).alias("last_message_time"),
        )
    )


def orphan_messages(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with chat messages but no order record."""
    ts = F.col(TS)
    per_order = messages.groupBy("orderId").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min(ts).alias("first_message_time"),
        F.max(ts).alias("last_message_time"),
    )
    return per_order.join(orders.select("orderId").distinct(), "orderId", "left_anti")


def silent_orders(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with an order record but no chat message."""
    # Two-level aggregation: distinct (order, city) first, so a null city
    # counts as one value and no per-order set is ever collected.
    per_order = (
        orders.groupBy("orderId", "cityCode")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("orderId")
        .agg(F.sum("n").alias("order_records"), F.count(F.lit(1)).alias("cities"))
    )
    return per_order.join(messages.select("orderId").distinct(), "orderId", "left_anti")


def order_city_conflicts(orders: DataFrame) -> DataFrame:
    """Orders recorded with more than one distinct city."""
    per_pair = orders.groupBy("orderId", "cityCode").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("orderId")
        .agg(
            F.count(F.lit(1)).alias("distinct_cities"),
            F.sort_array(F.collect_list(F.struct(F.col("cityCode").alias("c")))).alias("_cs"),
            F.sum("n").alias("order_records"),
        )
        .where(F.col("distinct_cities") >= 2)
        .select("orderId", F.col("_cs.c").alias("city_codes"), "order_records")
    )


def message_quality_profile(messages: DataFrame) -> DataFrame:
    """Per column: rows, nulls, absent-key defaults and exact distinct values."""
    from chatledger.schema import ABSENT_TEXT, MESSAGE_COLUMNS

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in MESSAGE_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if c in ("senderAppType", "orderStage"):
            aggs.append(F.count_if(F.col(c) == ABSENT_TEXT).alias(f"{c}__defaults"))
    counts = messages.agg(*aggs)
    # Exact distinct counts: explode (column, value) pairs and de-duplicate in
    # one shuffle instead of nine count-distinct aggregates.
    pairs = messages.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                    for c in MESSAGE_COLUMNS
                ]
            )
        ).alias("p")
    ).select("p.*")
    distinct = (
        pairs.where(F.col("v").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    rows = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("_rows").alias("row_count"),
                        F.col(f"{c}__nulls").alias("null_count"),
                        (
                            F.col(f"{c}__defaults")
                            if c in ("senderAppType", "orderStage")
                            else F.lit(None).cast("bigint")
                        ).alias("default_count"),
                    )
                    for c in MESSAGE_COLUMNS
                ]
            )
        ).alias("r")
    ).select("r.*")
    return rows.join(distinct, "column_name", "left").select(
        "column_name",
        "row_count",
        "null_count",
        "default_count",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Exact repeated message rows removed (nulls equal to nulls)."""
    return messages.distinct()


def opener_flag_mismatch(messages: DataFrame) -> DataFrame:
    """Orders whose opener flag disagrees with which side wrote first by time."""
    from chatledger.operators.summary import message_aggregates

    agg = message_aggregates(messages)
    fc, fu = F.col("first_courier_message"), F.col("first_customer_message")
    time_opener = (
        F.when(fc.isNull() & fu.isNull(), F.lit("Unknown"))
        .when(fu.isNull(), F.lit("Courier"))
        .when(fc.isNull(), F.lit("Customer"))
        .when(fc < fu, F.lit("Courier"))
        .when(fu < fc, F.lit("Customer"))
        .otherwise(F.lit("Tie"))
    )
    return (
        agg.select(
            "orderId",
            roles.opener_label(F.col("opener_sender")).alias("flag_opener"),
            time_opener.alias("time_opener"),
        )
        .where(F.col("flag_opener") != F.col("time_opener"))
    )


def latest_message_per_order(messages: DataFrame) -> DataFrame:
    """Time and stage of each order's most recent message (an arg-max)."""
    from chatledger.operators.summary import latest_struct

    return messages.groupBy("orderId").agg(latest_struct().alias("l")).select(
        "orderId", F.col("l.t").alias("messageSentTime"), F.col("l.stage").alias("orderStage")
    )


def messages_with_city(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Each message paired with each order record of its order (inner join)."""
    from chatledger.schema import MESSAGE_COLUMNS

    return messages.join(orders.select("orderId", "cityCode"), "orderId", "inner").select(
        *MESSAGE_COLUMNS, "cityCode"
    )


def message_windows(messages: DataFrame, minutes: int = 5) -> DataFrame:
    """Messages per tumbling window of send time (aligned to UTC midnight) and side."""
    return (
        messages.where(F.col(TS).isNotNull())
        .select(F.window(TS, f"{minutes} minutes").alias("w"), F.explode(roles.sides()).alias("side"))
        .groupBy("w", "side")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "side", "messages")
    )


def publish_rate(feed: DataFrame) -> DataFrame:
    """Deliveries and distinct published message ids per minute of publish time."""
    per_id = feed.groupBy(F.date_trunc("minute", "publishTime").alias("minute"), "messageId").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_id.groupBy("minute").agg(F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("published"))
