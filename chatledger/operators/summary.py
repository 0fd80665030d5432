"""The conversation summary: one row per (order, city) with chat activity.

A conversation is every message with the same ``orderId``; it never closes.
The summary is computed as

1. one aggregation of the messages by ``orderId`` (all aggregates are
   min / max / count, so Spark combines them map-side before the shuffle and
   a very hot order costs one row per map task),
2. one aggregation of the order records by ``(orderId, cityCode)`` that counts
   copies,
3. an inner join of the two on ``orderId``; counts are multiplied by copies,
   which equals joining every order record to every message first, without
   materializing that product.

The latest message's stage is the stage of ``max(struct(time, stage))``:
struct ordering puts null times below all others and breaks ties on the
greatest stage, null stages lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions import roles
from chatledger.functions.timeutil import abs_seconds_between
from chatledger.schema import SUMMARY_COLUMNS

TS = "messageSentTime"


def latest_struct(ts: str = TS, stage: str = "orderStage") -> Column:
    """Aggregate picking the latest message's (time, stage)."""
    return F.max(F.struct(F.col(ts).alias("t"), F.col(stage).alias("stage")))


def message_aggregates(messages: DataFrame) -> DataFrame:
    """Per-order partial state of the summary (mergeable by min/max/sum)."""
    courier = roles.is_courier()
    customer = roles.is_customer()
    ts = F.col(TS)
    return messages.groupBy("orderId").agg(
        F.min(F.when(courier, ts)).alias("first_courier_message"),
        F.min(F.when(customer, ts)).alias("first_customer_message"),
        F.count_if(courier).alias("courier_rows"),
        F.count_if(customer).alias("customer_rows"),
        F.min(F.when(roles.opens_chat(), F.col("senderAppType"))).alias("opener_sender"),
        F.min(ts).alias("conversation_started_at"),
        F.max(ts).alias("last_message_time"),
        latest_struct().alias("latest"),
    )


def order_copies(orders: DataFrame) -> DataFrame:
    """Order records reduced to (orderId, cityCode, copies); null city kept."""
    return orders.groupBy("orderId", "cityCode").agg(F.count(F.lit(1)).alias("copies"))


def merge_message_state(state: DataFrame) -> DataFrame:
    """One state per order from several partial ones (see :func:`message_aggregates`)."""
    return state.groupBy("orderId").agg(
        F.min("first_courier_message").alias("first_courier_message"),
        F.min("first_customer_message").alias("first_customer_message"),
        F.sum("courier_rows").alias("courier_rows"),
        F.sum("customer_rows").alias("customer_rows"),
        F.min("opener_sender").alias("opener_sender"),
        F.min("conversation_started_at").alias("conversation_started_at"),
        F.max("last_message_time").alias("last_message_time"),
        F.max("latest").alias("latest"),
    )


def merge_order_copies(state: DataFrame) -> DataFrame:
    """One count per order and city from several partial ones."""
    return state.groupBy("orderId", "cityCode").agg(F.sum("copies").alias("copies"))


def finish(state: DataFrame) -> DataFrame:
    """Summary columns from per-order state joined with city copies."""
    c = F.col("copies")
    return state.select(
        F.col("orderId").alias("order_id"),
        F.col("cityCode").alias("city_code"),
        "first_courier_message",
        "first_customer_message",
        (F.col("courier_rows") * c).alias("num_messages_courier"),
        (F.col("customer_rows") * c).alias("num_messages_customer"),
        roles.opener_label(F.col("opener_sender")).alias("first_message_by"),
        "conversation_started_at",
        abs_seconds_between(
            F.col("first_courier_message"), F.col("first_customer_message")
        ).alias("first_responsetime_delay_seconds"),
        "last_message_time",
        F.col("latest.stage").alias("last_message_order_stage"),
    )


def summarize(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """The 11-column conversation summary of ``messages`` and ``orders``."""
    state = message_aggregates(messages).join(order_copies(orders), "orderId", "inner")
    return finish(state).select(*SUMMARY_COLUMNS)


def summary_changes(messages: DataFrame, orders: DataFrame, new_messages: DataFrame, new_orders: DataFrame) -> DataFrame:
    """The summaries that new rows add or change, with ``change`` ('new' or 'changed') and their values afterwards.

    Only orders that the new rows name are summarized. Their old rows are
    aggregated once; merging the new rows' aggregates into that gives the state
    afterwards. Putting the result over the old summaries by (order, city) gives
    the summaries of all rows.
    """
    touched = new_messages.select("orderId").union(new_orders.select("orderId")).distinct()
    old_state = message_aggregates(messages.join(touched, "orderId", "left_semi"))
    old_copies = order_copies(orders.join(touched, "orderId", "left_semi"))
    state = merge_message_state(old_state.unionByName(message_aggregates(new_messages)))
    copies = merge_order_copies(old_copies.unionByName(order_copies(new_orders)))

    before = finish(old_state.join(old_copies, "orderId")).select(
        F.col("order_id").alias("_order"), F.col("city_code").alias("_city"), F.struct(*SUMMARY_COLUMNS).alias("_old")
    )
    after = finish(state.join(copies, "orderId")).select(*SUMMARY_COLUMNS)
    same_key = (F.col("order_id") == F.col("_order")) & F.col("city_code").eqNullSafe(F.col("_city"))
    compared = after.join(before, same_key, "left")
    return compared.where(~F.struct(*SUMMARY_COLUMNS).eqNullSafe(F.col("_old"))).select(
        F.when(F.col("_order").isNull(), "new").otherwise("changed").alias("change"), *SUMMARY_COLUMNS
    )


# The same summary as Spark SQL text over two named relations, for catalog
# views that must re-read their tables on every query.
SUMMARY_VIEW_SQL = """
WITH m AS (
  SELECT orderId,
         min(CASE WHEN coalesce(contains(senderAppType, 'Courier'), false) THEN messageSentTime END) AS first_courier_message,
         min(CASE WHEN coalesce(contains(senderAppType, 'Customer'), false) THEN messageSentTime END) AS first_customer_message,
         count_if(coalesce(contains(senderAppType, 'Courier'), false)) AS courier_rows,
         count_if(coalesce(contains(senderAppType, 'Customer'), false)) AS customer_rows,
         min(CASE WHEN coalesce(chatStartedByMessage, false)
                   AND (coalesce(contains(senderAppType, 'Courier'), false)
                        OR coalesce(contains(senderAppType, 'Customer'), false))
                  THEN senderAppType END) AS opener_sender,
         min(messageSentTime) AS conversation_started_at,
         max(messageSentTime) AS last_message_time,
         max(named_struct('t', messageSentTime, 'stage', orderStage)) AS latest
  FROM {messages}
  GROUP BY orderId
), o AS (
  SELECT orderId, cityCode, count(1) AS copies FROM {orders} GROUP BY orderId, cityCode
)
SELECT m.orderId AS order_id,
       o.cityCode AS city_code,
       first_courier_message,
       first_customer_message,
       courier_rows * copies AS num_messages_courier,
       customer_rows * copies AS num_messages_customer,
       CASE WHEN contains(opener_sender, 'Customer') THEN 'Customer'
            WHEN opener_sender IS NOT NULL THEN 'Courier'
            ELSE 'Unknown' END AS first_message_by,
       conversation_started_at,
       abs(CAST((unix_micros(first_customer_message) - unix_micros(first_courier_message)) DIV 1000000 AS BIGINT))
         AS first_responsetime_delay_seconds,
       last_message_time,
       latest.stage AS last_message_order_stage
FROM m JOIN o ON m.orderId = o.orderId
"""


def summary_sql(messages_table: str, orders_table: str) -> str:
    """:data:`SUMMARY_VIEW_SQL` over the two named tables."""
    return SUMMARY_VIEW_SQL.format(messages=messages_table, orders=orders_table)


def summarize_routed(routed: DataFrame) -> DataFrame:
    """The summary from one frame holding both routes, tagged by ``route``.

    The input (for example freshly parsed feed rows) is read once:

    1. one aggregation keyed by (orderId, route, city of order rows) gives
       every order's message state and its per-city copies (map-side
       combined, so a hot order costs one row per task);
    2. a second, small aggregation by orderId puts the message state next to
       the list of (city, copies) of that order - at most one entry per
       distinct city of the order;
    3. the list is exploded into one summary row per city.
    """
    is_message = F.col("route") == F.lit("message")
    courier = roles.is_courier()
    customer = roles.is_customer()
    ts = F.col(TS)
    grouped = routed.groupBy(
        "orderId", "route", F.when(~is_message, F.col("cityCode")).alias("cityCode")
    ).agg(
        F.min(F.when(courier, ts)).alias("first_courier_message"),
        F.min(F.when(customer, ts)).alias("first_customer_message"),
        F.count_if(courier).alias("courier_rows"),
        F.count_if(customer).alias("customer_rows"),
        F.min(F.when(roles.opens_chat(), F.col("senderAppType"))).alias("opener_sender"),
        F.min(ts).alias("conversation_started_at"),
        F.max(ts).alias("last_message_time"),
        latest_struct().alias("latest"),
        F.count(F.lit(1)).alias("copies"),
    )
    state_cols = [
        "first_courier_message",
        "first_customer_message",
        "courier_rows",
        "customer_rows",
        "opener_sender",
        "conversation_started_at",
        "last_message_time",
        "latest",
    ]
    message_row = F.col("route") == F.lit("message")
    per_order = grouped.groupBy("orderId").agg(
        F.max(F.when(message_row, F.struct(*state_cols))).alias("_state"),
        F.collect_list(F.when(~message_row, F.struct("cityCode", "copies"))).alias("_cities"),
    )
    exploded = per_order.where(F.col("_state").isNotNull()).select(
        "orderId", "_state.*", F.explode("_cities").alias("_city")
    )
    return finish(exploded.select("*", "_city.cityCode", "_city.copies")).select(*SUMMARY_COLUMNS)


def tag_landed(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Landed tables as one routed frame (``route`` plus all columns)."""
    from chatledger.schema import MESSAGE_SCHEMA, ROUTED_COLUMNS

    msg = messages.select(
        F.lit("message").alias("route"), *MESSAGE_SCHEMA.fieldNames(), F.lit(None).cast("string").alias("cityCode")
    )
    order = orders.select(
        F.lit("order").alias("route"),
        *[
            (F.col(f.name) if f.name == "orderId" else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in MESSAGE_SCHEMA.fields
        ],
        F.col("cityCode"),
    )
    return msg.unionByName(order).select(*ROUTED_COLUMNS)
