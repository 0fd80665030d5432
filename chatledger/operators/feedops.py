"""Jobs over raw broker deliveries: redeliveries, republishes, arrival timing
and the current city of each order.

They work on the output of :func:`chatledger.operators.ingest.classify_feed`
(or on the raw feed where no parsing is needed) and are single aggregations
with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.functions.timeutil import whole_seconds_between

# Lateness buckets: (label, smallest lag in seconds), ascending.
LATENESS_BUCKETS = [
    ("early", None),
    ("under_10s", 0),
    ("under_5m", 10),
    ("under_1h", 300),
    ("under_1d", 3600),
    ("over_1d", 86400),
]


def dedup_redeliveries(feed: DataFrame) -> DataFrame:
    """One row per broker message id (redelivered copies are identical)."""
    return feed.dropDuplicates(["messageId"]).select("messageId", "publishTime", "payload")


def republished_payloads(feed: DataFrame) -> DataFrame:
    """Payloads carried by two or more distinct broker message ids."""
    per_id = feed.groupBy("payload", "messageId").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("publishTime").alias("lo"),
        F.max("publishTime").alias("hi"),
    )
    return (
        per_id.groupBy("payload")
        .agg(
            F.count(F.lit(1)).alias("message_ids"),
            F.sum("n").alias("deliveries"),
            F.min("lo").alias("first_publish"),
            F.max("hi").alias("last_publish"),
        )
        .where(F.col("message_ids") >= 2)
    )


def order_record_arrival(classified: DataFrame) -> DataFrame:
    """Does an order's city record reach the broker before, during or after its messages?"""
    pt = F.col("publishTime")
    per_order = (
        classified.where(F.col("_to_message") | F.col("_to_order"))
        .groupBy("orderId")
        .agg(
            F.min(F.when(F.col("_to_order"), pt)).alias("p"),
            F.min(F.when(F.col("_to_message"), pt)).alias("a"),
            F.max(F.when(F.col("_to_message"), pt)).alias("b"),
        )
        .where(F.col("p").isNotNull() & F.col("a").isNotNull())
    )
    arrival = (
        F.when(F.col("p") < F.col("a"), F.lit("before_first"))
        .when(F.col("p") > F.col("b"), F.lit("after_last"))
        .otherwise(F.lit("between"))
    )
    return per_order.groupBy(arrival.alias("arrival")).agg(F.count(F.lit(1)).alias("orders"))


def lateness_bucket(lag_seconds) -> F.Column:
    expr = None
    for label, low in reversed(LATENESS_BUCKETS):
        cond = lag_seconds.isNotNull() if low is None else lag_seconds >= F.lit(low)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def feed_arrival_lateness(classified: DataFrame) -> DataFrame:
    """How late routed messages reach the broker relative to their send time."""
    lag = whole_seconds_between(F.col("messageSentTime"), F.col("publishTime"))
    return (
        classified.where(F.col("_to_message") & F.col("messageSentTime").isNotNull())
        .select(lag.alias("lag"))
        .groupBy(lateness_bucket(F.col("lag")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("messages"), F.max("lag").alias("max_lag_seconds"))
    )


def order_city_candidates(classified: DataFrame) -> DataFrame:
    """Routed order rows with their broker time and id."""
    return classified.where("_to_order").select(
        "orderId", "cityCode", F.col("publishTime").alias("updated_at"), "messageId"
    )


def latest_city(candidates: DataFrame) -> DataFrame:
    """One row per order: the city of the latest (publishTime, messageId) record.

    The arg-max is an ordinary ``max`` of a struct, so it merges in any order:
    applying it to an existing table plus new candidates gives the same rows
    as applying it to all candidates at once.
    """
    pick = F.max(F.struct("updated_at", "messageId", "cityCode")).alias("_l")
    return candidates.groupBy("orderId").agg(pick).select(
        "orderId",
        F.col("_l.cityCode").alias("cityCode"),
        F.col("_l.updated_at").alias("updated_at"),
        F.col("_l.messageId").alias("messageId"),
    )
