"""Approximate and sampled answers with bounded memory per task.

* :func:`heavy_hitter_orders` - Misra-Gries frequent items. Each partition
  keeps at most ``k`` counters (an Arrow batch at a time through pandas);
  the per-partition summaries are mergeable, so the global summary is built
  by Spark from at most ``partitions * k`` rows. Every estimate undercounts
  by at most ``N / (k + 1)``.
* :func:`approx_daily_active_customers` - HyperLogLog++ distinct counts.
* :func:`sample_conversations` - a seeded hash decides each order, so a whole
  conversation is in or out and no shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatledger.functions import roles

TS = "messageSentTime"

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("item", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def misra_gries(column: str, k: int):
    """mapInPandas function: one bounded summary per partition."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[column]
            rows += len(values)
            counts = values.value_counts(dropna=False)
            counters = _reduce(counters.add(counts, fill_value=0).astype("int64"), k)
        # One extra row with a null item carries the partition's row count.
        items = pd.array(list(counters.index) + [None], dtype="Int64")
        counts = list(counters.values) + [0]
        yield pd.DataFrame(
            {
                "item": items,
                "count": pd.array(counts, dtype="int64"),
                "rows": pd.array([0] * len(counters) + [rows], dtype="int64"),
            }
        )

    return summarize


def heavy_hitter_orders(
    messages: DataFrame, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Orders holding at least ``support`` of all messages (estimates within ``error``).

    Returns every order with share >= support and none with share below
    ``support - error``; ``estimated_messages`` undercounts by at most
    ``error * N``.
    """
    k = math.ceil(1.0 / error)
    ids = messages.where(F.col("orderId").isNotNull()).select("orderId")
    parts = ids.mapInPandas(misra_gries("orderId", k), SUMMARY_SCHEMA)
    merged = parts.groupBy("item").agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
    merged = merged.persist()
    total = merged.where(F.col("item").isNull()).select("rows").first()
    n = int(total["rows"]) if total else 0
    counts = merged.where(F.col("item").isNotNull()).select("item", "count")
    # Merging summaries can exceed k counters; subtracting the (k+1)-th
    # largest merged count keeps the error bound of a single summary.
    top = counts.orderBy(F.col("count").desc()).limit(k + 1).agg(
        F.count(F.lit(1)).alias("kept"), F.min("count").alias("smallest")
    ).first()
    cut = int(top["smallest"]) if top and top["kept"] > k else 0
    threshold = (support - error) * n
    return (
        counts.select(F.col("item").alias("orderId"), (F.col("count") - F.lit(cut)).alias("estimated_messages"))
        .where((F.col("estimated_messages") >= F.lit(threshold)) & (F.col("estimated_messages") > 0))
    )


def approx_daily_active_customers(
    messages: DataFrame, orders: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Approximate distinct writing customers per city and UTC day."""
    writers = (
        messages.where(roles.is_customer() & F.col(TS).isNotNull())
        .select("orderId", F.to_date(TS).alias("message_date"), "customerId")
        .distinct()
    )
    cities = orders.select("orderId", "cityCode").distinct()
    return (
        writers.join(cities, "orderId")
        .groupBy(F.col("cityCode").alias("city_code"), "message_date")
        .agg(F.approx_count_distinct("customerId", relative_error).alias("customers"))
        .select("city_code", "message_date", F.greatest(F.col("customers"), F.lit(1)).cast("bigint").alias("customers"))
    )


SAMPLE_SCALE = 1_000_000_000


def sample_conversations(messages: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Every message of a seeded ``rate`` sample of orders, chosen per order."""
    draw = F.pmod(F.xxhash64(F.col("orderId"), F.lit(seed)), F.lit(SAMPLE_SCALE))
    return messages.where(draw < F.lit(int(rate * SAMPLE_SCALE)))
