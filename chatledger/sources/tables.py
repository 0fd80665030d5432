"""Readers for the feed and the landed tables.

Each reader selects its table's columns explicitly, so later projections are
pruned down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.schema import FEED_SCHEMA, MESSAGE_SCHEMA, ORDER_SCHEMA
from chatledger.session import table_path

FEED_TABLE = "feed_lines"
MESSAGE_TABLE = "chat_messages"
ORDER_TABLE = "order_cities"


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw broker deliveries: messageId, publishTime, payload."""
    return _typed(spark.read.parquet(table_path(folder, FEED_TABLE)), FEED_SCHEMA)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed chat message table (nine columns)."""
    return _typed(spark.read.parquet(table_path(folder, MESSAGE_TABLE)), MESSAGE_SCHEMA)


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The landed order-to-city table."""
    return _typed(spark.read.parquet(table_path(folder, ORDER_TABLE)), ORDER_SCHEMA)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines (or any text) files as one ``value`` row per line."""
    return spark.read.text(path)


def read_jsonl_feed(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines files as feed rows: one ``payload`` per line, no broker columns.

    Lines are kept as text and parsed by the ingest rules, so a malformed
    line becomes a reject instead of failing the read.
    """
    lines = read_text_lines(spark, path).select(F.col("value").alias("payload"))
    return lines.select(
        F.lit(None).cast("bigint").alias("messageId"),
        F.lit(None).cast("timestamp").alias("publishTime"),
        "payload",
    )
