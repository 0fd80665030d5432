"""Reports on broker deliveries against rows worked out by hand."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chatledger.operators import feedops, ingest, reports

COURIER, CUSTOMER = "Courier Android", "Customer iOS"


def _message(order: int, sent: str, sender: str, **extra) -> str:
    return json.dumps({"orderId": order, "customerId": 5, "messageSentTime": f"2024-05-01T{sent}Z", "senderAppType": sender, **extra})


def _city(order: int, **extra) -> str:
    return json.dumps({"orderId": order, "cityCode": "MAD", **extra})


# Made-up deliveries: message id, publish time of day, payload.
DELIVERIES = [
    (1, "10:00:05", _message(1, "10:00:00", CUSTOMER)),
    (1, "10:00:05", _message(1, "10:00:00", CUSTOMER)),
    (2, "10:00:50", _city(1, note="x")),
    (3, "10:01:00", _message(1, "10:00:50.5", COURIER)),
    (4, "10:02:00", _city(2, note="y", OrderId=2)),
    (5, "10:07:00", _message(2, "10:07:01", CUSTOMER)),
    (6, "11:00:00", _message(1, "10:00:00", CUSTOMER)),
    (7, "11:00:10", "not json"),
    (8, "11:00:59", _message(3, "10:04:59", COURIER)),
    (9, "11:01:00", _city(3)),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = spark.createDataFrame(DELIVERIES, "messageId long, at string, payload string")
    return rows.select("messageId", F.concat(F.lit("2024-05-01 "), "at").cast("timestamp").alias("publishTime"), "payload")


def _rows(df) -> list[tuple]:
    """Rows with times given as time of day, sorted."""
    shown = [F.date_format(n, "HH:mm:ss") if t == "timestamp" else F.col(n) for n, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*shown).collect())


def test_unknown_keys(feed):
    assert _rows(ingest.unknown_keys(ingest.classify_feed(feed))) == [
        ("OrderId", 1, "10:02:00", "10:02:00"),
        ("note", 2, "10:00:50", "10:02:00"),
    ]


def test_republished_payloads(feed):
    assert _rows(feedops.republished_payloads(feed)) == [(DELIVERIES[0][2], 2, 3, "10:00:05", "11:00:00")]


def test_redeliveries_count_once(feed):
    assert _rows(feedops.dedup_redeliveries(feed)) == sorted(set(DELIVERIES))


def test_order_record_arrival(feed):
    # Order 1 is between its messages, order 2 comes before and order 3 after them.
    assert _rows(feedops.order_record_arrival(ingest.classify_feed(feed))) == [("after_last", 1), ("before_first", 1), ("between", 1)]


def test_arrival_lateness(feed):
    # Lags: 5 s twice, 9.5 s, -1 s, one hour, 56 minutes.
    assert _rows(feedops.feed_arrival_lateness(ingest.classify_feed(feed))) == [
        ("early", 1, -1),
        ("under_10s", 3, 9),
        ("under_1d", 1, 3600),
        ("under_1h", 1, 3360),
    ]


def test_message_windows(feed):
    assert _rows(reports.message_windows(ingest.messages_of(ingest.classify_feed(feed)))) == [
        ("10:00:00", "10:05:00", "Courier", 2),
        ("10:00:00", "10:05:00", "Customer", 3),
        ("10:05:00", "10:10:00", "Customer", 1),
    ]


def test_publish_rate(feed):
    assert _rows(reports.publish_rate(feed)) == [
        ("10:00:00", 3, 2),
        ("10:01:00", 1, 1),
        ("10:02:00", 1, 1),
        ("10:07:00", 1, 1),
        ("11:00:00", 3, 3),
        ("11:01:00", 1, 1),
    ]
