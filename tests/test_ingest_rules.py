"""Feed parsing and routing agree with a row-by-row Python statement of the rules."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest

from chatledger.operators import ingest
from chatledger.plans import batch
from tests import reference_ingest as ref
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def feed_rows(odd_dir):
    return pq.read_table(f"{odd_dir}/feed_lines.parquet").to_pylist()


@pytest.fixture(scope="module")
def expected(feed_rows):
    return [(r, ref.route(r["payload"])) for r in feed_rows]


def test_route_messages(spark, odd_dir, expected):
    want = [m for _, (_, m, _, _) in expected if m is not None]
    assert_same_rows(spark_rows(batch.route_messages(spark, odd_dir)), want, "route_messages")


def test_route_orders(spark, odd_dir, expected):
    want = [o for _, (_, _, o, _) in expected if o is not None]
    assert_same_rows(spark_rows(batch.route_orders(spark, odd_dir)), want, "route_orders")


def test_outcome_counts(spark, odd_dir, expected, feed_rows):
    want = Counter(outcome for _, (outcome, _, _, _) in expected)
    got = {r["outcome"]: r["lines"] for r in batch.ingest_outcome_counts(spark, odd_dir).collect()}
    assert got == dict(want)
    assert sum(got.values()) == len(feed_rows)


# Payloads made up for the test, one per routing rule.
CASES = [
    ('{"orderId":1,"customerId":2}', ("N/A", False, "N/A"), None),
    (
        '{"orderId":1,"customerId":2,"senderAppType":null,"chatStartedByMessage":null,"orderStage":null}',
        (None, None, None),
        None,
    ),
    ('{"orderId":0,"customerId":0}', ("N/A", False, "N/A"), None),
    ('{"orderId":1,"customerId":null}', None, None),
    ('{"customerId":2,"cityCode":"MAD"}', None, None),
    ('{"orderId":1,"cityCode":"MAD","extra":{"a":[1]}}', None, ("MAD", 1)),
    ('{"orderId":1,"cityCode":null}', None, (None, 1)),
    ('{"orderId":1,"cityCode":""}', None, ("", 1)),
    ('{"orderId":1,"cityCode":"N/A"}', None, None),
    ('{"orderId":1,"customerId":2,"cityCode":"MAD"}', ("N/A", False, "N/A"), ("MAD", 1)),
    ('{"OrderId":1,"cityCode":"MAD"}', None, None),
    ('{"orderId":"12","cityCode":"MAD"}', None, ("MAD", 12)),
    ('{"orderId":"abc","cityCode":"MAD"}', None, None),
    ('{"orderId":1,', None, None),
    ('[{"orderId":1,"cityCode":"MAD"}]', None, None),
    ('{"orderId":1,"orderId":2,"cityCode":"MAD"}', None, ("MAD", 1)),
    ('{"orderId":1,"cityCode":"MAD"},', None, ("MAD", 1)),
    ('{"orderId":1,"cityCode":"MAD"},,', None, None),
    ("﻿{\"orderId\":1,\"cityCode\":\"MAD\"}", None, None),
    ('  {"orderId":1,"cityCode":"MAD"}\r', None, ("MAD", 1)),
    ('{"orderId":1,"customerId":2,"messageSentTime":1714560000}', None, None),
    ('{"orderId":1,"customerId":2,"chatStartedByMessage":"true"}', ("N/A", True, "N/A"), None),
    ('{"orderId":1,"cityCode":"MAD"}{"orderId":2,"cityCode":"BCN"}', None, None),
    ('{"orderId":1,"cityCode":"MAD"} junk }', None, None),
    ('{"orderId":1,"cityCode":"MAD"}}', None, None),
    ('{"orderId":1,"cityCode":"MAD"},{"orderId":2,"cityCode":"BCN"}', None, None),
    ('{"orderId":1,"cityCode":"MAD"}]', None, None),
    ('{"orderId":1,"customerId":2,"messageSentTime":"2024-05-01T10:00:00Z\\n"}', None, None),
]


@pytest.mark.parametrize("payload,message,order", CASES)
def test_routing_case(spark, payload, message, order):
    feed = spark.createDataFrame([(1, None, payload)], "messageId bigint, publishTime timestamp, payload string")
    classified = ingest.classify_feed(feed)
    msgs = [(r.senderAppType, r.chatStartedByMessage, r.orderStage) for r in ingest.messages_of(classified).collect()]
    orders = [(r.cityCode, r.orderId) for r in ingest.orders_of(classified).collect()]
    assert msgs == ([message] if message else [])
    assert orders == ([order] if order else [])
    # The Python statement of the rules agrees on every case.
    _, m, o, _ = ref.route(payload)
    assert (m is not None) == (message is not None)
    assert o == order


def test_glued_arrays_are_malformed(spark):
    feed = spark.createDataFrame([(1, None, "[1][2]"), (2, None, "[1, 2]"), (3, None, "1,2")], "messageId bigint, publishTime timestamp, payload string")
    reasons = {r.messageId: r.reason for r in ingest.rejects_of(ingest.classify_feed(feed)).collect()}
    assert reasons == {1: "malformed", 2: "not_object", 3: "malformed"}


def test_parse_happens_once(spark, odd_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        batch.route_messages(spark, odd_dir).explain()
    assert out.getvalue().count("from_json") == 1
