"""Golden conversations and edge cases of the conversation summary.

Conversations are made up for the test. A message is (sender, flag, time,
stage); ``R`` is a courier app and ``U`` a customer app.
"""

from __future__ import annotations

import datetime as dt

import pytest

from chatledger.operators import summary
from chatledger.schema import MESSAGE_SCHEMA, ORDER_SCHEMA

R, U = "Courier Android", "Customer iOS"


def t(hms: str) -> dt.datetime:
    h, m, s = hms.split(":")
    sec = float(s)
    return dt.datetime(2024, 2, 1, int(h), int(m), int(sec), round((sec - int(sec)) * 1e6))


def run(spark, order_id, cities, messages):
    msg_rows = [
        (sender, 1, 1, 2, flag, order_id, stage, 2, None if when is None else t(when))
        for sender, flag, when, stage in messages
    ]
    m = spark.createDataFrame(msg_rows, MESSAGE_SCHEMA)
    o = spark.createDataFrame([(c, order_id) for c in cities], ORDER_SCHEMA)
    rows = summary.summarize(m, o).collect()
    return sorted((tuple(r)[1:] for r in rows), key=lambda x: (x[0] is not None, x[0] or ""))


def conv(x):
    return None if x is None else t(x)


def row(city, fc, fu, nc, nu, by, start, delay, last, stage):
    return (city, conv(fc), conv(fu), nc, nu, by, conv(start), delay, conv(last), stage)


GOLDEN = [
    (
        77656162,
        ["ROM"],
        [(R, True, "10:04:46", "AWAITING_PICKUP"), (U, False, "10:05:28", "DELAYED"), (R, False, "10:05:31", "ACCEPTED"),
         (U, False, "10:06:16", "DELAYED"), (R, False, "10:06:35", "FAILED")],
        [row("ROM", "10:04:46", "10:05:28", 3, 2, "Courier", "10:04:46", 42, "10:06:35", "FAILED")],
    ),
    (
        66096282,
        ["TOK"],
        [(R, True, "10:38:50", "OUT_FOR_DELIVERY")],
        [row("TOK", "10:38:50", None, 1, 0, "Courier", "10:38:50", None, "10:38:50", "OUT_FOR_DELIVERY")],
    ),
    (
        13379272,
        ["BER"],
        [(U, True, "10:00:46", "COMPLETED"), (R, False, "10:01:06", "IN_PROGRESS")],
        [row("BER", "10:01:06", "10:00:46", 1, 1, "Customer", "10:00:46", 20, "10:01:06", "IN_PROGRESS")],
    ),
    # No flag: the opener is unknown whatever the clock says.
    (2, ["MAD"], [(R, False, "10:00:00", "ACCEPTED"), (U, False, "10:00:30", "PENDING")],
     [row("MAD", "10:00:00", "10:00:30", 1, 1, "Unknown", "10:00:00", 30, "10:00:30", "PENDING")]),
    # Both flagged: the smallest sender text wins.
    (3, ["MAD"], [(U, True, "10:00:00", "ACCEPTED"), (R, True, "10:00:30", "PENDING")],
     [row("MAD", "10:00:30", "10:00:00", 1, 1, "Courier", "10:00:00", 30, "10:00:30", "PENDING")]),
    # Tie on time: the greatest stage is the last stage.
    (5, ["MAD"], [(R, True, "10:00:00", "ACCEPTED"), (U, False, "10:00:00", "PENDING")],
     [row("MAD", "10:00:00", "10:00:00", 1, 1, "Courier", "10:00:00", 0, "10:00:00", "PENDING")]),
    # A repeated order record doubles both counts.
    (6, ["MAD", "MAD"], [(R, True, "10:00:00", "ACCEPTED"), (U, False, "10:00:30", "PENDING")],
     [row("MAD", "10:00:00", "10:00:30", 2, 2, "Courier", "10:00:00", 30, "10:00:30", "PENDING")]),
    # Two cities give two rows.
    (7, ["MAD", "ROM"], [(R, True, "10:00:00", "ACCEPTED")],
     [row("MAD", "10:00:00", None, 1, 0, "Courier", "10:00:00", None, "10:00:00", "ACCEPTED"),
      row("ROM", "10:00:00", None, 1, 0, "Courier", "10:00:00", None, "10:00:00", "ACCEPTED")]),
    # No order record: no row.
    (8, [], [(R, True, "10:00:00", "ACCEPTED")], []),
    # Unknown sender still sets start, end and stage.
    (10, ["MAD"], [("N/A", True, "10:00:00", "ACCEPTED"), (U, False, "10:00:30", "PENDING"), ("N/A", False, "10:00:50", "DELIVERED")],
     [row("MAD", None, "10:00:30", 0, 1, "Unknown", "10:00:00", None, "10:00:50", "DELIVERED")]),
    # Every time null: the stage still comes from the only message.
    (11, ["MAD"], [(R, True, None, "ACCEPTED")],
     [row("MAD", None, None, 1, 0, "Courier", None, None, None, "ACCEPTED")]),
    # A sender matching both roles counts for both and opens as customer.
    (12, ["MAD"], [("CourierCustomer", True, "10:00:00", "ACCEPTED")],
     [row("MAD", "10:00:00", "10:00:00", 1, 1, "Customer", "10:00:00", 0, "10:00:00", "ACCEPTED")]),
    # Role matching is case-sensitive.
    (13, ["MAD"], [("courier", True, "10:00:00", "ACCEPTED")],
     [row("MAD", None, None, 0, 0, "Unknown", "10:00:00", None, "10:00:00", "ACCEPTED")]),
    # The latest message has a null stage.
    (14, ["MAD"], [(R, True, "10:00:00", "ACCEPTED"), (U, False, "10:00:30", None)],
     [row("MAD", "10:00:00", "10:00:30", 1, 1, "Courier", "10:00:00", 30, "10:00:30", None)]),
    # Sub-second times: the delay drops the fraction.
    (15, ["MAD"], [(R, True, "10:00:00.9", "ACCEPTED"), (U, False, "10:00:02.1", "PENDING")],
     [row("MAD", "10:00:00.9", "10:00:02.1", 1, 1, "Courier", "10:00:00.9", 1, "10:00:02.1", "PENDING")]),
    # A null city is a city.
    (16, [None], [(R, True, "10:00:00", "ACCEPTED")],
     [row(None, "10:00:00", None, 1, 0, "Courier", "10:00:00", None, "10:00:00", "ACCEPTED")]),
    # A repeated message counts twice.
    (17, ["MAD"], [(R, True, "10:00:00", "ACCEPTED"), (R, True, "10:00:00", "ACCEPTED")],
     [row("MAD", "10:00:00", None, 2, 0, "Courier", "10:00:00", None, "10:00:00", "ACCEPTED")]),
    # A null time ranks below every other time.
    (18, ["MAD"], [(R, True, "10:00:00", "ACCEPTED"), (U, False, None, "PENDING")],
     [row("MAD", "10:00:00", None, 1, 1, "Courier", "10:00:00", None, "10:00:00", "ACCEPTED")]),
]


@pytest.mark.parametrize("order_id,cities,messages,expected", GOLDEN, ids=[str(g[0]) for g in GOLDEN])
def test_summary_case(spark, order_id, cities, messages, expected):
    assert run(spark, order_id, cities, messages) == expected


def test_view_sql_equals_dataframe(spark, odd_dir):
    from chatledger.sources.tables import read_messages, read_orders
    from tests.compare import assert_same_rows, spark_rows

    read_messages(spark, odd_dir).createOrReplaceTempView("summary_test_messages")
    read_orders(spark, odd_dir).createOrReplaceTempView("summary_test_orders")
    via_sql = spark.sql(summary.summary_sql("summary_test_messages", "summary_test_orders"))
    via_df = summary.summarize(read_messages(spark, odd_dir), read_orders(spark, odd_dir))
    assert_same_rows(spark_rows(via_sql), spark_rows(via_df), "summary view SQL")


def test_one_pass_summary_equals_two_input_summary(spark, odd_dir):
    from chatledger.sources.tables import read_messages, read_orders
    from tests.compare import assert_same_rows, spark_rows

    m, o = read_messages(spark, odd_dir), read_orders(spark, odd_dir)
    assert_same_rows(
        spark_rows(summary.summarize_routed(summary.tag_landed(m, o))),
        spark_rows(summary.summarize(m, o)),
        "summarize_routed",
    )
