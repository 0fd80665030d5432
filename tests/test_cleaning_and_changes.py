"""Clean messages stay as they are when cleaned again; summary changes lead from the old summaries to the new ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatledger.operators import cleaning, ingest, summary
from chatledger.schema import MESSAGE_SCHEMA
from chatledger.sources.tables import read_feed, read_messages, read_orders
from tests.compare import assert_same_rows, spark_rows

# What Unicode calls white space.
SPACES = "\t\n\v\f\r \x85\xa0                　"


def clean(row) -> tuple:
    """The cleaning rules for one message, in plain Python."""
    def text(value):
        value = None if value is None else value.strip(SPACES)
        return None if not value or value.upper() == "N/A" else value

    sender, stage = text(row.senderAppType), text(row.orderStage)
    sender = sender and sender.lower()
    if stage:
        stage = "_".join("".join(" " if c in SPACES else c for c in stage.upper()).split())
    sides = [side for side in ("courier", "customer") if side in (sender or "")]
    role = sides[0].capitalize() if len(sides) == 1 else None
    own, other = {"Courier": (row.courierId, row.customerId), "Customer": (row.customerId, row.courierId)}.get(role, (None, None))
    ids = row.fromId, row.toId
    if None not in (own, other) and ids == (other, own):
        ids = own, other
    return role, sender, row.courierId, *ids, row.chatStartedByMessage, row.orderId, stage, row.customerId, row.messageSentTime


def test_standardized_messages(spark, odd_dir):
    # Made-up odd messages: no-break spaces, swapped ids, sentinels in other cases, a repeat after cleaning.
    rows = [
        (" Courier iOS ", 1, 2, 1, None, 7, "in   transit\n", 2, None),
        ("courier ios", 1, 1, 2, None, 7, "IN_TRANSIT", 2, None),
        ("Customer Web", 1, 1, 2, True, 7, "n/A", 2, None),
        ("Courier Customer", 1, 2, 1, True, 7, "", 2, None),
        (" n/a ", None, None, None, None, 8, None, 2, None),
        ("Courier", None, 2, None, None, 8, "a", 2, None),
    ]
    messages = read_messages(spark, odd_dir).union(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    got = cleaning.standardize_messages(messages)
    assert_same_rows(spark_rows(got), list({clean(r) for r in messages.collect()}), "clean messages")
    assert_same_rows(spark_rows(cleaning.standardize_messages(got)), spark_rows(got), "cleaned twice")


def test_no_new_rows_change_nothing(spark, odd_dir):
    messages, orders = read_messages(spark, odd_dir), read_orders(spark, odd_dir)
    none = F.lit(False)
    assert summary.summary_changes(messages, orders, messages.where(none), orders.where(none)).count() == 0


def test_only_orders_of_the_new_rows_are_summarized(spark, odd_dir):
    routed = ingest.classify_feed(read_feed(spark, odd_dir).limit(3))
    changed = summary.summary_changes(
        read_messages(spark, odd_dir), read_orders(spark, odd_dir), ingest.messages_of(routed), ingest.orders_of(routed)
    )
    named = {r.orderId for r in ingest.routed_of(routed).select("orderId").collect()}
    assert {r.order_id for r in changed.collect()} <= named
