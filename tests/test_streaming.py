"""Streaming jobs over a landing folder, across a stop and a restart.

The stored feed is split into files that land one after another; each run
processes what has landed so far and resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from chatledger.operators import ingest, summary
from chatledger.plans import batch
from chatledger.session import run_folder
from chatledger.sources.tables import read_feed, read_messages, read_orders
from chatledger.streaming import jobs
from chatledger.streaming.common import feed_stream, read_epochs, write_epoch
from chatledger.schema import MESSAGE_SCHEMA
from tests.compare import assert_same_rows, spark_rows

PARTS = 4


def _replay(spark, folder, job, start_query):
    root = run_folder(spark, job)
    feed = read_feed(spark, folder)
    for half in ((0, 1), (2, 3)):
        for part in half:
            feed.where(F.pmod(F.xxhash64("messageId"), F.lit(PARTS)) == part).coalesce(1).write.mode(
                "append"
            ).parquet(f"{root}/landing")
        started = start_query(feed_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/ckpt")
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()
    return f"{root}/out"


def test_ingest_stream_equals_batch(spark, odd_dir):
    out = _replay(spark, odd_dir, "t-ingest", jobs.start_ingest)
    tables = jobs.read_landed(spark, out)
    got = summary.tag_landed(tables["messages"], tables["orders"])
    assert_same_rows(spark_rows(got), spark_rows(batch.routed_feed(spark, odd_dir)), "ingest stream")


def test_live_summary_equals_batch(spark, odd_dir):
    out = _replay(spark, odd_dir, "t-live", jobs.start_live_summary)
    got = jobs.read_live_summary(spark, out, jobs.live_state_schemas(spark))
    assert_same_rows(spark_rows(got), spark_rows(batch.feed_conversation_summary(spark, odd_dir)), "live summary")


def test_upsert_table_equals_combined_summary(spark, tiny_dir):
    holder = {}

    def start_query(stream, root, checkpoint):
        if "t" not in holder:
            holder["t"] = jobs.SummaryTable(spark, root, buckets=8)
            holder["t"].seed(read_messages(spark, tiny_dir), read_orders(spark, tiny_dir))
        return jobs.start_summary_upsert(stream, holder["t"], checkpoint)

    _replay(spark, tiny_dir, "t-upsert", start_query)
    got = spark_rows(holder["t"].read())
    assert len(got) == len({(r[0], r[1]) for r in got})
    assert_same_rows(got, spark_rows(batch.combined_conversation_summary(spark, tiny_dir)), "upsert table")


def test_upsert_retry_leaves_no_duplicates(spark, tiny_dir):
    root = run_folder(spark, "t-retry")
    table = jobs.SummaryTable(spark, root, buckets=4)
    table.seed(read_messages(spark, tiny_dir), read_orders(spark, tiny_dir))
    from chatledger.operators import ingest

    classified = ingest.classify_feed(read_feed(spark, tiny_dir))
    for _ in range(2):  # the same batch delivered twice, as after a failure
        table.upsert(ingest.messages_of(classified), ingest.orders_of(classified), 0)
    assert_same_rows(
        spark_rows(table.read()), spark_rows(batch.combined_conversation_summary(spark, tiny_dir)), "retried upsert"
    )


def _counted(spark):
    """A function that puts a counter on the rows of a frame with order ids, and the counter."""
    count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def passed(order):
        count.add(1)
        return order

    return lambda df: df.withColumn("orderId", passed.asNondeterministic()("orderId")), count


def test_upsert_table_reads_history_and_stored_states_once(spark, tiny_dir, monkeypatch):
    counted, read = _counted(spark)
    messages, orders = read_messages(spark, tiny_dir), read_orders(spark, tiny_dir)
    table = jobs.SummaryTable(spark, run_folder(spark, "t-read-once"), buckets=2)
    table.seed(counted(messages), counted(orders))
    seeded = read.value
    assert seeded == messages.count() + orders.count()

    current = table._current
    stored = current("message_state").count() + current("city_state").count()
    monkeypatch.setattr(table, "_current", lambda *args: counted(current(*args)))
    table.upsert(messages, orders, 0)
    assert read.value - seeded == stored


def test_upsert_table_sums_up_each_batch_once(spark, tiny_dir, monkeypatch):
    counted, read = _counted(spark)
    messages, orders = read_messages(spark, tiny_dir), read_orders(spark, tiny_dir)
    table = jobs.SummaryTable(spark, run_folder(spark, "t-sum-once"), buckets=2)
    table.init()
    for name in ("message_aggregates", "order_copies"):
        monkeypatch.setattr(summary, name, lambda rows, sum_up=getattr(summary, name): sum_up(counted(rows)))
    table.upsert(messages, orders, 0)
    assert read.value == messages.count() + orders.count()
    table.upsert(messages.limit(0), orders.limit(0), 1)
    assert_same_rows(spark_rows(table.read()), spark_rows(batch.conversation_summary(spark, tiny_dir)), "after an empty batch")


def test_epoch_write_is_idempotent(spark, tiny_dir):
    root = run_folder(spark, "t-epoch")
    messages = read_messages(spark, tiny_dir)
    write_epoch(messages, root, 3)
    write_epoch(messages, root, 3)
    assert read_epochs(spark, root, MESSAGE_SCHEMA).count() == messages.count()


def test_windows_rate_bursts_alerts_equal_batch(spark, odd_dir):
    checks = [
        (jobs.start_message_windows, jobs.read_message_windows, batch.message_windows),
        (jobs.start_publish_rate, jobs.read_publish_rate, batch.publish_rate),
        (jobs.start_bursts, jobs.read_bursts, batch.feed_chat_bursts),
        (jobs.start_alerts, lambda s, r: jobs.read_alerts(s, r, ended=True), batch.feed_unanswered_waits),
        (jobs.start_dedup, jobs.read_dedup, batch.dedup_redeliveries),
    ]
    for start_query, read, reference in checks:
        out = _replay(spark, odd_dir, f"t-{start_query.__name__}", start_query)
        assert_same_rows(spark_rows(read(spark, out)), spark_rows(reference(spark, odd_dir)), start_query.__name__)
