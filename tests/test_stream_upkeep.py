"""Alerts come when they are due; merging a stream's files changes no result."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chatledger.operators import summary
from chatledger.plans import batch
from chatledger.schema import FEED_SCHEMA
from chatledger.session import run_folder, spread
from chatledger.sources.tables import read_feed
from chatledger.streaming import compaction, jobs
from chatledger.streaming.common import feed_stream
from tests.compare import assert_same_rows, spark_rows

NOON = dt.datetime(2024, 5, 2, 12, tzinfo=dt.timezone.utc)


def message(order: int, sender: str, minute: float) -> tuple:
    """A made-up feed row sent and published some minutes after noon."""
    at = NOON + dt.timedelta(minutes=minute)
    payload = {"orderId": order, "customerId": 1, "senderAppType": sender, "messageSentTime": at.isoformat()}
    return int(minute * 60), at, json.dumps(payload)


def test_alerts_wait_until_they_are_due(spark):
    root = run_folder(spark, "t-due")

    def arrive(*rows):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        jobs.start_alerts(feed_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ckpt", buckets=2).awaitTermination()
        return sorted((r.orderId, r.customer_messages) for r in jobs.read_alerts(spark, f"{root}/out").collect())

    assert arrive(message(1, "Customer iOS", 0)) == []
    assert arrive(message(2, "Customer iOS", 5)) == []
    # A device whose clock is hours ahead doesn't make others' waits due.
    ahead = message(3, "Courier iOS", 300)
    assert arrive((ahead[0], NOON + dt.timedelta(minutes=6), ahead[2])) == []
    assert arrive(message(2, "Courier iOS", 10)) == [(1, 1)]
    assert arrive(message(4, "Customer iOS", 12)) == [(1, 1)]
    # The courier's answer was on time but arrives late: the alert is taken back.
    assert arrive(message(1, "Courier iOS", 9)) == []
    ended = jobs.read_alerts(spark, f"{root}/out", ended=True).collect()
    assert [(r.orderId, r.customer_messages) for r in ended] == [(4, 1)]


def test_a_batch_in_one_row_group_is_dealt_to_all_cores(spark):
    root = run_folder(spark, "t-spread")
    spark.range(1000).coalesce(1).write.parquet(root)
    dealt = spread(spark.read.parquet(root)).groupBy(F.spark_partition_id()).count().collect()
    assert len(dealt) >= spark.sparkContext.defaultParallelism
    assert max(r["count"] for r in dealt) <= 2 * 1000 / len(dealt)


def test_alerts_read_each_batch_once(spark):
    root = run_folder(spark, "t-once")
    spark.createDataFrame([message(n, "Customer iOS", n) for n in range(20)], FEED_SCHEMA).write.parquet(f"{root}/landing")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(payload):
        read.add(1)
        return payload

    stream = feed_stream(spark, f"{root}/landing").withColumn("payload", counted.asNondeterministic()("payload"))
    jobs.start_alerts(stream, f"{root}/out", f"{root}/ckpt", buckets=2).awaitTermination()
    assert read.value == 20


def halves(spark, folder, root):
    feed = read_feed(spark, folder)
    for half in (0, 1):
        feed.where(F.pmod(F.xxhash64("messageId"), F.lit(2)) == half).repartition(3).write.mode("append").parquet(f"{root}/landing")
        yield feed_stream(spark, f"{root}/landing", 1)


def test_merged_tables_keep_their_rows_while_the_stream_goes_on(spark, odd_dir):
    root = run_folder(spark, "t-merge")
    path = f"{root}/out/messages"
    for stream in halves(spark, odd_dir, root):
        jobs.start_ingest(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
        last = compaction.finished_batch(spark, f"{root}/ckpt")
        before = compaction.data_files(spark, path)[0]
        jobs.compact_landed(spark, f"{root}/out", last)
        files = compaction.data_files(spark, path)
        assert files[0] == 1 < before
        jobs.compact_landed(spark, f"{root}/out", last)
        assert compaction.data_files(spark, path) == files
    tables = jobs.read_landed(spark, f"{root}/out")
    got = spark_rows(summary.tag_landed(tables["messages"], tables["orders"]))
    assert_same_rows(got, spark_rows(batch.routed_feed(spark, odd_dir)), "merged tables")
    assert_same_rows(spark_rows(tables["rejects"]), spark_rows(batch.feed_rejects(spark, odd_dir)), "merged rejects")


def test_merged_summaries_drop_old_versions(spark, tiny_dir):
    root = run_folder(spark, "t-versions")
    table = jobs.SummaryTable(spark, f"{root}/table", buckets=4)
    table.init()
    schemas = jobs.live_state_schemas(spark)
    for stream in halves(spark, tiny_dir, root):
        jobs.start_summary_upsert(stream, table, f"{root}/ckpt").awaitTermination()
        table.compact(compaction.finished_batch(spark, f"{root}/ckpt"))
        for query in jobs.start_live_summary(stream, f"{root}/live", f"{root}/live-ckpt"):
            query.awaitTermination()
        last = tuple(compaction.finished_batch(spark, f"{root}/live-ckpt/{name}") for name in ("messages", "cities"))
        jobs.compact_live_summary(spark, f"{root}/live", last)
    want = spark_rows(batch.feed_conversation_summary(spark, tiny_dir))
    assert_same_rows(spark_rows(table.read()), want, "merged summary")
    assert_same_rows(spark_rows(jobs.read_live_summary(spark, f"{root}/live", schemas)), want, "merged live summary")
    (segment,) = compaction.segments(spark, f"{root}/table/summary")
    assert spark.read.parquet(segment.path).count() == len(want)


def test_a_merge_that_breaks_off_loses_nothing(spark, tiny_dir, monkeypatch):
    root = run_folder(spark, "t-broken")
    for stream in halves(spark, tiny_dir, root):
        jobs.start_ingest(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    want = spark_rows(jobs.read_landed(spark, f"{root}/out")["messages"])
    last = compaction.finished_batch(spark, f"{root}/ckpt")

    def breaks_off(*paths):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patch:  # the new segment stands, the old files too
        patch.setattr(compaction, "delete_own", breaks_off)
        with pytest.raises(RuntimeError):
            jobs.compact_landed(spark, f"{root}/out", last)
    assert_same_rows(spark_rows(jobs.read_landed(spark, f"{root}/out")["messages"]), want, "after the segment")
    # Part of another merge: without its mark of success nobody reads it.
    part = spark.createDataFrame([(1,)], "orderId long")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/out/messages/_merged/0.99")
    spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    jobs.compact_landed(spark, f"{root}/out", last)
    assert_same_rows(spark_rows(jobs.read_landed(spark, f"{root}/out")["messages"]), want, "after half a merge")


def test_large_segments_are_left_alone(spark, tiny_dir):
    root = run_folder(spark, "t-levels")
    for stream in halves(spark, tiny_dir, root):
        jobs.start_ingest(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
        last = compaction.finished_batch(spark, f"{root}/ckpt")
        jobs.compact_landed(spark, f"{root}/out", last, target_bytes=2_000)
    found = compaction.segments(spark, f"{root}/out/messages")
    assert found[0].first == 0 and found[-1].last == last
    assert [b.first - a.last for a, b in zip(found, found[1:])] == [1] * (len(found) - 1)
    assert jobs.read_landed(spark, f"{root}/out")["messages"].count() == batch.route_messages(spark, tiny_dir).count()
