"""Structured Streaming jobs over the broker feed.

* :func:`start_ingest` - parse and route every delivery into the landing
  tables (messages, orders, rejects), exactly once per input row.
* :func:`start_live_summary` - two stateful aggregations (per order and per
  order-city) kept in Spark's state store; :func:`read_live_summary` joins
  their latest versions into the summary. No watermark: any lateness counts.
* :func:`start_summary_upsert` - a keyed summary table seeded from landed
  history and upserted per micro-batch by rewriting only touched buckets.
* :func:`start_message_windows`, :func:`start_publish_rate`,
  :func:`start_dedup` - monitoring aggregations.
* :func:`start_bursts`, :func:`start_alerts` - per-order results recomputed
  for the orders a micro-batch touches; alerts wait until they are due.

Long-running streams merge their files with the ``compact`` functions (see
:mod:`chatledger.streaming.compaction`).

Every sink writes its batch as an ``epoch`` partition (see
:mod:`chatledger.streaming.common`), so retries replace their own output and
restarts resume from the checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chatledger.functions import roles
from chatledger.operators import conversation, ingest, summary
from chatledger.schema import (
    FEED_SCHEMA,
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
    REJECT_SCHEMA,
    SUMMARY_COLUMNS,
)
from chatledger.session import spread
from chatledger.streaming import compaction
from chatledger.streaming.common import (
    EPOCH,
    compact_epochs,
    init_epochs,
    latest_rows,
    read_epochs,
    start,
    write_epoch,
)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) for large state."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


# --- ingest -------------------------------------------------------------------


def _feed_columns(stream: DataFrame) -> DataFrame:
    """Accept feed rows or bare payload lines."""
    cols = []
    for f in FEED_SCHEMA.fields:
        cols.append(F.col(f.name) if f.name in stream.columns else F.lit(None).cast(f.dataType).alias(f.name))
    return stream.select(*cols)


def _routed(batch: DataFrame) -> DataFrame:
    """A micro-batch, parsed and classified on all cores, without the parsed map that no sink needs."""
    return ingest.classify_feed(spread(batch)).drop("_m")


def start_ingest(stream: DataFrame, root: str, checkpoint: str, **options) -> StreamingQuery:
    """Route each micro-batch into ``root/messages``, ``root/orders``, ``root/rejects``."""
    spark = stream.sparkSession
    for name, schema in (("messages", MESSAGE_SCHEMA), ("orders", ORDER_SCHEMA), ("rejects", REJECT_SCHEMA)):
        init_epochs(spark, f"{root}/{name}", schema)

    def sink(batch: DataFrame, epoch: int) -> None:
        # Only rejected rows are written with their payload.
        payload = F.when(ingest.rejected(), F.col("payload")).alias("payload")
        routed = _routed(batch)
        classified = routed.select(*[payload if c == "payload" else c for c in routed.columns]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_epoch(ingest.messages_of(classified), f"{root}/messages", epoch)
            write_epoch(ingest.orders_of(classified), f"{root}/orders", epoch)
            write_epoch(ingest.rejects_of(classified), f"{root}/rejects", epoch)
        finally:
            classified.unpersist()

    return start(_feed_columns(stream), sink, checkpoint, **options)


def read_landed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables written by :func:`start_ingest`."""
    return {
        "messages": read_epochs(spark, f"{root}/messages", MESSAGE_SCHEMA).select(*MESSAGE_COLUMNS),
        "orders": read_epochs(spark, f"{root}/orders", ORDER_SCHEMA).select("cityCode", "orderId"),
        "rejects": read_epochs(spark, f"{root}/rejects", REJECT_SCHEMA).drop(EPOCH),
    }


def compact_landed(spark: SparkSession, root: str, last: int, **options) -> None:
    """Merge the files of the tables written by :func:`start_ingest`, up to batch ``last``."""
    for name, schema in (("messages", MESSAGE_SCHEMA), ("orders", ORDER_SCHEMA), ("rejects", REJECT_SCHEMA)):
        compact_epochs(spark, f"{root}/{name}", schema, last, **options)


# --- live summary ----------------------------------------------------------------


def start_live_summary(stream: DataFrame, root: str, checkpoint: str, **options) -> list[StreamingQuery]:
    """Keep per-order message state and per-order-city copies up to date.

    Both are ordinary streaming aggregations in ``update`` mode; each batch
    writes the keys it changed to a change log. Aggregates are min / max /
    count, so the arrival order of records does not matter and nothing is
    dropped for lateness.
    """
    classified = ingest.classify_feed(_feed_columns(stream))
    msg_state = summary.message_aggregates(ingest.messages_of(classified))
    city_state = summary.order_copies(ingest.orders_of(classified))

    def sink_to(path: str):
        def sink(batch: DataFrame, epoch: int) -> None:
            write_epoch(batch, path, epoch)

        return sink

    msg_path, city_path = f"{root}/message_state", f"{root}/city_state"
    spark = stream.sparkSession
    init_epochs(spark, msg_path, msg_state.schema)
    init_epochs(spark, city_path, city_state.schema)
    return [
        start(msg_state, sink_to(msg_path), f"{checkpoint}/messages", output_mode="update", **options),
        start(city_state, sink_to(city_path), f"{checkpoint}/cities", output_mode="update", **options),
    ]


def read_live_summary(spark: SparkSession, root: str, state_schemas: tuple) -> DataFrame:
    """The current summary from the two state change logs."""
    msg_schema, city_schema = state_schemas
    msg = latest_rows(read_epochs(spark, f"{root}/message_state", msg_schema), ["orderId"])
    city = latest_rows(read_epochs(spark, f"{root}/city_state", city_schema), ["orderId", "cityCode"])
    return summary.finish(msg.join(city, "orderId")).select(*SUMMARY_COLUMNS)


def compact_live_summary(spark: SparkSession, root: str, last: tuple[int, int], **options) -> None:
    """Drop outdated rows of the two change logs, up to the last finished batch of each stream."""
    msg_schema, city_schema = live_state_schemas(spark)
    compact_epochs(spark, f"{root}/message_state", msg_schema, last[0], ["orderId"], **options)
    compact_epochs(spark, f"{root}/city_state", city_schema, last[1], ["orderId", "cityCode"], **options)


def live_state_schemas(spark: SparkSession) -> tuple:
    """Schemas of the two live-summary state tables."""
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    return (
        summary.message_aggregates(empty).schema,
        summary.order_copies(spark.createDataFrame([], ORDER_SCHEMA)).schema,
    )


# --- keyed summary table with per-batch upserts --------------------------------------

BUCKET = "bucket"


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("orderId")), F.lit(buckets)).cast("int")


VERSIONS = "_versions"  # manifest folder; Spark skips names starting with "_" when reading data


def write_versions(df: DataFrame, root: str, epoch: int, buckets: list[int] | None) -> None:
    """Write ``df`` as partitions ``epoch=<epoch>/bucket=<b>`` of ``root``.

    With ``buckets`` given, the manifest records that version ``epoch`` now
    holds the complete rows of those buckets (an empty bucket included), so
    readers can go straight to the newest partitions. A large bucket is
    written by several tasks.
    """
    (
        df.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        .hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH, BUCKET)
        .parquet(root)
    )
    compaction.wrote(f"{root}/{EPOCH}={epoch}", f"{root}/{VERSIONS}/{EPOCH}={epoch}")
    if buckets is not None:
        spark = df.sparkSession
        (
            spark.createDataFrame([(int(b), int(epoch)) for b in buckets], VERSION_SCHEMA)
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH)
            .parquet(f"{root}/{VERSIONS}")
        )


VERSION_SCHEMA = T.StructType([T.StructField(BUCKET, T.IntegerType()), T.StructField(EPOCH, T.LongType())])


def init_versions(spark: SparkSession, root: str) -> None:
    spark.createDataFrame([], VERSION_SCHEMA).write.mode("append").partitionBy(EPOCH).parquet(f"{root}/{VERSIONS}")


def read_newest(spark: SparkSession, root: str, stored: T.StructType, before_epoch: int | None = None) -> DataFrame:
    """The newest version of every bucket, reading only those partitions.

    The manifest holds one small row per (bucket, version); the newest
    version per bucket (at most one row per bucket) becomes a partition
    filter, so old versions are never scanned. ``before_epoch`` ignores
    versions from that batch on, as a retried batch must.
    """
    versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/{VERSIONS}")
    rows = spark.read.schema(stored).parquet(root)
    merged = compaction.segments(spark, root, before_epoch)
    if before_epoch is not None:
        versions = versions.where(F.col(EPOCH) < F.lit(before_epoch))
    if merged:
        versions = versions.where(F.col(EPOCH) > F.lit(merged[-1].last))
    newest = versions.groupBy(BUCKET).agg(F.max(EPOCH).alias(EPOCH)).collect()
    by_epoch: dict[int, list[int]] = {}
    for r in newest:
        by_epoch.setdefault(r[EPOCH], []).append(r[BUCKET])
    wanted = F.lit(False)
    for e, bs in by_epoch.items():
        wanted = wanted | ((F.col(EPOCH) == F.lit(e)) & F.col(BUCKET).isin(bs))
    current = rows.where(wanted)
    if merged:
        older = spark.read.schema(stored).parquet(merged[-1].path)
        current = current.unionByName(older.where(~F.col(BUCKET).isin([r[BUCKET] for r in newest])))
    return current.drop(EPOCH)


def compact_versions(spark: SparkSession, root: str, stored: T.StructType, last: int, **options) -> None:
    """Merge the newest versions of all buckets up to batch ``last``; older versions go."""

    def rows_of(merged: list[compaction.Segment], after: int | None) -> DataFrame:
        newest = read_newest(spark, root, stored, last + 1)
        return newest.withColumn(EPOCH, F.lit(last).cast("bigint")).select(*stored.fieldNames())

    manifests = compaction.batch_folders(spark, f"{root}/{VERSIONS}", EPOCH, None, last)
    compaction.compact(spark, root, EPOCH, last, rows_of, whole=True, **options)
    compaction.delete_own(spark, *manifests.values())


class SummaryTable:
    """A keyed summary table stored as versioned buckets of orders.

    Rows live in ``root/<part>/epoch=<e>/bucket=<b>``. A batch rewrites only
    the buckets its orders hash to, as a new version ``e``; the table is the
    newest version of every bucket, so a key has exactly one current row.
    A retried batch ignores its own earlier attempt (it reads versions
    ``< e`` only) and overwrites it.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root, buckets
        self.msg_schema, self.city_schema = live_state_schemas(spark)

    def _path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def _write(self, df: DataFrame, part: str, epoch: int, buckets: list[int]) -> None:
        write_versions(df, self._path(part), epoch, buckets)

    def _schema(self, part: str) -> T.StructType:
        base = {"message_state": self.msg_schema, "city_state": self.city_schema}.get(part)
        if base is None:
            base = T.StructType([T.StructField(c, t) for c, t in _summary_types()])
        return T.StructType(
            list(base.fields) + [T.StructField(EPOCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())]
        )

    def _current(self, part: str, before_epoch: int | None = None) -> DataFrame:
        return read_newest(self.spark, self._path(part), self._schema(part), before_epoch)

    def init(self) -> None:
        """An empty table, for streams that start without landed history."""
        for part in ("message_state", "city_state", "summary"):
            empty = self.spark.createDataFrame([], self._schema(part))
            empty.write.mode("append").partitionBy(EPOCH, BUCKET).parquet(self._path(part))
            init_versions(self.spark, self._path(part))

    def seed(self, messages: DataFrame, orders: DataFrame) -> None:
        """Initial load from landed history as version -1 of every bucket."""
        every = list(range(self.buckets))
        self._write_all(summary.message_aggregates(messages), summary.order_copies(orders), -1, every)

    def _write_all(self, msg: DataFrame, city: DataFrame, epoch: int, buckets: list[int]) -> None:
        """Write both states of ``buckets``, and the summary made from them, as version ``epoch``.

        The summary is written first. Spark drops what it has cached from a folder
        once that folder is written to, and a batch merges its rows with the states
        stored there: after a state's write, the summary would compute it again.
        """
        msg = msg.withColumn(BUCKET, _bucket(self.buckets)).persist(StorageLevel.MEMORY_AND_DISK)
        city = city.withColumn(BUCKET, _bucket(self.buckets)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(self._finish(msg, city), "summary", epoch, buckets)
            self._write(msg, "message_state", epoch, buckets)
            self._write(city, "city_state", epoch, buckets)
        finally:
            msg.unpersist()
            city.unpersist()

    def _finish(self, msg: DataFrame, city: DataFrame) -> DataFrame:
        return summary.finish(msg.drop(BUCKET).join(city.drop(BUCKET), "orderId")).select(
            *SUMMARY_COLUMNS, _bucket_of_summary(self.buckets)
        )

    def upsert(self, messages: DataFrame, orders: DataFrame, epoch: int) -> None:
        """Fold one batch of routed rows into the touched buckets."""
        bucket = _bucket(self.buckets).alias(BUCKET)
        rows = messages.select(bucket).union(orders.select(bucket))
        touched = [r[BUCKET] for r in rows.distinct().collect()]
        if not touched:
            return
        keep = F.col(BUCKET).isin(touched)
        cur_msg = self._current("message_state", epoch).where(keep).drop(BUCKET)
        cur_city = self._current("city_state", epoch).where(keep).drop(BUCKET)
        msg = summary.merge_message_state(cur_msg.unionByName(summary.message_aggregates(messages)))
        city = summary.merge_order_copies(cur_city.unionByName(summary.order_copies(orders)))
        self._write_all(msg, city, epoch, touched)

    def compact(self, last: int, **options) -> None:
        """Merge the files of batches up to ``last`` and drop outdated versions."""
        for part in ("message_state", "city_state", "summary"):
            compact_versions(self.spark, self._path(part), self._schema(part), last, **options)

    def read(self) -> DataFrame:
        """The current summary rows: newest version of every bucket."""
        return self._current("summary").select(*SUMMARY_COLUMNS)


def _summary_types():
    from chatledger.schema import SUMMARY_SCHEMA

    return [(f.name, f.dataType) for f in SUMMARY_SCHEMA.fields]


def _bucket_of_summary(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("order_id")), F.lit(buckets)).cast("int").alias(BUCKET)


def start_summary_upsert(stream: DataFrame, table: SummaryTable, checkpoint: str, **options) -> StreamingQuery:
    """Upsert each micro-batch of the feed into ``table``."""

    def sink(batch: DataFrame, epoch: int) -> None:
        # Without the payload, which the summary doesn't need.
        needed = [*MESSAGE_COLUMNS, "cityCode", "_to_message", "_to_order"]
        classified = _routed(batch).select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table.upsert(ingest.messages_of(classified), ingest.orders_of(classified), epoch)
        finally:
            classified.unpersist()

    return start(_feed_columns(stream), sink, checkpoint, **options)


# --- monitoring aggregations ----------------------------------------------------------


def start_message_windows(stream: DataFrame, root: str, checkpoint: str, minutes: int = 5, **options) -> StreamingQuery:
    """Messages per tumbling window of send time and side, updated per batch."""
    classified = ingest.classify_feed(_feed_columns(stream))
    rows = ingest.messages_of(classified).where(F.col("messageSentTime").isNotNull())
    counts = (
        rows.select(F.window("messageSentTime", f"{minutes} minutes").alias("w"), F.explode(roles.sides()).alias("side"))
        .groupBy("w", "side")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "side", "messages")
    )
    init_epochs(stream.sparkSession, root, counts.schema)
    return start(counts, lambda b, e: write_epoch(b, root, e), checkpoint, output_mode="update", **options)


def read_message_windows(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("side", T.StringType()),
            T.StructField("messages", T.LongType()),
        ]
    )
    return latest_rows(read_epochs(spark, root, schema), ["window_start", "side"]).select(
        "window_start", "window_end", "side", "messages"
    )


def start_publish_rate(stream: DataFrame, root: str, checkpoint: str, **options) -> StreamingQuery:
    """Deliveries per (publish minute, message id); distinct ids come from the keys."""
    counts = (
        stream.select(F.date_trunc("minute", "publishTime").alias("minute"), "messageId")
        .groupBy("minute", "messageId")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    init_epochs(stream.sparkSession, root, counts.schema)
    return start(counts, lambda b, e: write_epoch(b, root, e), checkpoint, output_mode="update", **options)


def read_publish_rate(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("minute", T.TimestampType()),
            T.StructField("messageId", T.LongType()),
            T.StructField("deliveries", T.LongType()),
        ]
    )
    per_id = latest_rows(read_epochs(spark, root, schema), ["minute", "messageId"])
    return per_id.groupBy("minute").agg(
        F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("published")
    )


def start_dedup(stream: DataFrame, root: str, checkpoint: str, **options) -> StreamingQuery:
    """Drop redeliveries: the first copy of each broker message id passes."""
    unique = stream.select("messageId", "publishTime", "payload").dropDuplicates(["messageId"])
    init_epochs(stream.sparkSession, root, FEED_SCHEMA)
    return start(unique, lambda b, e: write_epoch(b, root, e), checkpoint, **options)


def read_dedup(spark: SparkSession, root: str) -> DataFrame:
    return read_epochs(spark, root, FEED_SCHEMA).drop(EPOCH)


# --- bursts and alerts per order -------------------------------------------------------

BURST_SCHEMA = T.StructType(
    [
        T.StructField("orderId", T.LongType()),
        T.StructField("burst_start", T.TimestampType()),
        T.StructField("burst_end", T.TimestampType()),
        T.StructField("messages", T.LongType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("orderId", T.LongType()),
        T.StructField("waiting_since", T.TimestampType()),
        T.StructField("customer_messages", T.LongType()),
    ]
)


class BucketStore:
    """Per-order rows stored as versioned buckets: ``root/epoch=<e>/bucket=<b>``.

    Writing a batch rewrites only the buckets it touches, as version ``e``;
    reading takes the newest version of every bucket. Reading versions below
    ``e`` only makes a retried batch ignore its own earlier attempt.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, buckets: int = 64):
        self.spark, self.root, self.schema, self.buckets = spark, root, schema, buckets
        self.stored = T.StructType(
            list(schema.fields) + [T.StructField(EPOCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())]
        )

    def bucket_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, _bucket(self.buckets))

    def write(self, df: DataFrame, epoch: int, buckets: list[int] | None = None) -> None:
        """Write a batch; with ``buckets``, as the new complete version of them."""
        write_versions(df, self.root, epoch, buckets)

    def current(self, before_epoch: int | None = None) -> DataFrame:
        return read_newest(self.spark, self.root, self.stored, before_epoch)

    def init(self) -> None:
        self.spark.createDataFrame([], self.stored).write.mode("append").partitionBy(EPOCH, BUCKET).parquet(self.root)
        init_versions(self.spark, self.root)


def start_bursts(
    stream: DataFrame, root: str, checkpoint: str, gap_seconds: int = 1800, buckets: int = 64, **options
) -> StreamingQuery:
    """Chat bursts per order kept as state and merged with each micro-batch.

    The state is the current burst intervals of every order (far fewer rows
    than messages). A batch turns its messages into bursts, then merges them
    with the stored bursts of the touched buckets; a late message can extend
    a burst or join two of them. Only touched buckets are rewritten.
    """
    spark = stream.sparkSession
    store = BucketStore(spark, root, BURST_SCHEMA, buckets)
    store.init()

    def sink(batch: DataFrame, epoch: int) -> None:
        messages = (
            ingest.messages_of(_routed(batch))
            .where(F.col("messageSentTime").isNotNull())
            .select("orderId", "messageSentTime")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        fresh = store.bucket_of(conversation.chat_bursts(messages, gap_seconds)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[BUCKET] for r in fresh.select(BUCKET).distinct().collect()]
            if not touched:
                return
            stored = store.current(epoch).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
            merged = conversation.merge_bursts(stored.unionByName(fresh.drop(BUCKET)), gap_seconds)
            store.write(store.bucket_of(merged), epoch, touched)
        finally:
            fresh.unpersist()
            messages.unpersist()

    return start(_feed_columns(stream), sink, checkpoint, **options)


def read_bursts(spark: SparkSession, root: str) -> DataFrame:
    return BucketStore(spark, root, BURST_SCHEMA).current().drop(BUCKET)


# What a wait needs besides its alert: the batch that last looked at its order.
WAIT_SCHEMA = T.StructType([*ALERT_SCHEMA.fields, T.StructField("as_of", T.LongType())])
TOUCHED_SCHEMA = T.StructType([T.StructField("orderId", T.LongType())])
CLOCK_SCHEMA = T.StructType([T.StructField("reached", T.TimestampType())])


def start_alerts(
    stream: DataFrame, root: str, checkpoint: str, wait_seconds: int = 600, buckets: int = 64, **options
) -> StreamingQuery:
    """Alert when a customer has waited ``wait_seconds`` for a courier.

    The clock of the stream is the latest send time seen, or the publish time
    where a device's clock was ahead of the broker. A batch recomputes the open
    waits of the orders it has messages of; those of other orders are carried
    over. A wait becomes an alert in the batch in which the clock reaches its
    end, also if its order stays silent; until then it is pending.

    A late message can answer a wait, or split it, after its alert. All alerts of
    an order are therefore written anew whenever it has messages, and only those
    ``as_of`` its latest batch count.

    Messages are stored by (epoch, order bucket); a batch reads back the buckets
    it touches. Pending waits are few: those of the last minutes.
    """
    spark = stream.sparkSession
    needed = T.StructType([MESSAGE_SCHEMA[c] for c in ("orderId", "messageSentTime", "senderAppType")])
    store = BucketStore(spark, f"{root}/messages", needed, buckets)
    store.init()
    for name, schema in (("alerts", WAIT_SCHEMA), ("pending", WAIT_SCHEMA), ("touched", TOUCHED_SCHEMA), ("clock", CLOCK_SCHEMA)):
        init_epochs(spark, f"{root}/{name}", schema)

    def sink(batch: DataFrame, epoch: int) -> None:
        before = lambda name, schema: read_epochs(spark, f"{root}/{name}", schema).where(F.col(EPOCH) == epoch - 1).drop(EPOCH)
        classified = _routed(batch).where("_to_message")
        seen = store.bucket_of(classified.select(*needed.fieldNames(), "publishTime")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.write(seen.drop("publishTime"), epoch)
            latest = seen.agg(F.max(F.least("messageSentTime", "publishTime")).alias("reached"))
            touched_buckets = [r[BUCKET] for r in seen.select(BUCKET).distinct().collect()]
            touched = seen.select("orderId").distinct()
            write_epoch(touched, f"{root}/touched", epoch)
            write_epoch(before("clock", CLOCK_SCHEMA).union(latest).agg(F.max("reached").alias("reached")), f"{root}/clock", epoch)
        finally:
            seen.unpersist()
        clock = read_epochs(spark, f"{root}/clock", CLOCK_SCHEMA).where(F.col(EPOCH) == epoch).select(F.unix_micros("reached")).first()[0]

        landed = spark.read.schema(store.stored).parquet(store.root)
        nearby = landed.where((F.col(EPOCH) <= epoch) & F.col(BUCKET).isin(touched_buckets))
        now = read_epochs(spark, f"{root}/touched", TOUCHED_SCHEMA).where(F.col(EPOCH) == epoch).select("orderId")
        # Read more than once: to find orders with very many messages, then to walk all of them.
        history = nearby.join(now, "orderId", "left_semi").select(*needed.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fresh = conversation.unanswered_waits(history, wait_seconds).withColumn("as_of", F.lit(epoch).cast("bigint"))
            carried = before("pending", WAIT_SCHEMA).join(now, "orderId", "left_anti")
            waits = carried.unionByName(fresh).persist(StorageLevel.MEMORY_AND_DISK)
            due = F.unix_micros("waiting_since") + wait_seconds * 1_000_000 <= F.lit(clock).cast("bigint")
            try:
                write_epoch(waits.where(due), f"{root}/alerts", epoch)
                write_epoch(waits.where(~F.coalesce(due, F.lit(False))), f"{root}/pending", epoch)
            finally:
                waits.unpersist()
        finally:
            history.unpersist()

    return start(_feed_columns(stream), sink, checkpoint, **options)


def read_alerts(spark: SparkSession, root: str, ended: bool = False) -> DataFrame:
    """The alerts raised so far and still true; all unanswered waits once the input has ``ended``."""
    newest = read_epochs(spark, f"{root}/touched", TOUCHED_SCHEMA).groupBy("orderId").agg(F.max(EPOCH).alias("as_of"))
    rows = read_epochs(spark, f"{root}/alerts", WAIT_SCHEMA)
    if ended:
        pending = read_epochs(spark, f"{root}/pending", WAIT_SCHEMA)
        last = read_epochs(spark, f"{root}/clock", CLOCK_SCHEMA).agg(F.max(EPOCH)).first()[0]
        rows = rows.unionByName(pending.where(F.col(EPOCH) == F.lit(last)))
    return rows.join(newest, ["orderId", "as_of"]).select(*ALERT_SCHEMA.fieldNames())
