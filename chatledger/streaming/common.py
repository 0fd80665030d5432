"""Stream sources and idempotent per-micro-batch sinks.

A micro-batch sink may run more than once for the same batch (a retry after
a failure). Every sink here writes the batch into its own ``epoch=<id>``
partition with dynamic partition overwrite, so a retried batch replaces its
own earlier attempt and never adds rows twice. The stream's checkpoint
records which batches are done, so a restart resumes after the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chatledger.schema import FEED_SCHEMA
from chatledger.streaming import compaction

EPOCH = "epoch"


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Broker deliveries landed as Parquet files under ``path``, as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def payload_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Payload text lines landed under ``path`` (one payload per line), as a stream."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).select(F.col("value").alias("payload"))


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write one micro-batch's rows as partition ``epoch=<epoch>`` of ``path``."""
    (
        df.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )
    compaction.wrote(f"{path}/{EPOCH}={epoch}")


def with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])


def init_epochs(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the (empty) change-log folder so readers work before the first batch."""
    spark.createDataFrame([], with_epoch(schema)).write.mode("append").partitionBy(EPOCH).parquet(path)


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_epoch`, merged or not, with their ``epoch``."""
    # Single batches are listed before the segments: a merge that ends in between then hides them, not their rows.
    single = spark.read.schema(with_epoch(schema)).parquet(path)
    merged = compaction.segments(spark, path)
    return _with_segments(single, merged, merged[-1].last if merged else None)


def _with_segments(single: DataFrame, merged: list[compaction.Segment], after: int | None) -> DataFrame:
    """The rows of segments and of the batches after ``after``."""
    rows = single if after is None else single.where(F.col(EPOCH) > after)
    if not merged:
        return rows
    return rows.unionByName(single.sparkSession.read.schema(single.schema).parquet(*[s.path for s in merged]))


def compact_epochs(
    spark: SparkSession, path: str, schema: T.StructType, last: int, keys: list[str] | None = None,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
) -> None:
    """Merge the batches up to ``last`` of a table written by :func:`write_epoch`.

    With ``keys``, the table is a log of changed rows and only the newest row of
    each key stays.
    """
    single = spark.read.schema(with_epoch(schema)).parquet(path).where(F.col(EPOCH) <= last)

    def rows_of(merged: list[compaction.Segment], after: int | None) -> DataFrame:
        rows = _with_segments(single, merged, after)
        return latest_rows(rows, keys).withColumn(EPOCH, F.lit(last).cast("bigint")) if keys else rows

    compaction.compact(spark, path, EPOCH, last, rows_of, keys is not None, target_bytes)


def latest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of each key from a change log of updated rows."""
    values = [c for c in changes.columns if c not in keys and c != EPOCH]
    newest = F.max(F.struct(F.col(EPOCH).alias("_e"), *[F.col(c) for c in values])).alias("_v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start a micro-batch query that hands each batch to ``sink``."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
