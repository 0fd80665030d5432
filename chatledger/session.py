"""Session settings and per-run working folders.

Jobs that write (tables, checkpoints, stream landing folders) place their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
Without that setting they go below the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# Settings the jobs rely on. Adaptive execution re-plans joins and splits
# skewed partitions at run time; it is on by default but pinned here.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the UTC session zone and adaptive execution for the jobs."""
    for k, v in {**UTC_SETTINGS, **RUNTIME_SETTINGS}.items():
        spark.conf.set(k, v)
    return spark


def balanced(df: DataFrame) -> DataFrame:
    """Spread a batch frame over the cluster's cores before CPU-heavy work.

    A feed stored in few large files arrives in few partitions; parsing it
    would then use few cores. Such input is shuffled round-robin to the
    default parallelism first. Input that already has enough partitions (the
    normal case for large data) is left as it is, with no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the input as is.
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df


def spread(batch: DataFrame) -> DataFrame:
    """Deal the rows of a stream's micro-batch evenly over the cluster's cores.

    A micro-batch often comes in a few files with one row group each. However
    many splits these have, only as many tasks as row groups get rows, so the
    number of partitions doesn't tell whether all cores would take part.
    """
    try:
        partitions = max(batch.sparkSession.sparkContext.defaultParallelism, batch.rdd.getNumPartitions())
    except Exception:
        # Sessions without the RDD API (Spark Connect) use their usual number.
        partitions = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return batch.repartition(partitions)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or one in the warehouse if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse is shared by all executors wherever tables can be read.
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/chatledger-work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/chatledger/{job}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, whatever its kind, and the path in its terms."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
