"""Storing intermediate results where every executor can read them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from chatledger.llm.textbytes import Texts, text_slices
from chatledger.session import run_folder

# Where ``staged`` put the frames it returned.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Text handed to a Python worker at once; long documents come in smaller batches.
BATCH_BYTES = 8_000_000


def prepare_session(spark: SparkSession) -> None:
    """Bound the batches that go to Python workers by size, not only by rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from files: lost executors cost no recomputation of
    what came before, and the planner knows the true size.
    """
    path = f"{run_folder(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[result] = path
    return result


def discard(*frames: DataFrame) -> None:
    """Delete the files of frames that ``staged`` returned and nothing reads any more."""
    for frame in frames:
        path = frame.sparkSession._jvm.org.apache.hadoop.fs.Path(_made.pop(frame))
        path.getFileSystem(frame.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions of the session's shuffles."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def extended(schema: StructType, added: dict[str, str | DataType]) -> StructType:
    """``schema`` with further columns, given by name and type."""
    result = StructType(list(schema.fields))
    for name, kind in added.items():
        result = result.add(name, kind)
    return result


def with_text_columns(docs: DataFrame, text: str, added: dict[str, str | DataType], compute: Callable[[Texts, pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``docs`` with further columns that ``compute`` derives from slices of its texts and their rows.

    ``added`` gives their names and types. Columns of ``docs`` with these names
    are replaced.
    """
    prepare_session(docs.sparkSession)
    docs = docs.drop(*added)
    kept, place = list(docs.columns), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(place)):
                own = batch.slice(texts.first, texts.count)
                yield pa.RecordBatch.from_arrays([*own.columns, *compute(texts, own)], [*kept, *added])

    return docs.mapInArrow(run, extended(docs.schema, added))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows equal in the first ``keys`` columns stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        last = np.logical_and.reduce([c == c[-1] for c in columns])
        cut = int(np.argmax(last))
        joins = held and all(held[-1].column(i)[-1].as_py() == c[0] for i, c in enumerate(columns))
        if cut == 0 and (joins or not held):
            held.append(batch)
            continue
        held.append(batch.slice(0, cut))
        yield pa.Table.from_batches(held).combine_chunks()
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
