"""Merging what a long-running stream leaves behind into few large files.

A stream adds a small folder to its tables with every micro-batch. ``compact``
merges those of finished batches into a segment, ``_merged/<first>.<last>``,
named for the batches it holds. Readers take the widest segments and the batches
after them, so they see a whole table before, during and after a merge:

* A segment counts once its ``_SUCCESS`` file stands, which Spark writes last. A
  merge that breaks off before leaves files that nobody reads.
* Only batches that the stream's checkpoint lists as done are merged. A batch
  that has to run again finds the table as it was.
* Folders that a merge replaced are ignored from then on. Those that this process
  wrote are deleted. Older ones are left to whoever runs the cluster, because a
  reader that started earlier may still hold them.

Segments of plain rows are merged again only with others of about their size, so
that a row is rewritten a logarithmic number of times. Tables that keep versions
of rows are merged whole, which drops outdated versions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatledger.session import hadoop_path

MERGED = "_merged"
TARGET_FILE_BYTES = 128 << 20

# Folders this process wrote, and may therefore delete.
_own: set[str] = set()


@dataclass(frozen=True, order=True)
class Segment:
    """The merged rows of batches ``first`` to ``last``."""

    first: int
    last: int
    path: str


def wrote(*paths: str) -> None:
    """Remember folders that this process has written."""
    _own.update(paths)


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    files, target = hadoop_path(spark, path)
    return [status.getPath().getName() for status in files.listStatus(target)] if files.exists(target) else []


def segments(spark: SparkSession, path: str, before: int | None = None) -> list[Segment]:
    """The segments that make up the merged part of a table, in order.

    ``before`` leaves out segments that hold that batch or later ones.
    """
    found: list[Segment] = []
    for name in _names(spark, f"{path}/{MERGED}"):
        first, last = map(int, name.split("."))
        folder = f"{path}/{MERGED}/{name}"
        if (before is None or last < before) and "_SUCCESS" in _names(spark, folder):
            found.append(Segment(first, last, folder))
    return [s for s in sorted(found) if not any(o != s and o.first <= s.first and s.last <= o.last for o in found)]


def finished_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last batch that a stream's checkpoint lists as done; -1 if none."""
    return max((int(name) for name in _names(spark, f"{checkpoint}/commits") if name.isdigit()), default=-1)


def data_files(spark: SparkSession, *paths: str) -> tuple[int, int]:
    """How many Parquet files lie below some folders, and their bytes."""
    count = size = 0
    for path in paths:
        files, target = hadoop_path(spark, path)
        if not files.exists(target):
            continue
        listed = files.listFiles(target, True)
        while listed.hasNext():
            status = listed.next()
            if status.getPath().getName().endswith(".parquet"):
                count, size = count + 1, size + status.getLen()
    return count, size


def batch_folders(spark: SparkSession, path: str, column: str, after: int | None, last: int) -> dict[int, str]:
    """Folders of single batches up to ``last`` that no segment holds yet."""
    numbers = (int(name.partition("=")[2]) for name in _names(spark, path) if name.startswith(f"{column}="))
    return {n: f"{path}/{column}={n}" for n in sorted(numbers) if n <= last and (after is None or n > after)}


def compact(
    spark: SparkSession,
    path: str,
    column: str,
    last: int,
    rows_of: Callable[[list[Segment], int | None], DataFrame],
    whole: bool = False,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Merge all batches up to ``last`` that no segment holds yet, with the segments before them that are small.

    ``rows_of(segments, after)`` gives the rows of the segments to merge and of
    the batches after ``after``, as they are to be stored. ``whole`` merges all
    segments, however large.
    """
    merged = segments(spark, path)
    after = merged[-1].last if merged else None
    batches = batch_folders(spark, path, column, after, last)
    if not batches:
        return
    size = data_files(spark, *batches.values())[1]
    taken: list[Segment] = []
    while merged and (whole or (own := data_files(spark, merged[-1].path)[1]) < target_bytes or own <= size):
        taken.insert(0, merged.pop())
        size += data_files(spark, taken[0].path)[1]
    first = taken[0].first if taken else min(batches)
    folder = f"{path}/{MERGED}/{first}.{last}"
    rows_of(taken, after).coalesce(-(-size // target_bytes) or 1).write.mode("overwrite").parquet(folder)
    wrote(folder)
    delete_own(spark, *batches.values(), *(s.path for s in taken))


def delete_own(spark: SparkSession, *paths: str) -> None:
    """Delete those of the given folders that this process wrote."""
    for path in _own.intersection(paths):
        files, target = hadoop_path(spark, path)
        files.delete(target, True)
        _own.discard(path)
