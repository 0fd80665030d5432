"""Removing byte strings that stand more than once in a corpus.

A string of ``length`` bytes is compared through one sampled position inside
it: where the hash of the next few bytes is least. Equal strings have that
sample at the same place, as with a difference cover, but only about one
position in 180 is ever a sample, so few suffixes take part:

1. All strings around one sample (neighbours that share it) are named together.
   If that name occurs again, all of them are repeated. If the sample's own few
   bytes occur nowhere else, none is.
2. What remains are the edges of repeats. There, every string gets a name of
   its own and is compared with those around equal samples. Contexts that occur
   several times are represented by one. Strings around a sample with many
   contexts are dealt out by their distance to the sample, which equal strings
   share, so that neighbours stay together and a line that most documents have
   is spread over all tasks. Each task first compares its own strings.

Defined cases: a null or empty text has no bytes; texts shorter than
``length`` stay as they are; repeated rows are copies of each other, so all
their long strings go; rows that repeat an id must repeat its text; rows without an
id are compared with nothing and stay whole; ids are integers; other columns are
kept. What is kept of a text can begin or end
inside a character, so it is given as binary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.staging import discard, extended, prepare_session, staged, whole_groups
from chatledger.llm.textbytes import Texts, byte_hashes, mix, runs, text_slices

REPEAT_BYTES = 400
SAMPLE_BYTES = 32
NAME_BYTES = 8
# Contexts of a sample whose strings are compared in one group, about 3 MB of names.
GROUP_CONTEXTS = 1024
ADDED = ("n_bytes", "n_removed", "n_spans", "kept_bytes")
# Low bits that hold a position while sample hashes are compared.
_PLACE_BITS = np.uint64(31)


def samples(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings that share a sample, and the sample's position."""
    data, width = texts.data, length - SAMPLE_BYTES + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(len(data) - SAMPLE_BYTES + 1)
    value = byte_hashes(data).ranges(at, at + SAMPLE_BYTES) >> _PLACE_BITS << _PLACE_BITS
    value |= at.astype(np.uint64)
    # Least value of every ``width`` neighbours, by doubling; the first of equal ones wins.
    reach = 1
    least = value
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    count = len(value) - width + 1
    least = np.minimum(least[:count], least[width - reach : width - reach + count])
    place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    starts = np.arange(count)
    doc = np.searchsorted(texts.offsets, starts, "right") - 1
    inside = np.flatnonzero(starts + length <= texts.offsets[doc + 1])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3
    new = np.concatenate([[True], (place[inside[1:]] != place[inside[:-1]]) | (doc[inside[1:]] != doc[inside[:-1]])])
    first = np.flatnonzero(new)
    return inside[first], inside[np.append(first[1:], len(inside)) - 1], place[inside[first]]


def _sampled(docs: DataFrame, length: int) -> DataFrame:
    """Every sample: the name of its bytes, the name of its context, and the strings that share it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_slices(batch.column(1)):
                first, last, place = samples(texts, length)
                if not len(first):
                    continue
                sums = byte_hashes(texts.data)
                own = sums.ranges(place, place + SAMPLE_BYTES)
                context = sums.ranges(first, last + length) + mix((place - first).astype(np.uint64))
                doc = np.searchsorted(texts.offsets, first, "right") - 1
                begin = texts.offsets[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.view(np.int64)), pa.array(context.view(np.int64)), pa.array(ids[texts.first + doc]),
                     pa.array(first - begin), pa.array(last - begin + 1), pa.array(place - begin)],
                    ["sample", "context", "doc_id", "from", "to", "place"],
                )

    return docs.mapInArrow(run, "sample long, context long, doc_id long, from long, to long, place long")


def _edges(docs: DataFrame, open_contexts: DataFrame, length: int) -> DataFrame:
    """Strings (doc_id, from, to) at the edges of repeats that stand somewhere else too."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                some = batch.column(2).slice(texts.first, texts.count)
                doc = np.repeat(np.arange(texts.count), some.value_lengths().to_numpy())
                first, last, place, sample, kinds = (some.flatten().field(i).to_numpy() for i in range(5))
                count = last - first
                row = np.repeat(np.arange(len(doc)), count)
                start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
                at = start + texts.offsets[doc[row]]
                # The distance to the sample is part of the name.
                names = byte_hashes(texts.data).ranges(at, at + length) + (place[row] - start).astype(np.uint64)
                # Parts are ranges of distances; where these run out, names divide them further.
                parts, distances = kinds // GROUP_CONTEXTS + 1, length - SAMPLE_BYTES + 1
                ranges, by_name = np.minimum(parts, distances)[row], (-(-parts // distances)).astype(np.uint64)[row]
                part = ((place[row] - start) * ranges // distances).astype(np.uint64) * by_name + names % by_name
                group = sample.view(np.uint64)[row] + mix(part)
                _, one, back, seen = np.unique(mix(names + mix(group)), return_index=True, return_inverse=True, return_counts=True)
                # One of equal strings goes on to meet those of other tasks.
                one.sort()
                apart = (np.diff(one) != 1) | (row[one[1:]] != row[one[:-1]]) | (group[one[1:]] != group[one[:-1]])
                new = np.flatnonzero(np.concatenate([[True], apart])) if len(one) else one
                cuts = (np.append(new, len(one)) * NAME_BYTES).astype(np.int32)
                held = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(cuts), pa.py_buffer(names[one])])
                a, b = runs(np.flatnonzero(seen[back] > 1), row)
                at = np.concatenate([one[new], a])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([group[one[new]], mix(names[a])]).view(np.int64)), batch.column(0).take(pa.array(texts.first + doc[row[at]])),
                     pa.array(start[at]), pa.concat_arrays([held, pa.array([b""] * len(a), pa.binary())]),
                     pa.array(np.concatenate([np.zeros(len(new), np.int64), b - a + 1]))],
                    ["group", "doc_id", "from", "names", "repeated"],
                )

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1):
            group, doc, first = (table.column(i).to_numpy() for i in range(3))
            repeated = table.column(4).to_numpy()
            held = table.column(3).to_pylist()
            count = np.fromiter(map(len, held), np.int64, len(held)) // NAME_BYTES
            names = np.frombuffer(b"".join(held), np.uint64)
            row = np.repeat(np.arange(len(doc)), count)
            _, back, seen = np.unique(mix(names + mix(group.view(np.uint64))[row]), return_inverse=True, return_counts=True)
            a, b = runs(np.flatnonzero(seen[back] > 1), row)
            start = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            known = np.flatnonzero(repeated)
            spans = (np.append(doc[row[a]], doc[known]), np.append(start[a], first[known]), np.append(start[b] + 1, (first + repeated)[known]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in spans], ["doc_id", "from", "to"])

    # At most as many as the document has samples.
    wanted = staged(
        open_contexts.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to", "place", "sample", "kinds")).alias("contexts")), "contexts"
    )
    strings = docs.join(wanted, "doc_id").select("doc_id", "text", "contexts")
    # Rows that repeat an id find each other's strings, which are repeated indeed.
    strings = strings.mapInArrow(named, "group long, doc_id long, from long, names binary, repeated long")
    return strings.repartition("group").sortWithinPartitions("group").mapInArrow(met, "doc_id long, from long, to long")


def remove_repeated_bytes(docs: DataFrame, length: int = REPEAT_BYTES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans (removed runs) and kept_bytes."""
    prepare_session(docs.sparkSession)
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ADDED])
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    plain = plain.where("doc_id is not null")
    found = staged(_sampled(plain, length), "samples")
    contexts = found.groupBy("sample", "context").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "from", "to", "place")).alias("one")
    )
    groups = contexts.groupBy("sample").agg(F.count("*").alias("kinds"), F.min("times").alias("least"), F.max("times").alias("most"))
    groups = staged(groups.where("kinds > 1 or most > 1"), "groups")
    contexts = staged(contexts.join(groups, "sample"), "shared_contexts")
    whole = found.join(contexts.where("times > 1").select("sample", "context"), ["sample", "context"]).select("doc_id", "from", "to")
    edges = contexts.where("kinds > 1 and least = 1").select("one.*", "sample", "kinds")
    spans = whole.unionByName(_edges(plain, edges, length)).distinct()
    spans = staged(spans.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("__spans")), "spans")
    discard(found, groups, contexts)
    kept = list(docs.columns)
    place = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(place)):
                some = batch.column(len(kept)).slice(texts.first, texts.count)
                owner = np.repeat(np.arange(texts.count), some.value_lengths().fill_null(0).to_numpy())
                low, high = (some.flatten().field(i).to_numpy() + texts.offsets[owner] for i in range(2))
                size = len(texts.data) + 1
                change = np.bincount(low, minlength=size) - np.bincount(high + length - 1, minlength=size)
                removed = np.cumsum(change[:-1]) > 0
                gone = np.concatenate([[0], np.cumsum(removed)])
                begins = removed.copy()
                begins[1:] &= ~removed[:-1]
                edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
                begins[edges] = removed[edges]
                runs = np.concatenate([[0], np.cumsum(begins)])
                left = texts.data[~removed]
                cuts = (texts.offsets - gone[texts.offsets]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(texts.first, texts.count) for c in batch.columns[:-1]), pa.array(np.diff(texts.offsets)),
                     pa.array(np.diff(gone[texts.offsets])), pa.array(np.diff(runs[texts.offsets])),
                     pa.Array.from_buffers(pa.binary(), texts.count, [None, pa.py_buffer(cuts), pa.py_buffer(left)])],
                    [*kept, *ADDED],
                )

    joined = docs.join(spans.withColumnRenamed("doc_id", "__id"), F.col(doc_id) == F.col("__id"), "left").drop("__id")
    return joined.mapInArrow(run, extended(docs.schema, dict(zip(ADDED, ("long", "long", "long", "binary")))))
