"""Packing documents into token sequences, similar documents side by side.

Each document's tokens are hashed into a vector, which is projected to a few
dimensions. A Hilbert curve visits all points of that space such that places
near each other on the curve are near each other in space; documents are put
in order of their place on it. The ordered tokens form one stream, cut into
sequences of equal length, so only the very last sequence may need padding.

Defined cases: a null or empty text is one end token; documents at the same
place are ordered by where their rows were read; repeated rows are packed as
often as they occur; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.staging import prepare_session, shuffle_partitions, staged
from chatledger.llm.textbytes import Texts, mix, text_slices
from chatledger.llm.tokens import byte_level_cache, byte_level_pieces

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
VECTOR_SIZE = 1024
DIMENSIONS = 4
BITS = 12


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points`` (integers below 2**bits).

    Works from the axes to the curve's Gray code by undoing, bit by bit, the
    swaps and reflections of its sub-cubes.
    """
    axes = [np.array(axis, np.int64) for axis in points.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            reflect = (axis >> bit) & 1
            change = np.where(reflect == 1, 0, (axes[0] ^ axis) & low)
            axes[i] = axis ^ change if i else axis
            axes[0] = axes[0] ^ np.where(reflect == 1, low, change if i else 0)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit) & 1
    return key


def _projection(vocabulary_size: int) -> np.ndarray:
    """For each token id, the row of a random projection that its hash selects."""
    rows = np.random.Generator(np.random.PCG64(7)).normal(size=(VECTOR_SIZE, DIMENSIONS))
    return rows[(mix(np.arange(vocabulary_size, dtype=np.uint64)) % np.uint64(VECTOR_SIZE)).astype(int)]


def curve_places(tokens: np.ndarray, counts: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Hilbert key of each document, given all tokens in order and the count of each document."""
    doc = np.repeat(np.arange(len(counts)), counts)
    vector = np.stack([np.bincount(doc, column[tokens], minlength=len(counts)) for column in projection.T], axis=1)
    length = np.linalg.norm(vector, axis=1, keepdims=True)
    direction = vector / np.where(length > 0, length, 1)
    return hilbert_keys(((direction + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64), BITS)


def tokenized(docs: DataFrame, vocabulary: str, doc_id: str, text: str, end_token: int) -> DataFrame:
    """doc_id, place on the curve, token count and tokens (16-bit ids) of each document."""
    prepare_session(docs.sparkSession)

    def encode(texts: Texts, projection: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        cache = byte_level_cache(vocabulary)
        starts, ends, first = byte_level_pieces(texts, cache.added)
        tokens, per_piece = cache.lookup(texts, starts, ends)
        edges = np.concatenate([[0], np.cumsum(per_piece)])[first]
        counts = np.diff(edges)
        short = tokens.astype("<u2")
        end = np.array([end_token], "<u2").tobytes()
        held = [short[a:b].tobytes() + end for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        return curve_places(tokens, counts, projection), counts + 1, held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection = _projection(1 << 16)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                place, counts, held = encode(texts, projection)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.count), pa.array(place), pa.array(counts), pa.array(held, pa.binary())],
                    ["doc_id", "place", "doc_tokens", "tokens"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, place long, doc_tokens long, tokens binary")


def stream_offsets(documents: DataFrame) -> DataFrame:
    """Where each row's tokens begin in the stream of all rows ordered by (place, row)."""
    count = shuffle_partitions(documents.sparkSession)
    ranges = staged(
        documents.select("row", "place", "doc_tokens").repartitionByRange(count, "place", "row").withColumn("part", F.spark_partition_id()),
        "ranges",
    )
    parts = ranges.groupBy("part").agg(F.sum("doc_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")  # one row per partition
    inside = F.sum("doc_tokens").over(Window.partitionBy("part").orderBy("place", "row")) - F.col("doc_tokens")
    return (
        ranges.withColumn("inside", inside)
        .join(F.broadcast(parts.select("part", before.alias("before"))), "part")  # as many rows as partitions
        .select("row", (F.col("before") + F.col("inside")).alias("begin"))
    )


def pack(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents: where each comes from, where it goes, and its token ids.

    ``ids`` holds little-endian unsigned 32-bit ids. Every sequence is full
    except the last. ``vocabulary`` is a byte-level BPE file in the tokenizers
    library's format with fewer than 65,536 ids.
    """
    rows = tokenized(docs, vocabulary, doc_id, text, end_token)
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "tokens")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, total = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            pieces = (begin + total - 1) // sequence_tokens - begin // sequence_tokens + 1
            row = np.repeat(np.arange(len(begin)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begin[row] // sequence_tokens + number
            first = np.maximum(begin[row], sequence * sequence_tokens)
            last = np.minimum((begin + total)[row], (sequence + 1) * sequence_tokens)
            start, length = first - begin[row], last - first
            tokens = [np.frombuffer(x.as_buffer(), "<u2") for x in batch.column(3)]
            ids = [tokens[r][a : a + n].astype("<u4").tobytes() for r, a, n in zip(row.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *map(pa.array, (start, length, total[row], sequence, first % sequence_tokens)), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(stream_offsets(rows), "row")
        .select("doc_id", "begin", "doc_tokens", "tokens")
        .mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    )
