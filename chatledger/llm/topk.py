"""Exact top-k search by inner product on a bit-sliced index.

Vectors are quantised to integers and stored in blocks as bit slices: for each
attribute and bit, one bitmap over the rows of the block. For a query, the
bitmaps are added with their weights by bitmap arithmetic, which leaves every
row's score as bit slices too. Going down from the most significant slice,
rows are taken or dropped many at a time until k remain; rows that tie at the
boundary are settled by the smaller id. Scores are exact integers throughout.

Queries meet every block, so work grows with queries times rows; each block
passes on at most k rows for a query.

Defined cases: vectors that are null or hold null or non-finite components
take no part; vectors of different lengths are not compared; rows that repeat
an id count once (the smallest vector); a query with fewer than k candidates
gets them all; an empty table gives no rows. Components times ``scale`` must
stay within 31 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.staging import shuffle_partitions, staged

BLOCK_ROWS = 8192
QUERY_ROWS = 128
# Queries handled in one bitmap operation, so that its operands stay in cache.
GROUP = 32


def _blocks(rows: DataFrame, size: int, scale: float, sliced: bool) -> DataFrame:
    """Numbered blocks of up to ``size`` quantised vectors of one length, ids ascending.

    ``data`` holds the block's bit slices if ``sliced``, else its integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        ids, vectors = table.column(0).to_numpy(), table.column(1).combine_chunks()
        lengths = np.diff(vectors.offsets.to_numpy())
        starts = vectors.offsets.to_numpy()[:-1]
        components = vectors.values.to_numpy()
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            same = same[np.argsort(ids[same], kind="stable")]
            for at in range(0, len(same), size):
                some = same[at : at + size]
                values = components[starts[some][:, None] + np.arange(length)]
                whole = np.floor(values.astype(np.float64) * scale).astype(np.int64)
                data, low = bit_slices(whole) if sliced else (whole, 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(length)]), pa.array([low]), pa.array([ids[some].tobytes()]), pa.array([data.tobytes()])],
                    ["length", "low", "ids", "data"],
                )

    parts = max(1, -(-rows.count() // size))
    made = rows.repartition(parts).mapInArrow(run, "length long, low long, ids binary, data binary")
    return staged(made.withColumn("block", F.monotonically_increasing_id()), "blocks")


def bit_slices(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps [attribute, bit, word] of ``values`` [row, attribute] less their least value."""
    low = int(values.min(initial=0))
    shifted = (values - low).astype(np.uint64)
    bits = max(1, int(shifted.max(initial=0)).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint64)
    padded[: len(values)] = shifted
    planes = [np.packbits(((padded.T >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), axis=1, bitorder="little") for b in range(bits)]
    return np.ascontiguousarray(np.stack(planes, 1)).view(np.uint64), low


class SliceSum:
    """Sum of weighted bitmaps, kept as bitmaps by carry-save addition."""

    def __init__(self) -> None:
        self.waiting: dict[int, list[np.ndarray]] = {}

    def add(self, bitmap: np.ndarray, weight: int) -> None:
        while True:
            held = self.waiting.setdefault(weight, [])
            held.append(bitmap)
            if len(held) < 3:
                return
            a, b, c = held
            half = a ^ b
            held[:] = [half ^ c]
            bitmap, weight = (a & b) | (half & c), weight + 1

    def slices(self) -> list[np.ndarray]:
        """One bitmap per weight, from weight 0 on."""
        weight, result = 0, []
        while weight <= max(self.waiting):
            held = self.waiting.setdefault(weight, [])
            if len(held) == 2:
                a, b = held
                held[:] = [a ^ b]
                self.add(a & b, weight + 1)
            result.append(held[0] if held else None)
            weight += 1
        blank = np.zeros_like(next(x for x in result if x is not None))
        return [blank if x is None else x for x in result]


def score_slices(queries: np.ndarray, slices: np.ndarray, low: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Inner products of ``queries`` with all rows of a block, as slices plus an offset per query."""
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    size = np.abs(queries).astype(np.uint64)
    negative = np.where(queries < 0, full, np.uint64(0))
    total = SliceSum()
    bits = slices.shape[1]
    query_bits = max(1, int(size.max(initial=0)).bit_length())
    chosen = [np.where((size >> np.uint64(p)) & np.uint64(1) == 1, full, np.uint64(0)) for p in range(query_bits)]
    for j in range(slices.shape[0]):
        used = [p for p in range(query_bits) if chosen[p][:, j].any()]
        for s in range(bits):
            # A negative factor takes the complement; the offset makes up for it.
            bitmap = slices[j, s][None, :] ^ negative[:, j, None]
            for p in used:
                total.add(bitmap & chosen[p][:, j, None], s + p)
    offset = queries.sum(1) * low - np.where(queries < 0, -queries, 0).sum(1) * ((1 << bits) - 1)
    if not total.waiting:
        total.add(np.zeros((len(queries), slices.shape[2]), np.uint64), 0)
    return total.slices(), offset


def top_rows(slices: list[np.ndarray], candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) pairs of the k best candidates of each query; ties go to the lower row."""
    sure, open_rows = np.zeros_like(candidates), candidates
    for bitmap in reversed(slices):
        high = open_rows & bitmap
        count = np.bitwise_count(sure | high).sum(1, dtype=np.int64)[:, None]
        # Too many high rows: the low ones drop out. Otherwise the high ones are in.
        sure = np.where(count > k, sure, sure | high)
        open_rows = np.where(count > k, high, open_rows & ~bitmap)
    need = k - np.bitwise_count(sure).sum(1, dtype=np.int64)
    ties = np.unpackbits(open_rows.view(np.uint8), axis=1, bitorder="little")
    ties &= np.cumsum(ties, 1, dtype=np.int64) <= need[:, None]
    return np.nonzero(np.unpackbits(sure.view(np.uint8), axis=1, bitorder="little") | ties)


def _search(ids: np.ndarray, slices: np.ndarray, low: int, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """Best rows of one block for some queries: query ids, row ids and scores."""
    words = slices.shape[2]
    for at in range(0, len(queries), GROUP):
        own, part = query_ids[at : at + GROUP], queries[at : at + GROUP]
        total, offset = score_slices(part, slices, low)
        allowed = np.zeros((len(part), words * 64), np.uint8)
        allowed[:, : len(ids)] = ids[None, :] != own[:, None]
        q, row = top_rows(total, np.packbits(allowed, axis=1, bitorder="little").view(np.uint64), k)
        word, bit = row // 64, (row % 64).astype(np.uint64)
        score = offset[q]
        for weight, bitmap in enumerate(total):
            score = score + (((bitmap[q, word] >> bit) & np.uint64(1)).astype(np.int64) << weight)
        yield own[q], ids[row], score


def top_k(rows: DataFrame, is_query: Column, k: int, scale: float = 64.0, id_column: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The ``k`` best other rows for each row where ``is_query`` holds: query_id, rank, id, score.

    ``is_query`` may use the id column only.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where((F.size(vector) > 0) & finite & F.col(id_column).isNotNull())
    valid = staged(valid.groupBy(F.col(id_column).cast("long").alias(id_column)).agg(F.min(vector).alias(vector)), "vectors")
    index = _blocks(valid, BLOCK_ROWS, scale, sliced=True)
    queries = _blocks(valid.where(is_query), QUERY_ROWS, scale, sliced=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, low, ids, data, query_ids, query_data in zip(*(c.to_pylist() for c in batch.columns)):
                rows_of_block = np.frombuffer(ids, np.int64)
                slices = np.frombuffer(data, np.uint64).reshape(length, -1, -(-len(rows_of_block) // 64))
                asked = np.frombuffer(query_data, np.int64).reshape(-1, length)
                for query_id, row_id, score in _search(rows_of_block, slices, low, np.frombuffer(query_ids, np.int64), asked, k):
                    yield pa.RecordBatch.from_arrays([pa.array(query_id), pa.array(row_id), pa.array(score)], ["query_id", id_column, "score"])

    # The numbers of all blocks: two integers for every BLOCK_ROWS rows.
    numbers = F.broadcast(index.select("length", "block"))
    asked = queries.select("length", F.col("ids").alias("query_ids"), F.col("data").alias("query_data")).join(numbers, "length")
    pairs = index.join(asked.drop("length"), "block").select("length", "low", "ids", "data", "query_ids", "query_data")
    tasks = max(1, min(index.count() * queries.count(), 16 * shuffle_partitions(rows.sparkSession)))
    best = pairs.repartition(tasks).mapInArrow(run, f"query_id long, `{id_column}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
