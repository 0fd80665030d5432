"""Removing repeated passages, found by recompressing texts into shared symbols.

Each round of recompression renames runs of equal symbols and pairs of
neighbours over the whole corpus. Which neighbours pair up depends on the two
symbols alone, and a new name is a hash of what it stands for, so all tasks
agree on names without exchanging a table, and equal passages get the same
symbols except near their ends.

Every window of ``window`` words is filed under one symbol of its inside that
any equal window must have as well. Windows under the same symbol meet, and
equal ones are verified by their own names. A symbol that gathers many windows
is split by these names, and each task first compares its own windows, so
neither a common symbol nor a common passage fills a single task. A word is removed if a window over
it also starts in a document with a smaller id.

Defined cases: a null or empty text has no words and keeps nothing; texts
shorter than a window stay as they are; of exact copies the one with the
smallest id stays; rows that repeat an id must repeat its text, and are
treated alike; rows without an id are compared with nothing and stay whole; ids
are integers; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.staging import discard, extended, prepare_session, shuffle_partitions, staged
from chatledger.llm.textbytes import Polynomial, Texts, mix, runs, text_slices, word_names

WINDOW_WORDS = 13
ROUNDS = 1
NAME_BYTES = 8
# Share of the documents from which crowded symbols are told; it bears on speed only.
SAMPLED = 1 / 16
ADDED = ("n_words", "n_removed", "kept_text")


class Symbols:
    """Symbols over a word sequence, each with the words that determine it.

    A symbol is the same wherever the words from ``low`` to ``high`` are the
    same. Where the edge of a document plays a part, that range reaches past it.
    """

    def __init__(self, names: np.ndarray, doc: np.ndarray):
        at = np.arange(len(names))
        self.names, self.doc, self.low, self.high = names, doc, at, at + 1

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether the next symbol is of the same document; the words the neighbours depend on."""
        follows = np.append(self.doc[1:] == self.doc[:-1], False) if len(self.doc) else np.zeros(0, bool)
        preceded = np.concatenate([[False], follows[:-1]]) if len(self.doc) else follows
        low = np.where(preceded, np.concatenate([self.low[:1], self.low[:-1]]), self.low - 1)
        high = np.where(follows, np.append(self.high[1:], self.high[-1:]), self.high + 1)
        return follows, low, high

    def _merge(self, first: np.ndarray, names: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Join each symbol at ``first`` with those up to the next; ranges are united."""
        ends = np.append(first[1:], len(low)) - 1
        self.names, self.doc, self.low, self.high = names, self.doc[first], low[first], high[ends]

    def join_runs(self) -> None:
        """Name each run of equal symbols by the symbol and its length."""
        if not len(self.names):
            return
        follows, low, high = self._neighbours()
        same = follows[:-1] & (self.names[1:] == self.names[:-1])
        first = np.flatnonzero(np.concatenate([[True], ~same]))
        length = np.diff(np.append(first, len(self.names))).astype(np.uint64)
        names = np.where(length > 1, mix(self.names[first] + mix(length)), self.names[first])
        self._merge(first, names, low, high)

    def join_pairs(self, number: int) -> None:
        """Split all symbols into left and right ones by hash; a left one joins a right one after it."""
        if not len(self.names):
            return
        follows, low, high = self._neighbours()
        right = mix(self.names + np.uint64(number)) >> np.uint64(63) == 1
        paired = np.append(~right[:-1] & right[1:] & follows[:-1], False)
        second = np.concatenate([[False], paired[:-1]])
        # A right symbol looks at the one before it, a left symbol at the one after.
        low, high = np.where(right, low, self.low), np.where(right, self.high, high)
        first = np.flatnonzero(~second)
        names = np.where(paired, mix(self.names + np.uint64(3) * mix(np.append(self.names[1:], self.names[:1]))), self.names)[first]
        self._merge(first, names, low, high)


def _range_least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Least of values[first:last] for each pair; ranges are not empty."""
    tables, width = [values], 1
    longest = int((last - first).max(initial=1))
    while 2 * width <= longest:
        previous = tables[-1]
        tables.append(np.minimum(previous[: len(previous) - width], previous[width:]))
        width *= 2
    level = np.log2(last - first).astype(int)
    result = np.empty(len(first), values.dtype)
    for i, table in enumerate(tables):
        at = np.flatnonzero(level == i)
        result[at] = np.minimum(table[first[at]], table[last[at] - (1 << i)])
    return result


def window_symbols(names: np.ndarray, doc: np.ndarray, starts: np.ndarray, window: int, rounds: int) -> np.ndarray:
    """The symbol under which each window is filed; equal windows have equal ones."""
    symbols = Symbols(names, doc)
    for number in range(rounds):
        symbols.join_runs()
        symbols.join_pairs(number)
    first = np.searchsorted(symbols.low, starts)
    last = np.searchsorted(symbols.high, starts + window, "right")
    inside = first < last
    result = np.empty(len(starts), np.uint64)
    result[inside] = _range_least(mix(symbols.names), first[inside], last[inside])
    # Windows too uniform to hold a whole symbol are filed under a word.
    bare = starts[~inside]
    result[~inside] = _range_least(mix(names + np.uint64(1)), bare, bare + window)
    return result


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])


def _windows(texts: Texts, window: int, rounds: int) -> tuple[np.ndarray, ...]:
    """Word names, first word and document of each, and the start and symbol of each window."""
    names, first = word_names(texts)
    doc = np.repeat(np.arange(texts.count), np.diff(first))
    starts = np.arange(max(0, len(names) - window + 1))
    starts = starts[doc[starts] == doc[starts + window - 1]]
    symbol = window_symbols(names, doc, starts, window, rounds) if len(starts) else np.zeros(0, np.uint64)
    return names, first, doc, starts, symbol


def _crowded(docs: DataFrame, window: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols that gather more windows than a quarter of a task's share, sorted, and into how many parts to split each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                symbol, count = np.unique(_windows(texts, window, rounds)[-1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(symbol.view(np.int64)), pa.array(count)], ["symbol", "n"])

    counts = docs.sample(SAMPLED, seed=1).mapInArrow(run, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))
    counts = staged(counts, "symbols")
    share = (counts.agg(F.sum("n")).first()[0] or 0) / (4 * shuffle_partitions(docs.sparkSession))
    # No more than four symbols for each task can be that large.
    rows = sorted((r.symbol % (1 << 64), int(r.n / share) + 1) for r in counts.where(F.col("n") > share).collect())
    discard(counts)
    return np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows], np.uint64)


def _filed(docs: DataFrame, window: int, rounds: int) -> DataFrame:
    """Windows by symbol: neighbouring windows under the same one share a row.

    Windows that a smaller id of the same slice has too are given as runs of
    ``repeated`` windows instead.
    """
    crowded, parts = _crowded(docs, window, rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_slices(batch.column(1)):
                names, first, doc, starts, symbol = _windows(texts, window, rounds)
                if not len(starts):
                    continue
                own = Polynomial(names).ranges(starts, starts + window)
                if len(crowded):
                    at = np.minimum(np.searchsorted(crowded, symbol), len(crowded) - 1)
                    symbol = np.where(crowded[at] == symbol, symbol + mix(own % parts[at]), symbol)
                of = doc[starts]
                holder = ids[texts.first + of]
                distinct, back = np.unique(own, return_inverse=True)
                least = np.full(len(distinct), np.iinfo(np.int64).max)
                np.minimum.at(least, back, holder)
                known = holder > least[back]
                a, b = runs(np.flatnonzero(known), of)
                left = np.flatnonzero(~known)
                apart = (np.diff(left) != 1) | (symbol[left[1:]] != symbol[left[:-1]]) | (of[left[1:]] != of[left[:-1]])
                new = np.flatnonzero(np.concatenate([[True], apart]))
                at = np.concatenate([left[new], a])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([symbol[left[new]], own[a]]).view(np.int64)), pa.array(holder[at]), pa.array((starts[at] - first[of[at]]).astype(np.int32)),
                     _binary(own[left], np.concatenate([new, np.full(len(a) + 1, len(left))]) * NAME_BYTES),
                     pa.array(np.concatenate([np.zeros(len(new), np.int32), (b - a + 1).astype(np.int32)]))],
                    ["symbol", "doc_id", "start", "windows", "repeated"],
                )

    return docs.mapInArrow(run, "symbol long, doc_id long, start int, windows binary, repeated int")


def _repeated(filed: DataFrame) -> DataFrame:
    """Runs of windows (doc_id, from, to) that a document with a smaller id has too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by symbol, then id; what the last symbol's windows were goes on to the next batch.
        seen, least, open_symbol = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
        for batch in batches:
            known = batch.filter(pc.greater(batch.column(4), 0))
            start = known.column(2).to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_arrays([known.column(1), pa.array(start), pa.array(start + known.column(4).to_numpy())], ["doc_id", "from", "to"])
            batch = batch.filter(pc.equal(batch.column(4), 0))
            if batch.num_rows == 0:
                continue
            symbol, doc, start = (batch.column(i).to_numpy() for i in range(3))
            data = batch.column(3)
            cuts = np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + len(data) + 1]
            own = np.frombuffer(data.buffers()[2], np.uint8)[cuts[0] : cuts[-1]].view(np.uint64)
            count = np.diff(cuts) // NAME_BYTES
            row = np.repeat(np.arange(len(doc)), count)
            place = start[row] + np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
            window = mix(own + mix(symbol.view(np.uint64))[row])
            distinct, first, back = np.unique(window, return_index=True, return_inverse=True)
            smallest = doc[row[first]]
            if open_symbol == symbol[0]:
                at = np.minimum(np.searchsorted(seen, distinct), len(seen) - 1)
                known = seen[at] == distinct
                smallest[known] = least[at[known]]
            last = symbol[row[first]] == symbol[-1]
            if open_symbol == symbol[-1]:
                old = ~np.isin(seen, distinct[last])
                merged, ids = np.concatenate([seen[old], distinct[last]]), np.concatenate([least[old], smallest[last]])
                order = np.argsort(merged)
                seen, least = merged[order], ids[order]
            else:
                seen, least, open_symbol = distinct[last], smallest[last], symbol[-1]
            hit = np.flatnonzero(doc[row] > smallest[back])
            a, b = runs(hit, row)
            yield pa.RecordBatch.from_arrays([pa.array(doc[row[a]]), pa.array(place[a]), pa.array(place[b] + 1)], ["doc_id", "from", "to"])

    ordered = filed.repartition("symbol").sortWithinPartitions("symbol", "doc_id")
    return ordered.mapInArrow(run, "doc_id long, from long, to long")


def copies(docs: DataFrame) -> DataFrame:
    """Ids of documents whose text a document with a smaller id has too."""
    texts = staged(
        docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y")), "texts"
    )
    first = texts.groupBy("x", "y").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return staged(texts.join(first, ["x", "y"]).where("doc_id > first").select("doc_id").distinct(), "copies")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, rounds: int = ROUNDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text (the kept words, joined by one space)."""
    prepare_session(docs.sparkSession)
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ADDED])
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    plain = plain.where("doc_id is not null")
    copied = copies(plain)
    # A copy's windows all start in the first of its kind, which stands for the others.
    found = _repeated(_filed(plain.join(copied, "doc_id", "left_anti"), window, rounds))
    found = found.unionByName(copied.select("doc_id", F.lit(0).cast("long").alias("from"), F.lit(1 << 40).alias("to")))
    # At most as many runs as the document has words.
    spans = staged(found.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("__spans")), "spans")
    kept = list(docs.columns)
    place = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(len(kept))
            for texts in text_slices(batch.column(place)):
                starts, ends, first = texts.words()
                counts = np.diff(first)
                some = spans.slice(texts.first, texts.count)
                pairs = some.flatten()
                owner = np.repeat(np.arange(texts.count), some.value_lengths().fill_null(0).to_numpy())
                low = first[owner] + np.minimum(pairs.field(0).to_numpy(), counts[owner])
                # The last window ends with the document.
                high = np.minimum(first[owner] + np.minimum(pairs.field(1).to_numpy() - 1 + window, counts[owner]), first[owner + 1])
                whole = counts[owner] >= window
                change = np.bincount(low[whole], minlength=len(starts) + 1) - np.bincount(high[whole], minlength=len(starts) + 1)
                removed = np.cumsum(change[:-1]) > 0
                gone = np.concatenate([[0], np.cumsum(removed)])
                raw = texts.data.tobytes()
                keep = np.flatnonzero(~removed)
                words = [raw[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())]
                cuts = np.searchsorted(keep, first).tolist()
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(texts.first, texts.count) for c in batch.columns[:-1]), pa.array(counts), pa.array(gone[first[1:]] - gone[first[:-1]]),
                     pa.array([b" ".join(words[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()).cast(pa.string())],
                    [*kept, *ADDED],
                )

    joined = docs.join(spans.withColumnRenamed("doc_id", "__id"), F.col(doc_id) == F.col("__id"), "left").drop("__id")
    return joined.mapInArrow(run, extended(docs.schema, dict(zip(ADDED, ("long", "long", "string")))))
