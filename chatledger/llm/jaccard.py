"""Joining documents by the Jaccard similarity of their word n-gram sets.

Pairs that cannot reach the threshold are filtered out in blocks, and the sets
of the remaining pairs are intersected:

1. Documents with equal sets become one node.
2. Two sets that are similar enough share one of the rarest n-grams of each (a
   share of the set that follows from its size), so only these are
   compared. Which n-grams are frequent is estimated on all documents; a wrong
   estimate costs time, not links.
3. Nodes that share such an n-gram are compared in blocks of bounded size. Each
   node carries a bitmap of the parities of its n-grams' hash buckets; where two
   bitmaps differ, the sets differ, so pairs over the bound that follows from
   their sizes are discarded. The more texts there are, the more of them share an
   n-gram by chance. A short bitmap tells most of these apart, so only nodes that
   may have a similar one in their block bring the long bitmap there.
4. Overlaps of the remaining pairs are counted exactly on the whole sets.

Blocks first give only as many pairs as connect all their nodes, the closest
ones. Nodes that these links connect need no further comparison, so a large
group of near copies does not give all its pairs; a second pass counts the
pairs between nodes that are still apart.

Defined cases: a null or empty text has an empty set and is linked with
nothing; a text with fewer words than an n-gram has its whole word sequence as
only member; repeated rows are copies of each other; an empty table gives no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from chatledger.llm.staging import discard, prepare_session, staged, whole_groups
from chatledger.llm.textbytes import Polynomial, Texts, mix, text_slices, word_names
from chatledger.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Counters of the frequency estimate, and in how many parts they travel.
COUNTERS = 1 << 22
COUNTER_SLICES = 64
BLOCK_NODES = 1024
# At least this many buckets a member. With few, members that share a bucket hide that sets differ; large groups
# whose members are just below the threshold then give most of their pairs.
BITS_PER_SHINGLE = 8
# Enough to tell unrelated sets apart.
OUTLINE_BITS_PER_SHINGLE = 1
# Hash values that tell every task which keys a join looks for; a few dozen MB at most.
MARKS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: Texts, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram names of each document, A-Z in lower case."""
    names, first = word_names(Texts(_LOWER[texts.data], texts.offsets, texts.first))
    sums = Polynomial(names)
    starts = np.arange(len(names))
    grams = sums.ranges(starts, np.minimum(starts + words, len(names)))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        else:
            yield sums.ranges(np.array([a]), np.array([b])) if b > a else grams[:0]


def _frequency_levels(docs: DataFrame, words: int) -> np.ndarray:
    """For each counter, how often its n-grams occur in all documents, as a power of two."""
    width = COUNTERS // COUNTER_SLICES

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint16)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                for grams in shingle_sets(texts, words):
                    at = (grams % np.uint64(COUNTERS)).astype(np.int64)
                    counts[at] += counts[at] < 65535
        if counts.any():
            held = [part.tobytes() for part in counts.reshape(COUNTER_SLICES, width)]
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_SLICES), pa.int32()), pa.array(held)], ["slice", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
        levels = [np.log2(total + 1).astype(np.uint8).tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(levels, pa.binary())], ["slice", "levels"])

    counts = docs.mapInArrow(counted, "slice int, counts binary").repartition("slice")
    levels = np.zeros((COUNTER_SLICES, width), np.uint8)
    for row in counts.mapInArrow(summed, "slice int, levels binary").collect():  # a byte per counter
        levels[row["slice"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.reshape(-1)


def _parities(grams: np.ndarray, bits: int) -> bytes:
    """Bitmap of the hash buckets, at least ``bits`` a member, that hold an odd number of the set's members."""
    buckets = 1 << max(6, int(bits * len(grams) - 1).bit_length())
    odd = np.bincount((mix(grams) % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _described(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document its set's size, name (equal for equal sets), parities in a long and a short bitmap, and rarest members."""
    levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(docs.select("text"), words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                sizes, nodes, parities, outlines, rarest = [], [], [], [], []
                for grams in shingle_sets(texts, words):
                    size = len(grams)
                    order = np.argsort(levels.value[(grams % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")
                    sizes.append(size)
                    nodes.append(mix(grams).sum(dtype=np.uint64) + np.uint64(size))
                    parities.append(_parities(grams, BITS_PER_SHINGLE) if size else b"")
                    outlines.append(_parities(grams, OUTLINE_BITS_PER_SHINGLE) if size else b"")
                    rarest.append(grams[order[: (100 - percent) * size // 100 + 1]].view(np.int64))
                ids = batch.column(0).slice(texts.first, texts.count)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), pa.array(np.array(nodes, np.uint64).view(np.int64)),
                     pa.array(parities, pa.binary()), pa.array(outlines, pa.binary()), pa.array(rarest, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "node", "parities", "outline", "rarest"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return staged(
        docs.mapInArrow(run, f"doc_id {kind}, n_shingles long, node long, parities binary, outline binary, rarest array<long>"), "sets"
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes by shared n-gram, cut into blocks; a pair of blocks meets under one key.

    N-grams shared by exactly the same nodes give one group only. Two groups
    count as the same if two independent 64-bit sums of their nodes agree.
    """
    together = Window.partitionBy("gram")
    shared = staged(
        nodes.select("node", F.explode("rarest").alias("gram"))
        .withColumn("members", F.count("*").over(together))
        .where("members > 1")
        .withColumn("who", F.bit_xor(F.xxhash64("node")).over(together))
        .withColumn("also", F.bit_xor(F.xxhash64(F.lit(1), F.hash("node"), "node")).over(together)),
        "shared",
    )
    groups = shared.groupBy("members", "who", "also").agg(F.min("gram").alias("gram")).select("gram")
    count = F.ceil(F.col("members") / BLOCK_NODES).cast("int")
    blocks = staged(
        shared.join(groups, "gram")
        .select("gram", "node", F.pmod(F.xxhash64("node"), count).cast("int").alias("side"), F.explode(F.sequence(F.lit(0), count - 1)).alias("other"))
        .select("gram", "node", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")),
        "blocks",
    )
    discard(shared)
    return blocks


def _still_apart(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """The blocks in which nodes of different labels meet; the others have nothing to compare."""
    keys = ["gram", "low", "high"]
    seen = blocks.join(labels, "node").groupBy(*keys).agg(F.min("label").alias("first"), F.max("label").alias("last"))
    return blocks.join(seen.where("first < last").select(*keys), keys, "left_semi")


def _sought(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in the only column of ``wanted``, so that fewer are shuffled."""
    mark = lambda column: F.pmod(F.xxhash64(column), F.lit(MARKS)).cast("int")
    marks = wanted.select(mark(wanted.columns[0]).alias("mark")).distinct()
    return rows.join(F.broadcast(marks), mark(key) == F.col("mark"), "left_semi")


class _Overlaps:
    """Bounds on the overlap of any two of some nodes, from their sizes and parities."""

    def __init__(self, sizes: np.ndarray, parities: list[bytes], percent: int):
        self.sizes, self.percent = sizes, percent
        self.lengths = np.fromiter(map(len, parities), np.int64, len(parities))
        self.maps = {}
        for length in np.unique(self.lengths).tolist():
            # A bitmap folded to half its length is that of the same set with half the buckets.
            rows = np.flatnonzero((self.lengths == length) | (self.lengths == 2 * length))
            folded = [np.bitwise_xor.reduce(np.frombuffer(parities[i], np.uint64).reshape(-1, length // 8), axis=0) for i in rows]
            self.maps[length] = rows, np.stack(folded)

    def possible(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the row pairs (a, b) can be similar, and how far apart all are at least."""
        small, large = np.minimum(self.sizes[a], self.sizes[b]), np.maximum(self.sizes[a], self.sizes[b])
        result = 100 * small >= self.percent * large
        shorter = np.minimum(self.lengths[a], self.lengths[b])
        apart = np.zeros(len(a), np.int64)
        for length in np.unique(shorter[result]).tolist():
            rows, maps = self.maps[length]
            at = np.flatnonzero(result & (shorter == length))
            differ = maps[np.searchsorted(rows, a[at])] ^ maps[np.searchsorted(rows, b[at])]
            differ = np.bitwise_count(differ).sum(1, dtype=np.int64)
            # |A| + |B| = union + overlap, so this many members may be in one set only.
            result[at] = (100 + self.percent) * differ <= (100 - self.percent) * (small + large)[at]
            apart[at] = differ
        return result, apart


def spanning_forest(a: np.ndarray, b: np.ndarray, apart: np.ndarray, count: int) -> np.ndarray:
    """Which of the edges (a, b) among ``count`` nodes connect what all of them connect, the closest first."""
    order = np.lexsort((b, a, apart))
    tree = np.arange(count)
    chosen = np.zeros(len(a), bool)
    while True:
        x, y = tree[a[order]], tree[b[order]]
        order, x, y = order[x != y], x[x != y], y[x != y]
        if not len(order):
            return chosen
        # Every tree takes its first edge. Two trees may take the same one; else there are no circles.
        ends = np.stack([x, y], 1).reshape(-1)
        trees, first = np.unique(ends, return_index=True)
        edge = first // 2
        chosen[order[edge]] = True
        parent = np.arange(count)
        parent[trees] = x[edge] + y[edge] - trees
        mutual = parent[parent[trees]] == trees
        parent[trees[mutual]] = np.minimum(trees[mutual], parent[trees[mutual]])
        while (parent != parent[parent]).any():
            parent = parent[parent]
        tree = parent[tree]


def _possible_pairs(table: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of one block that can be similar, and how far apart they are at least.

    Nodes with equal ``label`` are known to be connected and are not compared.
    """
    gram, low, high, side, label, sizes = (table[c].to_numpy() for c in ("gram", "low", "high", "side", "label", "n_shingles"))
    overlaps = _Overlaps(sizes, table["parities"].to_pylist(), percent)
    new = np.concatenate([[True], (gram[1:] != gram[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
    ends = np.append(np.flatnonzero(new)[1:], len(gram))[np.cumsum(new) - 1]
    a, shift = np.arange(len(gram)), 0
    while len(a):
        shift += 1
        a = a[a + shift < ends[a]]
        b = a + shift
        # Nodes of one side meet in that side's own block.
        meet = (label[a] != label[b]) & ((side[a] != side[b]) | (low[a] == high[a]))
        x, y = a[meet], b[meet]
        good, apart = overlaps.possible(x, y)
        yield x[good], y[good], apart[good]


def _gathered(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """The blocks with what ``nodes`` tells of their nodes, each block's rows side by side."""
    keys = ["gram", "low", "high"]
    rows = blocks.join(nodes, "node").select(*keys, "side", "node", "label", "n_shingles", "parities")
    return rows.repartition(*keys).sortWithinPartitions(*keys, "n_shingles", "node")


def _with_partners(blocks: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The rows of ``blocks`` whose node can be similar to another one of its block."""
    kept = list(blocks.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3):
            found = np.zeros(len(table), bool)
            for x, y, _ in _possible_pairs(table, percent):
                found[x] = found[y] = True
            yield from table.select(kept).filter(pa.array(found)).to_batches()

    return staged(_gathered(blocks, nodes).mapInArrow(run, blocks.schema), "partners")


def _candidates(blocks: DataFrame, nodes: DataFrame, percent: int, forest: bool) -> DataFrame:
    """Pairs of nodes that can be similar; if ``forest``, of each block only as many as connect the same nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3):
            node = table["node"].to_numpy()
            x, y, apart = map(np.concatenate, zip(*_possible_pairs(table, percent)))
            if forest:
                chosen = spanning_forest(x, y, apart, len(node))
                x, y = x[chosen], y[chosen]
            pairs = np.unique(np.sort(np.stack([node[x], node[y]], 1), 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return staged(_gathered(blocks, nodes).mapInArrow(run, "a long, b long").distinct(), "candidates")


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose exact overlap reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                sets = [grams.view(np.int64) for grams in shingle_sets(texts, words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.count), pa.array(sets, pa.list_(pa.int64()))], ["node", "grams"]
                )

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = staged(wanted.join(nodes.select("node", "sample_id"), "node"), "wanted")
    texts = _sought(docs, "doc_id", wanted.select("sample_id"))
    texts = texts.join(wanted, F.col("doc_id") == F.col("sample_id")).select("node", "text")
    sets = staged(texts.mapInArrow(run, "node long, grams array<long>"), "grams")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b"
    )
    overlap = F.size(F.array_intersect("x", "y"))
    links = staged(both.where(100 * overlap >= percent * (F.size("x") + F.size("y") - overlap)).select("a", "b"), "links")
    discard(sets, wanted)
    return links


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id of each row.

    Documents are linked when ``percent`` or more of the n-grams of both
    together are common to them; a component is named by its smallest doc_id.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets = _described(docs, words, percent)
    described = staged(
        sets.where("n_shingles > 0").withColumn("sample_id", F.col("doc_id")).drop("doc_id").dropDuplicates(["node"]), "nodes"
    )
    shared = _blocks(described.select("node", "rarest"))
    outlines = described.select("node", F.col("node").alias("label"), "n_shingles", F.col("outline").alias("parities"))
    blocks = _with_partners(shared, outlines, percent)
    nodes = staged(_sought(described.drop("rarest", "outline"), "node", blocks.select("node")), "close_nodes")
    discard(shared, described)
    first = _linked(_candidates(blocks, nodes.withColumn("label", F.col("node")), percent, forest=True), nodes, docs, words, percent)
    components = staged(_components(first), "components")
    labelled = nodes.join(components, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    apart = _still_apart(blocks, labelled.select("node", "label"))
    rest = _linked(_candidates(apart, labelled, percent, forest=False), nodes, docs, words, percent)
    if not rest.isEmpty():
        components = _components(first.unionByName(rest))
    placed = staged(
        sets.select("doc_id", "n_shingles", "node").join(components, "node", "left").select(
            "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("component")
        ),
        "placed",
    )
    discard(sets, nodes, blocks)
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
