"""Repeated passages and byte strings, and similar documents, against plain statements of the rules."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from chatledger.llm import bytespans, jaccard, recompression
from chatledger.llm.textbytes import _BYTE_VALUES, Polynomial

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_repeated_passages(made_docs):
    words = {i: WORD.findall(t) for i, t in texts_of(made_docs).items()}
    first = {}
    for i in sorted(words, reverse=True):
        for j in range(len(words[i]) - 12):
            first[tuple(words[i][j : j + 13])] = i
    want = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for j in range(len(w) - 12):
            if first[tuple(w[j : j + 13])] < i:
                gone[j : j + 13] = [True] * 13
        want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    for rounds in (1, 3):
        cut = recompression.remove_repeats(made_docs, rounds=rounds)
        assert "size" in cut.columns
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in cut.collect()} == want
    assert any(n for _, n, _ in want.values())


def high_names(values):
    """Range hashes that differ in their 24 high bits only."""

    class High(Polynomial):
        def ranges(self, start, end):
            return Polynomial.ranges(self, start, end) >> np.uint64(40) << np.uint64(40)

    return High(values)


def test_passages_whose_names_agree_in_part_stay(spark, monkeypatch):
    monkeypatch.setattr(recompression, "Polynomial", high_names)
    monkeypatch.setattr(recompression, "window_symbols", lambda names, doc, starts, window, rounds: np.zeros(len(starts), np.uint64))
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(14))) for i in range(4)], "doc_id long, text string")
    assert [r.n_removed for r in recompression.remove_repeats(docs).collect()] == [0] * 4


def test_repeated_bytes(made_docs):
    data = {i: t.encode() for i, t in texts_of(made_docs).items()}
    length = 100
    seen = Counter(d[j : j + length] for d in data.values() for j in range(len(d) - length + 1))
    want = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for j in range(len(d) - length + 1):
            if seen[d[j : j + length]] > 1:
                gone[j : j + length] = b"\1" * length
        runs = sum(1 for j, g in enumerate(gone) if g and (j == 0 or not gone[j - 1]))
        want[i] = (len(d), sum(gone), runs, bytes(x for x, g in zip(d, gone) if not g))
    cut = bytespans.remove_repeated_bytes(made_docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in cut} == want


def test_strings_whose_names_agree_in_part_stay(spark, monkeypatch):
    monkeypatch.setattr(bytespans, "byte_hashes", lambda data: high_names(_BYTE_VALUES[data]))
    line = "".join(chr(97 + i * i % 23) for i in range(90))
    docs = spark.createDataFrame([(i, chr(65 + i) * 60 + line + chr(75 + i) * 60) for i in range(6)], "doc_id long, text string")
    assert [r.n_removed for r in bytespans.remove_repeated_bytes(docs, 100).collect()] == [0] * 6


def test_common_passages_and_lines_are_spread(spark, monkeypatch):
    draw = np.random.default_rng(3)
    line = " ".join(f"common{i}" for i in range(20))
    own = lambda: " ".join(f"w{x}" for x in draw.integers(0, 10**6, 20))
    docs = spark.createDataFrame([(i, f"{own()} {line} {own()}") for i in range(1500)], "doc_id long, text string").repartition(4).checkpoint()
    filed = recompression._filed(docs, 13, 1).groupBy("symbol").agg(F.sum(F.length("windows")).alias("n")).toPandas()
    assert filed.n.max() < 0.05 * filed.n.sum()
    groups = []
    partition = type(docs).repartition
    monkeypatch.setattr(type(docs), "repartition", lambda self, *by: groups.append((self, by)) or partition(self, *by))
    cut = bytespans.remove_repeated_bytes(docs, 100)
    (strings, by), = groups
    sizes = strings.groupBy(*by).agg(F.sum(F.length("names")).alias("n")).toPandas()
    assert sizes.n.max() < 0.5 * sizes.n.sum()
    assert cut.where(F.col("n_removed") < len(line)).count() == 0


def test_similar_documents(made_docs):
    sets = {}
    for i, t in texts_of(made_docs).items():
        w = WORD.findall(t.lower())
        sets[i] = {tuple(w[j : j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(made_docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 10


def test_groups_whose_nodes_have_equal_short_hashes_stay_apart(spark):
    nodes = spark.range(400_000).select(F.xxhash64("id").alias("id"))
    twins = nodes.groupBy(F.hash("id")).agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").first()
    # Node -1 shares one n-gram with each of two nodes that have the same 32-bit hash.
    rows = [(-1, [10, 20]), (twins.a, [10]), (twins.b, [20])]
    blocks = jaccard._blocks(spark.createDataFrame(rows, "node long, rarest array<long>"))
    met = {frozenset(r.nodes) for r in blocks.groupBy("gram").agg(F.collect_set("node").alias("nodes")).collect()}
    assert met == {frozenset((-1, twins.a)), frozenset((-1, twins.b))}


def test_texts_that_share_an_ngram_by_chance_bring_no_long_bitmaps(spark, monkeypatch):
    # Made-up texts: every two neighbours share one passage of five words, and only the last two are similar.
    shared = lambda i: " ".join(f"s{i}x{j}" for j in range(5))
    texts = [f"{shared(i)} {' '.join(f'w{i}x{j}' for j in range(300))} {shared(i + 1)}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[-1] + " more"])), "doc_id long, text string").repartition(3)
    # All n-grams count as rare, so that every one of them is compared.
    described = jaccard._described
    monkeypatch.setattr(jaccard, "_described", lambda docs, words, percent: described(docs, words, 0).checkpoint())
    monkeypatch.setattr(jaccard, "discard", lambda *frames: None)
    moved = []
    partition = type(docs).repartition
    monkeypatch.setattr(type(docs), "repartition", lambda self, *by: moved.append(self) or partition(self, *by))
    groups = {r.doc_id: r.component_id for r in jaccard.similar_groups(docs).collect()}
    assert groups == {i: min(i, 59) for i in range(61)}
    long = 300 * jaccard.BITS_PER_SHINGLE // 8
    nodes = [rows.where(F.length("parities") >= long).select("node").distinct().count() for rows in moved if "parities" in rows.columns]
    assert max(nodes) == 2


def test_spanning_forest_connects_with_the_fewest_closest_edges():
    a, b = np.array([0, 1, 0, 3, 0]), np.array([1, 2, 2, 4, 1])
    chosen = jaccard.spanning_forest(a, b, np.array([5, 1, 2, 9, 5]), 6)
    assert chosen.tolist() == [False, True, True, True, False]


def test_rows_without_an_id_stay_whole(spark):
    text = " ".join(f"word{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text), (2, text), (None, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 9, r.n_removed) for r in recompression.remove_repeats(docs).collect()) == [(1, 0), (2, 100), (9, 0), (9, 0)]
    size = len(text)
    assert sorted((r.doc_id or 9, r.n_removed) for r in bytespans.remove_repeated_bytes(docs).collect()) == [(1, size), (2, size), (9, 0), (9, 0)]


def test_strings_around_one_common_sample(spark, monkeypatch):
    # Every string of a crowded sample is still compared with its equals, however finely the sample is split.
    draw = np.random.default_rng(9)
    line = "the same line stands in all of these texts "
    own = lambda: "".join(draw.choice(list("abcdefgh"), 60))
    sides = [own() for _ in range(12)]
    texts = [draw.choice(sides) + line + draw.choice(sides) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    seen = Counter(t[j : j + 100] for t in texts for j in range(len(t) - 99))
    want = {i: len({k for j in range(len(t) - 99) if seen[t[j : j + 100]] > 1 for k in range(j, j + 100)}) for i, t in enumerate(texts)}
    for contexts in (1024, 8, 0.1):
        monkeypatch.setattr(bytespans, "GROUP_CONTEXTS", contexts)
        assert {r.doc_id: r.n_removed for r in bytespans.remove_repeated_bytes(docs, 100).collect()} == want


def test_empty_tables(made_docs):
    none = made_docs.limit(0)
    assert recompression.remove_repeats(none).count() == 0
    assert bytespans.remove_repeated_bytes(none).count() == 0
    assert jaccard.similar_groups(none).count() == 0
