"""Fill-in-the-middle cuts and whitening against plain statements of the rules; token ids against the tokenizers library."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatledger.llm import bpe, infill, whitening
from chatledger.llm.boundaries import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from chatledger.llm.textbytes import text_slices

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def test_boundary_set_selects_and_ranks_in_every_container():
    draw = np.random.default_rng(1)
    parts = [
        np.sort(draw.choice(65536, 900, replace=False)),  # few and scattered
        65536 + np.sort(draw.choice(65536, 30000, replace=False)),  # many and scattered
        5 * 65536 + np.concatenate([np.arange(100, 9000), np.arange(20000, 60000)]),  # runs, after a gap
    ]
    members = np.concatenate(parts)
    found = BoundarySet(members)
    assert [type(c) for c in found.containers] == [ArrayContainer, BitmapContainer, RunContainer]
    assert len(found) == len(members)
    assert (found.select(np.arange(len(members))) == members).all()
    places = np.concatenate([draw.integers(0, 7 * 65536, 5000), members[:50], members[-50:], [0, 65535, 65536, 7 * 65536]])
    assert (found.rank(places) == np.searchsorted(members, places)).all()
    nothing = BoundarySet(np.zeros(0, np.int64))
    assert len(nothing) == 0 and nothing.rank(np.array([0, 70000])).tolist() == [0, 0]


def expected_example(doc_id, text: str | None) -> tuple:
    text, drawn = text or "", hashlib.sha256(f"1:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_examples_and_their_way_back(spark, made_docs):
    # Made-up odd texts: marks, parts of marks, characters of two to four bytes, a long run and a long text.
    odd = ["a <P> b", "<", "ends <S", "M> é<", "日本 𝒳y", "x" * 70000, "é1" * 40000, "a\nb\tc\x00d", None, ""]
    more = spark.createDataFrame(
        [(10_000 + i, t, None, None, i) for i, t in enumerate(odd * 6)] + [(None, "no id here", None, None, 0)], made_docs.schema
    )
    docs = made_docs.union(more).union(made_docs.limit(5)).withColumn("N", F.lit("replaced"))
    made = infill.to_infill(docs)
    assert made.columns == [*made_docs.columns, "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = made.withColumn("back", infill.restored(F.col("form"), F.col("output"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected_example(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infill.to_infill(docs.limit(0)).count() == 0


def test_whitening_against_numpy(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(600, 3)) @ draw.normal(size=(3, 12)) + 0.3 * draw.normal(size=(600, 12)) + 5
    rows = [(i, [float(np.float32(c)) for c in v], 1) for i, v in enumerate(base)]
    rows += [(3, rows[0][1], 1), (None, rows[1][1], 1)]
    # Vectors that take no part.
    left_out = [None, [None] * 12, [1.0] * 11 + [float("nan")], [float("inf")] + [0.0] * 11, [1.0, 2.0], [], [1e300] * 12]
    bad = [(10_000 + i, v, 1) for i, v in enumerate(left_out)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, n int").repartition(5)
    got = whitening.whiten(vectors).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * np.array([r[1] for r in rows])).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert len(got) == 8 * n and set(got.n) == {n}
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - x.mean(axis=0)) @ axes[:, :8] / np.sqrt(values[:8])
    for i in (0, 7, 599):
        mine = got[got.vec_id == i]
        assert set(mine.deviation) == {sum(int(d) ** 2 for d in n * x[i] - sums)}
        assert np.allclose(np.abs(mine.whitened), np.abs(want[i]), atol=1e-6)
        assert np.allclose(mine.explained, values[:8] / values.sum(), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error.iloc[0] < 1e-9


def test_whitening_stays_exact_beyond_64_bits(spark):
    big = [[3e9, 1.0], [-3e9, 2.0], [3e9 + 1, 4.0]]
    vectors = spark.createDataFrame(list(enumerate(big)), "vec_id long, embedding array<double>")
    x = [[int(1024 * c) + 100_000 for c in v] for v in big]
    sums = [sum(c) for c in zip(*x)]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(vectors).collect()}
    assert got == {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert {(r.component, r.whitened, r.explained, int(r.deviation)) for r in whitening.whiten(same).collect()} == {(1, None, None, 0), (2, None, None, 0)}
    flat = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(4)], "vec_id long, embedding array<float>")
    got = whitening.whiten(flat).collect()
    assert all((r.whitened is None) == (r.component == 2) for r in got) and got[0].identity_error < 1e-9
    assert whitening.whiten(same.limit(0)).count() == 0


# Made-up odd texts: long runs, letters drawn from chains of merges, special tokens in several cases, other scripts.
ODD_TEXTS = [
    None, "", "Hello World's  ÉΣ 12 <|endoftext|>x <|EndOfText|> é", "日本語テキスト" * 150, "a" * 3000, "=-" * 900,
    "\x1cq\x85b a<|startoftext|>́b", "ÀÉ'S 's  'LL\n\n b", "Σας ΌΣΟΣ İ ẞ", "é 가각", "👩‍👩‍👧 " * 3, " \n\tb  ",
    "".join(np.random.default_rng(2).choice(list("exhilarating"), 4000)),
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_and_text_equal_those_of_the_library(spark, made_docs, tokenizers, name):
    path = f"{tokenizers}/{name}"
    library = Tokenizer.from_file(path)
    odd = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(ODD_TEXTS)], made_docs.schema)
    docs = made_docs.union(odd).withColumn("ids", F.lit("replaced"))
    for r in bpe.decode(bpe.encode(docs, path), path).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.decode(bpe.encode(docs.limit(0), path), path).count() == 0


def merged(merges, tokens) -> list[int]:
    """Apply the rules one at a time: the lowest rank first, at its leftmost place."""
    rules = {pair: (rank, new) for pair, rank, new in zip(merges.pairs.tolist(), merges.order.tolist(), merges.merged[merges.order].tolist())}
    tokens = list(tokens)
    while found := [(*rules[a * merges.size + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a * merges.size + b in rules]:
        _, new, i = min(found, key=lambda f: (f[0], f[2]))
        tokens[i : i + 2] = [new]
    return tokens


def test_tokens_leave_the_window_unchanged(tokenizers):
    vocabulary = bpe.vocabulary_of(f"{tokenizers}/word_bpe_49k.json")
    draw = np.random.default_rng(8)
    words = ["".join(draw.choice(list(letters), n)) for letters, n in (("exhilarating", 2500), ("a", 2001), ("ab", 1500), ("ehint", 7), ("th", 2))]
    parts = [vocabulary.symbol[np.frombuffer(w.encode(), np.uint8)] for w in words]
    found = [[] for _ in words]
    for tokens, word in vocabulary.merges.stream(np.concatenate(parts), np.array([len(p) for p in parts])):
        assert len(tokens) <= len(words) * (vocabulary.merges.lookahead + vocabulary.merges.block)
        for token, i in zip(tokens.tolist(), word.tolist()):
            found[i].append(token)
    assert found == [merged(vocabulary.merges, p.tolist()) for p in parts]


def test_lookahead_follows_chains_of_rules():
    ids = {t: i for i, t in enumerate(["a", "b", "c", "d", "cd", "bc", "ab"])}
    # A d read after abc takes its c, which frees b, which takes a.
    merges = bpe.MergeList(ids, [("c", "d"), ("b", "c"), ("a", "b")])
    assert merges.lookahead == 3
    tokens, spans, window = merges.merge(np.array([0, 1, 2, 0, 1, 2, 3]), np.array([3, 4]))
    assert tokens.tolist() == [ids["a"], ids["bc"], ids["ab"], ids["cd"]]
    assert (spans.tolist(), window.tolist()) == ([1, 2, 2, 2], [0, 0, 1, 1])
    with pytest.raises(ValueError):
        bpe.MergeList(ids | {"abc": 7}, [("ab", "c")])


def test_decoding_holds_back_split_characters(tokenizers, monkeypatch):
    path = f"{tokenizers}/byte_bpe_50k.json"
    monkeypatch.setattr(bpe, "DECODED_BLOCK", 1)
    decoder, library = bpe.decoder_of(path), Tokenizer.from_file(path)
    ids = [i for i in library.encode("né 日本 👩", add_special_tokens=False).ids]
    assert decoder.text(np.array(ids)) == "né 日本 👩"
    cut = ids[:-1]
    assert decoder.text(np.array([*cut, -1, 10**6])) == library.decode(cut, skip_special_tokens=False)
