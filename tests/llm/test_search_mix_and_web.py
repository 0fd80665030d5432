"""Top-k search, mixing, WARC archives, URL rules and toxicity on small rows made up for the tests."""

from __future__ import annotations

from itertools import combinations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from chatledger.llm import mixing, topk, toxicity, urlrules, warc
from chatledger.session import run_folder


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(90, 7)).round(1)
    vectors[5] = vectors[6] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [1.0] * 6 + [None]), (102, [float("nan")] * 7), (103, [float("inf")] * 7), (104, []), (105, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = topk.top_k(table, F.col("vec_id") % 5 == 0, 8).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 64).astype(int)
    want = []
    for q in range(0, 90, 5):
        scores = whole @ whole[q]
        best = sorted((i for i in range(90) if i != q), key=lambda i: (-scores[i], i))[:8]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(best)]
    assert [tuple(r) for r in found] == want
    assert topk.top_k(table.limit(0), F.lit(True), 3).count() == 0


def test_mix_meets_capped_targets(made_docs):
    weights = mixing.cyclic_weights(made_docs, (5, 2, 1))
    mixed = mixing.mix(made_docs, weights)
    rows = mixed.toPandas()
    by_source = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by_source.target.sum() - by_source["size"].sum()) < 1e-3
    assert ((by_source.target - by_source.taken).abs() < 1.001).all()
    assert (rows.taken <= 3 * rows["size"]).all()
    again = mixing.mix(made_docs, weights).toPandas()
    assert rows.set_index("doc_id").taken.sort_index().equals(again.set_index("doc_id").taken.sort_index())
    words = mixing.repeated(mixed).agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == rows.taken.sum()
    assert mixing.mix(made_docs.limit(0), weights).count() == 0


def test_archives_survive_record_starts_inside_payloads(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", "x"), (2, None, None), (3, "u\r\nX: y", ""), (4, "u", "x"), (5, "u", inner * 50 + "WARC/1.1\r\nContent-Length: 90000\r\n\r\n"), (6, "u", "é\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = f"{run_folder(spark, 'test')}/warc"
    warc.write_warc(table.coalesce(1), path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_warc(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    name = "<urn:page:{}>".format
    later = {1: 4, 2: 3}
    want = {}
    for i, _, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[name(i)] = ("revisit" if i in later else "response", name(later[i]) if i in later else None, len(data), digest)
    assert found == want


def test_url_rules(spark):
    urls = [None, "x", "http://a.NET/x", "http://example.net/en/?a", "http://bexample.com/de/x#u", "http://org/fr/", "https://b.example.com/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in urlrules.judge_urls(pages, ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")).collect()}
    assert got == {
        0: ("", "", None), 1: ("", "", None), 2: ("a.net", "/x", "net/"), 3: ("example.net", "/en/", "example.net/en/"),
        4: ("bexample.com", "/de/x", None), 5: ("org", "/fr/", "org/fr/"), 6: ("b.example.com", "/de/1", "example.com/de/"),
    }


def test_mined_rules_find_the_telling_tokens(spark):
    rows = [(["path:casino", f"host:h{i % 3}"], "block") for i in range(30)] + [(["path:news", f"host:h{i % 3}"], "allow") for i in range(30)]
    rules = urlrules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, label string")).collect()
    assert {(tuple(r.rule_tokens), r.rule_label) for r in rules} == {(("path:casino",), "block"), (("path:news",), "allow")}


def mined_by_hand(labelled: list[tuple[set, str]], url: set, support: float = 0.005, confidence: float = 0.9) -> str:
    """The label of the surest rule among all combinations of a URL's tokens."""
    best = (0, 0), "allow"
    for size in range(1, len(url) + 1):
        for tokens in combinations(sorted(url), size):
            labels = [label for held, label in labelled if held.issuperset(tokens)]
            for label in set(labels):
                n = labels.count(label)
                if n >= support * len(labelled) and n >= confidence * len(labels):
                    best = max(best, ((n / len(labels), n), label))
    return best[1]


def test_mined_verdicts_equal_all_combinations(spark):
    draw = np.random.default_rng(6)
    words = ["casino", "shop", "news", "page", "item", "win"]
    rows = []
    for i in range(160):
        path = [w for w in words if draw.random() < 0.45]
        bad = "casino" in path or {"shop", "win"} <= set(path)
        host = draw.choice(["open.org", "open.org", "a.net" if bad else "example.net"])
        rows.append((i, f"https://{host}/{'en/' if host == 'example.net' else ''}{'/'.join(path)}"))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    judged = urlrules.judge_urls(pages, ("net/",), ("example.net/en/",)).withColumn("tokens", urlrules.url_tokens(F.col("url"))).collect()
    labelled = [({*r.tokens}, r.verdict) for r in judged if r.rule]
    mined = {r.page_id: r.verdict for r in judged if not r.rule}
    assert mined == {r.page_id: mined_by_hand(labelled, {*r.tokens}) for r in judged if not r.rule}
    assert {*mined.values()} == {"allow", "block"}


def test_a_long_url_in_a_small_table_is_mined_in_time(spark):
    # Made-up addresses; every combination of forty words would be a rule.
    words = "/".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    pages = [(1, f"https://a.net/{words}"), (2, "https://example.net/en/x"), (3, f"https://open.org/{words}"), (4, "https://open.org/y")]
    judged = urlrules.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), ("net/",), ("example.net/en/",))
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_toxicity_on_held_out_texts(spark):
    draw = np.random.default_rng(4)
    words = ["".join(draw.choice(list("abcdefghij"), 5)) for _ in range(200)]
    rows = []
    for i in range(400):
        text = list(draw.choice(words, 40))
        if i % 4 == 0:
            text[draw.integers(40)] = "nastyword"
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(docs.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.with_scores(docs.where("doc_id >= 300"), model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert len({r.score for r in toxicity.with_scores(odd, model).collect()}) == 1
    assert toxicity.train(docs.limit(0)).intercept == -40


def test_records_after_a_page_without_id_are_read(spark):
    pages = [(1, "a", "first"), (None, "b", "second"), (3, "c", "third")]
    path = f"{run_folder(spark, 'test')}/warc_null"
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    found = sorted(r.record_id.strip("<>") for r in warc.read_warc(spark, path).collect())
    assert found == ["urn:page:1", "urn:page:3", "urn:page:none"]
