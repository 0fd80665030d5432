"""Sketches, samples, components and ranking against brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatledger.operators import graph, reports, sketches, summary
from chatledger.sources.tables import read_messages, read_orders


@pytest.fixture(scope="module")
def messages_py(odd_dir):
    return pq.read_table(f"{odd_dir}/chat_messages.parquet").to_pylist()


def test_heavy_hitters_bounds(spark, odd_dir, messages_py):
    n = len(messages_py)
    exact = Counter(r["orderId"] for r in messages_py)
    got = {r.orderId: r.estimated_messages for r in sketches.heavy_hitter_orders(read_messages(spark, odd_dir)).collect()}
    for order, f in exact.items():
        if f >= 0.01 * n:
            assert order in got
        if f < 0.009 * n:
            assert order not in got
    for order, est in got.items():
        assert exact[order] - 0.001 * n <= est <= exact[order] + 0.001 * n


def test_heavy_hitters_many_partitions(spark, odd_dir, messages_py):
    # Summaries merged from many partitions keep the same error bound.
    n = len(messages_py)
    exact = Counter(r["orderId"] for r in messages_py)
    many = read_messages(spark, odd_dir).repartition(37)
    got = {r.orderId: r.estimated_messages for r in sketches.heavy_hitter_orders(many, support=0.002, error=0.0005).collect()}
    for order, f in exact.items():
        if f >= 0.002 * n:
            assert order in got and f - 0.0005 * n <= got[order] <= f


def test_daily_active_customers_within_ten_percent(spark, odd_dir):
    m, o = read_messages(spark, odd_dir), read_orders(spark, odd_dir)
    approx = {(r.city_code, r.message_date): r.customers for r in sketches.approx_daily_active_customers(m, o).collect()}
    writers = (
        m.where(F.col("senderAppType").contains("Customer") & F.col("messageSentTime").isNotNull())
        .join(o.select("orderId", "cityCode").distinct(), "orderId")
        .groupBy("cityCode", F.to_date("messageSentTime").alias("d"))
        .agg(F.count_distinct("customerId").alias("n"))
    )
    exact = {(r.cityCode, r.d): r.n for r in writers.collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert approx[k] >= 1 and abs(approx[k] - n) <= 0.1 * n


def test_sample_keeps_whole_conversations(spark, odd_dir, messages_py):
    m = read_messages(spark, odd_dir)
    sample = sketches.sample_conversations(m, 0.05, seed=3)
    chosen = {r.orderId for r in sample.select("orderId").distinct().collect()}
    per_order = Counter(r["orderId"] for r in messages_py)
    assert sample.count() == sum(per_order[o] for o in chosen)
    n, rate = len(per_order), 0.05
    assert abs(len(chosen) - n * rate) <= 4 * math.sqrt(n * rate * (1 - rate)) + 1
    again = {r.orderId for r in sketches.sample_conversations(m.repartition(7), 0.05, seed=3).select("orderId").distinct().collect()}
    assert again == chosen


def test_delay_quantiles_rank_bounds(spark, odd_dir):
    s = summary.summarize(read_messages(spark, odd_dir), read_orders(spark, odd_dir))
    delays = defaultdict(list)
    for r in s.where(F.col("first_responsetime_delay_seconds").isNotNull()).collect():
        delays[r.city_code].append(r.first_responsetime_delay_seconds)
    for r in reports.response_delay_quantiles(s).collect():
        values = sorted(delays[r.city_code])
        n = len(values)
        assert r.answered == n
        for q, v in ((0.5, r.p50_delay_seconds), (0.9, r.p90_delay_seconds), (0.99, r.p99_delay_seconds)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(lo <= k <= hi for k in ranks), (r.city_code, q, v)


def test_components_match_union_find(spark, odd_dir, messages_py):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in messages_py:
        a, b = r["fromId"], r["toId"]
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {x: (min(ms), len(ms)) for ms in members.values() for x in ms}
    got = {r.person_id: (r.component_id, r.component_size) for r in graph.person_graph_components(read_messages(spark, odd_dir)).collect()}
    assert got == want
