"""Open conversations, reply service levels and stage stays per city, against plain Python versions.

A small ``chunk_rows`` splits the busy orders and cities, so that what crosses
from one chunk to the next is tested as well.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from chatledger.operators import load, summary
from chatledger.operators.medians import group_medians
from chatledger.sources.tables import read_messages, read_orders
from tests.compare import assert_same_rows, spark_rows

SECOND = dt.timedelta(seconds=1)
CHUNKS = [1_000_000, 40]


def cities_of(orders) -> dict[int, set]:
    cities = defaultdict(set)
    for r in orders.collect():
        cities[r.orderId].add(r.cityCode)
    return cities


def role(sender: str | None) -> str | None:
    sides = [side for side in ("Courier", "Customer") if side in (sender or "")]
    return sides[0] if len(sides) == 1 else None


def expected_peaks(rows) -> list[tuple]:
    open_in, best = defaultdict(list), {}
    for city, start, end in rows:
        if start is not None:
            open_in[city].append((start, end))
    for city, spans in open_in.items():
        for at, _ in sorted(spans):
            count = sum(start <= at <= end for start, end in spans)
            if count > best.get((city, at.date()), (0,))[0]:
                best[city, at.date()] = count, at
    return [(*key, *value) for key, value in best.items()]


@pytest.mark.parametrize("chunk_rows", CHUNKS)
def test_peak_of_open_conversations(spark, odd_dir, chunk_rows):
    summaries = summary.summarize(read_messages(spark, odd_dir), read_orders(spark, odd_dir))
    spans = [(r.city_code, r.conversation_started_at, r.last_message_time) for r in summaries.collect()]
    got = spark_rows(load.peak_open_conversations(summaries, chunk_rows))
    assert_same_rows(got, expected_peaks(spans), "peak_open_conversations")


@pytest.mark.parametrize("chunk_rows", [1_000_000, 3])
def test_peak_with_equal_instants_and_open_nights(spark, chunk_rows):
    # Made-up conversations of a null and a named city.
    t = lambda day, hour: dt.datetime(2024, 5, day, hour)
    spans = [
        (None, t(1, 22), t(3, 1)), (None, t(1, 23), t(2, 9)), (None, t(2, 9), t(2, 9)), (None, t(2, 10), t(2, 11)),
        (None, t(2, 11), t(2, 12)), (None, None, None), ("VIE", t(2, 9), t(2, 9)), ("VIE", t(2, 9), t(2, 9)), ("VIE", t(3, 9), t(3, 10)),
    ]
    summaries = spark.createDataFrame(spans, "city_code string, conversation_started_at timestamp, last_message_time timestamp")
    got = {(r.city_code, r.start_date.day): (r.peak_open, r.peak_at.hour) for r in load.peak_open_conversations(summaries, chunk_rows).collect()}
    assert got == {(None, 1): (2, 23), (None, 2): (3, 9), ("VIE", 2): (2, 9), ("VIE", 3): (1, 9)}


def test_median_of_a_group_with_most_rows(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") < 2600, "big").otherwise(F.concat(F.lit("g"), F.col("id") % 7)).alias("name"),
        F.pmod(F.xxhash64("id"), F.lit(900)).alias("value"),
        F.lit(2).alias("weight"),
    )
    values = defaultdict(Counter)
    for r in rows.collect():
        values[r.name][r.value] += r.weight
    want = [(k, v.total(), float(median(v.elements())), max(v)) for k, v in values.items()]
    assert_same_rows(spark_rows(group_medians(rows, ["name"], "value", "weight", chunk_rows=50)), want, "medians")
