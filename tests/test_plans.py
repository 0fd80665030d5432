"""Plan shape of the core jobs: single scans, a single parse, no Python rows."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from chatledger.operators import summary
from chatledger.plans import batch
from chatledger.sources.tables import read_messages, read_orders
from tests.compare import assert_same_rows, spark_rows


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_summary_scans_each_table_once(spark, tiny_dir):
    text = plan_text(batch.conversation_summary(spark, tiny_dir))
    assert text.count("chat_messages.parquet") == 1
    assert text.count("order_cities.parquet") == 1


@pytest.mark.parametrize("name", ["combined_conversation_summary", "route_messages"])
def test_feed_is_parsed_once(spark, tiny_dir, name):
    text = plan_text(getattr(batch, name)(spark, tiny_dir))
    assert text.count("feed_lines.parquet") == 1
    assert text.count("from_json") == 1


def test_summary_prunes_columns(spark, tiny_dir):
    text = plan_text(batch.conversation_summary(spark, tiny_dir))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert any("courierId" not in s and "messageSentTime" in s for s in schemas)


def test_summary_ignores_row_order_and_partitioning(spark, odd_dir):
    m, o = read_messages(spark, odd_dir), read_orders(spark, odd_dir)
    base = spark_rows(summary.summarize(m, o))
    shuffled = summary.summarize(
        m.orderBy(F.rand(3)).repartition(13), o.orderBy(F.rand(5)).repartition(3)
    )
    assert_same_rows(spark_rows(shuffled), base, "reordered input")
