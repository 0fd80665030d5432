"""Jobs that write: landing tables, the view, refreshes, archives, exports."""

from __future__ import annotations

import uuid

import pytest

from chatledger.operators import  summary


def test_summary_sql_reads_catalog_tables(spark, odd_dir):
    # The view text is plain Spark SQL over any two named relations.
    assert "GROUP BY orderId" in summary.summary_sql("m", "o")
