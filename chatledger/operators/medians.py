"""Exact medians of many groups, found by counting instead of collecting.

Equal values are counted together, the counts are summed up in order of value,
and the median is where the sum passes half. A large group is summed in chunks
(see :mod:`chatledger.operators.sequence`), so no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.operators.sequence import ChunkedSequence


def group_medians(rows: DataFrame, groups: list[str], value: str, weight: str, chunk_rows: int = 1_000_000) -> DataFrame:
    """Per group: ``n``, the exact ``median`` and the ``greatest`` of ``value``.

    Each row stands for ``weight`` equal values. Null groups are groups too. The
    median of an even number is the mean of the two middle values.
    """
    counted = rows.groupBy(F.struct(*groups).alias("group"), F.col(value).alias("value")).agg(F.sum(weight).alias("times"))
    totals = counted.groupBy("group").agg(F.sum("times").alias("n"), F.max("value").alias("greatest"))
    order = ChunkedSequence(counted, "group", [F.col("value")], chunk_rows)
    summed = order.running_sum(order.df, "times", "upto").join(totals, "group")

    def nth(k):
        return F.min(F.when(F.col("upto") >= k, F.col("value")))

    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor((F.col("n") + 2) / 2)
    return (
        summed.groupBy("group", "n", "greatest")
        .agg(((nth(lower) + nth(upper)) / 2).cast("double").alias("median"))
        .select("group.*", "n", "median", "greatest")
    )
