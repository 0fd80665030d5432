"""How many conversations are open at once: a sweep over their starts and ends.

Every conversation gives two events, +1 where it starts and -1 where it ends.
Sorted by time, the running sum of the events is the number open at that
moment. Equal instants start before they end, because both ends are part of a
conversation. The sweep runs per city; a busy city is split into chunks of time
that hand their count on (see :mod:`chatledger.operators.sequence`), so no task
has to hold it whole, and conversations open over midnight need no special case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.operators.sequence import ChunkedSequence

DEFAULT_CHUNK_ROWS = 1_000_000


def peak_open_conversations(summaries: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The most conversations open at once, per city and UTC day, and the first time it was reached.

    ``summaries`` has city_code, conversation_started_at and last_message_time.
    Only moments at which a conversation starts are looked at: the count can't
    peak anywhere else. A null city is a group of its own.
    """
    spans = summaries.where(F.col("conversation_started_at").isNotNull())
    # A struct is never null, so that joins on the key also find the null city.
    city = F.struct("city_code").alias("city")
    # Events of one instant are alike, so a few partial counts per task stand for them all.
    starts = spans.groupBy(city, F.col("conversation_started_at").alias("at")).agg(F.count("*").alias("change"))
    ends = spans.groupBy(city, F.col("last_message_time").alias("at")).agg((-F.count("*")).alias("change"))
    events = starts.withColumn("closes", F.lit(False)).unionByName(ends.withColumn("closes", F.lit(True)))

    sweep = ChunkedSequence(events, "city", [F.col("at"), F.col("closes")], chunk_rows)
    counted = sweep.running_sum(sweep.df, "change", "open_now").where("not closes")
    return (
        counted.groupBy("city", F.to_date("at").alias("start_date"))
        .agg(F.max("open_now").alias("peak_open"), F.min_by("at", F.struct(-F.col("open_now"), "at")).alias("peak_at"))
        .select("city.city_code", "start_date", "peak_open", "peak_at")
    )
