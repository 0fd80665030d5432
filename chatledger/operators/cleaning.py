"""A canonical form of chat messages: uniform text, sender and recipient in place, no repeats.

Cleaning clean messages changes nothing, so the job can run again on its own
output, or on a mix of old clean rows and new raw ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.schema import ABSENT_TEXT, MESSAGE_COLUMNS

CLEAN_COLUMNS = ["sender_role", *MESSAGE_COLUMNS]

# Any Unicode white space, no-break spaces included.
SPACE = r"\p{IsWhite_Space}"


def meaningful(text: Column) -> Column:
    """``text`` without outer white space; null if nothing is left or it only says that the value is absent."""
    stripped = F.regexp_replace(text, rf"\A{SPACE}+|{SPACE}+\z", "")
    return F.when((stripped != "") & (F.upper(stripped) != ABSENT_TEXT), stripped)


def standardize_messages(messages: DataFrame) -> DataFrame:
    """Clean messages, one of each, with the sender's role.

    Senders are in lower case and stages in upper case with underscores. A
    message whose sender and recipient ids are those of the order's other side
    has them exchanged.
    """
    sender, stage = F.lower(meaningful(F.col("senderAppType"))), F.upper(meaningful(F.col("orderStage")))
    clean = messages.withColumns({"senderAppType": sender, "orderStage": F.regexp_replace(stage, f"{SPACE}+", "_")})
    courier, customer = (F.contains("senderAppType", F.lit(side)) for side in ("courier", "customer"))
    clean = clean.withColumn("sender_role", F.when(courier & ~customer, "Courier").when(customer & ~courier, "Customer"))

    def written_by(sender_id: str, other_id: str) -> Column:
        return (F.col("fromId") == F.col(sender_id)) & (F.col("toId") == F.col(other_id))

    swapped = F.when(F.col("sender_role") == "Courier", written_by("customerId", "courierId")).when(
        F.col("sender_role") == "Customer", written_by("courierId", "customerId")
    )
    swapped = F.coalesce(swapped, F.lit(False))
    return (
        clean.withColumns(
            {
                "fromId": F.when(swapped, F.col("toId")).otherwise(F.col("fromId")),
                "toId": F.when(swapped, F.col("fromId")).otherwise(F.col("toId")),
            }
        )
        .select(*CLEAN_COLUMNS)
        .distinct()
    )
