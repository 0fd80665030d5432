"""Mixing sources to target weights by capped water-filling.

Each source is to supply words in proportion to its weight, but no more than
``max_epochs`` times what it has. Sources above that cap are clamped to it and
the excess is shared among the others by weight, until none is above. A source
then takes every document as often as its target allows in whole, and for the
remaining fraction it walks its documents in a seeded random order until the
words suffice; the document at which they do supplies only its first words.

Defined cases: null is a source of its own; a null or empty text has no words
and is never taken; rows that repeat a document are each taken alike; with no
words at all, every target is 0; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.staging import staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_SEPARATORS = " \t\n\v\f\r"
MAX_EPOCHS = 3
# A source's documents are dealt over this many ranges of the random order, so
# that no task has to order a whole source.
ORDER_RANGES = 1024

ADDED = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with the target words of each.

    The level is the words a weight of 1 gets. Each step clamps what the level
    lifts above its cap and raises the level for the rest; only sums travel.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) > cap
        sums = sources.agg(
            F.sum(F.when(above, cap).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight").cast("double"))).alias("open"),
            F.count_if(above).alias("clamped"),
        ).first()
        if not sums["open"] or sums["clamped"] == clamped:
            break
        clamped = sums["clamped"]
        level = max(level, (total - sums["fixed"]) / sums["open"])
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def _cut_points(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the place in the random order at which its fraction is full.

    ``last_place`` is the place of the document that fills it and
    ``last_words`` the words taken from that document.
    """
    ranges = sizes.groupBy("source", "order_range").agg(F.sum("size").alias("range_words"))
    along = Window.partitionBy("source").orderBy("order_range")
    ranges = ranges.withColumn("before", F.sum("range_words").over(along) - F.col("range_words"))
    wanted = targets.select(F.col("source").alias("of"), "fraction_words").where("fraction_words > 0")
    full = ranges.join(wanted, F.col("source").eqNullSafe(F.col("of"))).where(
        (F.col("before") < F.col("fraction_words")) & (F.col("before") + F.col("range_words") >= F.col("fraction_words"))
    ).select("of", F.col("order_range").alias("in_range"), "before", "fraction_words")
    inside = (
        sizes.join(full, F.col("source").eqNullSafe(F.col("of")) & (F.col("order_range") == F.col("in_range")))
        .groupBy("of", "place", "before", "fraction_words")
        .agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        .withColumn("start", F.col("before") + F.sum("words").over(Window.partitionBy("of").orderBy("place")) - F.col("words"))
    )
    return inside.where(
        (F.col("start") < F.col("fraction_words")) & (F.col("start") + F.col("words") >= F.col("fraction_words"))
    ).select(
        "of",
        F.col("place").alias("last_place"),
        F.floor((F.col("fraction_words") - F.col("start")) / F.col("rows")).alias("last_words"),
    )


def mix(docs: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = 0,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with size, source_size, target and taken (words the mix takes).

    ``weights`` holds a positive ``weight`` for each ``source``. The same rows,
    weights and seed always give the same mix. Columns of ``docs`` named like
    an added one are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ADDED])
    place = F.xxhash64(F.lit(seed), F.col(doc_id))
    sizes = staged(
        docs.select(
            F.col(source).alias("source"),
            place.alias("place"),
            # Equal slices of the signed 64-bit range, in order.
            F.floor((place / F.lit(2.0**64) + 0.5) * ORDER_RANGES).alias("order_range"),
            word_count(F.col(text)).alias("size"),
        ),
        "sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = float(sizes.agg(F.sum("size")).first()[0] or 0)
    weighed = weights.select(F.col("source").alias("of"), "weight")
    totals = staged(totals.join(weighed, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "sources")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = water_fill(totals, total, max_epochs).withColumn("whole", whole).withColumn(
        "fraction_words", F.floor(F.col("target") - F.col("whole") * F.col("source_size"))
    )
    cuts = _cut_points(sizes, targets)
    plan = staged(
        targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("__source"), "source_size", "target", "whole", "last_place", "last_words"
        ),
        "plan",
    )
    part = F.when(place < F.col("last_place"), F.col("size")).when(
        place == F.col("last_place"), F.least("size", "last_words")
    )
    return (
        docs.withColumn("size", word_count(F.col(text)))
        .join(plan, F.col(source).eqNullSafe(F.col("__source")))
        .withColumn("taken", (F.col("whole") * F.col("size") + F.coalesce(part, F.lit(0))).cast("bigint"))
        .drop("__source", "whole", "last_place", "last_words")
    )


def repeated(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: each document once per whole repetition, then its first words."""
    copies = F.ceil(F.col("taken") / F.greatest(F.col("size"), F.lit(1)))
    rest = F.col("taken") - (F.col("__copy") - 1) * F.col("size")
    body = F.ltrim(F.col(text), F.lit(WORD_SEPARATORS))
    after = F.get(F.split(body, r"[\x20\x09-\x0D]+", (rest + 1).cast("int")), rest.cast("int"))
    first_words = F.rtrim(F.substring(body, F.lit(1), F.length(body) - F.length(after)), F.lit(WORD_SEPARATORS))
    return (
        mixed.where("taken > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
        .withColumn(text, F.when(rest >= F.col("size"), F.col(text)).otherwise(first_words))
        .drop("__copy", *ADDED)
    )


def cyclic_weights(docs: DataFrame, cycle: tuple[int, ...], source: str = "source") -> DataFrame:
    """A weight for each source, repeating ``cycle`` over the sources in code-point order, null last."""
    names = docs.select(F.col(source).alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return names.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), ((rank - 1) % len(cycle) + 1).cast("int")))
