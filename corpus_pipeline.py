"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and works
on all documents the step before it kept; all but the last return the columns
of the ``documents`` table. ``run`` applies them, storing each step's result as
Parquet, so a lost executor or a failed step does not repeat earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.llm import jaccard, mixing, packing, quality, queries, recompression
from chatledger.llm.staging import staged
from chatledger.session import table_path


# Holds a document's own columns while an operator adds columns that may have the same names.
OWN = "_own"


def _apart(docs: DataFrame) -> DataFrame:
    """What operators read, with all columns but the text put away."""
    own = F.struct(*[c for c in docs.columns if c != "text"]).alias(OWN)
    return docs.select("doc_id", "lang", "source", "text", own)


def _put_back(result: DataFrame, docs: DataFrame, text: F.Column | None = None) -> DataFrame:
    """The columns of ``docs`` for the rows of ``result``, with a new text and its length if given."""
    own = {c: F.col("text") if c == "text" else F.col(f"{OWN}.`{c}`") for c in docs.columns}
    changed = {} if text is None else {"text": text, "n_chars": F.coalesce(F.length(text), own.get("n_chars", F.lit(None)))}
    return result.select(*[changed.get(c, own[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = quality.judged(_apart(docs), queries.tokenizer_file(queries.PIECE_VOCABULARY))
    return _put_back(judged.where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    groups = jaccard.similar_groups(docs.select("doc_id", "text"))
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left without words go."""
    cut = recompression.remove_repeats(_apart(docs)).where("n_removed = 0 or n_removed < n_words")
    return _put_back(cut, docs, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out each source's documents to its share of the mix."""
    mixed = mixing.mix(_apart(docs), mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS))
    return _put_back(mixing.repeated(mixed), docs, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the mix into sequences of equal length, similar documents side by side."""
    return packing.pack(docs, queries.tokenizer_file(queries.BYTE_LEVEL_VOCABULARY))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
