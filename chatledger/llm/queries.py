"""The training-data jobs over a folder of tables, as functions of (spark, folder).

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names, which
must exist on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.llm import (
    bpe, bytespans, infill, jaccard, mixing, packing, quality, recompression, topk, toxicity, urlrules, warc, whitening,
)
from chatledger.session import run_folder, table_path

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"

SOURCE_WEIGHTS = (5, 2, 1)
NEIGHBOURS = 20
TOXIC_SCORE = 0.3
HELD_OUT_PART = 2

BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The given columns of a table of the folder."""
    return spark.read.parquet(table_path(folder, table)).select(*columns)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products for every 20th embedding."""
    vectors = read(spark, folder, "embeddings", "vec_id", "embedding")
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of all sources."""
    docs = read(spark, folder, "documents", "doc_id", "source", "text")
    return mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).drop("text")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC and list the records read back."""
    path = f"{run_folder(spark, 'llm')}/warc"
    warc.write_warc(read(spark, folder, "pages", "page_id", "url", "html"), path)
    page = lambda field: F.regexp_extract(field, rf"{warc.ID_PREFIX}(-?\d+)", 1).try_cast("long")
    return warc.read_warc(spark, path).select(
        page(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, tokenizer fit and the verdict for every document."""
    docs = read(spark, folder, "documents", "doc_id", "lang", "text")
    return quality.judged(docs, tokenizer_file(PIECE_VOCABULARY)).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urlrules.judge_urls(read(spark, folder, "pages", "page_id", "url"), BLOCKED_URLS, ALLOWED_URLS).drop("url")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT_PART
    docs = read(spark, folder, "documents", "doc_id", "text")
    labels = read(spark, folder, "labels", "doc_id", "toxic").where(~held_out)
    classifier = toxicity.train(toxicity.labelled_sample(docs, labels, "toxic"))
    return toxicity.with_scores(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    pieces = packing.pack(read(spark, folder, "documents", "doc_id", "text"), tokenizer_file(BYTE_LEVEL_VOCABULARY))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 words and more that an earlier document has."""
    cleaned = recompression.remove_repeats(read(spark, folder, "documents", "doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their 4-word shingles."""
    return jaccard.similar_groups(read(spark, folder, "documents", "doc_id", "text"), words=4, percent=85)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of 400 bytes that stands more than once."""
    cleaned = bytespans.remove_repeated_bytes(read(spark, folder, "documents", "doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every document in three for fill-in-the-middle training, with digests of the example and of the text put back."""
    examples = infill.to_infill(read(spark, folder, "documents", "doc_id", "text"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding."""
    whitened = whitening.whiten(read(spark, folder, "embeddings", "vec_id", "embedding"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again, with digests of the ids and of the text."""
    vocabulary = tokenizer_file(WORD_VOCABULARY)
    ids = bpe.encode(read(spark, folder, "documents", "doc_id", "text"), vocabulary)
    return bpe.decode(ids, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
