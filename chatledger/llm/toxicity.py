"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the character n-grams it contains, whatever their
number. Each is scaled by its naive Bayes log-count ratio, the log of how much
more often toxic than harmless texts contain it, and logistic regression
weighs the scaled features. Only the n-grams that tell the classes apart best
are used, so what common n-grams add by chance does not grow with a text's
length.

The classifier is fitted on a bounded random sample of the labelled rows
(``SAMPLE_ROWS``); every text is then scored in whole, in parallel.

Defined cases: a null or empty text has no features and gets the score of the
intercept alone; rows with a null label are not learned from; if the examples
are all of one kind, or none, every score is that kind's share (0 if none);
repeated rows are scored alike; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.staging import extended, prepare_session, staged
from chatledger.llm.textbytes import Texts, byte_hashes, text_slices

SAMPLE_ROWS = 20_000
GRAM_BYTES = (4, 5, 6)
BUCKETS = 1 << 20
FEATURES = 1200
SMOOTHING = 1.0
PENALTY = 1.0
STEPS = 400

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def grams(texts: Texts, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, n-gram bucket) pairs of a slice, of the ``wanted`` buckets only if given."""
    sums = byte_hashes(_FOLD[texts.data])
    found = []
    for size in GRAM_BYTES:
        at = np.arange(max(0, len(texts.data) - size + 1))
        bucket = (sums.ranges(at, at + size) % np.uint64(BUCKETS)).astype(np.int64)
        if wanted is not None:
            at = np.flatnonzero(wanted[bucket])
            bucket = bucket[at]
        doc = np.searchsorted(texts.offsets, at, "right") - 1
        inside = at + size <= texts.offsets[doc + 1]
        found.append(doc[inside] * BUCKETS + bucket[inside])
    pairs = np.sort(np.concatenate(found))
    pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])] if len(pairs) else pairs
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass(frozen=True)
class Classifier:
    """Intercept and the weight of each n-gram bucket (log-count ratio times coefficient)."""

    intercept: float
    weights: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        doc, bucket = grams(texts, self.weights != 0)
        total = self.intercept + np.bincount(doc, self.weights[bucket], minlength=texts.count)
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Ridge logistic regression on sparse 0/1 features times ``scale``, by accelerated gradient steps."""
    n, width = len(labels), len(scale)
    values = scale[columns]
    # The largest curvature: power iteration on the Gram matrix of the features.
    probe = np.ones(width)
    for _ in range(12):
        probe = np.bincount(columns, values * np.bincount(rows, values * probe[columns], minlength=n)[rows], minlength=width)
        curvature = np.linalg.norm(probe)
        probe = probe / max(curvature, 1e-12)
    step = 1 / (0.25 * (curvature + n) + PENALTY)
    weights, ahead = np.zeros(width + 1), np.zeros(width + 1)
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    weights[-1] = ahead[-1] = np.log(share / (1 - share))
    for k in range(STEPS):
        margin = ahead[-1] + np.bincount(rows, values * ahead[columns], minlength=n)
        error = 1 / (1 + np.exp(-margin)) - labels
        slope = np.append(np.bincount(columns, values * error[rows], minlength=width) + PENALTY * ahead[:-1], error.sum())
        moved = ahead - step * slope
        ahead = moved + k / (k + 3) * (moved - weights)
        weights = moved
    return float(weights[-1]), weights[:-1] * scale


def train(labelled: DataFrame, text: str = "text", label: str = "label") -> Classifier:
    """Fit on ``labelled`` rows, which must be a bounded sample."""
    prepare_session(labelled.sparkSession)
    sample = staged(
        labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")), "labelled"
    )
    sizes = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    total, toxic = int(sizes[0]), int(sizes[1])
    if toxic in (0, total):
        share = toxic / total if total else 0.0
        return Classifier(40.0 if share else -40.0, np.zeros(BUCKETS))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for texts in text_slices(batch.column(0)):
                doc, bucket = grams(texts)
                kind = labels[texts.first + doc]
                for i in (0, 1):
                    counts[i] += np.bincount(bucket[kind == i], minlength=BUCKETS)
        seen = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, counts[:, seen])], ["bucket", "harmless", "toxic"])

    ratio = F.log((F.col("toxic") + SMOOTHING) / (toxic + SMOOTHING)) - F.log((F.col("harmless") + SMOOTHING) / (total - toxic + SMOOTHING))
    best = (
        sample.mapInArrow(counted, "bucket long, harmless long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))
        .withColumn("ratio", ratio)
        .orderBy(F.desc(F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("harmless") * toxic / total)), "bucket")
        .limit(FEATURES)
        .select("bucket", "ratio")
        .toPandas()
        .sort_values("bucket")
    )
    chosen = best["bucket"].to_numpy()
    wanted = np.zeros(BUCKETS, bool)
    wanted[chosen] = True

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                doc, bucket = grams(texts, wanted)
                column = np.searchsorted(chosen, bucket).astype(np.int16)
                cuts = np.searchsorted(doc, np.arange(texts.count + 1))
                held = [column[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held, pa.binary()), batch.column(1).slice(texts.first, texts.count)], ["features", "label"]
                )

    examples = sample.mapInArrow(features, "features binary, label int").toPandas()
    held = [np.frombuffer(x, np.int16) for x in examples["features"]]
    rows = np.repeat(np.arange(len(held)), [len(x) for x in held])
    intercept, fitted = fit_logistic(rows, np.concatenate(held).astype(np.int64), best["ratio"].to_numpy(), examples["label"].to_numpy(float))
    weights = np.zeros(BUCKETS)
    weights[chosen] = fitted
    return Classifier(intercept, weights)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, doc_id: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("labelled_id"), F.col(label).alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
    )
    # Bounded by ``rows``, two numbers each.
    return docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("labelled_id")).select("text", "label")


def with_scores(docs: DataFrame, classifier: Classifier, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each text, from 0 to 1."""
    prepare_session(docs.sparkSession)
    docs = docs.drop(score)
    kept = list(docs.columns)
    place = kept.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(texts) for texts in text_slices(batch.column(place))]
            if parts:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(parts))], [*kept, score])

    return docs.mapInArrow(run, extended(docs.schema, {score: "double"}))
