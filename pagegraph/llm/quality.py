"""Text quality by logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.llm.tables import slices
from pagegraph.llm.training import held_out, sigmoid, trained, training_sample
from pagegraph.llm.words import BASE, BYTE, CASED, PRINTED, mix, text_bytes, word_hashes

BUCKETS = 1 << 18
EPOCHS = 3
# Learning rate, its offset and the two penalties of the FTRL updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1

IS_SMALL = ((BYTE >= 97) & (BYTE <= 122)) | (BYTE >= 128)
IS_ALPHANUMERIC = IS_SMALL | ((BYTE >= 65) & (BYTE <= 90)) | ((BYTE >= 48) & (BYTE <= 57))


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of each text's n-grams, scaled to length 1 per text.

    N-grams are single words and pairs.  Each is taken twice: as written, and
    by form, where a word stands for its last sign, whether it has small
    letters, and whether it repeats the word before.  Forms carry over to
    words that no training text has.
    """
    words = word_hashes(texts, PRINTED, CASED)
    data, _ = text_bytes(texts)
    n = len(words.hashes)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    small = np.concatenate([[0], np.cumsum(IS_SMALL[data])])
    has_small = small[words.ends] > small[words.starts]
    last = data[words.ends - 1].astype(np.int64)
    last[IS_ALPHANUMERIC[last]] = 0
    same = np.zeros(n, bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    forms = mix((last * 4 + has_small * 2 + same).astype(np.uint64))
    pair = words.rows[1:] == words.rows[:-1]
    parts = []
    for kind, units in enumerate((words.hashes, forms)):
        parts.append(mix(units + np.uint64(2 * kind + 1)))
        parts.append(mix(units[:-1] * np.uint64(BASE) + units[1:] + np.uint64(2 * kind))[pair])
    rows = np.concatenate([words.rows, words.rows[1:][pair]] * 2)
    keys = np.sort(rows * BUCKETS + (np.concatenate(parts) % np.uint64(BUCKETS)).astype(np.int64))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(first, len(keys)))
    rows, buckets = keys[first] // BUCKETS, keys[first] % BUCKETS
    values = np.sqrt(counts)
    length = np.sqrt(np.bincount(rows, values**2, minlength=len(texts)))
    return rows, buckets, values / length[rows]


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that follow from the sums the updates keep."""
    shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
    return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)


def fit(texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Follow the regularised leader, one text at a time, over a few epochs."""
    rows, buckets, values = ngram_features(texts)
    begin = np.searchsorted(rows, np.arange(len(texts) + 1))
    # The last place is the intercept.
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for row in order.permutation(len(texts)):
            at = np.append(buckets[begin[row] : begin[row + 1]], BUCKETS)
            x = np.append(values[begin[row] : begin[row + 1]], 1.0)
            w = _weights(z[at], n[at])
            gradient = (sigmoid(w @ x) - labels[row]) * x
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += gradient**2
    return {"weights": _weights(z, n).astype(np.float32)}


def scored(
    docs: DataFrame, text_column: str, model: dict[str, np.ndarray], prior: float = 0.0
) -> DataFrame:
    """``docs`` with ``score``: how likely each text is to have label 1.

    Whole texts are scored; null counts as empty.  A column of that name is
    replaced.  The model has one number per bucket, whatever the corpus.
    """
    docs = docs.drop("score")
    weights = docs.sparkSession.sparkContext.broadcast(model["weights"])
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = weights.value
        for batch in slices(batches, at):
            rows, buckets, values = ngram_features(batch.column(at))
            sums = np.bincount(rows, w[buckets] * values, minlength=len(batch))
            score = sigmoid(sums + w[BUCKETS] + prior)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score)], [*batch.schema.names, "score"]
            )

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("score")).schema)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, from labels of three quarters of the ids."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out("doc_id", 4, 2))
    sample, prior = training_sample(documents, labels, "doc_id", "text", "quality")
    return scored(documents, "text", trained(sample, fit), prior).select(
        "doc_id",
        held_out("doc_id", 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
