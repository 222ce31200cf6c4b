"""Bounded samples of labelled documents and models trained on them in one task."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.operators.joins import broadcast_if_small

ROWS_PER_CLASS = 4000
LONGEST_TEXT = 50_000


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    number = F.crc32(F.col(id_column).cast("string")) % parts
    return F.coalesce(number == part, F.lit(False))


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    rows_per_class: int = ROWS_PER_CLASS,
) -> tuple[DataFrame, float]:
    """Texts with labels 0 and 1, about ``rows_per_class`` of each, and the prior.

    Ids are drawn by their hash, at a rate that follows from the number of
    labels, so the sample is the same in every run and does not grow with the
    corpus.  Ids with contradictory labels and texts of more than
    ``LONGEST_TEXT`` characters are left out of training.  The prior is the
    logarithm of how many times likelier label 1 is in the labels than in the
    sample.
    """
    clear = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
        .groupBy(F.col(id_column).alias("doc"))
        .agg(F.min(label_column).alias("label"), F.max(label_column).alias("high"))
        .where("label = high")
    )
    counts = {row["label"]: row["count"] for row in clear.groupBy("label").count().collect()}
    rates = {label: min(1.0, rows_per_class / counts.get(label, 1)) for label in (0, 1)}
    drawn = F.pmod(F.xxhash64("doc"), F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(F.col("label") == 1, rates[1]).otherwise(rates[0])
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    # About as many ids as the sample has rows: only texts of the sample are moved.
    ids = broadcast_if_small(clear.where(drawn < rate).select("doc", "label"))
    sample = (
        texts.join(ids, "doc")
        .where(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_TEXT)
        .select("text", F.col("label").cast("int"))
    )
    return sample, float(np.log(rates[0] / rates[1]))


def trained(sample: DataFrame, fit: Callable[..., dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Run ``fit(texts, labels)`` over the whole sample in one task.

    Only the model, a few named arrays, comes back to the caller.  ``fit`` must
    also accept a sample without rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int32())]))
        table = table.sort_by([("text", "ascending")])  # the order of arrival can differ
        out = io.BytesIO()
        np.savez_compressed(out, **fit(table["text"].combine_chunks(), table["label"].to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], ["model"])

    model = sample.repartition(1).mapInArrow(run, "model binary").first()
    if model is None:  # no task runs for an empty sample
        return fit(pa.array([], pa.string()), np.zeros(0, np.int32))
    with np.load(io.BytesIO(bytes(model["model"]))) as arrays:
        return dict(arrays)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
