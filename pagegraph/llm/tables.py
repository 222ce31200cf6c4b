"""Stored intermediate tables, Arrow batches of bounded size and row picking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.session import scratch_path

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 15


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    Later steps may read the result several times, and a lost executor costs
    no more than reading the files again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(
    batches: Iterator[pa.RecordBatch], text: int | str, most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds a few megabytes of text or one row."""
    for batch in batches:
        column = batch.column(text).cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :]
        at = 0
        while at < len(batch):
            to = int(np.searchsorted(offsets[: len(batch) + 1], offsets[at] + most_bytes, "right"))
            to = min(max(to - 1, at + 1), at + SLICE_ROWS, len(batch))
            yield batch.slice(at, to - at)
            at = to


def row_key(id_column: str, text_column: str) -> Column:
    """A hash of a row's id and text, to find the row again in its table."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def pick_rows(docs: DataFrame, copies: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of ``docs`` named by ``copies``, each as often as it says.

    ``copies`` has the columns ``row_key`` and ``copies``, one line for each
    key.  Rows that agree in id and text are one document: one of them is
    taken.  The merge join leaves its rows sorted by key, so removing such
    repeats needs no further exchange.
    """
    columns = docs.columns
    own = [f"c{i}" for i in range(len(columns))]
    keyed = docs.withColumn("row_key", row_key(id_column, text_column)).toDF(*own, "row_key")
    found = (
        keyed.join(copies.where("copies > 0").hint("merge"), "row_key")
        .dropDuplicates(["row_key"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    )
    return found.select(*[F.col(a).alias(b) for a, b in zip(own, columns, strict=True)])
