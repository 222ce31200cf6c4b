"""Corpora of token ids in compressed binary blocks.

A corpus is a Parquet table with one row for each block of ids.  The blocks of
all documents, in order of their ids, make one long sequence; a document may
begin, end or go on anywhere in a block.

| column | meaning |
| --- | --- |
| part, at | the file's place in the order, and how many ids lie before the block in it |
| n_ids, checksum | number of ids in the block and their CRC-32 |
| number | the place in the file of the first document that has ids in the block |
| docs, lengths | the documents with ids in the block, and how many ids of each |
| payload | the ids, range-coded (see ``range_coder``) |

Spark's file commit keeps the table whole when tasks fail or run twice, and a
reader that needs no ids leaves the payload unread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagegraph.llm.range_coder import (
    BLOCK_IDS,
    checksum,
    decode_blocks,
    encode_blocks,
    joined_checksum,
)
from pagegraph.llm.tables import slices
from pagegraph.llm.vocabularies import byte_level_ids, vocabulary_path
from pagegraph.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
BLOCKS_AT_ONCE = 2048
SCHEMA = (
    "part int, at bigint, n_ids int, checksum bigint, number bigint, "
    "docs array<{doc}>, lengths array<int>, payload binary"
)


class _Blocks:
    """Cuts the ids of documents that arrive in order into coded blocks."""

    def __init__(self, names: list[str], doc_type: pa.DataType) -> None:
        self.names, self.doc_type = names, doc_type
        self.ids = np.zeros(0, np.int64)
        self.docs: list = []
        self.lengths = np.zeros(0, np.int64)
        self.at = self.number = 0

    def add(self, docs: list, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.docs += docs

    def take(self, part: int, last: bool = False) -> Iterator[pa.RecordBatch]:
        """Code full blocks; the last one of a file may be shorter."""
        most = BLOCKS_AT_ONCE * BLOCK_IDS
        while len(self.ids) >= most or (last and len(self.ids)):
            yield self._coded(part, self.ids[:most])

    def _coded(self, part: int, ids: np.ndarray) -> pa.RecordBatch:
        starts = np.arange(0, len(ids), BLOCK_IDS)
        blocks = np.split(ids, starts[1:])
        ends = np.cumsum(self.lengths)
        begins = ends - self.lengths
        stops = np.minimum(starts + BLOCK_IDS, len(ids))
        first = np.searchsorted(ends, starts, "right")
        after = np.searchsorted(begins, stops, "left")
        lengths = [
            (np.minimum(ends[a:b], stop) - np.maximum(begins[a:b], start)).astype(np.int32)
            for a, b, start, stop in zip(first, after, starts, stops, strict=True)
        ]
        docs = [self.docs[a:b] for a, b in zip(first, after, strict=True)]
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(starts), part, np.int32)),
                pa.array(self.at + starts),
                pa.array((stops - starts).astype(np.int32)),
                pa.array([checksum(b) for b in blocks], pa.int64()),
                pa.array(self.number + first),
                pa.array(docs, pa.list_(self.doc_type)),
                pa.array(lengths, pa.list_(pa.int32())),
                pa.array(encode_blocks(blocks), pa.binary()),
            ],
            self.names,
        )
        done = int(np.searchsorted(ends, len(ids), "right"))
        self.at, self.number, self.ids = self.at + len(ids), self.number + done, self.ids[len(ids) :]
        self.docs, self.lengths = self.docs[done:], self.lengths[done:].copy()
        if len(self.lengths):
            self.lengths[0] = ends[done] - len(ids)
        return batch


def write_token_files(
    docs: DataFrame,
    path: str,
    id_column: str,
    text_column: str,
    vocabulary: str | None = None,
    end_id: int = END_ID,
) -> None:
    """Encode every text and write the ids to a new corpus at ``path``.

    Documents are written in order of their ids, null first; rows with equal ids
    are documents of their own, ordered by text.  Each one ends with ``end_id``,
    so a null or empty text has just that.  ``vocabulary`` is the path of a
    tokenizer file.
    """
    with open(vocabulary or vocabulary_path(VOCABULARY), encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = (
        docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
        .repartitionByRange("doc")
        .sortWithinPartitions("doc", "text")
        .withColumn("part", F.spark_partition_id())
    )
    schema = SCHEMA.format(doc=docs.schema[id_column].dataType.simpleString())
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_ids(sent.value)
        blocks = part = None
        for batch in batches:
            for piece in slices([batch], "text"):
                blocks = blocks or _Blocks(names, piece.schema.field("doc").type)
                part = piece.column("part")[0].as_py()
                ids, lengths = encoder.encode([t or "" for t in piece.column("text").to_pylist()])
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                blocks.add(piece.column("doc").to_pylist(), ids, lengths + 1)
                yield from blocks.take(part)
        if blocks:
            yield from blocks.take(part, last=True)

    ordered.mapInArrow(run, schema).write.parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches of blocks with their ids; a block that does not match its checksum is an error."""
    for batch in batches:
        for at in range(0, len(batch), BLOCKS_AT_ONCE):
            part = batch.slice(at, BLOCKS_AT_ONCE)
            found = decode_blocks(part.column("payload").to_pylist(), part.column("n_ids").to_pylist())
            for ids, expected in zip(found, part.column("checksum").to_pylist(), strict=True):
                if checksum(ids) != expected:
                    raise ValueError("a block of token ids is damaged: its checksum differs")
            yield part, found


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of ids in all files before theirs."""
    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    return blocks.join(F.broadcast(files), "part")  # one row for each file


def read_token_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The ids of a corpus by document and block: ``doc``, ``start``, ``token_ids``.

    ``start`` counts the ids before the piece in the whole corpus.  A document
    has a piece in each block that it touches.
    """
    blocks = _with_starts(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _decoded(batches):
            lengths = part.column("lengths").to_pylist()
            starts = np.add(part.column("start").to_numpy(), part.column("at").to_numpy())
            pieces = [p for ids, n in zip(found, lengths, strict=True) for p in np.split(ids, np.cumsum(n)[:-1])]
            begins = [s + np.cumsum([0, *n[:-1]]) for s, n in zip(starts, lengths, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("docs").flatten(),
                    pa.array(np.concatenate(begins)),
                    pa.array([p.astype(np.int32) for p in pieces], pa.list_(pa.int32())),
                ],
                ["doc", "start", "token_ids"],
            )

    doc = blocks.schema["docs"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"doc {doc}, start bigint, token_ids array<int>")


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a corpus lies and the checksum of its ids.

    Columns: ``doc``, ``start``, ``n_tokens`` and ``ids_crc32``.  Each block
    gives a checksum for its piece of a document; only these numbers are
    shuffled and joined, so a document of any length needs little memory.
    """
    blocks = _with_starts(spark, path)
    doc = blocks.schema["docs"].dataType.elementType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _decoded(batches):
            rows = []
            columns = [part.column(c).to_pylist() for c in ("part", "number", "start", "at", "lengths")]
            for ids, file, number, start, at, lengths in zip(found, *columns, strict=True):
                ends = np.cumsum(lengths).tolist()
                for i, (end, n) in enumerate(zip(ends, lengths, strict=True)):
                    rows.append((file, number + i, start + at + end - n, n, checksum(ids[end - n : end])))
            yield pa.RecordBatch.from_arrays(
                [part.column("docs").flatten(), *(pa.array(c, pa.int64()) for c in zip(*rows, strict=True))],
                ["doc", "part", "number", "start", "n", "crc"],
            )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for found in batch.column("pieces").to_pylist():
                crc = found[0]["crc"]
                for piece in found[1:]:
                    crc = joined_checksum(crc, piece["crc"], piece["n"])
                sums.append(crc)
            columns = [batch.column(c) for c in ("doc", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sums, pa.int64())], ["doc", "start", "n_tokens", "ids_crc32"]
            )

    return (
        blocks.mapInArrow(pieces, f"doc {doc}, part bigint, number bigint, start bigint, n bigint, crc bigint")
        .groupBy("part", "number")
        .agg(
            F.first("doc").alias("doc"),
            F.min("start").alias("start"),
            F.sum("n").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("start", "n", "crc"))).alias("pieces"),
        )
        .mapInArrow(joined, f"doc {doc}, start bigint, n_tokens bigint, ids_crc32 bigint")
    )


def token_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids, read them back, and tell where each one lies."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, "doc_id", "text")
    return document_checksums(spark, path).withColumnRenamed("doc", "doc_id")
