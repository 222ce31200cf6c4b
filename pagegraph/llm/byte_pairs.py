"""Byte-level BPE with a perfect hash for whole pieces and a heap for the rest."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.llm.tables import slices

# How the vocabulary's authors split a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 200_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line) in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    if [rank for rank, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"ranks in {path} are not 0, 1, 2, ...")
    return [token for _, token in tokens]


class PerfectHash:
    """A minimal perfect hash from keys to their positions in a list.

    Keys that share no bit with another key of a level are placed there; the
    others go on to the next level.  A key's slot is the number of set bits
    before its own.
    """

    def __init__(self, keys: list[bytes], bits_per_key: float = 2.0) -> None:
        self.keys = keys
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.slots = np.empty(len(keys), np.int64)
        open_keys, placed = np.arange(len(keys)), 0
        while len(open_keys):
            seed = len(self.levels)
            size = max(64, int(len(open_keys) * bits_per_key))
            at = np.array([xxhash.xxh3_64_intdigest(keys[k], seed) % size for k in open_keys])
            counts = np.bincount(at, minlength=size)
            bits = counts == 1
            ranks = placed + np.cumsum(bits) - bits
            alone = bits[at]
            self.slots[ranks[at[alone]]] = open_keys[alone]
            self.levels.append((size, bits, ranks))
            open_keys, placed = open_keys[~alone], placed + int(bits.sum())

    def find(self, key: bytes) -> int | None:
        """The position of ``key`` in the list, or None if it is not there."""
        for seed, (size, bits, ranks) in enumerate(self.levels):
            at = xxhash.xxh3_64_intdigest(key, seed) % size
            if bits[at]:
                position = int(self.slots[ranks[at]])
                return position if self.keys[position] == key else None
        return None


class BytePairs:
    """Encode and decode with the tokens of one vocabulary, in rank order."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.whole = PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece of text."""
        found = self.whole.find(piece)
        return [found] if found is not None else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        """Join the pair of lowest rank, leftmost first, until no pair is a token.

        Parts are linked by the positions of their neighbours.  An entry of
        the heap is out of date if its parts no longer reach as far as it says.
        """
        n = len(piece)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0: joined
        before = list(range(-1, n - 1))
        ranks, heap = self.ranks, []

        def offer(start: int) -> None:
            middle = end[start]
            if middle < n:
                rank = ranks.get(piece[start : end[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, end[middle]))

        for start in range(n - 1):
            offer(start)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = end[start]
            if middle == 0 or middle >= n or middle >= stop or end[middle] != stop:
                continue
            end[start], end[middle] = stop, 0
            if stop < n:
                before[stop] = start
            offer(start)
            if before[start] >= 0:
                offer(before[start])
        out, start = [], 0
        while start < n:
            out.append(ranks[piece[start : end[start]]])
            start = end[start]
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


class PieceIds(dict):
    """The ids of pieces seen lately; others are encoded when asked for."""

    def __init__(self, pairs: BytePairs) -> None:
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self.pairs.encode_piece(piece.encode())
        if len(piece) < 64:
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _encoder(tokens: tuple[bytes, ...]) -> tuple[BytePairs, PieceIds]:
    pairs = BytePairs(list(tokens))
    return pairs, PieceIds(pairs)


def encode(text: str, pieces: PieceIds) -> list[int]:
    """The ids of a whole text, each piece encoded by itself."""
    ids: list[int] = []
    for piece in map(pieces.__getitem__, regex.findall(PIECES, text)):
        ids += piece
    return ids


def _vocabulary(spark: SparkSession, path: str):
    """The vocabulary as a broadcast value; rank files have a few hundred kilobytes."""
    return spark.sparkContext.broadcast(tuple(read_ranks(path)))


def encoded(
    docs: DataFrame,
    text_column: str,
    ranks: str | None = None,
    ids_column: str = "token_ids",
    check_column: str | None = None,
) -> DataFrame:
    """``docs`` with the token ids of each text (array of int); null counts as empty.

    ``ranks`` is the path of the rank file; by default the multilingual one
    in the folder that TOKENIZER_DIR names.  Special tokens are plain text.
    With ``check_column``, a boolean of that name says whether the ids decode
    to the text again.  Input columns with the names of new ones are replaced.
    """
    tokens = _vocabulary(docs.sparkSession, ranks or default_ranks())
    new = {ids_column: "array<int>"} | ({check_column: "boolean"} if check_column else {})
    docs = docs.drop(*new)
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pieces = _encoder(tokens.value)
        for batch in slices(batches, at):
            texts = [value.as_py() or "" for value in batch.column(at)]
            ids = [encode(text, pieces) for text in texts]
            made = [pa.array(ids, pa.list_(pa.int32()))]
            if check_column:
                made.append(
                    pa.array([pairs.decode(i) == t.encode() for i, t in zip(ids, texts, strict=True)])
                )
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *new])

    nulls = [F.lit(None).cast(kind).alias(name) for name, kind in new.items()]
    return docs.mapInArrow(run, docs.select("*", *nulls).schema)


def decoded(
    docs: DataFrame, ids_column: str, ranks: str | None = None, text_column: str = "text"
) -> DataFrame:
    """``docs`` with the text that each array of ids stands for; null counts as none.

    Ids that break off inside a character leave a replacement character.
    """
    tokens = _vocabulary(docs.sparkSession, ranks or default_ranks())
    docs = docs.drop(text_column)
    at = docs.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, _ = _encoder(tokens.value)
        for batch in batches:
            texts = [
                pairs.decode(ids.as_py() or []).decode("utf-8", "replace") for ids in batch.column(at)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_column]
            )

    return docs.mapInArrow(run, docs.select("*", F.lit("").alias(text_column)).schema)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def round_trip_digests(docs: DataFrame, id_column: str, text_column: str, ranks: str) -> DataFrame:
    """Encode every text, decode its ids and return digests of both.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded bytes).  Ids and texts
    stay inside the task that made them.
    """
    tokens = _vocabulary(docs.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pieces = _encoder(tokens.value)
        decimals = [str(i) for i in range(len(pairs.tokens))]
        for batch in slices(batches, 1):
            counts, ids_digests, text_digests = [], [], []
            for value in batch.column(1):
                ids = encode(value.as_py() or "", pieces)
                counts.append(len(ids))
                joined = ",".join(map(decimals.__getitem__, ids))
                ids_digests.append(hashlib.sha256(joined.encode()).hexdigest())
                text_digests.append(hashlib.sha256(pairs.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(F.col(id_column), F.col(text_column))
        .mapInArrow(
            run, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        )
        .withColumnRenamed("id", id_column)
    )


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return round_trip_digests(documents, "doc_id", "text", default_ranks())
