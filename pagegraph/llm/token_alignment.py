"""Which tokens of two vocabularies cover the same bytes of a text.

Both vocabularies cut a text into tokens.  Merging the ends of both token rows
shows which tokens overlap and where both end at once.  The merge runs over many
texts together and is divided into pieces of equal work.
"""

from __future__ import annotations

import ctypes
import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagegraph.llm.tables import slices, stored
from pagegraph.llm.vocabularies import SPACE, PieceIds, byte_level_ids, vocabulary_path

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
PIECE_STEPS = 256
TEXT_AT_ONCE = 1 << 20
LINKS_AT_ONCE = 1 << 18
FREQUENT_PAIRS = 1 << 20  # sent to every task: at most 24 MB
PAIR = 1 << 20  # a pair of ids a, b is the number a * PAIR + b

ALIGNED = (
    "doc {doc}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "a_ids array<int>, b_ids array<int>, pairs array<bigint>, counts array<bigint>"
)


class Tokens(NamedTuple):
    """The bytes of every token of a vocabulary and how many they are."""

    texts: list[bytes]
    lengths: np.ndarray


class Overlaps(NamedTuple):
    """Overlapping tokens ``a`` and ``b`` in order, and every token's group."""

    a: np.ndarray
    b: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray


def _tokens(texts: list[bytes]) -> Tokens:
    return Tokens(texts, np.array([len(t) for t in texts]))


@lru_cache(maxsize=2)
def _byte_level_tokens(vocabulary: str) -> Tokens:
    """Byte-level entries hold one sign for each byte; bytes without a visible sign
    of their own have those from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
    entries = json.loads(vocabulary)["model"]["vocab"]
    texts = [b""] * (max(entries.values()) + 1)
    for entry, token in entries.items():
        texts[token] = bytes(byte_of[c] for c in entry) if set(entry) <= byte_of.keys() else entry.encode()
    return _tokens(texts)


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> tuple[PieceIds, Tokens]:
    encoder = PieceIds(model)
    processor = encoder.processor
    texts = [
        bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
        else processor.id_to_piece(i).replace(SPACE, " ").encode()
        for i in range(processor.get_piece_size())
    ]
    return encoder, _tokens(texts)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> Overlaps:
    """Merge two rows of token ends (ascending, the last one equal).

    The merged order is divided into pieces of ``PIECE_STEPS`` ends.  A binary
    search along each piece's diagonal finds how many ends of either row lie
    before it; all pieces are then merged side by side.  A group ends where both
    rows have an end; counting these over the pieces in order joins groups that
    reach from one piece into the next.
    """
    n_a, n_b = len(a_ends), len(b_ends)
    total = n_a + n_b
    after = np.iinfo(np.int64).max
    a, b = np.append(a_ends, after), np.append(b_ends, after)
    diagonal = np.arange(0, total, PIECE_STEPS)
    low, high = np.maximum(0, diagonal - n_b), np.minimum(diagonal, n_a)
    while (low < high).any():
        middle = (low + high) >> 1
        further = (a[middle] <= b[diagonal - middle - 1]) & (low < high)
        low, high = np.where(further, middle + 1, low), np.where(further, high, np.minimum(middle, high))
    at_a, at_b = low, diagonal - low
    places_a = np.empty((PIECE_STEPS, len(diagonal)), np.int32)
    takes_a = np.empty((PIECE_STEPS, len(diagonal)), bool)
    for step in range(PIECE_STEPS):
        places_a[step] = at_a
        take = np.less_equal(a.take(at_a, mode="clip"), b.take(at_b, mode="clip"), out=takes_a[step])
        at_a = at_a + take
        at_b = at_b + ~take
    i = places_a.T.reshape(-1)[:total].astype(np.int64)
    take = takes_a.T.reshape(-1)[:total]
    j = np.arange(total) - i
    # After a common end, b's token is still to be passed but has nothing left.
    passed = b[j] == np.append(0, a_ends)[i]
    common = take & (a[i] == b[j])
    group = np.cumsum(common) - common
    linked = ~passed & (i < n_a)
    return Overlaps(i[linked], j[linked], group[take], (group - passed)[~take])


def _groups_as_text(a_ids: np.ndarray, b_ids: np.ndarray, found: Overlaps, last: np.ndarray) -> tuple:
    """All groups as ``a1,a2|b1;...`` in bytes, and where each group's text ends.

    ``last`` says which groups are the last of their text; no sign follows them.
    """
    n = len(last)
    in_a, in_b = np.bincount(found.a_groups, minlength=n), np.bincount(found.b_groups, minlength=n)
    through_a, through_b = np.cumsum(in_a), np.cumsum(in_b)
    ids = np.empty(len(a_ids) + len(b_ids), np.int64)
    ids[np.arange(len(a_ids)) + (through_b - in_b)[found.a_groups]] = a_ids
    ids[np.arange(len(b_ids)) + through_a[found.b_groups]] = b_ids
    signs = np.full(len(ids), ord(","), np.uint8)
    signs[through_a + through_b - in_b - 1] = ord("|")
    ends = through_a + through_b
    signs[ends - 1] = np.where(last, 0, ord(";"))
    digits = max(1, len(str(int(ids.max(initial=0)))))
    tens = 10 ** np.arange(digits - 1, -1, -1)
    signs_of = np.zeros((len(ids), digits + 1), np.uint8)
    for k, ten in enumerate(tens):
        signs_of[:, k] = np.where((ids >= ten) | (ten == 1), ids // ten % 10 + ord("0"), 0)
    signs_of[:, digits] = signs
    used = signs_of > 0
    text_ends = np.append(0, np.cumsum(used.sum(axis=1)))
    return signs_of[used].tobytes(), text_ends[ends]


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values.astype(kind.to_pandas_dtype())))


def _parts(ids: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    return np.split(ids, np.cumsum(sizes)[:-1])


def _joined(tokens: Tokens, ids: np.ndarray) -> bytes:
    return b"".join(map(tokens.texts.__getitem__, ids.tolist()))


def _ends(lengths: Tokens, ids: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths.lengths[ids])


def aligned(
    docs: DataFrame, id_column: str, text_column: str, byte_level: str | None = None, pieces: str | None = None
) -> DataFrame:
    """Every text's tokens in both vocabularies and the digest of their groups.

    The text with a space before it is cut by a byte-level vocabulary (a, a
    tokenizer file) and by sentence pieces (b, a model file); special tokens are
    plain text.  Columns: ``doc``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256``, ``a_ids``, ``b_ids``.  Null and empty texts, and texts that
    one of the vocabularies does not give back byte for byte, have no tokens and
    the digest ''.  ``pairs`` and ``counts`` hold how often ids are linked, for
    some rows together in one of them.
    """
    with open(byte_level or vocabulary_path(BYTE_LEVEL), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(pieces or vocabulary_path(PIECES), "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast((vocabulary, file.read()))
    schema = ALIGNED.format(doc=docs.schema[id_column].dataType.simpleString())
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = sent.value
        encoder, a_tokens = byte_level_ids(vocabulary), _byte_level_tokens(vocabulary)
        piece_encoder, b_tokens = _pieces(model)
        for batch in slices(batches, "text", TEXT_AT_ONCE):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            a_ids, n_a = encoder.encode([" " + t for t in texts])
            b_ids, n_b = piece_encoder.encode(texts)
            good = np.array([
                text != "" and _joined(a_tokens, a) == (whole := b" " + text.encode()) and _joined(b_tokens, b) == whole
                for text, a, b in zip(texts, _parts(a_ids, n_a), _parts(b_ids, n_b), strict=True)
            ])
            a_ids, b_ids = a_ids[np.repeat(good, n_a)], b_ids[np.repeat(good, n_b)]
            n_a, n_b = np.where(good, n_a, 0), np.where(good, n_b, 0)
            found = overlaps(_ends(a_tokens, a_ids), _ends(b_tokens, b_ids))
            # Groups and links of a text end with its last token.
            ends_a = np.cumsum(n_a)
            groups = np.append(0, found.a_groups + 1)[ends_a]
            links = np.searchsorted(found.a, ends_a)
            last = np.zeros(int(groups[-1]), bool)
            last[groups[good] - 1] = True
            text, group_ends = _groups_as_text(a_ids, b_ids, found, last)
            text_ends = np.append(0, group_ends)[groups]
            digests = [
                hashlib.sha256(text[start:end]).hexdigest() if g else ""
                for start, end, g in zip(np.append(0, text_ends[:-1]), text_ends, good, strict=True)
            ]
            pairs, counts = np.unique(a_ids[found.a] * PAIR + b_ids[found.b], return_counts=True)
            once = np.zeros(len(batch), np.int64)
            once[0] = len(pairs)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array(n_a),
                    pa.array(n_b),
                    pa.array(np.diff(groups, prepend=0)),
                    pa.array(np.diff(links, prepend=0)),
                    pa.array(digests, pa.string()),
                    _lists(a_ids, n_a, pa.int32()),
                    _lists(b_ids, n_b, pa.int32()),
                    _lists(pairs, once, pa.int64()),
                    _lists(counts, once, pa.int64()),
                ],
                names,
            )

    return docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).mapInArrow(run, schema)


def pair_counts(texts: DataFrame) -> DataFrame:
    """How often the tokens of each pair of ids are linked in all ``aligned`` texts.

    Columns: ``pair``, ``a``, ``b``, ``count`` and ``best``, whether no other a is
    linked with b more often.
    """
    counts = (
        texts.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
        .groupBy(F.col("p.pairs").alias("pair"))
        .agg(F.sum("p.counts").alias("count"))
    )
    b = (F.col("pair") % PAIR).cast("int")
    return counts.select(
        "pair", F.floor(F.col("pair") / PAIR).cast("int").alias("a"), b.alias("b"), "count",
        (F.col("count") == F.max("count").over(Window.partitionBy(b))).alias("best"),
    )


def _frequent(counts: DataFrame) -> tuple[np.ndarray, ...]:
    """The pairs above a count that at most ``FREQUENT_PAIRS`` of them reach."""
    sizes = counts.groupBy(F.floor(F.log2("count")).cast("int").alias("power")).count().collect()
    least, total = 64, 0
    for power, n in sorted(sizes, reverse=True):
        total += n
        if total > FREQUENT_PAIRS:
            break
        least = power
    found = counts.where(F.floor(F.log2("count")) >= least).select("pair", "count", "best").toArrow()
    pairs = found["pair"].to_numpy()
    order = np.argsort(pairs)
    return pairs[order], found["count"].to_numpy()[order], found["best"].to_numpy(zero_copy_only=False)[order]


def _free_encoders() -> None:
    """Free what encoding left in a worker that Spark uses again for another stage.

    The C library keeps freed memory for later use unless told to give it back.
    """
    for made in (byte_level_ids, _pieces, _byte_level_tokens):
        made.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def _link_sums(texts: DataFrame, counts: DataFrame, lengths: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """For each row the links that are best, and the counts of all links: ``row``, ``n_best``, ``count_sum``.

    Frequent pairs are looked up where the texts are.  The few links of rare
    pairs meet their counts in a join.
    """
    sent = texts.sparkSession.sparkContext.broadcast((_frequent(counts), lengths))
    names = ["row", "pair", "n", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _free_encoders()
        (pairs, count_of, best), (a_lengths, b_lengths) = sent.value
        pairs = np.append(pairs, np.iinfo(np.int64).max)
        count_of, best = np.append(count_of, 0), np.append(best, False)
        for batch in _of_few_links(batches):
            a_ids, b_ids = (batch.column(c).flatten().to_numpy() for c in ("a_ids", "b_ids"))
            found = overlaps(np.cumsum(a_lengths[a_ids]), np.cumsum(b_lengths[b_ids]))
            rows = np.repeat(np.arange(len(batch)), batch.column("n_links").to_numpy())
            linked = a_ids[found.a].astype(np.int64) * PAIR + b_ids[found.b]
            at = np.searchsorted(pairs, linked)
            known = pairs[at] == linked
            sums = np.zeros(len(batch), np.int64)
            np.add.at(sums, rows[known], count_of[at[known]])
            n_best = np.bincount(rows[known], best[at[known]], len(batch)).astype(np.int64)
            keys = batch.column("row").to_numpy()
            rare = pa.table({"row": keys[rows[~known]], "pair": linked[~known]})
            rare = rare.group_by(["row", "pair"]).aggregate([([], "count_all")])
            none = np.zeros(len(rare), np.int64)
            columns = [
                np.append(keys, rare["row"].to_numpy()),
                np.append(np.full(len(batch), -1), rare["pair"].to_numpy()),
                np.append(np.zeros(len(batch), np.int64), rare["count_all"].to_numpy()),
                np.append(n_best, none),
                np.append(sums, none),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    looked_up = stored(
        texts.where("n_links > 0").select("row", "n_links", "a_ids", "b_ids")
        .mapInArrow(run, ", ".join(f"{name} bigint" for name in names)),
        "link-sums",
    )
    rare = (
        looked_up.where("pair >= 0").select("row", "pair", "n").join(counts, "pair")
        .select("row", (F.col("n") * F.col("best").cast("int")).alias("n_best"), (F.col("n") * F.col("count")).alias("count_sum"))
    )
    both = looked_up.where("pair < 0").select("row", "n_best", "count_sum").unionByName(rare)
    return both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _of_few_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(batch.column("n_links").to_numpy())
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + LINKS_AT_ONCE, "right")))
            yield batch.slice(at, to - at)
            at = to


def token_links(
    docs: DataFrame, id_column: str, text_column: str, byte_level: str | None = None, pieces: str | None = None
) -> DataFrame:
    """How well the tokens of two vocabularies correspond in each text.

    Returns one row for each input row: the id, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256`` (see ``aligned``), ``n_best``, the links whose
    pair of ids is the most frequent one of its b id in all texts, and
    ``count_sum``, how often the pairs of all links are linked in all texts.
    """
    texts = stored(
        aligned(docs, id_column, text_column, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()),
        "aligned",
    )
    counts = stored(pair_counts(texts), "pair-counts")
    with open(byte_level or vocabulary_path(BYTE_LEVEL), encoding="utf-8") as file:
        a_lengths = _byte_level_tokens(file.read()).lengths
    with open(pieces or vocabulary_path(PIECES), "rb") as file:
        b_lengths = _pieces(file.read())[1].lengths
    sums = _link_sums(texts, counts, (a_lengths, b_lengths))
    zero = F.lit(0).cast("bigint")
    return texts.join(sums, "row", "left").select(
        F.col("doc").alias(id_column), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
    )


def document_token_links(spark: SparkSession, root: str) -> DataFrame:
    """The correspondence of both vocabularies' tokens in every document."""
    return token_links(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", "text")
