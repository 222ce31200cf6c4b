"""Near-duplicate texts by MinHash sketches, banding and verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagegraph.llm.components import components
from pagegraph.llm.probminhash import sketch
from pagegraph.llm.tables import pick_rows, row_key, slices, stored
from pagegraph.llm.words import BASE, mix, shingles, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 28
BAND_REGISTERS = 7
WORTHWHILE = 0.03  # share of the open groups that a pass with new leaders has to join
SPLIT_ROWS = 256
ROUNDING = 1e-6

SKETCH_SCHEMA = (
    "row_key bigint, doc {id}, text_key bigint, bands array<bigint>, shingles binary"
)


def _distinct_shingles(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each row's distinct shingles as 48-bit hashes, and their rows."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    return keys & np.uint64(2**48 - 1), (keys >> np.uint64(48)).astype(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        n = len(batch)
        words = word_hashes(batch.column("text"))
        hashes, rows = _distinct_shingles(*shingles(words, SHINGLE_WORDS, n))
        # Equal weights: registers agree as often as the sets of shingles do.
        registers = sketch(hashes, rows, np.ones(len(hashes)), n, BANDS * BAND_REGISTERS)
        registers = registers.reshape(n, BANDS, BAND_REGISTERS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
        for k in range(BAND_REGISTERS):
            bands = mix(bands * np.uint64(BASE) + registers[:, :, k])
        # Equal word sequences get equal keys, whatever lies between the words.
        ends = np.searchsorted(words.rows, np.arange(n + 1))
        place = np.arange(len(words.hashes)) - ends[words.rows]
        sums = np.zeros(len(words.hashes) + 1, np.uint64)
        np.cumsum(mix(words.hashes + mix(place.astype(np.uint64))), out=sums[1:])
        text_key = mix(sums[ends[1:]] - sums[ends[:-1]])
        sets = hashes.astype(np.uint32)
        begin = np.searchsorted(rows, np.arange(n + 1))
        has_words = np.diff(begin) > 0
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row_key"),
                batch.column("doc"),
                pa.array(text_key.view(np.int64)),
                pa.array(
                    [b if h else [] for b, h in zip(bands.view(np.int64), has_words, strict=True)],
                    pa.list_(pa.int64()),
                ),
                pa.array([sets[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]),
            ],
            ["row_key", "doc", "text_key", "bands", "shingles"],
        )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle sets reach the similarity."""
    for batch in batches:
        keep = []
        for one, two in zip(batch.column("one"), batch.column("two"), strict=True):
            x = np.frombuffer(one.as_buffer(), np.uint32)
            y = np.frombuffer(two.as_buffer(), np.uint32)
            both = len(np.intersect1d(x, y))
            keep.append(both >= SIMILARITY * (len(x) + len(y) - both))
        yield batch.select(["a", "b", "group_a", "group_b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (leader a, member b) that are similar enough.

    The members' sets move to their leaders.  A leader's set meets them in
    the last join only, so it is never shuffled once for each member.
    """
    one = sets.select(F.col("text_key").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("text_key").alias("b"), F.col("shingles").alias("two"))
    return (
        pairs.join(two.hint("merge"), "b")
        .join(one.hint("merge"), "a")
        .select("a", "b", "group_a", "group_b", "one", "two")
        .mapInArrow(_similar, "a bigint, b bigint, group_a bigint, group_b bigint")
    )


def near_duplicates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Group documents whose texts are near copies of each other.

    Two texts are linked if the Jaccard similarity of their sets of five-word
    shingles is at least 0.8; groups are the connected components of these
    links.  Words are runs of letters and digits, A-Z counted as a-z; a text
    with fewer than five words has one shingle of them all.

    Candidates are texts that agree in all registers of at least one band of
    their sketches.  Within a band's bucket, members are compared with a
    leader instead of with each other.  The leader then leaves the bucket, as
    all its links there are known.  Buckets that still hold several groups get
    new leaders, twice as many in each pass, as long as a pass joins 3% of
    the groups.  So large groups are joined by few comparisons, and members that
    are like hardly any other don't meet leader after leader.  The members that
    are left then meet all others that can still be similar enough, see
    ``_rest_pairs``, so no candidate pair stays open.

    Returns one row for each input row: the id, ``row_key`` (see
    ``tables.row_key``), ``group_id`` (the group's smallest id), ``group_size``
    and ``kept``.  The row with the smallest id of a group is kept, one row
    where several share it.  Null and empty texts, and others without words,
    count as copies of each other.  Null ids come last.
    """
    rows = docs.select(
        row_key(id_column, text_column).alias("row_key"),
        F.col(id_column).alias("doc"),
        F.col(text_column).alias("text"),
    )
    schema = SKETCH_SCHEMA.format(id=rows.schema["doc"].dataType.simpleString())
    sketched = stored(rows.mapInArrow(_sketches, schema), "sketches")
    open_buckets = stored(
        _unsettled(
            sketched.select(
                F.explode("bands").alias("bucket"), "text_key", F.col("text_key").alias("group")
            )
        ).distinct(),
        "buckets",
    )
    members = open_buckets.select(F.col("text_key").alias("member")).distinct()
    # Dealt by text once and kept, so that no pass moves the sets again.  Where
    # few texts have candidates, Spark drops the others before that shuffle.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = (
        sketched.select("text_key", "shingles")
        .join(members, F.col("text_key") == F.col("member"), "left_semi")
        .repartition(partitions, "text_key")
        .dropDuplicates(["text_key"])
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    merges, leaders = [], 1
    n_groups = open_buckets.select("group").distinct().count()
    while n_groups:
        led = _with_leaders(open_buckets, leaders, seed=len(merges))
        found = stored(_verified(_leader_pairs(led), sets), "near-links")
        merged = components(found.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
        merges.append(merged)
        open_buckets = stored(
            _unsettled(
                _without_leaders(led)
                .join(merged, F.col("group") == F.col("node"), "left")
                .select("bucket", "text_key", F.coalesce("component", "group").alias("group"))
            ),
            "buckets",
        )
        if found.select("group_b").distinct().count() < WORTHWHILE * n_groups:
            found = stored(_verified(_rest_pairs(open_buckets, sets), sets), "near-links")
            merges.append(
                components(found.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
            )
            break
        n_groups = open_buckets.select("group").distinct().count()
        leaders *= 2
    sets.unpersist()
    return _with_groups(sketched, _all_groups(merges), id_column)


def _unsettled(buckets: DataFrame) -> DataFrame:
    """The buckets whose members are not all in one group."""
    several = (
        buckets.groupBy("bucket")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"))
        .where("low <> high")
        .select("bucket")
    )
    return buckets.join(several, "bucket", "left_semi")


def _with_leaders(buckets: DataFrame, leaders: int, seed: int) -> DataFrame:
    """Add each bucket's leaders to its members.

    Leaders have the smallest hashes, so buckets with common members tend to
    have the same ones.
    """
    chosen = [
        F.min(F.struct(F.xxhash64("text_key", F.lit(f"{seed}-{k}")), "text_key", "group"))
        for k in range(leaders)
    ]
    led = buckets.groupBy("bucket").agg(F.array_distinct(F.array(*chosen)).alias("leaders"))
    return buckets.join(led, "bucket")


def _leader_pairs(led: DataFrame) -> DataFrame:
    """Pairs of a bucket's leaders with its members outside the leader's group.

    Two leaders of a bucket meet once, not once for each of them.
    """
    leads = F.array_contains("leaders.text_key", F.col("text_key"))

    def meets(leader: Column) -> Column:
        return (leader["group"] != F.col("group")) & (~leads | (leader["text_key"] < F.col("text_key")))

    # The buckets of near copies mostly have the same leaders: their members are
    # taken once, not once for each band.
    return (
        led.select("text_key", "group", F.filter("leaders", meets).alias("leaders"))
        .where(F.size("leaders") > 0)
        .distinct()
        .withColumn("leader", F.explode("leaders"))
        .select(
            F.col("leader.text_key").alias("a"),
            F.col("text_key").alias("b"),
            F.col("leader.group").alias("group_a"),
            F.col("group").alias("group_b"),
        )
        .distinct()
    )


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set, with the size of the set."""
    for batch in batches:
        for at in range(0, len(batch), SPLIT_ROWS):
            part = batch.slice(at, SPLIT_ROWS)
            sets = [np.frombuffer(s.as_buffer(), np.uint32) for s in part.column("shingles")]
            sizes = np.array([len(s) for s in sets])
            rows = pa.array(np.repeat(np.arange(len(sets)), sizes))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("text_key").take(rows),
                    part.column("group").take(rows),
                    pa.array(np.repeat(sizes, sizes)),
                    pa.array(np.concatenate(sets).astype(np.int64)),
                ],
                ["text_key", "group", "size", "bucket"],
            )


def _rest_pairs(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of texts in different groups that can reach the similarity.

    Only shingles that occur in several groups can be shared by such a pair.
    Each text's are put in one common order, the rarest first.  Two sets that
    are similar enough then share a shingle behind which, in both, enough of
    them are left to reach the similarity.  All other pairs are proven to stay
    below it.

    Members of a shingle's largest group meet those of other groups only, so a
    large group doesn't meet itself.
    """
    texts = buckets.select("text_key", "group").distinct()
    single = stored(
        sets.join(texts, "text_key").select("text_key", "group", "shingles")
        .mapInArrow(_single_shingles, "text_key bigint, group bigint, size bigint, bucket bigint"),
        "shingles",
    )
    counts = (
        single.groupBy("bucket")
        .agg(F.count("*").alias("texts"), F.min("group").alias("low"), F.max("group").alias("high"))
        .where("low <> high")
        .select("bucket", "texts")
    )
    rarest = Window.partitionBy("text_key").orderBy("texts", "bucket")
    whole = Window.partitionBy("text_key")
    first = stored(
        single.join(counts, "bucket")
        .withColumn("left", F.count("*").over(whole) + 1 - F.row_number().over(rarest))
        .where(F.col("left") >= SIMILARITY * F.col("size") - ROUNDING)
        .drop("texts"),
        "first-shingles",
    )
    largest = (
        first.groupBy("bucket", "group").count()
        .groupBy("bucket").agg(F.max(F.struct("count", "group"))["group"].alias("largest"))
    )
    one = first.join(largest, "bucket").where("group <> largest").alias("one")
    two = first.alias("two")
    # Sets of x and y shingles with similarity s share s / (1 + s) * (x + y).
    shared = SIMILARITY / (1 + SIMILARITY) * (F.col("one.size") + F.col("two.size"))
    return (
        one.join(
            two,
            (F.col("one.bucket") == F.col("two.bucket"))
            & (F.col("one.group") != F.col("two.group"))
            & (
                (F.col("two.group") == F.col("one.largest"))
                | (F.col("one.text_key") < F.col("two.text_key"))
            )
            & (F.least("one.left", "two.left") >= shared - ROUNDING),
        )
        .select(
            F.col("one.text_key").alias("a"),
            F.col("two.text_key").alias("b"),
            F.col("one.group").alias("group_a"),
            F.col("two.group").alias("group_b"),
        )
        .distinct()
    )


def _without_leaders(led: DataFrame) -> DataFrame:
    """The members that have not led their bucket.

    A leader has met every member, so all its links in the bucket are known.
    """
    return led.where(~F.array_contains("leaders.text_key", F.col("text_key")))


def _all_groups(merges: list[DataFrame]) -> DataFrame | None:
    """The groups of texts after all passes, from what each pass merged."""
    if len(merges) < 2:
        return merges[0] if merges else None
    together = merges[0]
    for more in merges[1:]:
        together = together.union(more)
    return components(together.select(F.col("node").alias("a"), F.col("component").alias("b")))


def _with_groups(sketched: DataFrame, groups: DataFrame | None, id_column: str) -> DataFrame:
    rows = sketched.select("row_key", "doc", "text_key")
    if groups is not None:
        rows = rows.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
    else:
        rows = rows.withColumn("component", F.lit(None).cast("bigint"))
    rows = stored(
        rows.select(
            "row_key",
            "doc",
            F.coalesce("component", "text_key").alias("component"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "near-rows",
    )
    first = F.min(F.struct(F.col("doc").isNull(), "doc", "row")).alias("first")
    sizes = rows.groupBy("component").agg(first, F.count("*").alias("group_size"))
    return rows.join(sizes, "component").select(
        F.col("doc").alias(id_column),
        "row_key",
        F.col("first.doc").alias("group_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    kept = near_duplicates(docs, id_column, text_column).where("kept")
    return pick_rows(
        docs, kept.groupBy("row_key").agg(F.lit(1).alias("copies")), id_column, text_column
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one to keep."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(documents, "doc_id", "text").drop("row_key")
