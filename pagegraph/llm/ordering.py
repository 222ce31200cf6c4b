"""Places in long orders: rows numbered within groups of any size, and lists ranked
by their links alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.llm.tables import stored

BLOCK_ROWS = 1 << 17


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with column ``name``: 1, 2, ... in the given order within each group.

    Rows are dealt by ranges of group and order, so a group of any size is
    spread over many tasks.  Only the groups that cross a border between two
    ranges need to know how many of their rows lie before it: at most one row
    for each range.
    """
    dealt = stored(
        rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()), "dealt"
    )
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy(group, "range")
        .count()
        .select(group, "range", F.sum("count").over(earlier).alias("before"))
        .where("before is not null")
    )
    here = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order))
    return (
        dealt.withColumn("here", here)
        .join(F.broadcast(before), [group, "range"], "left")
        .select(*rows.columns, (F.col("here") + F.coalesce("before", F.lit(0))).alias(name))
    )


def _contracted(items: np.ndarray, following: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the pieces of lists that follow each other inside one block.

    Returns each piece's first piece and its distance from there, and for the
    first ones what follows their joined piece and how long that is.
    """
    order = np.argsort(items)
    place = np.minimum(np.searchsorted(items, following, sorter=order), len(items) - 1)
    after = order[place]
    inside = items[after] == following
    first = np.arange(len(items))
    distance = np.zeros(len(items), np.int64)
    first[after[inside]] = np.flatnonzero(inside)
    distance[after[inside]] = sizes[inside]
    while True:
        further = first[first]
        if (further == first).all():
            break
        distance += distance[first]
        first = further
    ends = np.flatnonzero(~inside)
    new_following, new_sizes = following.copy(), sizes.copy()
    new_following[first[ends]] = following[ends]
    new_sizes[first[ends]] = distance[ends] + sizes[ends]
    return items[first], distance, new_following, new_sizes


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += len(batch)
        if rows >= most:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)


def _joined_pieces(pieces: DataFrame, most: int) -> DataFrame:
    names = ["item", "first", "distance", "next", "size"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, most):
            items, following, sizes = (block[c].to_numpy() for c in ("item", "next", "size"))
            made = (items, *_contracted(items, following, sizes))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in made], names)

    return pieces.select("item", "next", "size").mapInArrow(
        run, ", ".join(f"{name} bigint" for name in names)
    )


def list_positions(links: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rank a linked list: ``item`` and its ``position``, 0 for the first item.

    ``links`` has ``item`` and ``next`` (bigint, not negative; -1 after the last
    item) and ``near``, a number that items often share with the next one.

    Each round deals the pieces of the list into blocks of bounded size, where
    pieces that follow each other become one.  The first round deals by
    ``near``.  In later rounds half of the pieces, by a hash, go where the next
    piece goes, so a fixed share of them disappears however the list runs.
    Once all fit into one block, a single piece is left.  Positions then go
    back from each round's first pieces to those that were joined to them.
    """
    pieces = links.select("item", "next", F.lit(1).cast("bigint").alias("size"), "near")
    rounds: list[DataFrame] = []
    left = None
    while left is None or left > 1:
        if left is not None and left <= block_rows:
            dealt = pieces.coalesce(1)
        else:
            dealt = pieces.repartition("near").sortWithinPartitions("near")
        made = stored(_joined_pieces(dealt, block_rows), "list-pieces")
        rounds.append(made)
        goes_on = (F.xxhash64("item", F.lit(len(rounds))) % 2 == 0) & (F.col("next") >= 0)
        pieces = made.where("item = first").select(
            "item", "next", "size", F.when(goes_on, F.col("next")).otherwise(F.col("item")).alias("near")
        )
        left = pieces.count()
    placed = rounds.pop().select("item", F.col("distance").alias("position"))
    while rounds:
        known = placed.select(F.col("item").alias("first"), "position")
        placed = rounds.pop().join(known, "first").select(
            "item", (F.col("position") + F.col("distance")).alias("position")
        )
    return placed


def running_sums(placed: DataFrame, columns: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replace ``columns`` by their sums over all rows up to each row's ``position``.

    Positions run from 0 without gaps, so blocks of positions have equal sizes.
    """
    blocks = placed.withColumn("block", F.floor(F.col("position") / block_rows))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        blocks.groupBy("block")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .select("block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])
    )
    here = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    others = [c for c in placed.columns if c not in columns]
    return (
        blocks.select("block", *others, *[F.sum(c).over(here).alias(c) for c in columns])
        .join(before, "block")
        .select(*others, *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in columns])
    )
