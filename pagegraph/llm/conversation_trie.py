"""A trie of conversations that begin with the same turns, measured by an Euler tour.

Conversations that share their first turns can share the work done for them.
The trie has one node for each distinct beginning; what a subtree saves comes
from sums along a tour that enters and leaves every node once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.llm.ordering import BLOCK_ROWS, list_positions, numbered, running_sums
from pagegraph.llm.tables import stored
from pagegraph.operators.joins import broadcast_if_small

RUN_TURNS = 4096  # turns of one conversation that are summed up together
CROWD = 1 << 16  # children of one node that are ordered together
NEAR_IDS = 256
IDS_IN_TEXT = 512


def turn_digests(turns: DataFrame, id_column: str, turn_column: str) -> DataFrame:
    """Each turn as ``conv_id``, ``place`` (1, 2, ...), a digest of role and text in
    ``a`` and ``b``, and ``n_chars``, the code points of its text.

    ``turns`` has the columns role and text besides the two named ones.  Turns
    are ordered by the turn column, null first; equal ones by their digests.
    Null roles and texts count as empty, rows without an id belong to no
    conversation and are left out.  Texts are read once and never shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("conv_id"),
        F.col(turn_column).alias("turn"),
        F.xxhash64(F.lit("a"), role, text).alias("a"),
        F.xxhash64(F.lit("b"), role, text).alias("b"),
        F.length(text).cast("bigint").alias("n_chars"),
    )
    return numbered(stored(digests, "turns"), "conv_id", ["turn", "a", "b"], "place").drop("turn")


def _beginnings(digests: DataFrame) -> DataFrame:
    """The digests of all turns up to each one (``a``, ``b``) and before it (``up_a``, ``up_b``)."""
    runs = digests.select(
        "conv_id",
        "place",
        "n_chars",
        F.floor((F.col("place") - 1) / RUN_TURNS).alias("run"),
        *[F.xxhash64(F.lit(c), "a", "b", "place").alias(c) for c in ("a", "b")],
    )
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        runs.groupBy("conv_id", "run")
        .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
        .select("conv_id", "run", *[F.bit_xor(c).over(earlier).alias(f"{c}_before") for c in ("a", "b")])
        .where("run > 0")
    )
    here = Window.partitionBy("conv_id", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    own = runs.select("*", *[F.bit_xor(c).over(here).alias(f"{c}_here") for c in ("a", "b")])
    zero = F.lit(0).cast("bigint")
    whole = {c: F.col(f"{c}_here").bitwiseXOR(F.coalesce(f"{c}_before", zero)) for c in ("a", "b")}
    return own.join(before, ["conv_id", "run"], "left").select(
        "conv_id",
        "place",
        "n_chars",
        *[whole[c].alias(c) for c in ("a", "b")],
        *[whole[c].bitwiseXOR(F.col(c)).alias(f"up_{c}") for c in ("a", "b")],
    )


def _nodes(beginnings: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning, the empty one of all conversations included."""
    zero = F.lit(0).cast("bigint")
    inner = beginnings.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("place").cast("bigint").alias("depth"),
        F.count("*").alias("n_convs"),
        F.min("n_chars").alias("n_chars"),
        F.min("up_a").alias("up_a"),
        F.min("up_b").alias("up_b"),
    )
    root = (
        conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        .where("n_convs > 0")
        .select(
            zero.alias("a"), zero.alias("b"), "conv_id", zero.alias("depth"), "n_convs", zero.alias("n_chars"),
            F.lit(None).cast("bigint").alias("up_a"), F.lit(None).cast("bigint").alias("up_b"),
        )
    )
    return stored(inner.unionByName(root).withColumn("id", F.monotonically_increasing_id()), "trie-nodes")


def _siblings(nodes: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Every node but the root with its parent and next sibling, and every parent
    with its first child and number of children.

    The children of a node are ordered in parts, so that a node with very many
    of them is no single task.
    """
    above = nodes.select(
        F.col("a").alias("up_a"), F.col("b").alias("up_b"),
        F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    children = stored(
        nodes.join(above, ["up_a", "up_b"]).select("id", "conv_id", "parent", "parent_conv_id"), "children"
    )
    crowded = (
        children.groupBy("parent").count().where(F.col("count") > crowd)
        .select("parent", F.ceil(F.col("count") / crowd).alias("parts"))
    )
    part = F.pmod(F.xxhash64(F.floor(F.col("conv_id") / NEAR_IDS)), F.coalesce("parts", F.lit(1)))
    parted = children.join(broadcast_if_small(crowded), "parent", "left").withColumn("part", part)
    following = Window.partitionBy("parent").orderBy("part")
    parts = (
        parted.groupBy("parent", "part")
        .agg(F.min(F.struct("conv_id", "id")).alias("first"), F.count("*").alias("n"))
        .select(
            "parent", "part", F.col("first.id").alias("first"),
            F.lead("first.id").over(following).alias("next_first"),
            F.row_number().over(following).alias("turn"),
            F.sum("n").over(Window.partitionBy("parent")).alias("n_children"),
        )
    )
    beside = F.lead("id").over(Window.partitionBy("parent", "part").orderBy("conv_id", "id"))
    siblings = (
        parted.withColumn("beside", beside)
        .join(parts.select("parent", "part", "next_first"), ["parent", "part"])
        .select("id", "parent", "parent_conv_id", F.coalesce("beside", "next_first").alias("sibling"))
    )
    return siblings, parts.where("turn = 1").select(F.col("parent").alias("id"), "first", "n_children")


def _subtree_sums(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Leaves and savings of each node's subtree: ``id``, ``n_leaves``, ``saved``.

    The tour enters node n at arc 2n and leaves it at 2n + 1.  From entering a
    node it goes to the first child, or leaves a node without one; from leaving
    a node to its next sibling, or it leaves the parent.  Between the two arcs
    of a node lie those of its subtree.
    """
    near = F.xxhash64(F.floor(F.col("conv_id") / NEAR_IDS), F.floor(F.col("depth") / RUN_TURNS))
    enter = F.coalesce(F.col("first") * 2, F.col("id") * 2 + 1)
    leave = F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(-1))
    arcs = nodes.select(
        near.alias("near"),
        F.explode(
            F.array(
                F.struct((F.col("id") * 2).alias("item"), enter.alias("next")),
                F.struct((F.col("id") * 2 + 1).alias("item"), leave.alias("next")),
            )
        ).alias("arc"),
    ).select("near", "arc.item", "arc.next")
    gains = nodes.select(
        (F.col("id") * 2).alias("item"),
        F.col("first").isNull().cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"),
    )
    zero = F.lit(0).cast("bigint")
    placed = list_positions(arcs, block_rows).join(gains, "item", "left").select(
        "item", "position", *[F.coalesce(c, zero).alias(c) for c in ("n_leaves", "saved")],
        *[F.coalesce(c, zero).alias(f"own_{c}") for c in ("n_leaves", "saved")],
    )
    sums = running_sums(placed, ["n_leaves", "saved"], block_rows)
    leaves = F.col("item") % 2 == 1

    def between(column: str):
        start = F.col(column) - F.col(f"own_{column}")
        return F.sum(F.when(leaves, F.col(column)).otherwise(-start)).alias(column)

    return sums.groupBy(F.floor(F.col("item") / 2).alias("id")).agg(between("n_leaves"), between("saved"))


def _ids_as_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids with the same end as one text of bounded length."""
    end, ids, out = None, [], []
    for batch in batches:
        for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if end != (a, b) or len(ids) == IDS_IN_TEXT:
                if ids:
                    out.append((*end, ids[0], ",".join(map(str, ids))))
                end, ids = (a, b), []
            ids.append(conv_id)
        yield _rows(out, ["a", "b", "first", "ids"])
        out = []
    if ids:
        yield _rows([(*end, ids[0], ",".join(map(str, ids)))], ["a", "b", "first", "ids"])


def _digests_of_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each end, its texts taken in order one by one."""
    end, digest = None, None
    for batch in batches:
        out = []
        for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if end == (a, b):
                digest.update(b"," + ids.encode())
                continue
            if end:
                out.append((*end, digest.hexdigest()))
            end, digest = (a, b), hashlib.sha256(ids.encode())
        yield _rows(out, ["a", "b", "ends_sha256"])
    if end:
        yield _rows([(*end, digest.hexdigest())], ["a", "b", "ends_sha256"])


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"ids": pa.string(), "ends_sha256": pa.string()}
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)], names
    )


def _end_digests(beginnings: DataFrame, conversations: DataFrame) -> DataFrame:
    """The digest of the ids of the conversations that end at each node.

    Ids are joined to texts in ranges of node and id first, so that a node where
    very many conversations end has few rows left in its last task.
    """
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct("place", "a", "b")).alias("last"))
    zero = F.lit(0).cast("bigint")
    ends = stored(
        conversations.join(last, "conv_id", "left").select(
            F.coalesce("last.a", zero).alias("a"), F.coalesce("last.b", zero).alias("b"), "conv_id"
        ),
        "ends",
    )
    texts = (
        ends.repartitionByRange("a", "b", "conv_id")
        .sortWithinPartitions("a", "b", "conv_id")
        .mapInArrow(_ids_as_text, "a bigint, b bigint, first bigint, ids string")
    )
    return (
        texts.repartition("a", "b")
        .sortWithinPartitions("a", "b", "first")
        .mapInArrow(_digests_of_ids, "a bigint, b bigint, ends_sha256 string")
    )


def prefix_trie(
    digests: DataFrame,
    conversations: DataFrame | None = None,
    crowd: int = CROWD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The trie of conversations given as ``turn_digests``, one row for each node.

    A node stands for the first ``depth`` turns of at least one conversation;
    the root, of depth 0, stands for all.  ``conversations`` may name further
    conversations (``conv_id``, each once) that have no turns and end at the root.

    Columns: ``conv_id``, the smallest id among the node's conversations;
    ``depth``; ``parent_conv_id`` (null for the root); ``n_convs``;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree;
    ``saved_tokens``, how many code points of the subtree's turns need not be
    handled again because conversations share them; ``ends_sha256``, the SHA-256
    of the ids of the conversations that end there, ascending, joined by commas.
    Equal conversations end at the same node.  No conversations, no rows.
    """
    own = digests.select("conv_id").distinct()
    everyone = stored(own if conversations is None else own.union(conversations).distinct(), "conversations")
    beginnings = stored(_beginnings(digests), "beginnings")
    nodes = _nodes(beginnings, everyone)
    if nodes.isEmpty():
        return nodes.select(
            "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), "n_convs",
            *[F.col("n_convs").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
            F.lit("").alias("ends_sha256"),
        )
    siblings, parents = _siblings(nodes, crowd)
    linked = stored(nodes.join(siblings, "id", "left").join(parents, "id", "left"), "linked-nodes")
    sums = _subtree_sums(linked, block_rows)
    return (
        linked.join(sums, "id")
        .join(_end_digests(beginnings, everyone), ["a", "b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )


def conversation_trie(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """The trie of the conversations in ``turns``, see ``turn_digests`` and ``prefix_trie``."""
    return prefix_trie(turn_digests(turns, id_column, turn_column))
