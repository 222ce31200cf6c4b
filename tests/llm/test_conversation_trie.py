"""The conversation trie against a plain version, and list ranking on its own."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pagegraph.llm.conversation_trie import conversation_trie, prefix_trie, turn_digests
from pagegraph.llm.ordering import list_positions, numbered, running_sums

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, place string"


def table(spark, rows):
    """Turns with extra columns whose names the trie uses itself."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def plain_trie(rows, without_turns=()):
    turns = defaultdict(list, {c: [] for c in without_turns})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, v in whole.items():
        for depth in range(len(v) + 1):
            members[tuple(v[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        n = len(members[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((n - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(whole[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, n, len(children[node]), leaves[node],
                    saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(out)


def made_up_turns(seed: int, n: int) -> list[tuple]:
    """Short invented chats over few sentences, so that many begin alike."""
    rng = random.Random(seed)
    return [
        (conv_id, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["hi", "ja", "né 🙂"]))
        for conv_id in range(100, 100 + n)
        for turn in range(rng.randint(1, 6))
    ]


ODD = [
    (3, None, None, None), (3, 0, "user", ""), (3, 0, "user", ""), (3, 1, "", "user"),
    (5, None, "", ""), (5, 4, "user", ""), (None, 0, "user", "hi"), (9, 2, "user", "hi" * 100_000),
    (-4, 7, "user", "hi" * 100_000), (8, 1, "us", "erhi"),
]


@pytest.mark.parametrize("rows", [ODD, made_up_turns(1, 60), ODD + made_up_turns(2, 300)])
def test_trie_equals_plain_version(spark, rows):
    got = Counter(tuple(r) for r in conversation_trie(table(spark, rows)).collect())
    assert got == plain_trie(rows)


def test_trie_with_tiny_blocks_and_crowds(spark):
    """Every node counts as crowded, and the tour needs many rounds."""
    rows = made_up_turns(3, 150)
    more = spark.createDataFrame([(i,) for i in (-1, 107, 10_000)], "conv_id bigint")
    digests = turn_digests(table(spark, rows), "conv_id", "turn")
    got = Counter(tuple(r) for r in prefix_trie(digests, more, crowd=1, block_rows=16).collect())
    assert got == plain_trie(rows, without_turns=[-1, 10_000])


def test_trie_of_no_turns_has_no_rows(spark):
    assert conversation_trie(table(spark, [])).collect() == []


def test_one_long_conversation_is_one_path(spark):
    rows = [(1, i, "user", "a") for i in range(10_000)]
    nodes = {r["depth"]: r for r in conversation_trie(table(spark, rows)).collect()}
    assert len(nodes) == 10_001
    assert nodes[9_999]["n_children"] == 1 and nodes[10_000]["n_children"] == 0


@pytest.mark.parametrize(("n", "block_rows"), [(1, 4), (2, 4), (1000, 8), (5000, 100_000)])
def test_list_positions_follow_the_links(spark, n, block_rows):
    order = random.Random(n).sample(range(n), n)
    rows = [(a, b, a % 7) for a, b in zip(order, [*order[1:], -1], strict=True)]
    links = spark.createDataFrame(rows, "item bigint, next bigint, near bigint")
    got = {r["item"]: r["position"] for r in list_positions(links, block_rows).collect()}
    assert got == {item: place for place, item in enumerate(order)}


def test_numbering_and_sums_cross_the_borders_of_tasks(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") < 4000, 1).otherwise(F.col("id") % 3).alias("group"), F.col("id").alias("at")
    )
    got = numbered(rows, "group", ["at"], "n").collect()
    seen = defaultdict(int)
    for row in sorted(got, key=lambda r: r["at"]):
        seen[row["group"]] += 1
        assert row["n"] == seen[row["group"]]
    placed = spark.range(1000).select(F.col("id").alias("position"), (F.col("id") % 5).alias("w"))
    sums = {r["position"]: r["w"] for r in running_sums(placed, ["w"], block_rows=64).collect()}
    assert all(sums[p] == sum(i % 5 for i in range(p + 1)) for p in range(1000))
