"""Stored graph tables: updates rewrite only what differs, lookups read only their buckets."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from pagegraph.operators.graph import merge_link_lists, two_hop_reach
from pagegraph.plans.graph_jobs import (
    build_link_graph,
    build_shared_target_graph,
    refresh_link_graph,
    refresh_shared_target_graph,
)
from pagegraph.sinks.tables import (
    GRAPH,
    change_rows,
    copied_values,
    read_keys,
    read_table,
    upsert_table,
    with_values,
    write_table,
)

PAGES = "page_id bigint, page_namespace int, page_title string"
LINKS = "pl_from bigint, pl_namespace int, pl_title string"
ROW = "pgfrom string, pgto string, pgtoto array<string>"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def files(path):
    return {
        os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
        for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")
    }


def snapshots(spark):
    pages = spark.createDataFrame(
        [(1, 0, "A"), (2, 0, "B"), (3, 0, "C"), (4, 0, "D"), (5, 1, "A"), (6, 0, "É")], PAGES)
    before = spark.createDataFrame(
        [(1, 0, "B"), (2, 0, "C"), (3, 0, "D"), (4, 0, "A"), (4, 0, "A"), (5, 0, "B"), (6, 0, "B")], LINKS)
    # Only B's links change: C goes, A comes twice.
    after = spark.createDataFrame(
        [(1, 1, "B"), (2, 0, "A"), (2, 0, "A"), (3, 0, "D"), (4, 0, "A"), (4, 0, "A"), (5, 0, "C"), (6, 0, "B")], LINKS)
    return pages, before, after


def test_refresh_changes_rows_into_a_page_whose_links_changed(spark, tmp_dir):
    pages, before, after = snapshots(spark)
    path = f"{tmp_dir}/graph"
    start = rows(build_link_graph(pages, before, path))
    assert ("A", "B", ["C"]) in start and ("B", "C", ["D"]) in start
    old_files = files(path)
    changed = rows(refresh_link_graph(pages, before, after, path))
    table = rows(read_table(spark, path, GRAPH))
    assert table == [
        ("A", "B", ["A", "A"]), ("B", "A", ["B"]), ("C", "D", ["A", "A"]), ("D", "A", ["B"]), ("É", "B", ["A", "A"])]
    assert changed == [("A", "B"), ("B", "A"), ("É", "B")]
    new_files = files(path)
    kept = [f for f in old_files if new_files.get(f) == old_files[f]]
    assert kept, "buckets of unchanged pages stay as they are"
    assert rows(refresh_link_graph(pages, before, after, path)) == []
    assert files(path) == new_files, "a second run writes nothing"


def test_refresh_of_shared_targets_equals_a_full_build(spark, tmp_dir):
    pages, before, after = snapshots(spark)
    path = f"{tmp_dir}/shared"
    build_shared_target_graph(pages, before, path)
    changed = rows(refresh_shared_target_graph(pages, before, after, path))
    want = rows(build_shared_target_graph(pages, after, f"{tmp_dir}/full"))
    assert rows(read_table(spark, path, GRAPH)) == want
    assert changed == [("B", "A"), ("D", "A")]


def test_upsert_into_the_graph_table(spark, tmp_dir):
    path = f"{tmp_dir}/graph"
    write_table(spark.createDataFrame([("a", "b", ["c"]), ("x", "y", ["z"])], ROW), path, GRAPH)
    upsert_table(spark, path, spark.createDataFrame([("a", "b", ["d"]), ("n", "m", [])], ROW), GRAPH)
    assert rows(read_table(spark, path, GRAPH)) == [("a", "b", ["d"]), ("n", "m", []), ("x", "y", ["z"])]


def test_removing_the_last_row_of_a_bucket_empties_it(spark, tmp_dir):
    path = f"{tmp_dir}/graph"
    write_table(spark.createDataFrame([("a", "b", ["c"])], ROW), path, GRAPH)
    gone = spark.createDataFrame([("a", "b", None)], ROW).withColumn("removed", F.lit(True))
    assert rows(change_rows(spark, path, gone, GRAPH)) == []
    assert rows(read_table(spark, path, GRAPH)) == []


def test_lookup_reads_only_the_buckets_of_scattered_titles(spark, tmp_dir):
    path = f"{tmp_dir}/graph"
    many = spark.range(5000).select(
        F.concat(F.lit("t"), F.col("id")).alias("pgfrom"), F.lit("b").alias("pgto"), F.array(F.lit("c")).alias("pgtoto"))
    write_table(many, path, GRAPH)
    asked = spark.createDataFrame([("t17",), ("t4711",), ("none",)], "title string").where("title <> ''")
    found = read_keys(spark, path, GRAPH, asked, "title")
    assert rows(found.select("pgfrom")) == [("t17",), ("t4711",)]
    plan = found._jdf.queryExecution().executedPlan()
    assert "dynamicpruning" in plan.toString()


def test_merging_groups_rows_without_their_lists(spark):
    first = spark.createDataFrame(
        [("a", "hub", ["y", "x"]), ("b", "hub", ["y", "x"]), ("b", "hub", ["w"]), ("c", None, ["v"])], ROW)
    second = spark.createDataFrame([("a", "hub", ["z", "x"]), ("d", "e", ["z", "x"]), ("f", "g", [])], ROW)
    merged = merge_link_lists(first, second)
    got = {(r.pgfrom, r.pgto): r.pgtoto for r in merged.collect()}
    assert got == {
        ("a", "hub"): ["x", "y", "z"], ("b", "hub"): ["w", "x", "y"], ("c", None): ["v"],
        ("d", "e"): ["x", "z"], ("f", "g"): []}
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[pgfrom[^\]]*\], functions=\[[^\]]*pgtoto", plan)


def test_a_hub_has_its_list_stored_once(spark, tmp_dir):
    n = 300
    pages = spark.range(n).selectExpr("id page_id", "0 page_namespace", "concat('page ', id) page_title")
    links = spark.range(n).selectExpr("id pl_from", "0 pl_namespace", "'hub' pl_title")
    path = f"{tmp_dir}/shared"
    table = build_shared_target_graph(pages, links, path)
    assert table.selectExpr("count(*)", "min(size(pgtoto))").first() == (n, n)
    stored = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(path)
    assert stored.selectExpr("sum(size(pgtoto))").first()[0] == n


def hub_snapshots(spark, n, source, target):
    """Pages that all link to one hub, and one link more in the later snapshot."""
    pages = spark.range(n).selectExpr("id page_id", "0 page_namespace", "if(id = 0, 'hub', concat('page ', id)) page_title")
    before = spark.range(1, n - 1).selectExpr("id pl_from", "0 pl_namespace", "'hub' pl_title").union(
        spark.range(1, n - 1).selectExpr("0", "0", "concat('page ', id)"))
    return pages, before, before.union(spark.createDataFrame([(source, 0, target)], LINKS))


def stored_titles(spark, path):
    return read_table(spark, f"{path}/values", GRAPH.values).selectExpr("sum(size(pgtoto))").first()[0]


def test_refresh_replaces_the_list_of_linking_articles_once(spark, tmp_dir):
    n = 200
    pages, before, after = hub_snapshots(spark, n, n - 1, "hub")
    path = f"{tmp_dir}/shared"
    build_shared_target_graph(pages, before, path)
    changed = rows(refresh_shared_target_graph(pages, before, after, path))
    assert changed == sorted((f"page {i}", "hub") for i in range(1, n))
    assert rows(read_table(spark, path, GRAPH)) == rows(build_shared_target_graph(pages, after, f"{tmp_dir}/full"))
    assert stored_titles(spark, path) == n - 1 + n - 2


def test_refresh_replaces_the_links_of_a_hub_once(spark, tmp_dir):
    n = 200
    pages, before, after = hub_snapshots(spark, n, 0, "new")
    path = f"{tmp_dir}/graph"
    build_link_graph(pages, before, path)
    changed = rows(refresh_link_graph(pages, before, after, path))
    assert changed == sorted((f"page {i}", "hub") for i in range(1, n - 1))
    assert rows(read_table(spark, path, GRAPH)) == rows(build_link_graph(pages, after, f"{tmp_dir}/full"))
    assert stored_titles(spark, path) == n - 1 + n - 2


def test_only_lists_of_many_rows_are_copied(spark):
    keys = spark.range(40).selectExpr("concat('page ', id) pgfrom", "if(id < 30, 'hub', concat('b', id)) pgto")
    values = keys.select("pgto", F.array("pgto").alias("pgtoto")).distinct()
    marks = spark.createDataFrame([("page 1", "hub", True)], "pgfrom string, pgto string, mark boolean")
    assert [r["_copies"] for r in copied_values(keys, GRAPH, rows_per_copy=10).collect()] == [3]
    got = rows(with_values(keys, values, GRAPH, marks, rows_per_copy=10).select("pgfrom", "pgto", "pgtoto", "mark"))
    assert got == sorted((r.pgfrom, r.pgto, [r.pgto], True if r.pgfrom == "page 1" else None) for r in keys.collect())


def test_reach_is_counted_by_more_tasks_when_there_are_more_paths(spark):
    # 30 pages link to a hub that links to 20 others: 50 links and 600 longer paths.
    edges = spark.range(30).selectExpr("concat('page ', id) pgfrom", "'hub' pgto").union(
        spark.range(20).selectExpr("'hub'", "concat('other ', id)"))
    reach = two_hop_reach(edges, paths_per_task=10)
    assert rows(reach) == sorted([("hub", 20, 20)] + [(f"page {i}", 1, 21) for i in range(30)])
    plan = reach._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(id#\d+L?, 65\), REPARTITION_BY_NUM", plan)
