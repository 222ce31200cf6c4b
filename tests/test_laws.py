"""Invariants that must hold on whole tables at a larger scale."""

from __future__ import annotations

from pyspark.sql import functions as F

import helpers
from pagegraph.operators import graph, views
from pagegraph.plans import graph_jobs, lookup_jobs, view_jobs
from pagegraph.sources import tables

ROOT = "sf0.01"


def test_daily_sums_equal_hourly_sums(spark):
    root = helpers.data_dir(ROOT)
    hourly = view_jobs.hourly(spark, root).groupBy("day", "title").agg(F.sum("vcount").alias("vcount"))
    assert helpers.spark_rows(view_jobs.daily(spark, root)) == helpers.spark_rows(hourly)


def test_list_sizes_add_up(spark):
    root = helpers.data_dir(ROOT)
    edges = graph_jobs.edges(spark, root)
    assert graph.out_adjacency(edges).select(F.sum(F.size("links"))).first()[0] == edges.count()
    links = tables.wiki_link(spark, root)
    assert graph.backlink_ids(links).select(F.sum(F.size("from_ids"))).first()[0] == links.count()


def test_node_tree_has_one_link_fewer_than_nodes(spark):
    root = helpers.data_dir(ROOT)
    nodes = lookup_jobs.neighbourhood_nodes(spark, root).groupBy("request_id").count()
    links = lookup_jobs.neighbourhood_links(spark, root).groupBy("request_id").count()
    pairs = nodes.join(links, "request_id", "full").collect()
    assert pairs and all(r[1] == r[2] + 1 for r in pairs)


def test_two_hop_reach_is_at_least_one_hop(spark):
    reach = graph_jobs.two_hop_reach_size(spark, helpers.data_dir(ROOT))
    assert reach.where(F.col("within_2") < F.col("within_1")).count() == 0


def test_results_do_not_depend_on_partition_count(spark):
    root = helpers.data_dir(ROOT)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = helpers.spark_rows(views.hourly_views(tables.view_records(spark, root)))
        few_graph = helpers.spark_rows(graph.two_hop_links(graph_jobs.edges(spark, root)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = helpers.spark_rows(views.hourly_views(tables.view_records(spark, root)))
        many_graph = helpers.spark_rows(graph.two_hop_links(graph_jobs.edges(spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
    assert few_graph == many_graph
