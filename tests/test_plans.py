"""Physical plans: filters reach the Parquet scan, no Python evaluation in
table jobs, no cartesian products, partial aggregation before exchanges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import helpers
from pagegraph.operators import graph, lookup
from pagegraph.plans import graph_jobs, view_jobs
from pagegraph.sinks.tables import HOURLY, read_table, write_table
from pagegraph.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_aggregation_is_partial_before_exchange(spark):
    plan = _plan(view_jobs.hourly(spark, helpers.data_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 2
    assert "partial_sum" in plan


def test_lookup_pushes_titles_into_scan(spark, tmp_dir):
    root = helpers.data_dir("sf0.001")
    write_table(view_jobs.hourly(spark, root), f"{tmp_dir}/hourly", HOURLY)
    stored = read_table(spark, f"{tmp_dir}/hourly", HOURLY)
    items = lookup.request_items(tables.title_requests(spark, root))
    plan = _plan(lookup.pageview_lookup(items, stored))
    pushed = [line for line in plan.split("\n") if "PushedFilters: [" in line and "vcount" in line]
    assert any("LessThan(title" in line or "GreaterThanOrEqual(title" in line for line in pushed)


@pytest.mark.parametrize("n", [1, 11, 3000])
def test_lookup_reads_only_row_groups_near_the_requested_titles(spark, tmp_dir, n):
    stored = spark.range(200_000).select(F.format_string("t%06d", "id").alias("title"))
    path = f"{tmp_dir}/titles"
    stored.coalesce(1).sortWithinPartitions("title").write.option("parquet.block.size", 65536).parquet(path)
    asked = spark.range(n).select(F.format_string("t%06d", "id").alias("title"))
    found = lookup.prune_to_titles(spark.read.parquet(path), asked, "title")
    assert found.join(asked, "title").count() == n
    # Neighbouring titles fold into ranges that hold nothing else.
    assert found.count() == n


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(view_jobs.hourly(spark, helpers.data_dir("sf0.001")))
    assert "ReadSchema: struct<title:string,vcount:string,ymdh:string,prj:string,file_name:string,landed_at:timestamp>" in plan
    plan = _plan(graph_jobs.resolved_edges(spark, helpers.data_dir("sf0.001")))
    assert "pl_from_namespace" not in plan
    assert "page_len" not in plan


def test_top_k_limits_rows_before_the_exchange(spark):
    plan = _plan(view_jobs.top_pages(spark, helpers.data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_two_hop_build_reuses_one_aggregation_of_the_edges(spark):
    df = graph.two_hop_links(graph_jobs.edges(spark, helpers.data_dir("sf0.001")))
    df.collect()
    final = _plan(df)
    assert "isFinalPlan=true" in final
    assert "ReusedExchange" in final or "ReusedQueryStage" in final
