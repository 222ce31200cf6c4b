"""Jobs that answer the lookup forms' requests in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.operators import graph, lookup, views
from pagegraph.operators.joins import broadcast_if_small
from pagegraph.plans.graph_jobs import build_link_graph, edges
from pagegraph.plans.view_jobs import daily, hourly, load_hourly
from pagegraph.session import cut_lineage, scratch_path
from pagegraph.sinks.tables import GRAPH, read_keys
from pagegraph.sources import tables


def normalized_request_titles(spark: SparkSession, root: str) -> DataFrame:
    """Page-view requests split on commas, each item normalised."""
    return lookup.request_items(tables.title_requests(spark, root))


def pageview_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every page-view request item's hourly history, read from the stored table."""
    stored = load_hourly(tables.view_records(spark, root), scratch_path(spark, "hourly"))
    items = lookup.request_items(tables.title_requests(spark, root))
    return lookup.pageview_lookup(items, stored)


def exact_title_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The hourly history of every page-view request item exactly as typed."""
    stored = load_hourly(tables.view_records(spark, root), scratch_path(spark, "hourly"))
    items = lookup.request_items(tables.title_requests(spark, root), normalize=False)
    return lookup.pageview_lookup(items, stored).drop("rank")


def request_percent_change(spark: SparkSession, root: str) -> DataFrame:
    """Each page-view request's titles in percent of their level a day before it."""
    stored = load_hourly(tables.view_records(spark, root), scratch_path(spark, "hourly"))
    requests = tables.title_requests(spark, root)
    items = lookup.request_items(requests).join(requests.select("request_id", "submitted_at"), "request_id")
    asked = cut_lineage(items.select("request_id", "pos", "title", "submitted_at"))
    return views.percent_change_before(asked, stored)


def graph_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every graph request's stored two-hop rows."""
    path = scratch_path(spark, "graph")
    build_link_graph(tables.wiki_page(spark, root), tables.wiki_link(spark, root), path)
    asked = cut_lineage(lookup.graph_requests(tables.title_requests(spark, root)))
    return lookup.graph_answers(asked, read_keys(spark, path, GRAPH, asked, "title"))


def _answers(spark: SparkSession, root: str) -> DataFrame:
    """Graph answers straight from the links, built for the asked titles only."""
    asked = cut_lineage(lookup.graph_requests(tables.title_requests(spark, root)))
    links = edges(spark, root)
    titles = broadcast_if_small(asked.select(F.col("title").alias("pgfrom")).distinct())
    pairs = links.join(titles, "pgfrom", "left_semi").distinct()
    return cut_lineage(lookup.graph_answers(asked, graph.two_hop_rows(pairs, links)))


def neighbourhood_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Node tree of every graph answer."""
    return lookup.neighbourhood_nodes(_answers(spark, root))


def neighbourhood_links(spark: SparkSession, root: str) -> DataFrame:
    """Tree edges of every graph answer's nodes."""
    return lookup.neighbourhood_links(_answers(spark, root))


def lookup_miss_report(spark: SparkSession, root: str) -> DataFrame:
    """How often request items miss, and how many would hit ignoring case."""
    items = lookup.request_items(tables.title_requests(spark, root))
    return lookup.lookup_misses(items, hourly(spark, root))


def request_title_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For each requested title that finds nothing, the stored title most likely meant."""
    stored = cut_lineage(hourly(spark, root))
    items = lookup.request_items(tables.title_requests(spark, root))
    misses = cut_lineage(lookup.lookup_misses(items, stored).where("not found"))
    return lookup.title_suggestions(misses, stored)


def most_requested_titles(spark: SparkSession, root: str) -> DataFrame:
    """Per form, the twenty most requested normalised titles."""
    return lookup.most_requested(tables.title_requests(spark, root), 20)


def title_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Stored titles the lookup normalisation cannot tell apart."""
    return lookup.title_variant_groups(hourly(spark, root))


def neighbour_views(spark: SparkSession, root: str) -> DataFrame:
    """Per graph request, its page's link targets ranked by views."""
    return lookup.neighbour_views(
        tables.title_requests(spark, root), edges(spark, root), daily(spark, root)
    )
