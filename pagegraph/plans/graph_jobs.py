"""Jobs over the page and link snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagegraph.operators import graph, views
from pagegraph.plans.view_jobs import daily, hourly
from pagegraph.session import cut_lineage, scratch_path
from pagegraph.sinks.tables import GRAPH, TableSpec, change_shared, read_table, write_json_lines, write_shared
from pagegraph.sources import tables


def edges(spark: SparkSession, root: str) -> DataFrame:
    """Title-to-title edges from article sources."""
    return graph.resolve_links(tables.wiki_page(spark, root), tables.wiki_link(spark, root))


def build_link_graph(pages: DataFrame, links: DataFrame, table_path: str) -> DataFrame:
    """Build and store the two-hop link table keyed by (pgfrom, pgto)."""
    lists = cut_lineage(graph.two_hop_lists(graph.resolve_links(pages, links)))
    write_shared(graph.two_hop_pairs(lists), lists, table_path, GRAPH)
    return read_table(pages.sparkSession, table_path, GRAPH)


def build_shared_target_graph(pages: DataFrame, links: DataFrame, table_path: str) -> DataFrame:
    """Build and store the co-citation table keyed by (pgfrom, pgto)."""
    lists = cut_lineage(graph.shared_target_lists(graph.resolve_links(pages, links)))
    write_shared(graph.shared_target_pairs(lists), lists, table_path, GRAPH)
    return read_table(pages.sparkSession, table_path, GRAPH)


def refresh_link_graph(
    pages: DataFrame, before: DataFrame, after: DataFrame, table_path: str, spec: TableSpec = GRAPH
) -> DataFrame:
    """Bring the stored two-hop table from one link snapshot to the next.

    Only changed links and the lists of titles whose links changed are built again,
    and only the buckets where one differs are written.  Returns the keys of new
    and changed rows.
    """
    changed = cut_lineage(graph.changed_links(pages, before, after))
    parts = graph.two_hop_changes(cut_lineage(graph.resolve_links(pages, after)), changed)
    return change_shared(pages.sparkSession, table_path, *parts, spec)


def refresh_shared_target_graph(
    pages: DataFrame, before: DataFrame, after: DataFrame, table_path: str, spec: TableSpec = GRAPH
) -> DataFrame:
    """Bring the stored co-citation table from one link snapshot to the next, as
    ``refresh_link_graph`` does for the two-hop table."""
    changed = cut_lineage(graph.changed_links(pages, before, after))
    parts = graph.shared_target_changes(cut_lineage(graph.resolve_links(pages, after)), changed)
    return change_shared(pages.sparkSession, table_path, *parts, spec)


def export_pages_json(pages: DataFrame, path: str) -> None:
    """Write article pages as JSON Lines of page_id and page_title strings."""
    arts = graph.articles(pages).select("page_id", "page_title")
    write_json_lines(arts, path)


def export_links_json(links: DataFrame, path: str) -> None:
    """Write every link as JSON Lines of pl_title and pl_from strings."""
    write_json_lines(links.select("pl_title", "pl_from"), path)


def resolved_edges(spark: SparkSession, root: str) -> DataFrame:
    """Each link's source id resolved to its article title."""
    return edges(spark, root)


def out_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Per article, its sorted link targets (duplicates kept)."""
    return graph.out_adjacency(edges(spark, root))


def in_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Per linked title, the sorted distinct articles linking to it."""
    return graph.in_adjacency(edges(spark, root))


def link_graph_build(spark: SparkSession, root: str) -> DataFrame:
    """The stored two-hop link table."""
    return build_link_graph(
        tables.wiki_page(spark, root), tables.wiki_link(spark, root), scratch_path(spark, "graph")
    )


def shared_target_graph_build(spark: SparkSession, root: str) -> DataFrame:
    """The stored co-citation table."""
    return build_shared_target_graph(
        tables.wiki_page(spark, root),
        tables.wiki_link(spark, root),
        scratch_path(spark, "shared-graph"),
    )


def backlink_ids(spark: SparkSession, root: str) -> DataFrame:
    """Raw source ids per link target title."""
    return graph.backlink_ids(tables.wiki_link(spark, root))


def merged_link_lists(spark: SparkSession, root: str) -> DataFrame:
    """Two-hop and co-citation lists merged per (pgfrom, pgto)."""
    e = edges(spark, root)
    return graph.merge_link_lists(graph.two_hop_links(e), graph.shared_target_links(e))


def ascii_source_edges(spark: SparkSession, root: str) -> DataFrame:
    """Resolved edges with a plain-ASCII source title."""
    return graph.ascii_source_edges(edges(spark, root))


def page_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Article pages exported as all-string JSON Lines, read back."""
    path = scratch_path(spark, "pages-json")
    export_pages_json(tables.wiki_page(spark, root), path)
    return spark.read.schema("page_id string, page_title string").json(path)


def link_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Every link exported as all-string JSON Lines, read back."""
    path = scratch_path(spark, "links-json")
    export_links_json(tables.wiki_link(spark, root), path)
    return spark.read.schema("pl_title string, pl_from string").json(path)


def reciprocal_links(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of articles linking to each other."""
    return graph.reciprocal_links(edges(spark, root))


def in_degree_top(spark: SparkSession, root: str) -> DataFrame:
    """The hundred titles linked from the most distinct articles."""
    return graph.in_degree_top(edges(spark, root), 100)


def out_degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Articles by number of distinct link targets."""
    return graph.out_degree_histogram(tables.wiki_page(spark, root), edges(spark, root))


def dead_end_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles without outgoing links."""
    return graph.dead_end_articles(tables.wiki_page(spark, root), tables.wiki_link(spark, root))


def orphan_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles no other existing page links to."""
    return graph.orphan_articles(tables.wiki_page(spark, root), tables.wiki_link(spark, root))


def red_link_demand(spark: SparkSession, root: str) -> DataFrame:
    """Linked article titles without a page, with links and views."""
    return graph.red_link_demand(
        tables.wiki_page(spark, root), tables.wiki_link(spark, root), hourly(spark, root)
    )


def links_to_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Links pointing at redirect articles."""
    return graph.links_to_redirects(tables.wiki_page(spark, root), tables.wiki_link(spark, root))


def two_hop_reach_size(spark: SparkSession, root: str) -> DataFrame:
    """Titles within one and two links of each article."""
    return graph.two_hop_reach(edges(spark, root))


def co_linked_titles(spark: SparkSession, root: str) -> DataFrame:
    """Related reading: titles often linked from the same articles."""
    return graph.co_linked_titles(edges(spark, root))


def missing_link_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Links that articles lack although many of the pages they link to have them."""
    return graph.missing_links(edges(spark, root))


def article_features(spark: SparkSession, root: str) -> DataFrame:
    """Traffic and link figures of every article."""
    return graph.article_features(
        tables.wiki_page(spark, root), tables.wiki_link(spark, root), daily(spark, root)
    )


def spike_spillover(spark: SparkSession, root: str) -> DataFrame:
    """Views of linked pages before and after each view spike."""
    stored = cut_lineage(hourly(spark, root))
    return views.spike_spillover(views.view_spikes(stored), edges(spark, root), stored)
