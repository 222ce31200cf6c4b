"""Graph algorithm jobs over the resolved title graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagegraph.operators import graph_algorithms as algo
from pagegraph.plans.graph_jobs import edges

# The root title for distances: the most linked welcome article.
DISTANCE_ROOT = "Welcome_Page"


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every title."""
    return algo.page_rank(edges(spark, root))


def weakly_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Components connected by links in either direction."""
    return algo.weakly_connected_components(edges(spark, root))


def strongly_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Titles that reach each other along links."""
    return algo.strongly_connected_components(edges(spark, root))


def link_distance_from_root(spark: SparkSession, root: str) -> DataFrame:
    """Fewest links from the welcome article to every reachable title."""
    return algo.link_distance(edges(spark, root), DISTANCE_ROOT)


def k_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Core number and degree of every title."""
    return algo.core_numbers(edges(spark, root))


def triangle_counts(spark: SparkSession, root: str) -> DataFrame:
    """Link triangles through every title."""
    return algo.triangle_counts(edges(spark, root))


def label_propagation_communities(spark: SparkSession, root: str) -> DataFrame:
    """Link communities by label propagation."""
    return algo.label_propagation(edges(spark, root))
