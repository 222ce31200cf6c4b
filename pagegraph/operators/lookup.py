"""Lookups behind the two search forms, answered for many requests at once.

The page-view form takes a comma-separated list of titles; the graph form
takes one title (commas included).  Both normalise what was typed (see
``functions.titles``) and look the result up by exact, case-sensitive match.
Requests are a small table next to the stored hourly and graph tables, so their
titles are normalised once and sent to where the stored rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.functions.titles import normalize_title
from pagegraph.operators.joins import broadcast_if_small
from pagegraph.session import cut_lineage

PAGEVIEWS_FORM = "pageviews"
GRAPH_FORM = "graph"
MOST_EDITS = 2  # between a mistyped title and the one that is suggested


def request_items(requests: DataFrame, normalize: bool = True) -> DataFrame:
    """Page-view requests split on commas: request_id, pos, raw, title.

    Empty items are kept; pos counts from 0.  Without ``normalize`` the title
    is the item exactly as typed, which also finds titles such as ``NASA``.
    """
    rows = requests.where((F.col("form") == PAGEVIEWS_FORM) & F.col("title_text").isNotNull())
    return rows.select(
        "request_id", F.posexplode(F.split("title_text", ",", -1)).alias("pos", "raw")
    ).select(
        "request_id", "pos", "raw", (normalize_title("raw") if normalize else F.col("raw")).alias("title")
    )


def graph_requests(requests: DataFrame) -> DataFrame:
    """Graph requests with their one normalised title: request_id, title."""
    rows = requests.where((F.col("form") == GRAPH_FORM) & F.col("title_text").isNotNull())
    return rows.select("request_id", normalize_title("title_text").alias("title"))


def prune_to_titles(table: DataFrame, keys: DataFrame, column: str, key: str = "title") -> DataFrame:
    """Filter ``table`` to the range of values between the first and last key.

    Parquet skips the row groups outside that range, so a request for one title
    reads little of a sorted table.  A following join picks the exact titles.
    """
    low, high = keys.agg(F.min(key), F.max(key)).first()
    return table.where(F.col(column).between(low, high) if low is not None else F.lit(False))


def pageview_lookup(items: DataFrame, hourly: DataFrame) -> DataFrame:
    """The hourly history of every request item, ranked by (pos, ts) per request."""
    asked = cut_lineage(items.select("request_id", "pos", "title"))
    stored = prune_to_titles(hourly, asked, "title").select("title", "ts", "vcount")
    hits = stored.join(broadcast_if_small(asked), "title")
    w = Window.partitionBy("request_id").orderBy("pos", "ts")
    return hits.select(
        "request_id", "pos", "title", "ts", "vcount", F.row_number().over(w).alias("rank")
    )


def graph_answers(asked: DataFrame, graph: DataFrame) -> DataFrame:
    """The two-hop rows of each asked title (request_id, title)."""
    return graph.join(broadcast_if_small(asked), graph["pgfrom"] == asked["title"]).select(
        "request_id", "pgfrom", "pgto", "pgtoto"
    )


def graph_lookup(requests: DataFrame, graph: DataFrame) -> DataFrame:
    """Every two-hop row of each graph request's title."""
    return graph_answers(cut_lineage(graph_requests(requests)), graph)


def _laid_out(answers: DataFrame) -> DataFrame:
    """Graph answers with each row's first node id (rows in pgto order)."""
    w = (
        Window.partitionBy("request_id")
        .orderBy("pgto")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    width = F.size("pgtoto") + 1
    return answers.select(
        "request_id",
        "pgfrom",
        "pgto",
        "pgtoto",
        (F.coalesce(F.sum(width).over(w), F.lit(0)) + 1).cast("int").alias("first_id"),
    )


def _tree(answers: DataFrame) -> DataFrame:
    """Every node of every answer with its depth and parent node id."""
    rows = _laid_out(answers)
    roots = rows.groupBy("request_id").agg(F.first("pgfrom").alias("name")).select(
        "request_id",
        F.lit(0).alias("node_id"),
        "name",
        F.lit(0).alias("depth"),
        F.lit(None).cast("int").alias("parent"),
    )
    first_hop = rows.select(
        "request_id",
        F.col("first_id").alias("node_id"),
        F.col("pgto").alias("name"),
        F.lit(1).alias("depth"),
        F.lit(0).alias("parent"),
    )
    second_hop = rows.select(
        "request_id", "first_id", F.posexplode("pgtoto").alias("i", "name")
    ).select(
        "request_id",
        (F.col("first_id") + F.col("i") + 1).cast("int").alias("node_id"),
        "name",
        F.lit(2).alias("depth"),
        F.col("first_id").alias("parent"),
    )
    return roots.unionByName(first_hop).unionByName(second_hop)


def neighbourhood_nodes(answers: DataFrame) -> DataFrame:
    """Node tree of each answer: root (0), then each pgto followed by its list."""
    return _tree(answers).select(
        "request_id",
        "node_id",
        "name",
        "depth",
        F.when(F.col("depth") == 2, 3).otherwise(2).alias("grp"),
    )


def neighbourhood_links(answers: DataFrame) -> DataFrame:
    """Tree edges of each answer's nodes with the page's display weights."""
    nodes = _tree(answers).where(F.col("depth") > 0)
    first = F.col("depth") == 1
    return nodes.select(
        "request_id",
        F.col("node_id").alias("source"),
        F.col("parent").alias("target"),
        F.when(first, F.col("node_id") + 1).otherwise(1).cast("int").alias("value"),
        F.when(first, 5).otherwise(7).alias("distance"),
    )


def lookup_misses(items: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per requested title: requests, exact hit, and stored titles equal ignoring case."""
    asked = items.groupBy("title").agg(F.count(F.lit(1)).alias("n_requests"))
    stored = hourly.select("title").distinct()
    folded = stored.groupBy(F.lower("title").alias("folded")).agg(
        F.count(F.lit(1)).alias("n_case_matches")
    )
    return (
        asked.join(stored.withColumn("found", F.lit(True)), "title", "left")
        .join(folded, F.lower(asked["title"]) == folded["folded"], "left")
        .select(
            "title",
            "n_requests",
            F.coalesce("found", F.lit(False)).alias("found"),
            F.coalesce("n_case_matches", F.lit(0)).alias("n_case_matches"),
        )
    )


def title_suggestions(misses: DataFrame, hourly: DataFrame) -> DataFrame:
    """For each missed title (title, n_requests), the stored title most likely meant.

    Titles are compared in lower case.  A stored title is near if at most two
    insertions, deletions or replacements of single signs lead to it; the nearest
    one is taken, then the one with more views, then the first in order.

    Candidates come from a join, not from comparing all titles.  Cut a missed
    title into three parts: two edits leave one of them as it is, with no more
    edits before it than there are parts before it, and the same behind it.  That
    bounds how far it can have moved.  Stored titles are therefore looked up by the
    parts that they would share with a missed title of nearly their length.
    """
    stored = hourly.groupBy("title").agg(F.sum("vcount").alias("views")).select(
        F.col("title").alias("suggestion"), "views", F.lower("title").alias("spelled")
    )
    asked = misses.select("title", "n_requests", F.lower("title").alias("typed"))
    own = [_part("typed", F.length("typed"), k, 0) for k in range(MOST_EDITS + 1)]
    shared = [
        _part("spelled", F.length("spelled") + longer, k, shift)
        for longer in range(-MOST_EDITS, MOST_EDITS + 1)
        for k in range(MOST_EDITS + 1)
        for shift in range(-k, k + 1)
        if abs(longer + shift) <= MOST_EDITS - k
    ]
    asked_parts = broadcast_if_small(asked.withColumn("part", F.explode(F.array(*own))))
    stored_parts = stored.withColumn("part", F.explode(F.array_distinct(F.array_compact(F.array(*shared)))))
    distance = F.levenshtein("typed", "spelled", MOST_EDITS)
    best = F.min(F.struct("distance", (-F.col("views")).alias("fewer"), "suggestion")).alias("best")
    return (
        stored_parts.join(asked_parts, "part")
        .withColumn("distance", distance)
        .where("distance >= 0")
        .groupBy("title", "n_requests")
        .agg(best)
        .select("title", "n_requests", "best.suggestion", "best.distance", (-F.col("best.fewer")).alias("views"))
    )


def _part(title: str, length: Column, number: int, shift: int) -> Column:
    """What ``title`` holds where part ``number`` of a title of ``length`` signs lies.

    The place is moved by ``shift``.  Null if it isn't wholly inside the title.
    """
    start = F.floor(length * number / (MOST_EDITS + 1))
    size = F.floor(length * (number + 1) / (MOST_EDITS + 1)) - start
    at = start + shift
    inside = (length >= 0) & (at >= 0) & (at + size <= F.length(title))
    text = F.substring(title, (at + 1).cast("int"), size.cast("int"))
    return F.when(inside, F.struct(length.alias("length"), F.lit(number).alias("number"), text.alias("text")))


def most_requested(requests: DataFrame, k: int = 20) -> DataFrame:
    """Per form, the k titles asked for most after normalisation."""
    items = request_items(requests).select(F.lit(PAGEVIEWS_FORM).alias("form"), "title")
    graph = graph_requests(requests).select(F.lit(GRAPH_FORM).alias("form"), "title")
    counts = (
        items.unionByName(graph)
        .where(F.col("title") != "")
        .groupBy("form", "title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("form").orderBy(F.desc("n"), F.asc("title"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("form", "rank", "title", "n")
    )


def title_variant_groups(hourly: DataFrame) -> DataFrame:
    """Stored titles that normalise to the same form, for forms shared by two or more."""
    totals = hourly.groupBy("title").agg(F.sum("vcount").alias("views"))
    return (
        totals.groupBy(normalize_title("title").alias("form"))
        .agg(
            F.count(F.lit(1)).alias("n_titles"),
            F.sort_array(F.collect_list("title")).alias("titles"),
            F.sum("views").alias("total_views"),
        )
        .where(F.col("n_titles") >= 2)
        .select(
            "form",
            "n_titles",
            "titles",
            F.array_contains("titles", F.col("form")).alias("reachable"),
            "total_views",
        )
    )


def neighbour_views(requests: DataFrame, edges: DataFrame, daily: DataFrame) -> DataFrame:
    """Per graph request, its page's distinct link targets ranked by total views."""
    asked = broadcast_if_small(graph_requests(requests))
    neighbours = (
        edges.join(asked, edges["pgfrom"] == asked["title"])
        .select("request_id", F.col("pgto").alias("title"))
        .distinct()
    )
    views = daily.groupBy("title").agg(F.sum("vcount").alias("views"))
    ranked = neighbours.join(views, "title", "left").select(
        "request_id", "title", F.coalesce("views", F.lit(0)).alias("views")
    )
    w = Window.partitionBy("request_id").orderBy(F.desc("views"), F.asc("title"))
    return ranked.select("request_id", F.row_number().over(w).alias("rank"), "title", "views")
