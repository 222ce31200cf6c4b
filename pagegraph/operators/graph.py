"""Link graph operators over the page and link snapshots.

A raw link goes from a page **id** to a target **title**.  ``resolve_links``
replaces the source id with its article title, giving title-to-title edges
``pgfrom, pgto``; everything else here works on those edges or on the raw
tables directly.

Skew: a handful of hub titles receive a large share of all links.  Joins
keyed by the target title (two-hop and co-citation tables) rely on adaptive
execution to split the hub partitions of the large side; the other side has
one row per title.  Counts per title are pre-aggregated before any join so
hubs are folded on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.functions.titles import is_ascii
from pagegraph.operators.graph_algorithms import numbered_graph
from pagegraph.session import cut_lineage

ARTICLE_NAMESPACE = 0
# Paths of one or two links whose distinct ends one task counts, about.
PATHS_PER_TASK = 2_000_000


def articles(pages: DataFrame, namespace: int = ARTICLE_NAMESPACE) -> DataFrame:
    """Pages of one namespace (articles by default)."""
    return pages.where(F.col("page_namespace") == namespace)


def resolve_links(
    pages: DataFrame, links: DataFrame, target_namespace: int | None = None
) -> DataFrame:
    """Title-to-title edges: one row per link whose source is an article.

    Links from unknown or non-article sources drop out.  Targets are not
    checked (red links stay); ``target_namespace`` optionally keeps only links
    into that namespace.  Duplicates and self-links stay.
    """
    if target_namespace is not None:
        links = links.where(F.col("pl_namespace") == target_namespace)
    src = articles(pages).select("page_id", F.col("page_title").alias("pgfrom"))
    return links.join(src, links["pl_from"] == src["page_id"]).select(
        "pgfrom", F.col("pl_title").alias("pgto")
    )


def out_adjacency(edges: DataFrame, distinct: bool = False) -> DataFrame:
    """Per source title, the sorted list of targets (duplicates kept by default)."""
    agg = F.collect_set if distinct else F.collect_list
    return edges.groupBy(F.col("pgfrom").alias("page")).agg(
        F.sort_array(agg("pgto")).alias("links")
    )


def in_adjacency(edges: DataFrame) -> DataFrame:
    """Per target title, the sorted distinct source titles linking to it.

    ``collect_set`` removes duplicate edges already in the map-side partial
    aggregation, so the edges cross the network once, grouped by target.
    """
    return edges.groupBy(F.col("pgto").alias("page")).agg(
        F.sort_array(F.collect_set("pgfrom")).alias("links")
    )


def two_hop_lists(edges: DataFrame) -> DataFrame:
    """Per title b (``pgto``) the sorted list of titles it links to (``pgtoto``)."""
    # The explicit not-null filter makes both uses of the lists the same plan,
    # so a join of ``two_hop_parts`` shares one aggregation exchange.
    adj = out_adjacency(edges.where(F.col("pgfrom").isNotNull()))
    return adj.select(F.col("page").alias("pgto"), F.col("links").alias("pgtoto"))


def two_hop_pairs(lists: DataFrame) -> DataFrame:
    """The distinct edges a->b, read back out of the ``two_hop_lists``."""
    return lists.select(
        F.col("pgto").alias("pgfrom"), F.explode(F.array_distinct("pgtoto")).alias("pgto")
    )


def two_hop_parts(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct edges a->b, and per title b (``pgto``) the sorted list of titles it links to.

    One aggregation builds the out-lists, and the edges come out of those
    lists, so the edges are shuffled once.
    """
    lists = two_hop_lists(edges)
    return two_hop_pairs(lists), lists


def two_hop_links(edges: DataFrame, keep_dead_ends: bool = False) -> DataFrame:
    """For each distinct edge a->b, the sorted list of titles b links to.

    Lists are aggregated before the join, so the output has one row per edge
    rather than per path.  Edges into titles with no outgoing article links are
    dropped unless ``keep_dead_ends``, which gives them an empty list.  Hub targets
    make the left side skewed on pgto; adaptive execution splits those
    partitions, and the right side has one row per title.
    """
    pairs, lists = two_hop_parts(edges)
    joined = pairs.join(lists, "pgto", "left" if keep_dead_ends else "inner")
    out = F.col("pgtoto")
    if keep_dead_ends:
        out = F.coalesce(out, F.array().cast("array<string>"))
    return joined.select("pgfrom", "pgto", out.alias("pgtoto"))


def two_hop_rows(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """The two-hop rows of some distinct edges ``pairs`` only.

    Lists are built for the targets of these pairs alone, from the links in
    ``edges``; pairs whose target links to nothing have no row.
    """
    wanted = pairs.select(F.col("pgto").alias("pgfrom")).distinct()
    lists = out_adjacency(edges.join(wanted, "pgfrom", "left_semi"))
    return pairs.join(lists, pairs["pgto"] == lists["page"]).select(
        "pgfrom", "pgto", F.col("links").alias("pgtoto")
    )


def changed_links(pages: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Title-to-title edges with links that one of two link snapshots has more often.

    Links are counted by page id first, so that only those that changed are
    joined with the pages: ``pgfrom``, ``pgto``.
    """
    signed = before.select("pl_from", "pl_title", F.lit(-1).alias("n")).unionByName(
        after.select("pl_from", "pl_title", F.lit(1).alias("n"))
    )
    raw = signed.groupBy("pl_from", "pl_title").agg(F.sum("n").alias("n")).where("n <> 0")
    titles = articles(pages).select("page_id", F.col("page_title").alias("pgfrom"))
    return (
        raw.join(titles, raw["pl_from"] == titles["page_id"])
        .select("pgfrom", F.col("pl_title").alias("pgto"))
        .distinct()
    )


def changed_edges(edges: DataFrame, changed: DataFrame) -> DataFrame:
    """The ``changed`` links with ``removed``, true where ``edges`` has none of them left."""
    left = edges.join(changed, ["pgfrom", "pgto"], "left_semi").distinct()
    return changed.join(left.withColumn("removed", F.lit(False)), ["pgfrom", "pgto"], "left").select(
        "pgfrom", "pgto", F.coalesce("removed", F.lit(True)).alias("removed")
    )


def _changed_lists(titles: DataFrame, lists: DataFrame) -> DataFrame:
    """The lists of ``titles`` (pgto) with ``removed``, true where a title has none any more."""
    found = titles.join(lists.select(F.col("page").alias("pgto"), F.col("links").alias("pgtoto")), "pgto", "left")
    return found.withColumn("removed", F.col("pgtoto").isNull())


def two_hop_changes(edges: DataFrame, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a new link snapshot can change in the ``two_hop_parts``, with ``removed``.

    ``edges`` are those of the new snapshot and ``changed`` the ``changed_links``.
    A title's list is affected if its own links changed.
    """
    titles = changed.select("pgfrom").distinct()
    lists = out_adjacency(edges.join(titles, "pgfrom", "left_semi"))
    return changed_edges(edges, changed), _changed_lists(titles.withColumnRenamed("pgfrom", "pgto"), lists)


def shared_target_changes(edges: DataFrame, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a new link snapshot can change in the ``shared_target_parts``, with ``removed``.

    A title's list is affected if the articles that link to it changed.
    """
    titles = changed.select("pgto").distinct()
    lists = in_adjacency(edges.join(titles, "pgto", "left_semi"))
    return ascii_source_edges(changed_edges(edges, changed)), _changed_lists(titles, lists)


def ascii_source_edges(edges: DataFrame) -> DataFrame:
    """Edges whose source title has only code points below 128."""
    return edges.where(is_ascii("pgfrom"))


def shared_target_lists(edges: DataFrame) -> DataFrame:
    """Per title b (``pgto``) the distinct titles linking to it (``pgtoto``), from any source."""
    inbound = in_adjacency(edges.where(F.col("pgto").isNotNull()))
    return inbound.select(F.col("page").alias("pgto"), F.col("links").alias("pgtoto"))


def shared_target_pairs(lists: DataFrame) -> DataFrame:
    """The distinct edges a->b with an ASCII a, read back out of the ``shared_target_lists``."""
    return lists.select(
        F.explode(F.filter("pgtoto", lambda t: is_ascii(t))).alias("pgfrom"), "pgto"
    )


def shared_target_parts(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct edges a->b with an ASCII a, and per title b (``pgto``) the distinct titles linking to it.

    The lists come from all edges (any source), so they always hold a.  One
    aggregation feeds both parts.
    """
    lists = shared_target_lists(edges)
    return shared_target_pairs(lists), lists


def shared_target_links(edges: DataFrame) -> DataFrame:
    """For each distinct edge a->b with an ASCII a, the distinct titles linking to b.

    The join (rather than exploding each list against itself) lets adaptive
    execution split a hub's many edges over several tasks, since a hub's output
    grows with the square of its in-degree.
    """
    pairs, lists = shared_target_parts(edges)
    return pairs.join(lists, "pgto").select("pgfrom", "pgto", "pgtoto")


def backlink_ids(links: DataFrame) -> DataFrame:
    """Per target title, the sorted raw source ids (duplicates kept)."""
    return links.groupBy("pl_title").agg(F.sort_array(F.collect_list("pl_from")).alias("from_ids"))


def merge_link_lists(*graphs: DataFrame) -> DataFrame:
    """Union graph tables and merge the lists of rows sharing (pgfrom, pgto).

    All links into a hub carry the same long list, so lists don't move with
    their rows.  Rows are grouped with a digest of their list, each different
    list is read again from one row that has it, and each combination of lists
    is merged once before it meets its rows.
    """
    digest = F.struct(
        F.xxhash64("pgtoto").alias("a"), F.xxhash64(F.lit(1), "pgtoto").alias("b"), F.size("pgtoto").alias("n")
    )
    rows = reduce(
        DataFrame.unionByName,
        [g.select("pgfrom", "pgto", digest.alias("digest"), F.lit(i).alias("graph")) for i, g in enumerate(graphs)],
    )
    rows = cut_lineage(rows)
    holders = cut_lineage(
        rows.groupBy("digest").agg(F.min(F.struct("graph", "pgfrom", "pgto")).alias("row")).select("row.*")
    )
    lists = reduce(
        DataFrame.unionByName,
        [
            g.alias("g")
            .join(
                holders.where(F.col("graph") == i).alias("h"),
                F.expr("g.pgfrom <=> h.pgfrom and g.pgto <=> h.pgto"),
                "left_semi",
            )
            .select(digest.alias("digest"), "pgtoto")
            for i, g in enumerate(graphs)
        ],
    )
    keys = rows.groupBy("pgfrom", "pgto").agg(F.sort_array(F.collect_set("digest")).alias("digests"))
    merged = (
        keys.select("digests")
        .distinct()
        .select("digests", F.explode("digests").alias("digest"))
        .join(lists, "digest")
        .groupBy("digests")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("pgtoto")))).alias("pgtoto"))
    )
    return keys.join(merged, "digests").select("pgfrom", "pgto", "pgtoto")


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Unordered pairs of different titles linking to each other, smaller first.

    Keying both sides by the ordered pair (a, b) means hubs are no hotter
    than any other pair.
    """
    pairs = edges.where(F.col("pgfrom") != F.col("pgto")).select("pgfrom", "pgto").distinct()
    fwd = pairs.where(F.col("pgfrom") < F.col("pgto")).select(
        F.col("pgfrom").alias("title_a"), F.col("pgto").alias("title_b")
    )
    back = pairs.where(F.col("pgfrom") > F.col("pgto")).select(
        F.col("pgto").alias("title_a"), F.col("pgfrom").alias("title_b")
    )
    return fwd.join(back, ["title_a", "title_b"], "left_semi")


def in_degree_top(edges: DataFrame, k: int = 100) -> DataFrame:
    """The k titles linked from the most distinct other titles."""
    per_title = edges.groupBy(F.col("pgto").alias("title")).agg(
        F.count_distinct(F.when(F.col("pgfrom") != F.col("pgto"), F.col("pgfrom"))).alias(
            "n_sources"
        ),
        F.count(F.lit(1)).alias("n_links"),
    )
    top = per_title.orderBy(F.desc("n_sources"), F.asc("title")).limit(k)
    w = Window.orderBy(F.desc("n_sources"), F.asc("title"))
    return top.select(F.row_number().over(w).alias("rank"), "title", "n_sources", "n_links")


def out_degree_histogram(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Number of articles (per page id) by distinct out-degree of their title."""
    deg = edges.groupBy(F.col("pgfrom").alias("page_title")).agg(
        F.count_distinct("pgto").alias("out_degree")
    )
    per_page = articles(pages).select("page_id", "page_title").join(deg, "page_title", "left")
    return per_page.groupBy(F.coalesce("out_degree", F.lit(0)).alias("out_degree")).agg(
        F.count(F.lit(1)).alias("n_pages")
    )


def dead_end_articles(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Articles whose page id is the source of no link row."""
    return (
        articles(pages)
        .join(links.select(F.col("pl_from").alias("page_id")), "page_id", "left_anti")
        .select("page_id", "page_title", "page_len")
    )


def orphan_articles(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Articles that no other existing page links to.

    Valid inbound links (article namespace, source page exists) are folded
    to the least and greatest source id per title; an article is linked by
    another page unless its title has no such link or every one comes from
    the article itself.
    """
    valid = (
        links.where(F.col("pl_namespace") == ARTICLE_NAMESPACE)
        .join(pages.select(F.col("page_id").alias("pl_from")), "pl_from", "left_semi")
        .groupBy(F.col("pl_title").alias("page_title"))
        .agg(F.min("pl_from").alias("lo"), F.max("pl_from").alias("hi"))
    )
    arts = articles(pages).select("page_id", "page_title", "page_is_redirect")
    joined = arts.join(valid, "page_title", "left")
    return joined.where(
        F.col("lo").isNull() | ((F.col("lo") == F.col("page_id")) & (F.col("hi") == F.col("page_id")))
    ).select("page_id", "page_title", "page_is_redirect")


def red_link_demand(pages: DataFrame, links: DataFrame, hourly: DataFrame) -> DataFrame:
    """Article-namespace link targets without a page, with links, sources and views."""
    per_title = (
        links.where(F.col("pl_namespace") == ARTICLE_NAMESPACE)
        .groupBy(F.col("pl_title").alias("title"))
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.count_distinct("pl_from").alias("n_sources"),
        )
    )
    red = per_title.join(
        articles(pages).select(F.col("page_title").alias("title")), "title", "left_anti"
    )
    views = hourly.groupBy("title").agg(F.sum("vcount").alias("views"))
    return red.join(views, "title", "left").select(
        "title", "n_links", "n_sources", F.coalesce("views", F.lit(0)).alias("views")
    )


def links_to_redirects(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Per redirect article: article-namespace links pointing at its title."""
    per_title = (
        links.where(F.col("pl_namespace") == ARTICLE_NAMESPACE)
        .groupBy(F.col("pl_title").alias("page_title"))
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.count_distinct("pl_from").alias("n_sources"),
        )
    )
    redirects = articles(pages).where(F.col("page_is_redirect") == 1)
    return redirects.join(per_title, "page_title").select(
        "page_id", "page_title", "n_links", "n_sources"
    )


def _count_paths(links: DataFrame) -> int:
    """How many paths of one or two links the numbered ``links`` make."""
    into = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_in"))
    out = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n_out"))
    paths = F.sum(F.col("n_in") * (F.coalesce("n_out", F.lit(0)) + 1))
    return into.join(out, "id", "left").agg(paths).first()[0] or 0


def two_hop_reach(edges: DataFrame, paths_per_task: int = PATHS_PER_TASK) -> DataFrame:
    """Per source title: distinct other titles within one and within two links.

    Paths are followed between numbers instead of titles, so that the many
    pairs to count stay small.  Self-links lead to no further title.  Paths are
    dealt by their source over as many tasks as their number needs, so a task
    keeps no more pairs in memory when the graph grows.
    """
    titles, links = numbered_graph(edges)
    first = links.select(F.col("src").alias("id"), F.col("dst").alias("t"))
    second = (
        links.alias("a")
        .join(links.alias("b"), F.col("a.dst") == F.col("b.src"))
        .where("a.src <> b.dst")
        .select(F.col("a.src").alias("id"), F.col("b.dst").alias("t"))
    )
    one = first.groupBy("id").agg(F.count("t").alias("within_1"))
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(parts, -(-_count_paths(links) // paths_per_task))
    paths = first.unionByName(second).repartition(parts, "id")
    two = paths.distinct().groupBy("id").agg(F.count("t").alias("within_2"))
    sources = edges.select(F.col("pgfrom").alias("page")).distinct()
    return (
        sources.join(titles.withColumnRenamed("title", "page"), "page", "left")
        .join(one, "id", "left")
        .join(two, "id", "left")
        .select(
            "page",
            F.coalesce("within_1", F.lit(0)).alias("within_1"),
            F.coalesce("within_2", F.lit(0)).alias("within_2"),
        )
    )


def co_linked_titles(edges: DataFrame, most: int = 10) -> DataFrame:
    """For each linked title, the titles most often linked from the same articles.

    Returns title, rank (1 to ``most``, ties to the least related title),
    related_title and n_articles, the distinct articles that link to both.
    Pairs are counted by number, in one direction; numbers have the order of titles.
    """
    titles, links = numbered_graph(edges, self_links=True)
    counts = (
        links.alias("a")
        .join(links.alias("b"), "src")
        .where("a.dst < b.dst")
        .groupBy(F.col("a.dst").alias("low"), F.col("b.dst").alias("high"))
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )
    both = F.array(
        F.struct(F.col("low").alias("id"), F.col("high").alias("related")),
        F.struct(F.col("high").alias("id"), F.col("low").alias("related")),
    )
    order = Window.partitionBy("id").orderBy(F.desc("n_articles"), "related")
    ranked = (
        counts.select(F.explode(both).alias("pair"), "n_articles")
        .select("pair.id", "pair.related", "n_articles")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
    )
    return (
        ranked.join(titles, "id")
        .join(titles.select(F.col("id").alias("related"), F.col("title").alias("related_title")), "related")
        .select("title", "rank", "related_title", "n_articles")
    )


def missing_links(edges: DataFrame, most: int = 10) -> DataFrame:
    """For each title, new links to suggest: what the pages it links to link to.

    Returns title, rank (1 to ``most``, ties to the least suggested title),
    suggested_title and n_via, the distinct linked titles that link to it.
    A title never gets itself or a title that it links to already.
    """
    links = edges.select(F.col("pgfrom").alias("title"), F.col("pgto").alias("via")).distinct()
    onward = links.select(F.col("title").alias("via"), F.col("via").alias("suggested_title"))
    # Counts are summed on the map side, before linked titles are taken out.
    counts = (
        links.join(onward, "via")
        .where("title <> suggested_title")
        .groupBy("title", "suggested_title")
        .agg(F.count(F.lit(1)).alias("n_via"))
        .join(links.withColumnRenamed("via", "suggested_title"), ["title", "suggested_title"], "left_anti")
    )
    order = Window.partitionBy("title").orderBy(F.desc("n_via"), "suggested_title")
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("title", "rank", "suggested_title", "n_via")
    )


def article_features(pages: DataFrame, links: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per article with its views, active days, and links out and in.

    Stored view titles are percent-decoded once, so encoded and raw spellings
    add up; a title whose bytes are not UTF-8 stays as it is.
    """
    literal = F.regexp_replace(F.regexp_replace("title", r"%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B")
    plain = F.url_decode(literal)
    # Bytes that are no UTF-8 decode to U+FFFD, which a title may also hold itself.
    own_signs = F.regexp_count("title", F.lit(r"(?i)\x{FFFD}|%EF%BF%BD"))
    broken = F.regexp_count(plain, F.lit(r"\x{FFFD}")) > own_signs
    viewed = (
        daily.select(F.when(broken, F.col("title")).otherwise(plain).alias("page_title"), "day", "vcount")
        .groupBy("page_title")
        .agg(F.sum("vcount").alias("views"), F.count_distinct("day").alias("active_days"))
    )
    to_articles = links.where("pl_namespace = 0").select("pl_from", "pl_title").distinct()
    out = to_articles.groupBy(F.col("pl_from").alias("page_id")).agg(
        F.count("pl_title").alias("n_out")
    )
    incoming = to_articles.groupBy(F.col("pl_title").alias("page_title")).agg(
        F.count("pl_from").alias("n_linking")
    )
    own = to_articles.select(
        F.col("pl_from").alias("page_id"), F.col("pl_title").alias("page_title"), F.lit(1).alias("own")
    )
    zero = F.lit(0).cast("bigint")
    return (
        articles(pages)
        .select("page_id", "page_title")
        .join(viewed, "page_title", "left")
        .join(out, "page_id", "left")
        .join(incoming, "page_title", "left")
        .join(own, ["page_id", "page_title"], "left")
        .select(
            "page_id",
            "page_title",
            F.coalesce("views", zero).alias("views"),
            F.coalesce("active_days", zero).cast("int").alias("active_days"),
            F.coalesce("n_out", zero).alias("n_out"),
            (F.coalesce("n_linking", zero) - F.coalesce("own", zero)).alias("n_in"),
        )
    )
