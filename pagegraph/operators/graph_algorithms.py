"""Iterative graph algorithms over the title link graph, as DataFrame rounds.

Nodes are titles (every pgfrom or pgto of the resolved edges).  Each
algorithm runs rounds of joins and aggregations; after every round the state
is stored in the shared checkpoint folder, which cuts the lineage so
plans stay short and a lost executor recomputes only the current round.
Loops end on a convergence test computed by Spark (a count or a max); only
that one number reaches the driver.

Hubs: edges are always pre-aggregated per key before they meet a per-node
table, so a title with millions of in-links is folded by partial
aggregation, and per-node state has exactly one row per title.

Rounds work on numbers instead of titles.  Numbers follow the order of the
titles, so the least number stands for the least title.  Links are dealt by
their source once and kept that way, so a round moves only node state and
what nodes send along their links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.session import cut_lineage


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every title that is a source or target of an edge: one column ``title``."""
    return (
        edges.select(F.col("pgfrom").alias("title"))
        .unionByName(edges.select(F.col("pgto").alias("title")))
        .distinct()
    )


def directed_links(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs without self-links."""
    return (
        edges.where(F.col("pgfrom") != F.col("pgto"))
        .select(F.col("pgfrom").alias("src"), F.col("pgto").alias("dst"))
        .distinct()
    )


def undirected_links(edges: DataFrame) -> DataFrame:
    """The simple undirected graph as both directions of each pair: (src, dst)."""
    one_way = directed_links(edges)
    back = one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return one_way.unionByName(back).distinct()


def numbered_graph(edges: DataFrame, self_links: bool = False) -> tuple[DataFrame, DataFrame]:
    """Titles with their numbers (title, id), and the distinct links between
    different titles, or all distinct links, by number (src, dst)."""
    titles = cut_lineage(
        graph_nodes(edges).orderBy("title").select("title", F.monotonically_increasing_id().alias("id"))
    )
    links = (
        edges.where(F.lit(self_links) | (F.col("pgfrom") != F.col("pgto")))
        .join(titles.select(F.col("title").alias("pgfrom"), F.col("id").alias("src")), "pgfrom")
        .join(titles.select(F.col("title").alias("pgto"), F.col("id").alias("dst")), "pgto")
        .select("src", "dst")
        .distinct()
    )
    return titles, cut_lineage(links)


def both_ways(links: DataFrame) -> DataFrame:
    """Numbered links in both directions, each once."""
    return links.union(links.select("dst", "src")).distinct()


def kept_by(links: DataFrame, key: str) -> DataFrame:
    """``links`` dealt and sorted by ``key`` and kept so until ``unpersist``."""
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.repartition(parts, key).sortWithinPartitions(key).persist()


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7) -> DataFrame:
    """PageRank of every title: title, rank (ranks sum to 1).

    Edges are the distinct non-self links; a node without out-links spreads
    its rank evenly over all N nodes.  Rounds run until the largest relative
    change of any rank is below ``tol``; the error of the result is then a
    few times ``tol`` relative to each rank.
    """
    titles, links = numbered_graph(edges)
    n = titles.count()
    if n == 0:
        return titles.select("title", F.lit(0.0).alias("rank"))
    out_deg = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    ranks = cut_lineage(
        titles.select("id").join(out_deg, "id", "left").select("id", F.lit(1.0 / n).alias("rank"), "out")
    )
    links = kept_by(links, "src")
    dangling_mass = ranks.where("out is null").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    base = (1.0 - damping) / n
    while True:
        contrib = (
            links.join(ranks.select(F.col("id").alias("src"), (F.col("rank") / F.col("out")).alias("share")), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum("share").alias("c"))
        )
        new = cut_lineage(
            ranks.select("id", "out", F.col("rank").alias("old"))
            .join(contrib, "id", "left")
            .select(
                "id",
                (
                    F.lit(base)
                    + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))
                ).alias("rank"),
                "out",
                "old",
            )
        )
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
            F.coalesce(F.sum(F.when(F.col("out").isNull(), F.col("rank"))), F.lit(0.0)).alias("dm"),
        ).first()
        ranks, dangling_mass = new.select("id", "rank", "out"), stats["dm"]
        if stats["change"] is None or stats["change"] < tol:
            links.unpersist()
            return titles.join(ranks, "id").select("title", "rank")


def _min_label_rounds(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate the least label along ``links`` (src -> dst) until nothing changes.

    Each round every node takes the least of its own label and the labels of
    its in-neighbours, then jumps to its label's label (a shortcut that
    halves distances), so rounds grow with the logarithm of path lengths.
    Nodes and labels (id, label) are numbers.
    """
    links = kept_by(links, "src")
    while True:
        incoming = (
            links.join(labels.select(F.col("id").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("cand"))
        )
        stepped = labels.join(incoming, "id", "left").select(
            "id",
            F.least("label", F.coalesce("cand", "label")).alias("label"),
            F.col("label").alias("old"),
        )
        # The label's own label of the round before: no second pass over the links.
        hop = labels.select(F.col("id").alias("label"), F.col("label").alias("label2"))
        new = cut_lineage(
            stepped.join(hop, "label", "left").select(
                "id",
                F.least("label", F.coalesce("label2", "label")).alias("label"),
                "old",
            )
        )
        changed = new.where(F.col("label") != F.col("old")).count()
        labels = new.select("id", "label")
        if changed == 0:
            links.unpersist()
            return labels


def _named_groups(titles: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Numbered nodes and labels as titles: title, ``name`` (the label's title), size."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    groups = sizes.join(titles.select(F.col("id").alias("label"), F.col("title").alias(name)), "label")
    return labels.join(groups, "label").join(titles, "id").select("title", name, "size")


def weakly_connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph: title, component (least title), size."""
    titles, links = numbered_graph(edges)
    labels = _min_label_rounds(both_ways(links), titles.select("id", F.col("id").alias("label")))
    return _named_groups(titles, labels, "component")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Strongly connected components: title, component (least title), size.

    Forward-backward colouring: every remaining node takes the least title
    that reaches it (forward propagation of minima).  A node whose colour is
    itself roots its colour class; the nodes of that class that reach the
    root backwards, inside the class, form the root's component, and the
    root is its least title.  Those nodes leave the graph and the rounds
    repeat on the rest.  Nodes without in-links or out-links among the
    remaining nodes are trimmed first as components of their own.
    """
    titles, links = numbered_graph(edges)
    nodes = titles.select("id")
    # Finished components, as lazy pieces over checkpointed tables.
    pieces = []
    remaining, n_remaining = nodes, nodes.count()
    while True:
        # Trim nodes that cannot lie on a cycle among the remaining nodes.
        while True:
            live = links.join(remaining.select(F.col("id").alias("src")), "src", "left_semi").join(
                remaining.select(F.col("id").alias("dst")), "dst", "left_semi"
            )
            has_in = live.select(F.col("dst").alias("id")).distinct()
            has_out = live.select(F.col("src").alias("id")).distinct()
            keep = cut_lineage(
                remaining.join(has_in, "id", "left_semi").join(has_out, "id", "left_semi")
            )
            n_keep = keep.count()
            if n_keep < n_remaining:
                trimmed = remaining.join(keep, "id", "left_anti")
                pieces.append(trimmed.select("id", F.col("id").alias("label")))
            trimmed_any = n_keep < n_remaining
            remaining, n_remaining, links = keep, n_keep, cut_lineage(live)
            if not trimmed_any:
                break
        if n_remaining == 0:
            break
        colours = _min_label_rounds(links, remaining.select("id", F.col("id").alias("label")))
        colour_of = colours.select("id", F.col("label").alias("colour"))
        same = (
            links.join(colour_of.select(F.col("id").alias("src"), F.col("colour").alias("cs")), "src")
            .join(colour_of.select(F.col("id").alias("dst"), F.col("colour").alias("cd")), "dst")
            .where(F.col("cs") == F.col("cd"))
            .select("src", "dst", F.col("cs").alias("colour"))
        )
        same = cut_lineage(same)
        found = cut_lineage(colour_of.where(F.col("id") == F.col("colour")))
        n_found = found.count()
        while True:
            back = (
                same.join(
                    found.select(F.col("id").alias("dst"), "colour"), ["dst", "colour"], "left_semi"
                )
                .select(F.col("src").alias("id"), "colour")
                .join(found.select("id"), "id", "left_anti")
                .distinct()
            )
            grown = cut_lineage(found.unionByName(back))
            n_grown = grown.count()
            found, added, n_found = grown, n_grown - n_found, n_grown
            if added == 0:
                break
        pieces.append(found.select("id", F.col("colour").alias("label")))
        remaining = cut_lineage(remaining.join(found.select("id"), "id", "left_anti"))
        n_remaining -= n_found
        links = cut_lineage(
            links.join(remaining.select(F.col("id").alias("src")), "src", "left_semi").join(
                remaining.select(F.col("id").alias("dst")), "dst", "left_semi"
            )
        )
    done = nodes.select("id", F.col("id").alias("label")).limit(0)
    for piece in pieces:
        done = done.unionByName(piece)
    return _named_groups(titles, cut_lineage(done), "component")


def link_distance(edges: DataFrame, root: str) -> DataFrame:
    """Breadth-first distances from ``root``: title, distance, n_paths.

    n_paths counts distinct shortest paths over distinct edges; each level's
    counts are the sums over the previous level's in-neighbours.  Only the
    new frontier is checkpointed per level; the reached set is the union of
    the checkpointed frontiers, whose plan grows by one scan per level.
    """
    links = cut_lineage(
        edges.select(F.col("pgfrom").alias("src"), F.col("pgto").alias("dst")).distinct()
    )
    frontier = cut_lineage(
        graph_nodes(edges)
        .where(F.col("title") == root)
        .select("title", F.lit(0).alias("distance"), F.lit(1).cast("bigint").alias("n_paths"))
    )
    reached = frontier
    level = 0
    while not frontier.isEmpty():
        level += 1
        step = (
            links.join(frontier.select(F.col("title").alias("src"), "n_paths"), "src")
            .groupBy(F.col("dst").alias("title"))
            .agg(F.sum("n_paths").alias("n_paths"))
            .join(reached.select("title"), "title", "left_anti")
            .select("title", F.lit(level).alias("distance"), "n_paths")
        )
        frontier = cut_lineage(step)
        reached = reached.unionByName(frontier)
    return reached


def core_numbers(edges: DataFrame) -> DataFrame:
    """k-core number and degree of every title in the simple undirected graph.

    Starts from each node's degree and repeatedly replaces it by the h-index
    of its neighbours' values (the largest h with at least h neighbours at
    h or more), which decreases to the core number.  The h-index needs no
    per-node list: neighbour values are counted per (node, value), and a
    running count over values in descending order gives, for each value,
    how many neighbours have at least that value.

    After the first round only nodes with a neighbour that fell below their
    own value are looked at again, as no other node can change.
    """
    titles, links = numbered_graph(edges)
    links = kept_by(both_ways(links), "src")
    degree = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    degrees = cut_lineage(
        titles.select("id").join(degree, "id", "left").select("id", F.coalesce("degree", F.lit(0)).alias("degree"))
    )
    state = degrees.select("id", F.col("degree").alias("core"))
    active = state.where("core > 0")
    w = Window.partitionBy("id").orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        counts = (
            links.join(active.select(F.col("id").alias("src"), F.col("core").alias("own")), "src")
            .join(state.select(F.col("id").alias("dst"), F.col("core").alias("v")), "dst")
            # Values above a node's own count as its own: it never rises.
            .groupBy(F.col("src").alias("id"), F.least("v", "own").alias("v"))
            .agg(F.count(F.lit(1)).alias("c"))
        )
        h = (
            counts.withColumn("at_least", F.sum("c").over(w))
            .groupBy("id")
            .agg(F.max(F.least(F.col("v"), F.col("at_least"))).alias("h"))
        )
        fallen = cut_lineage(active.join(h, "id").where("h < core").select("id", "h"))
        if fallen.isEmpty():
            links.unpersist()
            return titles.join(degrees, "id").join(state, "id").select("title", "degree", "core")
        state = cut_lineage(
            state.join(fallen, "id", "left").select("id", F.coalesce("h", "core").alias("core"))
        )
        lowest = (
            links.join(fallen.select(F.col("id").alias("src"), "h"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("h").alias("lowest"))
        )
        active = cut_lineage(state.join(lowest, "id").where("lowest < core").select("id", "core"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through every title in the simple undirected graph.

    Each undirected edge is oriented from the endpoint with the lower
    (degree, title) to the higher one.  Every triangle then has exactly one
    apex with edges to both others, and an apex has at most sqrt(2m)
    oriented edges, so the wedges enumerated per apex stay bounded
    (the degree-ordered node-iterator algorithm).  A wedge is closed when
    its two ends are joined by an oriented edge.
    """
    links = undirected_links(edges)
    degree = links.groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("deg"))
    ranked = cut_lineage(
        links.join(degree.select(F.col("title").alias("src"), F.col("deg").alias("ds")), "src")
        .join(degree.select(F.col("title").alias("dst"), F.col("deg").alias("dd")), "dst")
        .where(
            (F.col("ds") < F.col("dd"))
            | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
        )
        .select(F.col("src").alias("u"), F.col("dst").alias("v"), F.col("dd").alias("dv"))
    )
    a = ranked.select("u", F.col("v").alias("x"), F.col("dv").alias("dx"))
    b = ranked.select("u", F.col("v").alias("y"), F.col("dv").alias("dy"))
    wedges = a.join(b, "u").where(
        (F.col("dx") < F.col("dy")) | ((F.col("dx") == F.col("dy")) & (F.col("x") < F.col("y")))
    )
    closing = ranked.select(F.col("u").alias("x"), F.col("v").alias("y"))
    closed = wedges.join(closing, ["x", "y"], "left_semi")
    per_node = (
        closed.select(F.explode(F.array("u", "x", "y")).alias("title"))
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return graph_nodes(edges).join(per_node, "title", "left").select(
        "title", F.coalesce("triangles", F.lit(0)).alias("triangles")
    )


def label_propagation(edges: DataFrame) -> DataFrame:
    """Communities by synchronous label propagation on the undirected graph.

    Every title starts with its own label.  In each round every title adopts
    the label most frequent among its neighbours, ties to the least label;
    titles without neighbours keep theirs.  Rounds stop when no label
    changes, or when labels only swap back and forth between two states, as
    synchronous rounds can.  Returns title, community (a label),
    size (titles sharing it).
    """
    titles, links = numbered_graph(edges)
    links = kept_by(both_ways(links), "src")
    labels = titles.select("id", F.col("id").alias("label"), F.lit(None).cast("bigint").alias("old"))
    while True:
        counts = (
            links.join(labels.select(F.col("id").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("id"), "label")
            .agg(F.count(F.lit(1)).alias("c"))
        )
        best = counts.groupBy("id").agg(
            F.min(F.struct((-F.col("c")).alias("neg"), F.col("label").alias("label"))).alias("b")
        )
        new = cut_lineage(
            labels.join(best, "id", "left").select(
                "id",
                F.coalesce(F.col("b.label"), F.col("label")).alias("label"),
                F.col("label").alias("old"),
                F.col("old").alias("older"),
            )
        )
        moved = new.agg(
            F.count_if(F.col("label") != F.col("old")).alias("once"),
            F.count_if(~F.col("label").eqNullSafe(F.col("older"))).alias("twice"),
        ).first()
        labels = new.select("id", "label", "old")
        if moved["once"] == 0 or moved["twice"] == 0:
            break
    links.unpersist()
    return _named_groups(titles, labels.select("id", "label"), "community")
