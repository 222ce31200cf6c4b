"""Small hand-worked cases: title normalisation, parsing, the graph tables and
the node tree of a graph answer."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pagegraph.functions.parsing import file_hour, line_reason, strict_count, taken_dump_file
from pagegraph.functions.titles import is_ascii, normalize_title
from pagegraph.operators import graph, lookup, views


@pytest.mark.parametrize(
    "typed,want",
    [
        ("new york", "New_York"),
        (" NASA", "Nasa"),
        ("bacon ", "Bacon_"),
        ("o'neil", "O'Neil"),
        ("3d printing", "3D_Printing"),
        ("élan vital", "Élan_Vital"),
        ("　tokyo\ttower", "Tokyo\tTower"),
        ("", ""),
        ("  ", ""),
        ("ǆungla", "ǅungla"),
        ("東京 tower", "東京_Tower"),
    ],
)
def test_normalize_title(spark, typed, want):
    got = spark.createDataFrame([(typed,)], "t string").select(normalize_title("t")).first()[0]
    assert got == want


def test_normalize_keeps_null(spark):
    assert spark.createDataFrame([(None,)], "t string").select(normalize_title("t")).first()[0] is None


@pytest.mark.parametrize(
    "title,want",
    [("Plain_ASCII", True), ("", True), ("Café", False), ("A B", False), ("東京", False)],
)
def test_is_ascii(spark, title, want):
    assert spark.createDataFrame([(title,)], "t string").select(is_ascii("t")).first()[0] is want


@pytest.mark.parametrize(
    "line,reason,count",
    [
        ("en Bacon 10 0", None, 10),
        ("en Bacon 10", None, 10),
        ("en Bacon +7 0", None, 7),
        ("en Bacon -3 0", None, -3),
        ("broken", "too_few_fields", None),
        ("", "too_few_fields", None),
        ("en Bacon", "too_few_fields", None),
        ("en Bacon x 0", "bad_count", None),
        ("en Bacon 7.0 0", "bad_count", None),
        ("en Bacon 12x 0", "bad_count", None),
        ("en  Bacon 3 0", "bad_count", None),
        ("en Bacon - 0", "bad_count", None),
        ("en Bacon 99999999999999999999 0", "bad_count", None),
        ("en Bacon 9223372036854775807 0", None, 9223372036854775807),
    ],
)
def test_line_reason(spark, line, reason, count):
    row = (
        spark.createDataFrame([(line,)], "v string")
        .select(line_reason("v"), strict_count(F.get(F.split("v", " ", -1), 2)))
        .first()
    )
    assert row[0] == reason
    assert row[1] == count


@pytest.mark.parametrize(
    "key,taken,hour",
    [
        ("pageviews/2016/2016-12/pageviews-20161201-000000.gz", True, dt.datetime(2016, 12, 1, 0)),
        ("pageviews/2016/2016-12/pageviews-20161201-130001.gz", True, dt.datetime(2016, 12, 1, 13)),
        ("pageviews/2016/2016-12/projectviews-20161201-000000", False, dt.datetime(2016, 12, 1, 0)),
        ("pageviews/2016/2016-12/md5sums.txt", False, None),
        ("pageviews/dumps/page.sql.gz", False, None),
        ("other/pageviews-20161201-000000.gz", False, dt.datetime(2016, 12, 1, 0)),
    ],
)
def test_taken_files_and_hours(spark, key, taken, hour):
    row = spark.createDataFrame([(key,)], "k string").select(taken_dump_file("k"), file_hour("k")).first()
    assert row[0] is taken
    assert row[1] == hour


# The graph example: A->B twice, A->C, A->Z, B->C, B->D, C->A, C->C, É->B.
EDGES = [
    ("A", "B"), ("A", "B"), ("A", "C"), ("A", "Z"), ("B", "C"),
    ("B", "D"), ("C", "A"), ("C", "C"), ("É", "B"),
]


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame(EDGES, "pgfrom string, pgto string")


def _graph_rows(df):
    return {(r["pgfrom"], r["pgto"]): list(r["pgtoto"]) for r in df.collect()}


def test_two_hop_links(edges):
    assert _graph_rows(graph.two_hop_links(edges)) == {
        ("A", "B"): ["C", "D"],
        ("A", "C"): ["A", "C"],
        ("B", "C"): ["A", "C"],
        ("C", "A"): ["B", "B", "C", "Z"],
        ("C", "C"): ["A", "C"],
        ("É", "B"): ["C", "D"],
    }


def test_two_hop_links_keeping_dead_ends(edges):
    rows = _graph_rows(graph.two_hop_links(edges, keep_dead_ends=True))
    assert rows[("A", "Z")] == [] and rows[("B", "D")] == []
    assert len(rows) == 8


def test_shared_target_links(edges):
    assert _graph_rows(graph.shared_target_links(edges)) == {
        ("A", "B"): ["A", "É"],
        ("A", "C"): ["A", "B", "C"],
        ("A", "Z"): ["A"],
        ("B", "C"): ["A", "B", "C"],
        ("B", "D"): ["B"],
        ("C", "A"): ["C"],
        ("C", "C"): ["A", "B", "C"],
    }


def test_merged_lists_are_distinct_and_sorted(edges):
    rows = _graph_rows(graph.merge_link_lists(graph.two_hop_links(edges), graph.shared_target_links(edges)))
    assert rows[("C", "A")] == ["B", "C", "Z"]
    assert rows[("A", "B")] == ["A", "C", "D", "É"]
    assert rows[("A", "Z")] == ["A"]


def test_adjacency_sizes_add_up(edges):
    sizes = graph.out_adjacency(edges).select(F.sum(F.size("links"))).first()[0]
    assert sizes == len(EDGES)


def test_neighbourhood_tree(spark, edges):
    requests = spark.createDataFrame(
        [(1, dt.datetime(2022, 1, 1), "graph", " a"), (2, dt.datetime(2022, 1, 1), "graph", "zzz")],
        "request_id bigint, submitted_at timestamp, form string, title_text string",
    )
    answers = lookup.graph_lookup(requests, graph.two_hop_links(edges))
    nodes = sorted((r["node_id"], r["name"], r["depth"], r["grp"]) for r in lookup.neighbourhood_nodes(answers).collect())
    assert [n[1] for n in nodes] == ["A", "B", "C", "D", "C", "A", "C"]
    assert [n[2] for n in nodes] == [0, 1, 2, 2, 1, 2, 2]
    links = sorted(
        (r["source"], r["target"], r["value"], r["distance"])
        for r in lookup.neighbourhood_links(answers).collect()
    )
    assert links == [(1, 0, 2, 5), (2, 1, 1, 7), (3, 1, 1, 7), (4, 0, 5, 5), (5, 4, 1, 7), (6, 4, 1, 7)]


def test_percent_change_example(spark):
    hourly = spark.createDataFrame(
        [
            ("Bacon", dt.datetime(2016, 12, 1, 0), 15),
            ("Bacon", dt.datetime(2016, 12, 1, 1), 30),
            ("Bacon", dt.datetime(2016, 12, 2, 0), 12),
            ("Zero", dt.datetime(2016, 12, 1, 0), 0),
            ("Zero", dt.datetime(2016, 12, 1, 1), 4),
        ],
        "title string, ts timestamp, vcount bigint",
    )
    got = {(r["title"], r["ts"].hour, r["ts"].day): r["pct_change"] for r in views.percent_change(hourly).collect()}
    assert got[("Bacon", 0, 1)] == 0.0
    assert got[("Bacon", 1, 1)] == 100.0
    assert got[("Bacon", 0, 2)] == -20.0
    assert got[("Zero", 0, 1)] is None
    assert got[("Zero", 1, 1)] == 0.0


def test_latest_landing_replaces_earlier(spark):
    # Made-up records: the same converted file landed twice with different counts.
    t1, t2 = dt.datetime(2022, 11, 14, 3), dt.datetime(2022, 11, 15, 3)
    f = "processed/pageviews-2022-11-14-010000.json"
    records = spark.createDataFrame(
        [
            ("Bacon", "10", "2022-11-14-010000", "en", f, t1),
            ("Bacon", "4", "2022-11-14-010000", "en", f, t2),
            ("Bacon", "4", "2022-11-14-010000", "en", f, t2),
            ("Bacon", " 1", "2022-11-14-010000", "en.m", f, t2),
            ("Bacon", "x", "2022-11-14-010000", "en", f, t2),
            (None, "3", "2022-11-14-010000", "en", f, t2),
        ],
        "title string, vcount string, ymdh string, prj string, file_name string, landed_at timestamp",
    )
    rows = views.hourly_views(records).collect()
    assert [(r["title"], r["vcount"]) for r in rows] == [("Bacon", 8)]
    both = views.all_access_hourly(records).first()
    assert (both["desktop"], both["mobile"], both["total"]) == (8, 1, 9)


def _dealt_by(df) -> str:
    """What the rows of ``df`` are dealt by, in every shuffle of its plan."""
    return " ".join(re.findall(r"hashpartitioning\([^)]*\)", df._jdf.queryExecution().executedPlan().toString()))


def test_co_linked_pairs_are_counted_by_number(spark):
    edges = spark.createDataFrame(
        [("p", "b"), ("p", "a"), ("p", "a"), ("p", "p"), ("q", "a"), ("q", "b"), ("r", "c")], "pgfrom string, pgto string")
    found = graph.co_linked_titles(edges)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", 1, "b", 2), ("a", 2, "p", 1), ("b", 1, "a", 2), ("b", 2, "p", 1), ("p", 1, "a", 1), ("p", 2, "b", 1)]
    assert "related_title" not in _dealt_by(found)


def test_two_hop_reach_is_counted_by_number(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("a", "b"), ("b", "a"), ("b", "c"), ("c", "c"), ("d", "a"), ("d", "d")], "pgfrom string, pgto string")
    found = graph.two_hop_reach(edges)
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1, 2), ("b", 2, 2), ("c", 0, 0), ("d", 1, 2)]
    assert not re.search(r"page#\d+, t#", _dealt_by(found))
