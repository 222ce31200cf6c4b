"""Graph algorithms against plain-Python versions, on the resolved edges of the
smallest scale and on a hand-made graph with cycles, self-links and duplicates."""

from __future__ import annotations

import glob

import pytest

import brute
import helpers
from pagegraph.operators import graph_algorithms as algo
from pagegraph.plans.graph_jobs import edges as resolved_edges
from pagegraph.session import shared_dir

# A small graph: two 3-cycles joined one way, a self-link, a duplicate edge,
# a dead end and an isolated self-linked title.
HAND_MADE = [
    ("A", "B"), ("B", "C"), ("C", "A"), ("A", "B"),
    ("C", "D"), ("D", "E"), ("E", "F"), ("F", "D"),
    ("F", "G"), ("G", "G"), ("H", "H"), ("É", "A"),
]


@pytest.fixture(scope="module")
def graphs(spark):
    small = resolved_edges(spark, helpers.data_dir("sf0.001"))
    return {
        "hand": spark.createDataFrame(HAND_MADE, "pgfrom string, pgto string"),
        "sf0.001": small,
    }


def _pairs(df):
    return [(r[0], r[1]) for r in df.collect()]


@pytest.mark.parametrize("name", ["hand", "sf0.001"])
def test_page_rank(graphs, name):
    df = graphs[name]
    want = brute.page_rank(_pairs(df))
    got = {r["title"]: r["rank"] for r in algo.page_rank(df).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for t, r in want.items():
        assert abs(got[t] - r) / r < 1e-4, t


@pytest.mark.parametrize("name", ["hand", "sf0.001"])
def test_weak_components(graphs, name):
    df = graphs[name]
    got = {r["title"]: (r["component"], r["size"]) for r in algo.weakly_connected_components(df).collect()}
    assert got == brute.components(_pairs(df))


@pytest.mark.parametrize("name", ["hand", "sf0.001"])
def test_strong_components(graphs, name):
    df = graphs[name]
    got = {
        r["title"]: (r["component"], r["size"])
        for r in algo.strongly_connected_components(df).collect()
    }
    assert got == brute.strong_components(_pairs(df))


@pytest.mark.parametrize("name,root", [("hand", "A"), ("sf0.001", "Welcome_Page")])
def test_link_distance(graphs, name, root):
    df = graphs[name]
    got = {r["title"]: (r["distance"], r["n_paths"]) for r in algo.link_distance(df, root).collect()}
    assert got == brute.distances(_pairs(df), root)


@pytest.mark.parametrize("name", ["hand", "sf0.001"])
def test_core_numbers(graphs, name):
    df = graphs[name]
    got = {r["title"]: (r["degree"], r["core"]) for r in algo.core_numbers(df).collect()}
    assert got == brute.cores(_pairs(df))


@pytest.mark.parametrize("name", ["hand", "sf0.001"])
def test_triangles(graphs, name):
    df = graphs[name]
    got = {r["title"]: r["triangles"] for r in algo.triangle_counts(df).collect()}
    assert got == brute.triangles(_pairs(df))


def test_label_propagation_keeps_every_title(graphs):
    df = graphs["hand"]
    got = algo.label_propagation(df).collect()
    assert sorted(r["title"] for r in got) == brute.nodes_of(_pairs(df))
    comps = brute.components(_pairs(df))
    for r in got:
        # A community never crosses a weak component, and its size is consistent.
        assert comps[r["community"]][0] == comps[r["title"]][0]
    sizes = {}
    for r in got:
        sizes[r["community"]] = sizes.get(r["community"], 0) + 1
    assert all(sizes[r["community"]] == r["size"] for r in got)


def test_empty_graph_gives_empty_results(spark):
    empty = spark.createDataFrame([], "pgfrom string, pgto string")
    for fn in (
        algo.page_rank,
        algo.weakly_connected_components,
        algo.strongly_connected_components,
        algo.core_numbers,
        algo.triangle_counts,
        algo.label_propagation,
    ):
        assert fn(empty).count() == 0, fn.__name__
    assert algo.link_distance(empty, "A").count() == 0


@pytest.mark.parametrize("name", ["core_numbers", "weakly_connected_components", "label_propagation", "page_rank", "strongly_connected_components"])
def test_rounds_store_numbers_instead_of_titles(spark, graphs, name):
    folder = f"{shared_dir(spark)}/pagegraph"
    before = set(glob.glob(f"{folder}/*"))
    getattr(algo, name)(graphs["hand"]).collect()
    stored = set(glob.glob(f"{folder}/*")) - before
    titled = [path for path in stored if "string" in dict(spark.read.parquet(path).dtypes).values()]
    assert len(stored) > 2 and len(titled) == 1
