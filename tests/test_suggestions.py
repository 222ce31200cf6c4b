"""Suggested titles and links against plain versions that compare everything."""

from __future__ import annotations

import random

from pagegraph.operators import graph, lookup


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_suggested_titles_are_the_nearest_of_all(spark):
    signs = random.Random(3)

    def titles(n: int, longest: int) -> set[str]:
        return {"".join(signs.choices("aBé日😀", k=signs.randrange(longest))) for _ in range(n)}

    stored = {t: signs.randrange(4) for t in titles(300, 12) | {"Main_Page", "main_page"}}
    missed = (titles(300, 12) | {"", "Mian_Page", "MAIN_PAGE", "Main_Pages_of"}) - stored.keys()
    want = set()
    for title in missed:
        distance, fewer, best = min((edits(title.lower(), s.lower()), -v, s) for s, v in stored.items())
        if distance <= 2:
            want.add((title, 1, best, distance, -fewer))
    hourly = spark.createDataFrame(list(stored.items()), "title string, vcount bigint")
    misses = spark.createDataFrame([(t, 1) for t in missed], "title string, n_requests bigint")
    got = [tuple(row) for row in lookup.title_suggestions(misses, hourly).collect()]
    assert len(got) == len(want)
    assert set(got) == want


def test_links_are_suggested_by_how_many_linked_pages_have_them(spark):
    links = [("a", "b"), ("a", "c"), ("b", "x"), ("c", "x"), ("c", "y"), ("b", "a"), ("b", "c"), ("x", "x")]
    edges = spark.createDataFrame(links + links[:3], "pgfrom string, pgto string")
    got = {tuple(row) for row in graph.missing_links(edges).collect()}
    assert got == {("a", 1, "x", 2), ("a", 2, "y", 1), ("b", 1, "y", 1)}


def test_nothing_stored_suggests_nothing(spark):
    hourly = spark.createDataFrame([], "title string, vcount bigint")
    misses = spark.createDataFrame([("a", 1)], "title string, n_requests bigint")
    assert lookup.title_suggestions(misses, hourly).isEmpty()
