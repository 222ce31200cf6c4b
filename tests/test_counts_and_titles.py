"""Hand-worked cases of very large counts and of percent-encoded titles."""

from __future__ import annotations

import datetime as dt

from pagegraph.operators import graph, views

MOST = 2**63 - 1


def test_sums_beyond_the_largest_number_stay_there(spark):
    counts = {
        "plain": [3, 4, -2],
        "negative": [-3, 1],
        "halves": [2**32 - 1, 1, 2**40],
        "full": [MOST - 1, 1],
        "over": [MOST, MOST, 5],
        "back": [MOST, 5, -10],
        "under": [-MOST, -MOST],
    }
    rows = [
        ("en", title, "2022-11-14-030000", str(count), f"f{i}", "1")
        for title, all_counts in counts.items()
        for i, count in enumerate(all_counts)
    ]
    names = "prj string, title string, ymdh string, vcount string, file_name string, landed_at string"
    records = spark.createDataFrame(rows, names)
    want = {t: max(min(sum(c), MOST), -MOST - 1) for t, c in counts.items()}
    hourly = views.hourly_views(records)
    for table in (hourly, views.daily_views(hourly), views.daily_from_records(records)):
        assert {r["title"]: r["vcount"] for r in table.collect()} == want


def test_article_features_of_encoded_titles(spark):
    """Encoded and raw spellings add up; broken bytes leave a title as it is stored."""
    pages = spark.createDataFrame(
        [(1, 0, "Café"), (2, 0, "A\ufffdB"), (3, 0, "A%FFB"), (4, 0, "100%"), (5, 0, "C++"), (6, 1, "Café")],
        "page_id int, page_namespace int, page_title string",
    )
    links = spark.createDataFrame(
        [(1, 0, "C++"), (1, 0, "C++"), (1, 0, "Café"), (2, 0, "Café"), (4, 0, "Café"), (5, 1, "Café")],
        "pl_from int, pl_namespace int, pl_title string",
    )
    first, second = dt.date(2022, 11, 14), dt.date(2022, 11, 15)
    daily = spark.createDataFrame(
        [
            (first, "Café", 1), (first, "Caf%C3%A9", 10), (second, "Caf%c3%a9", 100),
            (first, "A%EF%BF%BDB", 2), (first, "A\ufffdB", 20),
            (first, "A%FFB", 3), (second, "A\ufffd%FFB", 30),
            (first, "100%", 4), (second, "100%25", 40),
            (first, "C++", 5), (first, "C%2B%2B", 50),
        ],
        "day date, title string, vcount bigint",
    )
    rows = graph.article_features(pages, links, daily).collect()
    found = {r["page_id"]: (r["views"], r["active_days"], r["n_out"], r["n_in"]) for r in rows}
    assert found == {
        1: (111, 2, 2, 2),
        2: (22, 1, 1, 0),
        3: (3, 1, 0, 0),
        4: (44, 2, 1, 0),
        5: (55, 1, 0, 1),
    }
