"""Jobs over real dump and record files: line ends, odd paths, unread days, late batches."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest

from pagegraph.operators import views

HOURLY = "title string, ts timestamp, day date, vcount bigint"


def written(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode()
    with open(path, "wb") as file:
        file.write(gzip.compress(data) if ".gz" in name else data)


def test_each_request_has_its_own_base(spark):
    """Two requests whose ranges overlap see different changes for the same hours."""
    start = dt.datetime(2022, 11, 15)
    counts = [0, 15, 30, 12]
    hourly = spark.createDataFrame(
        [("A", start + dt.timedelta(hours=i), start.date(), c) for i, c in enumerate(counts)], HOURLY)
    items = spark.createDataFrame(
        [(1, 0, "A", start + dt.timedelta(hours=4)), (2, 0, "A", start + dt.timedelta(hours=26)),
         (3, 0, "A", start), (4, 0, "B", start + dt.timedelta(hours=4))],
        "request_id bigint, pos int, title string, submitted_at timestamp")
    rows = views.percent_change_before(items, hourly).orderBy("request_id", "ts").collect()
    assert [(r["request_id"], r["vcount"]) for r in rows] == [(1, 0), (1, 15), (1, 30), (1, 12), (2, 30), (2, 12)]
    assert [r["pct_change"] for r in rows] == [None, 0, 100, pytest.approx(-20), 0, -60]
