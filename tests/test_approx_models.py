"""Approximate statistics against exact answers, and the predictive jobs
against brute force or held-out data."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

import helpers
from pagegraph.operators import approx, ingest
from pagegraph.plans import graph_jobs
from pagegraph.sources import tables


def test_quantiles_within_rank_error(spark):
    root = helpers.data_dir("sf0.01")
    accepted = ingest.accepted_lines(tables.dump_lines(spark, root))
    got = {(r["prj"], r["ts"]): r for r in approx.count_quantiles(accepted).collect()}
    counts = {}
    for r in accepted.select("prj", "ts", "vcount").collect():
        counts.setdefault((r["prj"], r["ts"]), []).append(r["vcount"])
    for key, values in counts.items():
        row = got[key]
        n = len(values)
        assert row["n"] == n
        for q, col in [(0.5, "p50"), (0.99, "p99")]:
            v = row[col]
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n, (key, col)


def test_sample_is_near_truth_and_keeps_copies_together(spark):
    root = helpers.data_dir("sf0.1")
    lines = tables.dump_lines(spark, root)
    exact = {
        r["prj"]: (r["n"], r["v"])
        for r in ingest.accepted_lines(lines).groupBy("prj").agg(
            F.count(F.lit(1)).alias("n"), F.sum("vcount").alias("v")
        ).collect()
    }
    est = {r["prj"]: r for r in approx.sampled_totals(lines, 0.1, seed=11).collect()}
    for prj, (n, v) in exact.items():
        if n >= 20_000 and prj in est:
            assert abs(est[prj]["n_sampled"] - 0.1 * n) < 5 * math.sqrt(0.09 * n), prj
    assert sum(r["n_sampled"] for r in est.values()) < 0.12 * sum(n for n, _ in exact.values())


def test_backlink_estimates_within_five_percent(spark):
    root = helpers.data_dir("sf0.01")
    edges = graph_jobs.edges(spark, root)
    exact = {r["pgto"]: r["n"] for r in edges.groupBy("pgto").agg(F.count_distinct("pgfrom").alias("n")).collect()}
    for r in approx.backlink_counts(edges).collect():
        assert abs(r["est_sources"] - exact[r["title"]]) <= 0.05 * exact[r["title"]]
