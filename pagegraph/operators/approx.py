"""Approximate statistics over dump lines and links.

Sketches keep a fixed-size state per group, so a hot key costs no more
memory than any other and partial aggregation works on the map side:

* distinct counts use DataSketches HLL sketches (``hll_sketch_agg``), which
  keep small sets as exact coupon lists and switch to 2^14 registers (about
  0.8% relative standard error) for large ones; repeated copies of a line do
  not change a distinct count, so these aggregates skip the line
  de-duplication shuffle;
* quantiles use the Greenwald-Khanna summary of ``percentile_approx``.

Sampling decides per line from a hash of (file_name, line_no) and a seed, so
repeated copies of one line are kept or dropped together and only the
sampled lines are de-duplicated.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.operators.ingest import LINE_KEY, file_hours, parsed_lines

# log2 of the register count of the distinct-count sketches.
DISTINCT_LG_K = 14
# Accuracy of the quantile summaries (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def _counted(column: str) -> Column:
    """The text with a sign before it, because sketches leave out empty texts."""
    return F.concat(F.lit("="), F.col(column))


def accepted_copies(lines: DataFrame, root: str = "pageviews/") -> DataFrame:
    """Accepted lines with their hour, repeated copies still present."""
    rows = parsed_lines(lines, root).where(F.col("reason").isNull())
    return rows.join(file_hours(lines, root), "file_name").select(
        "file_name", "line_no", "prj", "title", "vcount", "ts"
    )


def distinct_titles(lines: DataFrame) -> DataFrame:
    """Estimated distinct titles per (project, UTC day)."""
    rows = accepted_copies(lines)
    return rows.groupBy("prj", F.to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_counted("title"), DISTINCT_LG_K))
        .cast("double")
        .alias("est_titles")
    )


def count_quantiles(accepted: DataFrame) -> DataFrame:
    """Exact line count and approximate median and 99th percentile per (project, hour)."""
    q = F.percentile_approx("vcount", [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        accepted.groupBy("prj", "ts")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("prj", "ts", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))
    )


def heavy_hitters(daily_en: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Titles with at least ``min_share`` of their day's views.

    ``daily_en`` holds one row per (day, title) with views; the totals have
    one short row per day, so they are small however many titles there are.
    """
    totals = daily_en.groupBy("day").agg(F.sum("vcount").alias("total"))
    joined = daily_en.join(F.broadcast(totals), "day")
    return joined.where(F.col("vcount") >= F.lit(min_share) * F.col("total")).select(
        "day", "title", F.col("vcount").cast("double").alias("est_views")
    )


def sampled_totals(
    lines: DataFrame, fraction: float = 0.1, seed: int | None = None
) -> DataFrame:
    """Views per project estimated from a ``fraction`` sample of accepted lines."""
    if seed is None:
        seed = random.randrange(1 << 31)
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(*LINE_KEY, F.lit(seed)), F.lit(buckets)) < int(fraction * buckets)
    sampled = accepted_copies(lines).where(keep).dropDuplicates(LINE_KEY)
    return sampled.groupBy("prj").agg(
        F.count(F.lit(1)).alias("n_sampled"),
        (F.sum("vcount") / F.lit(fraction)).cast("double").alias("est_views"),
    )


def backlink_counts(edges: DataFrame) -> DataFrame:
    """Estimated distinct sources per target title."""
    return edges.groupBy(F.col("pgto").alias("title")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_counted("pgfrom"), DISTINCT_LG_K))
        .cast("double")
        .alias("est_sources")
    )
