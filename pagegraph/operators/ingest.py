"""Dump ingest: from raw dump lines to typed per-hour view records.

Input is a DataFrame of ``file_name, line_no, value`` (see
``sources.dumps``).  A line of a taken file is accepted when, split on single
spaces, it has at least three fields and the third is a 64-bit base-10
integer; otherwise it is rejected with a reason.  A (file_name, line_no)
delivered more than once is one line: copies are identical, so filters and
projections run before the de-duplication and only the surviving columns are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.functions.parsing import (
    BAD_COUNT,
    TOO_FEW_FIELDS,
    dump_fields,
    file_hour,
    file_stamp,
    line_reason,
    strict_count,
    taken_dump_file,
)
from pagegraph.operators.joins import broadcast_if_small

LINE_KEY = ["file_name", "line_no"]


def taken_lines(lines: DataFrame, root: str = "pageviews/") -> DataFrame:
    """Lines of taken hourly dump files, copies included."""
    return lines.where(taken_dump_file("file_name", root))


def parsed_lines(lines: DataFrame, root: str = "pageviews/") -> DataFrame:
    """Every line of a taken file with its fields, count and reject reason.

    The line is split once; the fields array is projected before the
    reason and count are derived from it, so the split is not repeated.
    """
    split = taken_lines(lines, root).select(
        "file_name", "line_no", "value", dump_fields("value").alias("f")
    )
    raw_count = F.get("f", 2)
    count = strict_count(raw_count)
    return split.select(
        "file_name",
        "line_no",
        "value",
        F.get("f", 0).alias("prj"),
        F.get("f", 1).alias("title"),
        count.alias("vcount"),
        F.when(F.size("f") < 3, F.lit(TOO_FEW_FIELDS))
        .when(count.isNull(), F.lit(BAD_COUNT))
        .alias("reason"),
    )


def record_texts(lines: DataFrame, root: str = "pageviews/") -> DataFrame:
    """Every line of a taken file as a view record of strings, exactly as written.

    Columns: title, vcount, ymdh (the file's time with minutes and seconds, null
    if its name has none), prj, and file_name, line_no, value and reason, which is
    null for accepted lines.
    """
    split = taken_lines(lines, root).withColumn("f", dump_fields("value"))
    return split.select(
        F.get("f", 1).alias("title"),
        F.get("f", 2).alias("vcount"),
        file_stamp("file_name").alias("ymdh"),
        F.get("f", 0).alias("prj"),
        "file_name",
        "line_no",
        "value",
        line_reason("value").alias("reason"),
    )


def file_hours(lines: DataFrame, root: str = "pageviews/") -> DataFrame:
    """One row per taken file: file_name and the UTC hour its name names.

    Parsing the hour once per file rather than once per line keeps regex
    and timestamp parsing off the per-line path; the table has one row per
    hourly file, so it is broadcast after a row-count check.
    """
    names = taken_lines(lines, root).select("file_name").distinct()
    return broadcast_if_small(names.select("file_name", file_hour("file_name").alias("ts")))


def accepted_lines(
    lines: DataFrame, root: str = "pageviews/", projects: list[str] | None = None
) -> DataFrame:
    """One typed view record per accepted line.

    Columns: file_name, line_no, prj, title, ts, vcount.  ``projects`` keeps
    only those project codes (exact match) before the de-duplication, so
    the shuffle carries only the rows the caller needs.  Repeated copies of a
    line are identical, so a ``distinct`` over the projected columns (a hash
    aggregation hashed on the whole line, so even a file holding a large
    share of all lines spreads over many tasks) removes them.
    """
    rows = parsed_lines(lines, root).where(F.col("reason").isNull())
    if projects is not None:
        rows = rows.where(F.col("prj").isin(projects))
    distinct = rows.select("file_name", "line_no", "prj", "title", "vcount").distinct()
    return distinct.join(file_hours(lines, root), "file_name").select(
        "file_name", "line_no", "prj", "title", "ts", "vcount"
    )


def rejected_lines(lines: DataFrame, root: str = "pageviews/") -> DataFrame:
    """One row per rejected line: file_name, line_no, value, reason."""
    return (
        parsed_lines(lines, root)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "value", "reason")
        .distinct()
    )


def file_quality(lines: DataFrame, root: str = "pageviews/") -> DataFrame:
    """Per taken file: rows, distinct lines, copies, outcomes and total views.

    A first aggregation folds the copies of each line (hashed on file and
    line, so a very large file is spread over many tasks); the per-file
    aggregation then runs with map-side partial aggregation over those
    per-line rows.
    """
    # Copies are identical, so grouping on the line's outcome as well keeps
    # one group per line and lets every buffer stay fixed-width (hash
    # aggregation rather than a sort-based one).
    per_line = (
        parsed_lines(lines, root)
        .groupBy(*LINE_KEY, "reason", "vcount")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return per_line.groupBy("file_name").agg(
        file_hour("file_name").alias("ts"),
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
        F.count_if(F.col("reason").isNull()).alias("n_accepted"),
        F.count_if(F.col("reason") == TOO_FEW_FIELDS).alias("n_too_few_fields"),
        F.count_if(F.col("reason") == BAD_COUNT).alias("n_bad_count"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("vcount"))), F.lit(0)).alias(
            "total_views"
        ),
    )


def project_line_counts(accepted: DataFrame) -> DataFrame:
    """Accepted lines (not views) per project code."""
    return accepted.groupBy("prj").agg(F.count(F.lit(1)).alias("n_lines"))


def rank_projects(counts: DataFrame) -> DataFrame:
    """Rank projects by line count, largest first, ties by code ascending.

    The global ordering runs over one row per project, a few thousand at
    most, so the single-partition window is bounded.
    """
    w = Window.orderBy(F.desc("n_lines"), F.asc("prj"))
    return counts.select("prj", "n_lines", F.row_number().over(w).alias("rank"))


def preview_rows(accepted: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` accepted records by (file_name, line_no), numbered from 1.

    ``orderBy().limit()`` plans as a top-k: each task keeps its own n best
    rows and only those reach the final sort.
    """
    top = accepted.orderBy("file_name", "line_no").limit(n)
    w = Window.orderBy("file_name", "line_no")
    return top.select(
        F.row_number().over(w).alias("rn"), "file_name", "line_no", "prj", "title", "vcount"
    )


def latest_dump(lines: DataFrame, root: str = "pageviews/") -> DataFrame:
    """The distinct lines of the taken file whose name sorts last.

    The newest name is found first, from the column of names alone, so that
    the scan can skip the text of all other files.
    """
    taken = taken_lines(lines, root)
    newest = taken.agg(F.max("file_name")).first()[0]
    return (
        taken.where(F.col("file_name") == F.lit(newest))
        .select("file_name", "line_no", "value")
        .distinct()
    )


def project_hourly_totals(accepted: DataFrame) -> DataFrame:
    """Lines, views and distinct titles per project and hour."""
    return accepted.groupBy("prj", "ts").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("vcount").alias("views"),
        F.count_distinct("title").alias("n_titles"),
    )
