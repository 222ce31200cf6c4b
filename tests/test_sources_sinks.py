"""Round trips through the file readers and writers, and idempotent table updates."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from collections import Counter

from pyspark.sql import functions as F

import helpers
from pagegraph.operators import graph, views
from pagegraph.plans.graph_jobs import export_links_json, export_pages_json
from pagegraph.plans.view_jobs import backfill_days, load_hourly
from pagegraph.sinks.tables import HOURLY, read_table, upsert_table
from pagegraph.sources import  snapshots, tables


def _write_gzip_dumps(spark, bucket):
    """Write each taken and untaken file of the smallest scale as a gzip file."""
    lines = tables.dump_lines(spark, helpers.data_dir("sf0.001")).dropDuplicates(["file_name", "line_no"])
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["value"])
    for name, values in by_file.items():
        path = os.path.join(bucket, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        opener = gzip.open if name.endswith(".gz") else open
        with opener(path, "wt", encoding="utf-8") as f:
            f.write("\n".join(values) + "\n")
    return by_file


def test_graph_json_round_trip(spark, tmp_dir):
    root = helpers.data_dir("odd")
    pages, links = tables.wiki_page(spark, root), tables.wiki_link(spark, root)
    export_pages_json(pages, f"{tmp_dir}/pages")
    export_links_json(links, f"{tmp_dir}/links")
    jpages, jlinks = snapshots.read_graph_json(spark, f"{tmp_dir}/pages", f"{tmp_dir}/links")
    got = helpers.spark_rows(graph.resolve_links(jpages, jlinks))
    assert got == helpers.spark_rows(graph.resolve_links(pages, links))


def test_upsert_replaces_counts_and_is_idempotent(spark, tmp_dir):
    schema = "title string, ts timestamp, day date, vcount bigint"
    d1, d2 = dt.date(2022, 11, 14), dt.date(2022, 11, 15)
    h1, h2 = dt.datetime(2022, 11, 14, 5), dt.datetime(2022, 11, 15, 6)
    old = spark.createDataFrame(
        [("A", h1, d1, 1), ("B", h1, d1, 2), ("C", h2, d2, 3)], schema
    )
    path = f"{tmp_dir}/hourly"
    old.write.partitionBy("day").parquet(path)
    batch = spark.createDataFrame([("A", h1, d1, 10), ("D", h1, d1, 4)], schema)
    upsert_table(spark, path, batch, HOURLY)
    first = helpers.spark_rows(read_table(spark, path, HOURLY))
    upsert_table(spark, path, batch, HOURLY)
    second = helpers.spark_rows(read_table(spark, path, HOURLY))
    want = Counter([("A", h1, d1, 10), ("B", h1, d1, 2), ("C", h2, d2, 3), ("D", h1, d1, 4)])
    assert first == want
    assert second == want


def test_backfill_rerun_changes_nothing(spark, tmp_dir):
    recs = tables.view_records(spark, helpers.data_dir("sf0.001"))
    path = f"{tmp_dir}/hourly"
    load_hourly(recs.where(F.col("landed_at") < F.lit("2022-11-16").cast("timestamp")), path)
    backfill_days(recs, path, dt.date(2022, 11, 15), dt.date(2022, 11, 18))
    first = helpers.spark_rows(read_table(spark, path, HOURLY))
    backfill_days(recs, path, dt.date(2022, 11, 15), dt.date(2022, 11, 18))
    assert helpers.spark_rows(read_table(spark, path, HOURLY)) == first
    full = helpers.spark_rows(views.hourly_views(recs).select("title", "ts", "day", "vcount"))
    in_range = Counter({k: v for k, v in full.items() if dt.date(2022, 11, 15) <= k[2] < dt.date(2022, 11, 18)})
    got_range = Counter({k: v for k, v in first.items() if dt.date(2022, 11, 15) <= k[2] < dt.date(2022, 11, 18)})
    assert got_range == in_range


def _sql_dump_line(rows):
    def lit(v):
        if v is None:
            return "NULL"
        if isinstance(v, str):
            return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return repr(v)

    return "INSERT INTO `page` VALUES " + ",".join("(" + ",".join(lit(v) for v in r) + ")" for r in rows) + ";"


def test_sql_dump_parse_keeps_quotes_nulls_and_empty_strings(spark, tmp_dir):
    # Made-up page rows with quotes, backslashes, commas, parentheses, NULL and ''.
    rows = [
        (1, 0, "O'Neil_(band)", "", 0, 0, 1, 0.5, "20221101000000", None, 5, 10, "wikitext"),
        (2, 0, 'Back\\slash,_"quoted"', "edit=sysop", 0, 1, 0, 0.123456789012345, "20221102000000", "20221103000000", 7, 0, None),
        (3, 14, "", "", 0, 0, 0, 0.0, "20221104000000", None, 9, 1, "wikitext"),
    ]
    text = ["-- dump header", "LOCK TABLES `page` WRITE;", _sql_dump_line(rows[:2]), _sql_dump_line(rows[2:]), "UNLOCK TABLES;"]
    path = os.path.join(tmp_dir, "page.sql")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(text) + "\n")
    got = sorted(tuple(r) for r in snapshots.read_page_sql_dump(spark, path).collect())
    assert got == rows


def test_csv_snapshot_keeps_quoted_titles(spark, tmp_dir):
    path = os.path.join(tmp_dir, "links.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('1,0,"""Hello,_World!""_program",0\n2,0,Plain,0\n2,0,Plain,0\n')
    got = [tuple(r) for r in snapshots.read_links_csv(spark, path).orderBy("pl_from").collect()]
    assert got == [(1, 0, '"Hello,_World!"_program'), (2, 0, "Plain"), (2, 0, "Plain")]


def test_backfill_empties_a_day_without_recomputed_rows(spark, tmp_dir):
    # Made-up table: a stored day whose records have all disappeared.
    schema = "title string, ts timestamp, day date, vcount bigint"
    d1, d2 = dt.date(2022, 11, 15), dt.date(2022, 11, 16)
    old = spark.createDataFrame(
        [("A", dt.datetime(2022, 11, 15, 1), d1, 1), ("B", dt.datetime(2022, 11, 16, 1), d2, 2)], schema
    )
    path = f"{tmp_dir}/hourly"
    old.write.partitionBy("day").parquet(path)
    recs = spark.createDataFrame(
        [("A", "5", "2022-11-15-010000", "en", "processed/pageviews-2022-11-15-010000.json", dt.datetime(2022, 11, 15, 3))],
        "title string, vcount string, ymdh string, prj string, file_name string, landed_at timestamp",
    )
    backfill_days(recs, path, d1, dt.date(2022, 11, 17))
    got = helpers.spark_rows(read_table(spark, path, HOURLY))
    assert got == Counter([("A", dt.datetime(2022, 11, 15, 1), d1, 5)])


def test_loading_again_replaces_counts(spark, tmp_dir):
    recs = tables.view_records(spark, helpers.data_dir("sf0.001"))
    path = f"{tmp_dir}/hourly"
    cut = F.lit("2022-11-18").cast("timestamp")
    load_hourly(recs.where(F.col("landed_at") < cut), path)
    load_hourly(recs.where(F.col("landed_at") >= cut), path)
    old = helpers.spark_rows(views.hourly_views(recs.where(F.col("landed_at") < cut)).select("title", "ts", "day", "vcount"))
    new = helpers.spark_rows(views.hourly_views(recs.where(F.col("landed_at") >= cut)).select("title", "ts", "day", "vcount"))
    new_keys = {k[:2] for k in new}
    want = Counter({k: v for k, v in old.items() if k[:2] not in new_keys}) + new
    assert helpers.spark_rows(read_table(spark, path, HOURLY)) == want
