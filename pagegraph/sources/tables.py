"""Explicit schemas and readers for the raw input tables.

The service receives six raw inputs.  Each is stored as one Parquet table
named ``<name>.parquet`` under a root folder; readers pass an explicit schema
so that nothing is inferred and only the columns a plan uses are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagegraph.session import use_utc

# Lines of the hourly page-view dump files, with the object key they came from.
DUMP_LINES = "file_name string, line_no bigint, value string"

# Converted JSON Lines records: every field a string, plus the landing time.
VIEW_RECORDS = (
    "title string, vcount string, ymdh string, prj string, file_name string, landed_at timestamp"
)

# The 13 fields of the page table snapshot, in dump order.
WIKI_PAGE = (
    "page_id bigint, page_namespace int, page_title string, page_restrictions string, "
    "page_counter bigint, page_is_redirect int, page_is_new int, page_random double, "
    "page_touched string, page_links_updated string, page_latest bigint, page_len bigint, "
    "page_content_model string"
)

# The 4 fields of the page links snapshot, in dump order.
WIKI_LINK = "pl_from bigint, pl_namespace int, pl_title string, pl_from_namespace int"

# Titles typed into the page-view and graph lookup forms.
TITLE_REQUESTS = "request_id bigint, submitted_at timestamp, form string, title_text string"

# Listing of the storage bucket.
DUMP_FILES = "path string, size bigint, modified timestamp"

SCHEMAS = {
    "dump_lines": DUMP_LINES,
    "view_records": VIEW_RECORDS,
    "wiki_page": WIKI_PAGE,
    "wiki_link": WIKI_LINK,
    "wiki_link_next": WIKI_LINK,
    "title_requests": TITLE_REQUESTS,
    "dump_files": DUMP_FILES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its explicit schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def dump_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_lines")


def view_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_records")


def wiki_page(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wiki_page")


def wiki_link(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wiki_link")


def wiki_link_next(spark: SparkSession, root: str) -> DataFrame:
    """The link snapshot that follows ``wiki_link``."""
    return read_table(spark, root, "wiki_link_next")


def title_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_requests")


def dump_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_files")
