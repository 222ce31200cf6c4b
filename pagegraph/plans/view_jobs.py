"""Jobs over the converted view records: the hourly and daily tables and
analytics over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.functions.timekeys import ymdh_day
from pagegraph.operators import views
from pagegraph.session import cut_lineage, scratch_path
from pagegraph.sinks.tables import (
    DAILY,
    HOURLY,
    TRENDING,
    read_table,
    replace_partitions,
    table_exists,
    upsert_table,
    write_table,
)
from pagegraph.sources import tables


def hourly(spark: SparkSession, root: str) -> DataFrame:
    """The English hourly table computed from the view records (not stored)."""
    return views.hourly_views(tables.view_records(spark, root))


def daily(spark: SparkSession, root: str) -> DataFrame:
    """The English daily table (not stored)."""
    return views.daily_from_records(tables.view_records(spark, root))


def load_hourly(records: DataFrame, table_path: str) -> DataFrame:
    """Compute the English hourly table from records and store it at ``table_path``.

    A new table is written in the hourly layout; into an existing table the
    sums are merged, so a key written again replaces its count and other
    stored rows stay.
    """
    spark = records.sparkSession
    hourly = views.hourly_views(records)
    if table_exists(spark, table_path):
        upsert_table(spark, table_path, hourly, HOURLY)
    else:
        write_table(hourly, table_path, HOURLY)
    return read_table(spark, table_path, HOURLY)


def load_daily(records: DataFrame, table_path: str) -> DataFrame:
    """Compute the English daily table from records and store it at ``table_path``."""
    write_table(views.daily_from_records(records), table_path, DAILY)
    return read_table(records.sparkSession, table_path, DAILY)


def backfill_days(records: DataFrame, table_path: str, start: dt.date, end: dt.date) -> None:
    """Recompute English hourly sums for days [start, end) and replace those days.

    Each file's latest landing is chosen first, because it may hold another day
    than the landing it replaces.  Every day of the range is replaced completely (a day
    without recomputed rows is emptied) and other days stay, so rerunning
    (also after a stop part way) gives the same table.
    """
    day = ymdh_day("ymdh")
    in_range = views.latest_landings(records).where((day >= F.lit(start)) & (day < F.lit(end)))
    days = [start + dt.timedelta(days=i) for i in range((end - start).days)]
    replace_partitions(views.hourly_views(in_range), table_path, HOURLY, values=days)


def load_trending(daily: DataFrame, table_path: str) -> DataFrame:
    """Store each day's trending titles, computed from the daily table."""
    write_table(views.trending_pages(daily), table_path, TRENDING)
    return read_table(daily.sparkSession, table_path, TRENDING)


def merge_late_views(
    batch: DataFrame, hourly_path: str, daily_path: str, trending_path: str
) -> list[dt.date]:
    """Merge late hourly sums into the hourly table and bring the tables made from it up to date.

    Only the days in ``batch`` are summed again.  Their trending titles and those
    of the following days, whose gains start from them, are chosen again.  All
    other stored days stay as they are, and a second run gives the same tables.
    Returns the days of the batch.
    """
    spark = batch.sparkSession
    batch = cut_lineage(batch)
    days = [row["day"] for row in batch.select("day").distinct().collect()]
    upsert_table(spark, hourly_path, batch, HOURLY)
    hourly = read_table(spark, hourly_path, HOURLY).where(F.col("day").isin(days))
    replace_partitions(views.daily_views(hourly), daily_path, DAILY)
    one = dt.timedelta(days=1)
    again = sorted({*days, *(day + one for day in days)})
    needed = {*again, *(day - one for day in again)}
    daily = read_table(spark, daily_path, DAILY).where(F.col("day").isin(list(needed)))
    trending = views.trending_pages(daily).where(F.col("day").isin(again))
    replace_partitions(trending, trending_path, TRENDING)
    return days


def typed_view_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record with typed hour and count (unparsable counts are null)."""
    return views.typed_records(tables.view_records(spark, root))


def hour_day_keys(spark: SparkSession, root: str) -> DataFrame:
    """Text keys and epoch time of every distinct hour stamp."""
    return views.hour_day_keys(tables.view_records(spark, root))


def hourly_views_load(spark: SparkSession, root: str) -> DataFrame:
    """English views per title and hour, stored as the keyed hourly table."""
    return load_hourly(tables.view_records(spark, root), scratch_path(spark, "hourly"))


def all_project_hourly_views(spark: SparkSession, root: str) -> DataFrame:
    """Views per title and hour over all projects together."""
    return views.hourly_views(tables.view_records(spark, root), project=None)


def daily_views_load(spark: SparkSession, root: str) -> DataFrame:
    """English views per title and day, stored as the daily table."""
    return load_daily(tables.view_records(spark, root), scratch_path(spark, "daily"))


def all_access_hourly_views(spark: SparkSession, root: str) -> DataFrame:
    """Desktop and mobile English views per title and hour."""
    return views.all_access_hourly(tables.view_records(spark, root))


def reupload_report(spark: SparkSession, root: str) -> DataFrame:
    """Landings and copies per converted file."""
    return views.reupload_report(tables.view_records(spark, root))


def view_series(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered (epoch ms, count) points per title."""
    return views.view_series(hourly(spark, root))


def percent_change(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts as percent change from each title's first non-zero count."""
    return views.percent_change(hourly(spark, root))


def peak_views(spark: SparkSession, root: str) -> DataFrame:
    """Each title's busiest hour."""
    return views.peak_views(hourly(spark, root))


def top_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the ten most viewed titles."""
    return views.top_pages(daily(spark, root), 10)


def trending_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the ten titles gaining most over the previous day."""
    return views.trending_pages(daily(spark, root), 10)


def rolling_24h_views(spark: SparkSession, root: str) -> DataFrame:
    """Per title and hour, the views of the trailing 24 hours."""
    return views.rolling_views(hourly(spark, root), 24)


def view_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Hours far above the title's trailing day average."""
    return views.view_spikes(hourly(spark, root))


def longest_active_run(spark: SparkSession, root: str) -> DataFrame:
    """Each title's longest run of consecutive hours with views."""
    return views.longest_active_run(hourly(spark, root))


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each title's views spread over the UTC hours of the day."""
    return views.hour_of_day_profile(hourly(spark, root))


def daily_view_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    """Each title's least-squares daily trend."""
    return views.daily_trend_slope(daily(spark, root))
