"""View records to hourly and daily tables, and analytics over them.

Converted records arrive as JSON Lines with every field a string (see
``sources.records``).  A file that lands again replaces its earlier landing:
only rows of the latest ``landed_at`` of each ``file_name`` count, copies
within a landing included.

The hourly table has one row per (title, ts) with the summed count and the
UTC ``day``; the daily table one row per (day, title).  Every function here
is a lazy DataFrame transformation; aggregations run as partial aggregation,
one exchange on the group key and a final aggregation, so hot titles are
folded on the map side before they reach one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.functions.parsing import trimmed_count
from pagegraph.functions.timekeys import day_key, epoch_millis, hour_key, ymdh_hour, ymdh_time
from pagegraph.operators.joins import broadcast_if_small

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def typed_records(records: DataFrame) -> DataFrame:
    """Cast all-string records to typed page-view rows, one per input row.

    ts is the UTC hour of the first 13 characters of ymdh (null if it does
    not parse); vcount is the trimmed count as a 64-bit integer, else null.
    """
    return records.select(
        "prj",
        "title",
        ymdh_hour("ymdh").alias("ts"),
        trimmed_count("vcount").alias("vcount"),
        "file_name",
        "landed_at",
    )


def latest_landings(records: DataFrame) -> DataFrame:
    """Rows of each file's latest landing only.

    The latest landing per file is a one-row-per-file aggregate; it is
    broadcast after a row-count check and applied as a semi-join, so the
    records themselves are never shuffled for it.
    """
    latest = records.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    return records.join(broadcast_if_small(latest), ["file_name", "landed_at"], "left_semi")


def kept_views(typed: DataFrame, projects: list[str] | None) -> DataFrame:
    """Typed rows of the given projects (None: all) with a title, an hour and a count."""
    wanted = F.lit(True) if projects is None else F.col("prj").isin(projects)
    return typed.where(
        wanted
        & F.col("title").isNotNull()
        & F.col("vcount").isNotNull()
        & F.col("ts").isNotNull()
    )


def total_views(count: Column) -> Column:
    """Sum of counts, held at the largest or smallest bigint where it lies beyond.

    So a few corrupt counts do not stop a load.  The upper and lower 32 bits
    are summed apart, which keeps the result free of the order of the rows.
    """
    half = F.lit(2**32 - 1)
    low = F.sum(count.bitwiseAND(half))
    high = F.sum(F.shiftright(count, 32)) + F.shiftright(low, 32)
    return (
        F.when(high >= 2**31, F.lit(2**63 - 1))
        .when(high < -(2**31), F.lit(-(2**63)))
        .otherwise(F.shiftleft(high, 32).bitwiseOR(low.bitwiseAND(half)))
    )


def hourly_views(records: DataFrame, project: str | None = "en") -> DataFrame:
    """Sum the counts of one project (None: all) by (title, hour): title, ts, day, vcount."""
    kept = kept_views(typed_records(latest_landings(records)), project and [project])
    return (
        kept.groupBy("title", "ts")
        .agg(total_views(F.col("vcount")).alias("vcount"))
        .select("title", "ts", F.to_date("ts").alias("day"), "vcount")
    )


def daily_views(hourly: DataFrame) -> DataFrame:
    """Sum an hourly table by (day, title): day, title, vcount."""
    return hourly.groupBy("day", "title").agg(total_views(F.col("vcount")).alias("vcount"))


def daily_from_records(records: DataFrame, project: str = "en") -> DataFrame:
    """Daily sums straight from records: one aggregation, no hourly shuffle.

    Equal to ``daily_views(hourly_views(records))``: a day is the UTC date of
    the record's hour.
    """
    kept = kept_views(typed_records(latest_landings(records)), [project])
    return kept.groupBy(F.to_date("ts").alias("day"), "title").agg(
        total_views(F.col("vcount")).alias("vcount")
    )


def all_access_hourly(records: DataFrame) -> DataFrame:
    """Desktop ('en') and mobile ('en.m') views per (title, hour), and their total."""
    kept = kept_views(typed_records(latest_landings(records)), ["en", "en.m"])
    return (
        kept.groupBy("title", "ts")
        .agg(
            F.sum(F.when(F.col("prj") == "en", F.col("vcount")).otherwise(0)).alias("desktop"),
            F.sum(F.when(F.col("prj") == "en.m", F.col("vcount")).otherwise(0)).alias("mobile"),
        )
        .withColumn("total", F.col("desktop") + F.col("mobile"))
    )


def hour_day_keys(records: DataFrame) -> DataFrame:
    """Text keys and epoch time of every distinct hour stamp."""
    stamps = records.select("ymdh").distinct()
    return stamps.select(
        "ymdh",
        hour_key("ymdh").alias("hour_key"),
        day_key("ymdh").alias("day_key"),
        ymdh_time("ymdh").alias("ts"),
        F.when(ymdh_time("ymdh").isNotNull(), epoch_millis(ymdh_hour("ymdh"))).alias("epoch_ms"),
    )


def reupload_report(records: DataFrame) -> DataFrame:
    """Per file: landings, first and last landing, rows, and copies in the last.

    Copies are counted by grouping on the whole record (hashed on every
    column, so one large file is spread over many tasks); the per-landing
    and per-file counts are then partial aggregations over those groups.
    """
    cols = ["title", "vcount", "ymdh", "prj", "file_name", "landed_at"]
    distinct_rows = records.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    landings = distinct_rows.groupBy("file_name", "landed_at").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return landings.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.sum("rows").alias("rows_total"),
        F.max_by("rows", "landed_at").alias("rows_last"),
        F.max_by(F.col("rows") - F.col("distinct_rows"), "landed_at").alias("n_copies"),
    )


def view_series(hourly: DataFrame) -> DataFrame:
    """One time-ordered list of (ts_ms, vcount) points per title.

    A title's list has at most one point per hour of the span, so the
    collected group stays bounded by the span length.
    """
    point = F.struct(epoch_millis("ts").alias("ts_ms"), F.col("vcount").alias("vcount"))
    return (
        hourly.groupBy("title")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .withColumn("n_points", F.size("points"))
    )


def percent_change(hourly: DataFrame, start=None, end=None) -> DataFrame:
    """Each hourly count as percent change from the title's first non-zero count.

    ``start`` and ``end`` bound the range of hours (inclusive, exclusive);
    ``None`` leaves that side open.  Before the first non-zero count of the
    range the change is null.
    """
    rows = hourly
    if start is not None:
        rows = rows.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("ts") < F.lit(end).cast("timestamp"))
    w = Window.partitionBy("title").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    base = F.first(F.nullif(F.col("vcount"), F.lit(0)), ignorenulls=True).over(w)
    return rows.select(
        "title",
        "ts",
        "vcount",
        (F.lit(100.0) * (F.col("vcount") - base) / base).alias("pct_change"),
    )


def percent_change_before(items: DataFrame, hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Percent change of each requested title over the hours before its request.

    ``items`` has request_id, pos, title and submitted_at.  Each item has its own
    range, ``submitted_at - hours <= ts < submitted_at``, and its own base, the
    first non-zero count in it; before that the change is null.  Items meet the
    hourly table by title and day, so only the days of some range are read.
    """
    start = F.col("submitted_at") - F.make_interval(hours=F.lit(hours))
    day = F.explode(F.sequence(F.to_date(start), F.to_date("submitted_at")))
    asked = items.select("request_id", "pos", "title", "submitted_at", start.alias("start"), day.alias("day"))
    found = hourly.join(broadcast_if_small(asked), ["title", "day"]).where("ts >= start and ts < submitted_at")
    so_far = Window.partitionBy("request_id", "pos").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    base = F.first(F.nullif(F.col("vcount"), F.lit(0)), ignorenulls=True).over(so_far)
    return found.select(
        "request_id", "pos", "title", "ts", "vcount",
        (F.lit(100.0) * (F.col("vcount") - base) / base).alias("pct_change"),
    )


def peak_views(hourly: DataFrame) -> DataFrame:
    """Per title, its largest hourly count and the earliest hour with it."""
    best = F.min(F.struct((-F.col("vcount")).alias("neg"), F.col("ts").alias("ts")))
    return hourly.groupBy("title").agg(best.alias("b")).select(
        "title", F.col("b.ts").alias("peak_ts"), (-F.col("b.neg")).alias("peak_vcount")
    )


def top_pages(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k most viewed titles; ties by title.

    The ``row_number() <= k`` filter lets Spark insert a partial window group
    limit before the exchange, so each task ships at most k rows per day.
    """
    w = Window.partitionBy("day").orderBy(F.desc("vcount"), F.asc("title"))
    return (
        daily.select("day", "title", "vcount", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "title", "vcount")
    )


def trending_pages(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k titles with the largest gain over the previous calendar day.

    The previous day's count comes from ``lag`` over the title's days, kept
    only when it is exactly one day earlier; a missing day counts 0.
    """
    by_title = Window.partitionBy("title").orderBy("day")
    prev_day = F.lag("day").over(by_title)
    prev_count = F.lag("vcount").over(by_title)
    gains = daily.select(
        "day",
        "title",
        "vcount",
        F.when(F.date_add(prev_day, 1) == F.col("day"), prev_count).otherwise(F.lit(0)).alias(
            "prev_vcount"
        ),
    ).withColumn("gain", F.col("vcount") - F.col("prev_vcount"))
    w = Window.partitionBy("day").orderBy(F.desc("gain"), F.asc("title"))
    return (
        gains.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "title", "vcount", "prev_vcount", "gain")
    )


def _seconds(ts: str = "ts"):
    return F.unix_seconds(F.col(ts))


def rolling_views(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Per stored (title, ts): views and stored hours in the trailing window.

    The window covers ``ts - hours < h <= ts``; hours without rows add nothing.
    """
    w = (
        Window.partitionBy("title")
        .orderBy(_seconds())
        .rangeBetween(-(hours * HOUR_SECONDS - 1), 0)
    )
    return hourly.select(
        "title",
        "ts",
        "vcount",
        F.sum("vcount").over(w).alias("views_24h"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_hours"),
    )


def view_spikes(
    hourly: DataFrame, min_views: int = 100, factor: float = 5.0, hours: int = 24
) -> DataFrame:
    """Hours whose count jumps above ``factor`` times the trailing mean.

    trailing_mean = views of the title over [ts - hours, ts) / hours, missing
    hours counting 0.  Hours in the first ``hours`` of the table (from its
    earliest ts, a scalar subquery) have no full history and are skipped.
    """
    w = (
        Window.partitionBy("title")
        .orderBy(_seconds())
        .rangeBetween(-hours * HOUR_SECONDS, -1)
    )
    t0 = hourly.select(F.min("ts")).scalar()
    trailing = F.coalesce(F.sum("vcount").over(w), F.lit(0)) / F.lit(float(hours))
    return (
        hourly.select("title", "ts", "vcount", trailing.alias("trailing_mean"))
        .where(
            (F.unix_seconds("ts") >= F.unix_seconds(t0) + hours * HOUR_SECONDS)
            & (F.col("vcount") >= min_views)
            & (F.col("vcount") > F.lit(factor) * F.col("trailing_mean"))
        )
    )


def spike_spillover(spikes: DataFrame, edges: DataFrame, hourly: DataFrame) -> DataFrame:
    """Views of the pages a spiking page links to, in the day before and after.

    One row per spike (title, ts) and distinct linked title other than itself.
    ``gain`` is views_after minus views_before; hours without views add nothing.
    """
    links = (
        edges.where("pgfrom <> pgto")
        .select(F.col("pgfrom").alias("title"), F.col("pgto").alias("linked_title"))
        .distinct()
    )
    day = F.make_interval(hours=F.lit(24))
    views = hourly.select(F.col("title").alias("viewed"), F.col("ts").alias("hour"), "vcount")
    near = (
        (F.col("viewed") == F.col("linked_title"))
        & (F.col("hour") >= F.col("ts") - day)
        & (F.col("hour") < F.col("ts") + day)
    )
    before = F.sum(F.when(F.col("hour") < F.col("ts"), F.col("vcount")))
    after = F.sum(F.when(F.col("hour") >= F.col("ts"), F.col("vcount")))
    return (
        spikes.select("title", "ts")
        .join(links, "title")
        .join(views, near, "left")
        .groupBy("title", "ts", "linked_title")
        .agg(
            F.coalesce(before, F.lit(0)).alias("views_before"),
            F.coalesce(after, F.lit(0)).alias("views_after"),
        )
        .withColumn("gain", F.col("views_after") - F.col("views_before"))
    )


def longest_active_run(hourly: DataFrame) -> DataFrame:
    """Per title, its longest run of consecutive stored hours (earliest on ties)."""
    w = Window.partitionBy("title").orderBy("ts")
    hour_no = F.floor(F.unix_seconds("ts") / HOUR_SECONDS)
    runs = (
        hourly.select("title", "ts", "vcount", (hour_no - F.row_number().over(w)).alias("run"))
        .groupBy("title", "run")
        .agg(
            F.min("ts").alias("run_start"),
            F.count(F.lit(1)).cast("int").alias("run_hours"),
            F.sum("vcount").alias("run_views"),
        )
    )
    best = F.min(
        F.struct(
            (-F.col("run_hours")).alias("neg"),
            F.col("run_start").alias("run_start"),
            F.col("run_views").alias("run_views"),
        )
    )
    return runs.groupBy("title").agg(best.alias("b")).select(
        "title",
        F.col("b.run_start").alias("run_start"),
        (-F.col("b.neg")).alias("run_hours"),
        F.col("b.run_views").alias("run_views"),
    )


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Per (title, UTC hour of day): views and their share of the title's total."""
    per_hour = hourly.groupBy("title", F.hour("ts").alias("hour_of_day")).agg(
        F.sum("vcount").alias("views")
    )
    total = F.sum("views").over(Window.partitionBy("title"))
    return per_hour.select(
        "title",
        "hour_of_day",
        "views",
        F.when(total != 0, F.col("views") / total).alias("share"),
    )


def daily_trend_slope(daily: DataFrame) -> DataFrame:
    """Per title, the least-squares slope of daily views over the whole span.

    Days without a row count 0.  With x = days since the first day and n days
    in the span, the closed form needs only the sums of y and x*y over the
    stored rows: slope = (sum(x*y) - mean(x) * sum(y)) / (n * (n^2 - 1) / 12).
    The span's first and last day are scalar subqueries, so no dense grid of
    titles by days is built.
    """
    first = daily.select(F.min("day")).scalar()
    last = daily.select(F.max("day")).scalar()
    n = (F.datediff(last, first) + 1).cast("double")
    x = F.datediff(F.col("day"), first).cast("double")
    sums = daily.groupBy("title").agg(
        F.sum(F.col("vcount").cast("double")).alias("sy"),
        F.sum(x * F.col("vcount")).alias("sxy"),
    )
    mean_x = (n - 1) / 2
    sxx = n * (n * n - 1) / 12
    return sums.select(
        "title",
        F.when(n > 1, (F.col("sxy") - mean_x * F.col("sy")) / sxx).alias("slope"),
        (F.col("sy") / n).alias("mean_views"),
    )
