"""Reference SQL (DuckDB) for the view-record jobs."""

# Count text trimmed of white space, as a 64-bit integer or null.
TRIMMED_COUNT = (
    "CASE WHEN regexp_full_match(regexp_replace(vcount, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') "
    "THEN TRY_CAST(regexp_replace(vcount, '^\\s+|\\s+$', '', 'g') AS BIGINT) END"
)

TYPED_SELECT = f"""
SELECT prj, title, try_strptime(substr(ymdh, 1, 13), '%Y-%m-%d-%H') AS ts,
       {TRIMMED_COUNT} AS vcount, file_name, landed_at
"""

# Latest landing of every file, typed, and the English hourly and daily tables.
HOURLY_CTE = f"""
latest AS (SELECT file_name, max(landed_at) AS landed_at FROM view_records GROUP BY file_name),
current_records AS (SELECT r.* FROM view_records r JOIN latest l USING (file_name, landed_at)),
typed AS ({TYPED_SELECT} FROM current_records),
hourly AS (
    SELECT title, ts, CAST(ts AS DATE) AS day, CAST(sum(vcount) AS BIGINT) AS vcount
    FROM typed
    WHERE prj = 'en' AND title IS NOT NULL AND vcount IS NOT NULL AND ts IS NOT NULL
    GROUP BY title, ts
),
daily AS (
    SELECT day, title, CAST(sum(vcount) AS BIGINT) AS vcount FROM hourly GROUP BY day, title
)
"""

TYPED_VIEW_RECORDS_SQL = f"""
SELECT prj, title, try_strptime(substr(ymdh, 1, 13), '%Y-%m-%d-%H') AS ts,
       {TRIMMED_COUNT} AS vcount, file_name, timezone('UTC', landed_at) AS landed_at
FROM view_records
"""

HOUR_DAY_KEYS_SQL = """
SELECT ymdh, substr(ymdh, 1, 13) AS hour_key, substr(ymdh, 1, 10) AS day_key,
       try_strptime(ymdh, '%Y-%m-%d-%H%M%S') AS ts,
       CASE WHEN try_strptime(ymdh, '%Y-%m-%d-%H%M%S') IS NOT NULL
            THEN epoch_ms(try_strptime(substr(ymdh, 1, 13), '%Y-%m-%d-%H')) END AS epoch_ms
FROM (SELECT DISTINCT ymdh FROM view_records)
"""

HOURLY_VIEWS_LOAD_SQL = f"WITH {HOURLY_CTE} SELECT title, ts, day, vcount FROM hourly"

ALL_PROJECT_HOURLY_VIEWS_SQL = f"""
WITH {HOURLY_CTE}
SELECT title, ts, CAST(ts AS DATE) AS day, CAST(sum(vcount) AS BIGINT) AS vcount
FROM typed WHERE title IS NOT NULL AND vcount IS NOT NULL AND ts IS NOT NULL
GROUP BY title, ts
"""

DAILY_VIEWS_LOAD_SQL = f"WITH {HOURLY_CTE} SELECT day, title, vcount FROM daily"

ALL_ACCESS_HOURLY_VIEWS_SQL = f"""
WITH {HOURLY_CTE}
SELECT title, ts,
       CAST(COALESCE(sum(vcount) FILTER (WHERE prj = 'en'), 0) AS BIGINT) AS desktop,
       CAST(COALESCE(sum(vcount) FILTER (WHERE prj = 'en.m'), 0) AS BIGINT) AS mobile,
       CAST(sum(vcount) AS BIGINT) AS total
FROM typed
WHERE prj IN ('en', 'en.m') AND title IS NOT NULL AND vcount IS NOT NULL AND ts IS NOT NULL
GROUP BY title, ts
"""

REUPLOAD_REPORT_SQL = """
WITH landings AS (
    SELECT file_name, landed_at, count(*) AS n_rows,
           count(DISTINCT (title, vcount, ymdh, prj)) AS n_distinct
    FROM view_records GROUP BY file_name, landed_at
)
SELECT file_name, count(*) AS n_landings,
       timezone('UTC', min(landed_at)) AS first_landed,
       timezone('UTC', max(landed_at)) AS last_landed,
       CAST(sum(n_rows) AS BIGINT) AS rows_total,
       arg_max(n_rows, landed_at) AS rows_last,
       arg_max(n_rows - n_distinct, landed_at) AS n_copies
FROM landings GROUP BY file_name
"""

PERCENT_CHANGE_SQL = f"""
WITH {HOURLY_CTE},
based AS (
    SELECT title, ts, vcount,
           first(NULLIF(vcount, 0) IGNORE NULLS) OVER (
               PARTITION BY title ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
           ) AS base
    FROM hourly
)
SELECT title, ts, vcount, 100.0 * (vcount - base) / base AS pct_change FROM based
"""

PEAK_VIEWS_SQL = f"""
WITH {HOURLY_CTE}
SELECT title, arg_min(ts, (-vcount, ts)) AS peak_ts, max(vcount) AS peak_vcount
FROM hourly GROUP BY title
"""

TOP_PAGES_SQL = f"""
WITH {HOURLY_CTE},
ranked AS (
    SELECT day, title, vcount,
           row_number() OVER (PARTITION BY day ORDER BY vcount DESC, title ASC) AS rank
    FROM daily
)
SELECT day, CAST(rank AS INTEGER) AS rank, title, vcount FROM ranked WHERE rank <= 10
"""

TRENDING_PAGES_SQL = f"""
WITH {HOURLY_CTE},
gains AS (
    SELECT d.day, d.title, d.vcount, COALESCE(p.vcount, 0) AS prev_vcount,
           d.vcount - COALESCE(p.vcount, 0) AS gain
    FROM daily d LEFT JOIN daily p ON p.title = d.title AND p.day = d.day - INTERVAL 1 DAY
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY gain DESC, title ASC) AS rank FROM gains
)
SELECT day, CAST(rank AS INTEGER) AS rank, title, vcount, prev_vcount, gain
FROM ranked WHERE rank <= 10
"""

ROLLING_24H_VIEWS_SQL = f"""
WITH {HOURLY_CTE}
SELECT a.title, a.ts, a.vcount, CAST(sum(b.vcount) AS BIGINT) AS views_24h,
       CAST(count(*) AS INTEGER) AS n_hours
FROM hourly a JOIN hourly b
  ON a.title = b.title AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 24 HOUR
GROUP BY a.title, a.ts, a.vcount
"""

VIEW_SPIKES_SQL = f"""
WITH {HOURLY_CTE},
t0 AS (SELECT min(ts) AS t0 FROM hourly),
trail AS (
    SELECT a.title, a.ts, a.vcount,
           COALESCE(sum(b.vcount), 0) / 24.0 AS trailing_mean
    FROM hourly a LEFT JOIN hourly b
      ON a.title = b.title AND b.ts < a.ts AND b.ts >= a.ts - INTERVAL 24 HOUR
    GROUP BY a.title, a.ts, a.vcount
)
SELECT title, ts, vcount, trailing_mean FROM trail, t0
WHERE ts >= t0 + INTERVAL 24 HOUR AND vcount >= 100 AND vcount > 5 * trailing_mean
"""

LONGEST_ACTIVE_RUN_SQL = f"""
WITH {HOURLY_CTE},
numbered AS (
    SELECT title, ts, vcount,
           CAST(epoch(ts) / 3600 AS BIGINT) - row_number() OVER (PARTITION BY title ORDER BY ts) AS run
    FROM hourly
),
runs AS (
    SELECT title, min(ts) AS run_start, CAST(count(*) AS INTEGER) AS run_hours,
           CAST(sum(vcount) AS BIGINT) AS run_views
    FROM numbered GROUP BY title, run
)
SELECT title, arg_min(run_start, (-run_hours, run_start)) AS run_start,
       max(run_hours) AS run_hours,
       arg_min(run_views, (-run_hours, run_start)) AS run_views
FROM runs GROUP BY title
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {HOURLY_CTE},
per_hour AS (
    SELECT title, CAST(hour(ts) AS INTEGER) AS hour_of_day, CAST(sum(vcount) AS BIGINT) AS views
    FROM hourly GROUP BY title, hour(ts)
)
SELECT title, hour_of_day, views,
       CASE WHEN sum(views) OVER (PARTITION BY title) <> 0
            THEN views / sum(views) OVER (PARTITION BY title) END AS share
FROM per_hour
"""

DAILY_VIEW_TREND_SLOPE_SQL = f"""
WITH {HOURLY_CTE},
span AS (SELECT min(day) AS d0, max(day) AS d1 FROM daily),
days AS (SELECT unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day FROM span),
titles AS (SELECT DISTINCT title FROM daily),
grid AS (
    SELECT t.title, d.day, CAST(d.day - s.d0 AS DOUBLE) AS x,
           CAST(COALESCE(v.vcount, 0) AS DOUBLE) AS y
    FROM titles t CROSS JOIN days d CROSS JOIN span s
    LEFT JOIN daily v ON v.title = t.title AND v.day = d.day
)
SELECT title,
       CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
       avg(y) AS mean_views
FROM grid GROUP BY title
"""

VIEW_SERIES_SQL = f"""
WITH {HOURLY_CTE}
SELECT title,
       list({{'ts_ms': epoch_ms(ts), 'vcount': vcount}} ORDER BY ts) AS points,
       CAST(count(*) AS INTEGER) AS n_points
FROM hourly GROUP BY title
"""
