"""Reference SQL (DuckDB) for the ingest jobs, over views named after the raw tables.

Tests run these next to the Spark jobs and compare the rows.  Times are
returned as UTC timestamps without zone, like Spark's UTC session.
"""

# Taken dump files: key under 'pageviews/', '.gz' in it, no 'projectviews' or 'sql'.
TAKEN = (
    "starts_with(file_name, 'pageviews/') AND contains(substr(file_name, 11), '.gz') "
    "AND NOT contains(substr(file_name, 11), 'projectviews') "
    "AND NOT contains(substr(file_name, 11), 'sql')"
)


def file_hour_sql(col: str) -> str:
    """UTC hour named by a pageviews-/projectviews-YYYYMMDD-HHmmss part of a key."""
    pattern = "(?:pageviews|projectviews)-([0-9]{8})-([0-9]{2})[0-9]{4}"
    base = f"regexp_extract({col}, '[^/]*$')"
    return (
        f"try_strptime(regexp_extract({base}, '{pattern}', 1) || "
        f"regexp_extract({base}, '{pattern}', 2), '%Y%m%d%H')"
    )


# One row per distinct line of a taken file, with fields, count and reason.
CLASSIFIED_CTE = f"""
lines AS (
    SELECT DISTINCT file_name, line_no, value FROM dump_lines WHERE {TAKEN}
),
split_lines AS (
    SELECT file_name, line_no, value, string_split(value, ' ') AS f FROM lines
),
classified AS (
    SELECT file_name, line_no, value, f[1] AS prj, f[2] AS title,
           CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
                THEN TRY_CAST(f[3] AS BIGINT) END AS vcount,
           CASE WHEN len(f) < 3 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+')
                     OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'bad_count' END AS reason,
           {file_hour_sql('file_name')} AS ts
    FROM split_lines
),
accepted AS (
    SELECT file_name, line_no, prj, title, ts, vcount FROM classified WHERE reason IS NULL
)
"""

DUMP_INGEST_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT file_name, line_no, prj, title, ts, vcount FROM accepted
"""

DUMP_LINE_REJECTS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT file_name, line_no, value, reason FROM classified WHERE reason IS NOT NULL
"""

HOURLY_VIEWS_FROM_DUMPS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT title, ts, CAST(ts AS DATE) AS day, CAST(sum(vcount) AS BIGINT) AS vcount
FROM accepted WHERE prj = 'en'
GROUP BY title, ts
"""

DAILY_VIEWS_FROM_DUMPS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT CAST(ts AS DATE) AS day, title, CAST(sum(vcount) AS BIGINT) AS vcount
FROM accepted WHERE prj = 'en'
GROUP BY CAST(ts AS DATE), title
"""

PROJECT_LINE_PROFILE_SQL = f"""
WITH {CLASSIFIED_CTE},
counts AS (SELECT prj, count(*) AS n_lines FROM accepted GROUP BY prj)
SELECT prj, n_lines,
       CAST(row_number() OVER (ORDER BY n_lines DESC, prj ASC) AS INTEGER) AS rank
FROM counts
"""

PREVIEW_ROWS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS rn,
       file_name, line_no, prj, title, vcount
FROM accepted
ORDER BY file_name, line_no
LIMIT 15
"""

LATEST_DUMP_LINES_SQL = f"""
WITH taken AS (SELECT * FROM dump_lines WHERE {TAKEN})
SELECT DISTINCT file_name, line_no, value FROM taken
WHERE file_name = (SELECT max(file_name) FROM taken)
"""

FILE_QUALITY_REPORT_SQL = f"""
WITH {CLASSIFIED_CTE},
row_counts AS (SELECT file_name, count(*) AS n_rows FROM dump_lines WHERE {TAKEN} GROUP BY file_name)
SELECT c.file_name, any_value(c.ts) AS ts, any_value(r.n_rows) AS n_rows,
       count(*) AS n_lines, any_value(r.n_rows) - count(*) AS n_repeated,
       count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS n_too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_count') AS n_bad_count,
       CAST(COALESCE(sum(vcount) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS total_views
FROM classified c JOIN row_counts r USING (file_name)
GROUP BY c.file_name
"""

PROJECT_HOURLY_TOTALS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT prj, ts, count(*) AS n_lines, CAST(sum(vcount) AS BIGINT) AS views,
       count(DISTINCT title) AS n_titles
FROM accepted GROUP BY prj, ts
"""

DUMP_MANIFEST_SQL = f"""
SELECT path, size, timezone('UTC', modified) AS modified, {file_hour_sql('path')} AS hour
FROM dump_files WHERE size > 0
"""

LATE_FILE_REPORT_SQL = f"""
WITH hourly AS (
    SELECT path, modified, {file_hour_sql('path')} AS hour FROM dump_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), 'pageviews-[0-9]{{8}}-[0-9]{{6}}\\.gz')
)
SELECT path, hour, timezone('UTC', modified) AS modified,
       CAST(floor(epoch(modified)) AS BIGINT) - (CAST(epoch(hour) AS BIGINT) + 3600) AS delay_seconds,
       CAST(floor(epoch(modified)) AS BIGINT) - (CAST(epoch(hour) AS BIGINT) + 3600) > 21600 AS late
FROM hourly
"""

HOUR_COVERAGE_SQL = f"""
WITH {CLASSIFIED_CTE},
listed AS (
    SELECT DISTINCT {file_hour_sql('path')} AS hour FROM dump_files
    WHERE starts_with(path, 'pageviews/') AND contains(substr(path, 11), '.gz')
      AND NOT contains(substr(path, 11), 'projectviews') AND NOT contains(substr(path, 11), 'sql')
),
listed_hours AS (SELECT hour FROM listed WHERE hour IS NOT NULL),
span AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM listed_hours
),
per_hour AS (
    SELECT ts AS hour, count(*) AS n_accepted, count(*) FILTER (WHERE prj = 'en') AS n_en
    FROM accepted GROUP BY ts
)
SELECT s.hour, l.hour IS NOT NULL AS has_file,
       COALESCE(p.n_accepted, 0) AS n_accepted, COALESCE(p.n_en, 0) AS n_en,
       l.hour IS NOT NULL AND COALESCE(p.n_accepted, 0) > 0 AS complete
FROM span s LEFT JOIN listed_hours l ON s.hour = l.hour LEFT JOIN per_hour p ON s.hour = p.hour
"""
