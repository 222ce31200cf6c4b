"""Reference SQL (DuckDB) for the lookup jobs."""

from pagegraph.plans.graph_sql import EDGES_CTE
from pagegraph.plans.view_sql import HOURLY_CTE

_CASED = "\\p{Lu}\\p{Ll}\\p{Lt}"


def normalized_sql(col: str) -> str:
    """The lookup forms' normalisation of a typed title, as a DuckDB expression."""
    text = (
        f"replace(regexp_replace({col}, '^[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+', ''), ' ', '_')"
    )
    runs = f"regexp_extract_all({text}, '[{_CASED}]+|[^{_CASED}]+')"
    fix = (
        f"lambda r: CASE WHEN regexp_matches(r, '^[{_CASED}]') "
        "THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END"
    )
    return f"CASE WHEN {col} IS NOT NULL THEN array_to_string(list_transform({runs}, {fix}), '') END"


def _one_byte_signs(text: str) -> str:
    """``text`` with each sign replaced by the one that has its place in ``signs`` as its code."""
    return (
        f"array_to_string(list_transform(range(1, length({text}) + 1), "
        f"lambda i: chr(CAST(list_position(signs, substring({text}, i, 1)) AS INTEGER))), '')"
    )


ITEMS_CTE = f"""
page_requests AS (
    SELECT request_id, string_split(title_text, ',') AS parts
    FROM title_requests WHERE form = 'pageviews' AND title_text IS NOT NULL
),
items AS (
    SELECT request_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos,
           unnest(parts) AS raw
    FROM page_requests
),
normalized AS (SELECT request_id, pos, raw, {normalized_sql('raw')} AS title FROM items),
graph_asks AS (
    SELECT request_id, {normalized_sql('title_text')} AS title
    FROM title_requests WHERE form = 'graph' AND title_text IS NOT NULL
)
"""

NORMALIZED_REQUEST_TITLES_SQL = f"WITH {ITEMS_CTE} SELECT request_id, pos, raw, title FROM normalized"

PAGEVIEW_LOOKUP_SQL = f"""
WITH {ITEMS_CTE}, {HOURLY_CTE},
hits AS (
    SELECT n.request_id, n.pos, n.title, h.ts, h.vcount
    FROM normalized n JOIN hourly h ON h.title = n.title
)
SELECT request_id, pos, title, ts, vcount,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY pos, ts) AS INTEGER) AS rank
FROM hits
"""

GRAPH_LOOKUP_SQL = f"""
WITH {ITEMS_CTE}, {EDGES_CTE}
SELECT g.request_id, t.pgfrom, t.pgto, t.pgtoto
FROM graph_asks g JOIN two_hop t ON t.pgfrom = g.title
"""

_ANSWERS_CTE = f"""
{ITEMS_CTE}, {EDGES_CTE},
answers AS (
    SELECT g.request_id, t.pgfrom, t.pgto, t.pgtoto
    FROM graph_asks g JOIN two_hop t ON t.pgfrom = g.title
),
laid_out AS (
    SELECT *, CAST(1 + COALESCE(sum(len(pgtoto) + 1) OVER (
               PARTITION BY request_id ORDER BY pgto
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS first_id
    FROM answers
),
second_hop AS (
    SELECT request_id, first_id, unnest(pgtoto) AS name,
           CAST(generate_subscripts(pgtoto, 1) AS INTEGER) AS i
    FROM laid_out
),
tree AS (
    SELECT request_id, 0 AS node_id, any_value(pgfrom) AS name, 0 AS depth, NULL AS parent
    FROM answers GROUP BY request_id
    UNION ALL
    SELECT request_id, first_id, pgto, 1, 0 FROM laid_out
    UNION ALL
    SELECT request_id, first_id + i, name, 2, first_id FROM second_hop
)
"""

NEIGHBOURHOOD_NODES_SQL = f"""
WITH {_ANSWERS_CTE}
SELECT request_id, CAST(node_id AS INTEGER) AS node_id, name, CAST(depth AS INTEGER) AS depth,
       CAST(CASE WHEN depth = 2 THEN 3 ELSE 2 END AS INTEGER) AS grp
FROM tree
"""

NEIGHBOURHOOD_LINKS_SQL = f"""
WITH {_ANSWERS_CTE}
SELECT request_id, CAST(node_id AS INTEGER) AS source, CAST(parent AS INTEGER) AS target,
       CAST(CASE WHEN depth = 1 THEN node_id + 1 ELSE 1 END AS INTEGER) AS value,
       CAST(CASE WHEN depth = 1 THEN 5 ELSE 7 END AS INTEGER) AS distance
FROM tree WHERE depth > 0
"""

LOOKUP_MISS_REPORT_SQL = f"""
WITH {ITEMS_CTE}, {HOURLY_CTE},
asked AS (SELECT title, count(*) AS n_requests FROM normalized GROUP BY title),
stored AS (SELECT DISTINCT title FROM hourly)
SELECT a.title, a.n_requests,
       EXISTS (SELECT 1 FROM stored s WHERE s.title = a.title) AS found,
       (SELECT count(*) FROM stored s WHERE lower(s.title) = lower(a.title)) AS n_case_matches
FROM asked a
"""

REQUEST_TITLE_SUGGESTIONS_SQL = f"""
WITH {ITEMS_CTE}, {HOURLY_CTE},
stored AS (SELECT title AS suggestion, CAST(sum(vcount) AS BIGINT) AS views FROM hourly GROUP BY title),
missed AS (
    SELECT title, count(*) AS n_requests FROM normalized n
    WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.suggestion = n.title) GROUP BY title
),
pairs AS (
    SELECT *, lower(title) AS typed, lower(suggestion) AS spelled,
           list_distinct(list_transform(range(1, length(typed || spelled) + 1), lambda i: substring(typed || spelled, i, 1))) AS signs
    FROM missed JOIN stored ON abs(length(lower(title)) - length(lower(suggestion))) <= 2
),
-- levenshtein counts bytes, so each sign of a pair is written as one byte.
near AS (
    SELECT *, CAST(levenshtein({_one_byte_signs("typed")}, {_one_byte_signs("spelled")}) AS INTEGER) AS distance
    FROM pairs
)
SELECT title, n_requests, suggestion, distance, views FROM near WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY title ORDER BY distance, views DESC, suggestion) = 1
"""

MOST_REQUESTED_TITLES_SQL = f"""
WITH {ITEMS_CTE},
all_items AS (
    SELECT 'pageviews' AS form, title FROM normalized
    UNION ALL
    SELECT 'graph', title FROM graph_asks
),
counts AS (SELECT form, title, count(*) AS n FROM all_items WHERE title <> '' GROUP BY form, title),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY form ORDER BY n DESC, title ASC) AS rank FROM counts
)
SELECT form, CAST(rank AS INTEGER) AS rank, title, n FROM ranked WHERE rank <= 20
"""

TITLE_VARIANT_GROUPS_SQL = f"""
WITH {HOURLY_CTE},
totals AS (SELECT title, sum(vcount) AS views FROM hourly GROUP BY title),
forms AS (SELECT {normalized_sql('title')} AS form, title, views FROM totals)
SELECT form, count(*) AS n_titles, list_sort(list(title)) AS titles,
       list_contains(list(title), form) AS reachable, CAST(sum(views) AS BIGINT) AS total_views
FROM forms GROUP BY form HAVING count(*) >= 2
"""

NEIGHBOUR_VIEWS_SQL = f"""
WITH {ITEMS_CTE}, {EDGES_CTE}, {HOURLY_CTE},
neighbours AS (
    SELECT DISTINCT g.request_id, e.pgto AS title
    FROM graph_asks g JOIN edges e ON e.pgfrom = g.title
),
views AS (SELECT title, sum(vcount) AS views FROM daily GROUP BY title)
SELECT n.request_id,
       CAST(row_number() OVER (PARTITION BY n.request_id
                               ORDER BY COALESCE(v.views, 0) DESC, n.title ASC) AS INTEGER) AS rank,
       n.title, CAST(COALESCE(v.views, 0) AS BIGINT) AS views
FROM neighbours n LEFT JOIN views v USING (title)
"""

EXACT_TITLE_LOOKUP_SQL = f"""
WITH {ITEMS_CTE}, {HOURLY_CTE}
SELECT i.request_id, i.pos, i.raw AS title, h.ts, h.vcount
FROM items i JOIN hourly h ON h.title = i.raw
"""

REQUEST_PERCENT_CHANGE_SQL = f"""
WITH {ITEMS_CTE}, {HOURLY_CTE},
in_range AS (
    SELECT n.request_id, n.pos, n.title, h.ts, h.vcount
    FROM normalized n
    JOIN title_requests r USING (request_id)
    JOIN hourly h ON h.title = n.title
     AND h.ts >= timezone('UTC', r.submitted_at) - INTERVAL 24 HOUR
     AND h.ts < timezone('UTC', r.submitted_at)
),
based AS (
    SELECT *, first_value(NULLIF(vcount, 0) IGNORE NULLS) OVER (
        PARTITION BY request_id, pos ORDER BY ts ROWS UNBOUNDED PRECEDING) AS base
    FROM in_range
)
SELECT request_id, pos, title, ts, vcount, 100.0 * (vcount - base) / CAST(base AS DOUBLE) AS pct_change
FROM based
"""
