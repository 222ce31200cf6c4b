"""Reference SQL (DuckDB) for the link graph jobs."""

from pagegraph.plans.view_sql import HOURLY_CTE

EDGES_CTE = """
arts AS (SELECT page_id, page_title FROM wiki_page WHERE page_namespace = 0),
edges AS (
    SELECT a.page_title AS pgfrom, l.pl_title AS pgto
    FROM wiki_link l JOIN arts a ON l.pl_from = a.page_id
),
adjacency AS (SELECT pgfrom AS page, list_sort(list(pgto)) AS links FROM edges GROUP BY pgfrom),
inbound AS (
    SELECT pgto AS page, list_sort(list(DISTINCT pgfrom)) AS links FROM edges GROUP BY pgto
),
two_hop AS (
    SELECT e.pgfrom, e.pgto, a.links AS pgtoto
    FROM (SELECT DISTINCT pgfrom, pgto FROM edges) e JOIN adjacency a ON e.pgto = a.page
),
shared AS (
    SELECT e.pgfrom, e.pgto, i.links AS pgtoto
    FROM (SELECT DISTINCT pgfrom, pgto FROM edges
          WHERE NOT regexp_matches(pgfrom, '[^\\x00-\\x7F]')) e
    JOIN inbound i ON e.pgto = i.page
)
"""

RESOLVED_EDGES_SQL = f"WITH {EDGES_CTE} SELECT pgfrom, pgto FROM edges"

OUT_ADJACENCY_SQL = f"WITH {EDGES_CTE} SELECT page, links FROM adjacency"

IN_ADJACENCY_SQL = f"WITH {EDGES_CTE} SELECT page, links FROM inbound"

LINK_GRAPH_BUILD_SQL = f"WITH {EDGES_CTE} SELECT pgfrom, pgto, pgtoto FROM two_hop"

SHARED_TARGET_GRAPH_BUILD_SQL = f"WITH {EDGES_CTE} SELECT pgfrom, pgto, pgtoto FROM shared"

BACKLINK_IDS_SQL = """
SELECT pl_title, list_sort(list(pl_from)) AS from_ids FROM wiki_link GROUP BY pl_title
"""

MERGED_LINK_LISTS_SQL = f"""
WITH {EDGES_CTE},
both_tables AS (SELECT * FROM two_hop UNION ALL SELECT * FROM shared)
SELECT pgfrom, pgto, list_sort(list_distinct(flatten(list(pgtoto)))) AS pgtoto
FROM both_tables GROUP BY pgfrom, pgto
"""

ASCII_SOURCE_EDGES_SQL = f"""
WITH {EDGES_CTE}
SELECT pgfrom, pgto FROM edges WHERE NOT regexp_matches(pgfrom, '[^\\x00-\\x7F]')
"""

PAGE_JSON_EXPORT_SQL = """
SELECT CAST(page_id AS VARCHAR) AS page_id, page_title FROM wiki_page WHERE page_namespace = 0
"""

LINK_JSON_EXPORT_SQL = "SELECT pl_title, CAST(pl_from AS VARCHAR) AS pl_from FROM wiki_link"

RECIPROCAL_LINKS_SQL = f"""
WITH {EDGES_CTE},
pairs AS (SELECT DISTINCT pgfrom, pgto FROM edges WHERE pgfrom <> pgto)
SELECT a.pgfrom AS title_a, a.pgto AS title_b
FROM pairs a JOIN pairs b ON a.pgfrom = b.pgto AND a.pgto = b.pgfrom
WHERE a.pgfrom < a.pgto
"""

IN_DEGREE_TOP_SQL = f"""
WITH {EDGES_CTE},
per_title AS (
    SELECT pgto AS title, count(DISTINCT pgfrom) FILTER (WHERE pgfrom <> pgto) AS n_sources,
           count(*) AS n_links
    FROM edges GROUP BY pgto
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY n_sources DESC, title ASC) AS rank FROM per_title
)
SELECT CAST(rank AS INTEGER) AS rank, title, n_sources, n_links FROM ranked WHERE rank <= 100
"""

OUT_DEGREE_HISTOGRAM_SQL = f"""
WITH {EDGES_CTE},
deg AS (SELECT pgfrom, count(DISTINCT pgto) AS out_degree FROM edges GROUP BY pgfrom),
per_page AS (
    SELECT a.page_id, COALESCE(d.out_degree, 0) AS out_degree
    FROM arts a LEFT JOIN deg d ON d.pgfrom = a.page_title
)
SELECT out_degree, count(*) AS n_pages FROM per_page GROUP BY out_degree
"""

DEAD_END_ARTICLES_SQL = """
SELECT page_id, page_title, page_len FROM wiki_page p
WHERE page_namespace = 0 AND NOT EXISTS (SELECT 1 FROM wiki_link l WHERE l.pl_from = p.page_id)
"""

ORPHAN_ARTICLES_SQL = """
SELECT page_id, page_title, page_is_redirect FROM wiki_page p
WHERE page_namespace = 0 AND NOT EXISTS (
    SELECT 1 FROM wiki_link l
    WHERE l.pl_namespace = 0 AND l.pl_title = p.page_title AND l.pl_from <> p.page_id
      AND l.pl_from IN (SELECT page_id FROM wiki_page)
)
"""

LINKS_TO_REDIRECTS_SQL = """
SELECT p.page_id, p.page_title, count(*) AS n_links, count(DISTINCT l.pl_from) AS n_sources
FROM wiki_page p JOIN wiki_link l ON l.pl_namespace = 0 AND l.pl_title = p.page_title
WHERE p.page_namespace = 0 AND p.page_is_redirect = 1
GROUP BY p.page_id, p.page_title
"""

TWO_HOP_REACH_SIZE_SQL = f"""
WITH {EDGES_CTE},
pairs AS (SELECT DISTINCT pgfrom, pgto FROM edges),
reach AS (
    SELECT pgfrom AS page, pgto AS t, 1 AS hop FROM pairs
    UNION ALL
    SELECT a.pgfrom, b.pgto, 2 FROM pairs a JOIN pairs b ON a.pgto = b.pgfrom
)
SELECT page,
       count(DISTINCT t) FILTER (WHERE hop = 1 AND t <> page) AS within_1,
       count(DISTINCT t) FILTER (WHERE t <> page) AS within_2
FROM reach GROUP BY page
"""

RED_LINK_DEMAND_SQL = f"""
WITH {HOURLY_CTE},
per_title AS (
    SELECT pl_title AS title, count(*) AS n_links, count(DISTINCT pl_from) AS n_sources
    FROM wiki_link WHERE pl_namespace = 0 GROUP BY pl_title
),
red AS (
    SELECT * FROM per_title t
    WHERE NOT EXISTS (SELECT 1 FROM wiki_page p WHERE p.page_namespace = 0 AND p.page_title = t.title)
),
views AS (SELECT title, CAST(sum(vcount) AS BIGINT) AS views FROM hourly GROUP BY title)
SELECT r.title, r.n_links, r.n_sources, COALESCE(v.views, 0) AS views
FROM red r LEFT JOIN views v USING (title)
"""

CO_LINKED_TITLES_SQL = f"""
WITH {EDGES_CTE},
links AS (SELECT DISTINCT pgfrom, pgto FROM edges),
counts AS (
    SELECT a.pgto AS title, b.pgto AS related_title, count(*) AS n_articles
    FROM links a JOIN links b ON a.pgfrom = b.pgfrom AND a.pgto <> b.pgto GROUP BY ALL
)
SELECT title, CAST(row_number() OVER w AS INTEGER) AS rank, related_title, n_articles
FROM counts WINDOW w AS (PARTITION BY title ORDER BY n_articles DESC, related_title)
QUALIFY row_number() OVER w <= 10
"""

MISSING_LINK_SUGGESTIONS_SQL = f"""
WITH {EDGES_CTE},
links AS (SELECT DISTINCT pgfrom, pgto FROM edges),
counts AS (
    SELECT a.pgfrom AS title, b.pgto AS suggested_title, count(*) AS n_via
    FROM links a JOIN links b ON a.pgto = b.pgfrom
    WHERE a.pgfrom <> b.pgto AND (a.pgfrom, b.pgto) NOT IN (SELECT (pgfrom, pgto) FROM links)
    GROUP BY ALL
)
SELECT title, CAST(row_number() OVER w AS INTEGER) AS rank, suggested_title, n_via
FROM counts WINDOW w AS (PARTITION BY title ORDER BY n_via DESC, suggested_title)
QUALIFY row_number() OVER w <= 10
"""

SPIKE_SPILLOVER_SQL = f"""
WITH {HOURLY_CTE}, {EDGES_CTE},
trail AS (
    SELECT a.title, a.ts, a.vcount, COALESCE(sum(b.vcount), 0) / 24.0 AS mean
    FROM hourly a LEFT JOIN hourly b
      ON a.title = b.title AND b.ts < a.ts AND b.ts >= a.ts - INTERVAL 24 HOUR
    GROUP BY a.title, a.ts, a.vcount
),
spikes AS (
    SELECT title, ts FROM trail
    WHERE ts >= (SELECT min(ts) FROM hourly) + INTERVAL 24 HOUR AND vcount >= 100 AND vcount > 5 * mean
),
linked AS (
    SELECT DISTINCT s.title, s.ts, e.pgto AS linked_title
    FROM spikes s JOIN edges e ON e.pgfrom = s.title AND e.pgto <> s.title
),
sums AS (
    SELECT l.title, l.ts, l.linked_title,
           CAST(COALESCE(sum(h.vcount) FILTER (WHERE h.ts < l.ts), 0) AS BIGINT) AS views_before,
           CAST(COALESCE(sum(h.vcount) FILTER (WHERE h.ts >= l.ts), 0) AS BIGINT) AS views_after
    FROM linked l LEFT JOIN hourly h ON h.title = l.linked_title
     AND h.ts >= l.ts - INTERVAL 24 HOUR AND h.ts < l.ts + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT *, views_after - views_before AS gain FROM sums
"""
