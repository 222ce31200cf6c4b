"""Reference SQL (DuckDB) for the graph algorithm jobs that SQL can state exactly."""

from pagegraph.plans.graph_sql import EDGES_CTE

TRIANGLE_COUNTS_SQL = f"""
WITH {EDGES_CTE},
nodes AS (SELECT pgfrom AS title FROM edges UNION SELECT pgto FROM edges),
pairs AS (
    SELECT DISTINCT least(pgfrom, pgto) AS a, greatest(pgfrom, pgto) AS b
    FROM edges WHERE pgfrom <> pgto
),
tri AS (
    SELECT p.a, p.b, q.b AS c
    FROM pairs p JOIN pairs q ON q.a = p.b JOIN pairs r ON r.a = p.a AND r.b = q.b
),
per_node AS (
    SELECT title, count(*) AS n FROM (
        SELECT a AS title FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri
    ) GROUP BY title
)
SELECT n.title, COALESCE(p.n, 0) AS triangles FROM nodes n LEFT JOIN per_node p USING (title)
"""
