"""Reference SQL (DuckDB dialect) for the exact jobs among the advanced ones."""

from wirestats.plans.usage_sql import ALL_ROLLUP

SERVER_VERSION_TRANSITIONS = """
WITH r AS (
  SELECT DISTINCT report_id, rt, gid, mv FROM handshake_reports
  WHERE rt >= TIMESTAMP '2024-03-01' AND rt < TIMESTAMP '2024-04-01' AND gid IS NOT NULL AND mv IS NOT NULL
),
l AS (SELECT *, lag(mv) OVER (PARTITION BY gid ORDER BY rt, report_id) AS prev FROM r)
SELECT gid, report_id, prev AS from_sv, mv AS to_sv, rt AS changed_at FROM l WHERE prev IS NOT NULL AND prev <> mv
"""

DRIVER_DAY_OUTLIERS = ALL_ROLLUP + """,
daily AS (SELECT d, date, sum(c) AS connections FROM r GROUP BY ALL),
drivers AS (SELECT DISTINCT d FROM daily WHERE date >= DATE '2024-03-01' AND date < DATE '2024-04-01'),
grid AS (
  SELECT d, CAST(day AS DATE) AS day FROM drivers,
         generate_series(DATE '2024-02-23', DATE '2024-03-31', INTERVAL 1 DAY) t(day)
),
full_grid AS (
  SELECT g.d, g.day, CAST(coalesce(x.connections, 0) AS BIGINT) AS connections
  FROM grid g LEFT JOIN daily x ON g.d = x.d AND g.day = x.date
),
stats AS (
  SELECT *, avg(connections) OVER w AS mean_7d, stddev_pop(connections) OVER w AS std_7d, count(*) OVER w AS n
  FROM full_grid WINDOW w AS (PARTITION BY d ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT d, day, connections, mean_7d, std_7d, (connections - mean_7d) / std_7d AS z
FROM stats
WHERE day >= DATE '2024-03-01' AND n = 7 AND std_7d > 0 AND abs((connections - mean_7d) / std_7d) >= 3
"""
