"""Reference SQL (DuckDB dialect) for the usage and trend reports."""

from wirestats.operators.usage import PRE_RELEASE_WORDS
from wirestats.plans.rollups_sql import (ENRICH_ROWS_CTE, FLAT_ENTRIES_CTE, MONTH, enriched_rollup_sql,
                                         rollup_cte_sql)

MONTH_ROLLUP = FLAT_ENTRIES_CTE + rollup_cte_sql(MONTH) + ", r AS (SELECT *, make_date(year, month, day) AS date FROM rollup)\n"
ALL_ROLLUP = FLAT_ENTRIES_CTE + rollup_cte_sql("TRUE") + ", r AS (SELECT *, make_date(year, month, day) AS date FROM rollup)\n"
MONTH_ENRICHED = enriched_rollup_sql(MONTH)

LATEST_HISTORY = """
WITH hist AS (
  SELECT *, make_date(year, month, day) AS date,
         max(loaded_at) OVER (PARTITION BY year, month, day) AS last_loaded_at
  FROM rollup_history
),
latest AS (SELECT * FROM hist WHERE loaded_at = last_loaded_at)
"""

PARSE_STATUS_TOTALS = MONTH_ENRICHED + """
SELECT d, parse_status, count(*) AS rows, CAST(sum(c) AS BIGINT) AS connections FROM enriched GROUP BY ALL
"""

PLATFORM_CATALOG_CTE = (FLAT_ENTRIES_CTE + ", rows AS (SELECT DISTINCT d, p FROM counted WHERE p IS NOT NULL)"
                        + ENRICH_ROWS_CTE + """,
catalog AS (
  SELECT c.d, c.p, count(*) AS entries, CAST(coalesce(sum(c.count), 0) AS BIGINT) AS connections,
         count(DISTINCT c.gid) AS groups, CAST(min(c.rt) AS DATE) AS first_day, CAST(max(c.rt) AS DATE) AS last_day,
         any_value(e.parse_status) AS parse_status
  FROM counted c JOIN enriched e ON c.d = e.d AND c.p = e.p
  WHERE c.p IS NOT NULL GROUP BY c.d, c.p
)
""")

PLATFORM_CATALOG = PLATFORM_CATALOG_CTE + "SELECT * FROM catalog"

TOP_FAILING_PLATFORMS = PLATFORM_CATALOG_CTE + """
SELECT d, CAST(rank AS INTEGER) AS rank, p, connections, groups FROM (
  SELECT *, row_number() OVER (PARTITION BY d ORDER BY connections DESC, p ASC) AS rank
  FROM catalog WHERE parse_status = 'error'
) WHERE rank <= 20
"""

DRIVER_DAY_TOTALS = FLAT_ENTRIES_CTE + """
SELECT CAST(rt AS DATE) AS day, d, CAST(coalesce(sum(count), 0) AS BIGINT) AS connections, count(*) AS entries,
       count(DISTINCT gid) AS groups, count(DISTINCT report_id) AS reports
FROM counted GROUP BY ALL
"""

DRIVER_VERSION_SHARES = MONTH_ROLLUP + """
SELECT d, dv, connections,
       CASE WHEN sum(connections) OVER (PARTITION BY d) <> 0
            THEN connections / sum(connections) OVER (PARTITION BY d) END AS share
FROM (SELECT d, dv, CAST(sum(c) AS BIGINT) AS connections FROM r GROUP BY ALL)
"""

OS_SHARES = MONTH_ROLLUP + """
SELECT os, osa, connections, groups,
       CASE WHEN sum(connections) OVER () <> 0 THEN connections / sum(connections) OVER () END AS share
FROM (SELECT os, osa, CAST(sum(c) AS BIGINT) AS connections, count(DISTINCT gid) AS groups FROM r GROUP BY ALL)
"""

SERVER_DRIVER_MATRIX = MONTH_ROLLUP + """
SELECT sv, d, CAST(sum(c) AS BIGINT) AS connections, count(DISTINCT gid) AS groups,
       count(DISTINCT dv) AS driver_versions
FROM r GROUP BY ALL
"""

LANGUAGE_VERSIONS = MONTH_ENRICHED + """
SELECT d, coalesce(lver, lver_java) AS version, CAST(sum(c) AS BIGINT) AS connections, count(DISTINCT gid) AS groups
FROM enriched WHERE parse_status = 'parsed' AND coalesce(lver, lver_java) IS NOT NULL GROUP BY ALL
"""

FRAMEWORKS = MONTH_ENRICHED + """
SELECT d, coalesce(fr, fr_name) AS framework, fr_version AS framework_version,
       CAST(sum(c) AS BIGINT) AS connections, count(DISTINCT gid) AS groups
FROM enriched WHERE parse_status = 'parsed' AND (fr IS NOT NULL OR fr_name IS NOT NULL) GROUP BY ALL
"""

ACTIVE_GROUPS_PER_DAY = MONTH_ROLLUP + """
SELECT date AS day, count(gid) AS groups, count(gid) FILTER (WHERE c > 0) AS groups_connected
FROM (SELECT date, gid, sum(c) AS c FROM r GROUP BY ALL) GROUP BY date
"""

GROUPS_PER_VERSION = MONTH_ROLLUP + """
SELECT d, dv, count(gid) AS groups, count(gid) FILTER (WHERE c > 0) AS groups_with_connections
FROM (SELECT d, dv, gid, sum(c) AS c FROM r GROUP BY ALL) GROUP BY d, dv
"""

TOP_100_GROUPS = MONTH_ROLLUP + """
SELECT CAST(row_number() OVER (ORDER BY connections DESC, gid ASC) AS INTEGER) AS rank, gid, connections, drivers
FROM (SELECT gid, CAST(sum(c) AS BIGINT) AS connections, count(DISTINCT d) AS drivers
      FROM r WHERE gid IS NOT NULL GROUP BY gid)
ORDER BY rank LIMIT 100
"""

GROUP_DAY_PERCENTILES = MONTH_ROLLUP + """,
v AS (SELECT d, CAST(sum(c) AS BIGINT) AS v FROM r GROUP BY d, gid, date),
ranked AS (
  SELECT d, v, count(*) OVER (PARTITION BY d ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY d) AS n
  FROM v
)
SELECT d, max(n) AS group_days,
       min(v) FILTER (WHERE cum * 100 >= n * 50) AS p50,
       min(v) FILTER (WHERE cum * 100 >= n * 90) AS p90,
       min(v) FILTER (WHERE cum * 100 >= n * 99) AS p99,
       max(v) AS max
FROM ranked GROUP BY d
"""

WEEKLY_TOTALS = ALL_ROLLUP + """
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, d, CAST(sum(c) AS BIGINT) AS connections,
       count(DISTINCT gid) AS groups, count(DISTINCT date) AS days
FROM r GROUP BY ALL
"""

MONTHLY_TOTALS = LATEST_HISTORY + """
SELECT year, month, d, CAST(sum(c) AS BIGINT) AS connections, count(DISTINCT gid) AS groups,
       count(DISTINCT date) AS days
FROM latest GROUP BY ALL
"""

DAY_OVER_DAY = MONTH_ROLLUP + """,
daily AS (SELECT d, date, CAST(sum(c) AS BIGINT) AS connections FROM r GROUP BY ALL),
grid AS (
  SELECT d, CAST(day AS DATE) AS day FROM (SELECT DISTINCT d FROM daily),
       generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) t(day)
),
full_grid AS (
  SELECT g.d, g.day, coalesce(x.connections, 0) AS connections
  FROM grid g LEFT JOIN daily x ON g.d = x.d AND g.day = x.date
)
SELECT d, day, CAST(connections AS BIGINT) AS connections,
       CAST(lag(connections) OVER (PARTITION BY d ORDER BY day) AS BIGINT) AS prev_connections,
       CAST(connections - lag(connections) OVER (PARTITION BY d ORDER BY day) AS BIGINT) AS change
FROM full_grid
"""

ROLLING_WEEK = ALL_ROLLUP + """,
daily AS (SELECT d, date, CAST(sum(c) AS BIGINT) AS connections FROM r GROUP BY ALL)
SELECT a.d, a.date AS day, a.connections, CAST(sum(b.connections) AS BIGINT) AS connections_7d
FROM daily a JOIN daily b ON a.d = b.d AND b.date BETWEEN a.date - 6 AND a.date
WHERE a.date >= DATE '2024-03-01' AND a.date < DATE '2024-04-01'
GROUP BY a.d, a.date, a.connections
"""

RUNNING_TOTALS = MONTH_ROLLUP + """
SELECT d, date AS day, connections,
       CAST(sum(connections) OVER (PARTITION BY d ORDER BY date) AS BIGINT) AS cumulative
FROM (SELECT d, date, CAST(sum(c) AS BIGINT) AS connections FROM r GROUP BY ALL)
"""

VERSION_FIRST_LAST = FLAT_ENTRIES_CTE + """
SELECT d, dv, min(rt) AS first_seen, max(rt) AS last_seen, CAST(coalesce(sum(count), 0) AS BIGINT) AS connections
FROM counted GROUP BY ALL
"""

FIRST_SEEN_GROUPS = FLAT_ENTRIES_CTE + """,
firsts AS (
  SELECT gid, min(day) AS day FROM (
    SELECT gid, make_date(year, month, day) AS day FROM rollup_history WHERE gid IS NOT NULL
    UNION ALL
    SELECT gid, CAST(rt AS DATE) FROM counted WHERE gid IS NOT NULL
  ) GROUP BY gid
)
SELECT day, count(*) AS new_groups FROM firsts GROUP BY day
"""

WEEKLY_COHORTS = FLAT_ENTRIES_CTE + """,
weeks AS (SELECT DISTINCT gid, CAST(date_trunc('week', CAST(rt AS DATE)) AS DATE) AS week FROM counted WHERE gid IS NOT NULL),
cohorts AS (SELECT gid, min(week) AS cohort_week FROM weeks GROUP BY gid)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset, count(*) AS groups
FROM weeks w JOIN cohorts c USING (gid) GROUP BY ALL
"""

DORMANT = FLAT_ENTRIES_CTE + rollup_cte_sql(MONTH) + """
SELECT gid, max(make_date(year, month, day)) AS last_loaded_day, CAST(sum(c) AS BIGINT) AS history_connections
FROM rollup_history WHERE gid IS NOT NULL
GROUP BY gid
HAVING sum(c) > 0 AND gid NOT IN (SELECT gid FROM rollup WHERE c > 0 AND gid IS NOT NULL)
"""

TOP_3_VERSIONS = MONTH_ROLLUP + """
SELECT day, d, dv, connections, CAST(rank AS INTEGER) AS rank FROM (
  SELECT date AS day, d, dv, connections,
         dense_rank() OVER (PARTITION BY date, d ORDER BY connections DESC) AS rank
  FROM (SELECT date, d, dv, CAST(sum(c) AS BIGINT) AS connections FROM r GROUP BY ALL)
) WHERE rank <= 3
"""

VERSION_SEQUENCES = FLAT_ENTRIES_CTE + f"""
SELECT gid, d, dv, first_seen, CAST(seq AS INTEGER) AS seq FROM (
  SELECT *, row_number() OVER (PARTITION BY gid, d ORDER BY first_seen, dv) AS seq,
         count(*) OVER (PARTITION BY gid, d) AS versions
  FROM (SELECT gid, d, dv, min(rt) AS first_seen FROM counted
        WHERE {MONTH} AND gid IS NOT NULL AND dv IS NOT NULL GROUP BY ALL)
) WHERE versions >= 2
"""

MULTI_DRIVER = MONTH_ROLLUP + """
SELECT gid, count(DISTINCT d) AS drivers, list_sort(list(DISTINCT d)) AS driver_list,
       CAST(sum(c) AS BIGINT) AS connections
FROM r WHERE gid IS NOT NULL GROUP BY gid HAVING count(DISTINCT d) >= 2
"""

GROUP_DAY_SUMMARY = FLAT_ENTRIES_CTE + f"""
SELECT gid, CAST(rt AS DATE) AS day, CAST(coalesce(sum(count), 0) AS BIGINT) AS connections, count(*) AS entries,
       count(DISTINCT report_id) AS reports, count(DISTINCT d) AS drivers
FROM counted WHERE {MONTH} GROUP BY ALL
"""

GROUP_DRIVER_MIX = MONTH_ROLLUP + """
SELECT gid, d, connections,
       CASE WHEN sum(connections) OVER (PARTITION BY gid) <> 0
            THEN connections / sum(connections) OVER (PARTITION BY gid) END AS share
FROM (SELECT gid, d, CAST(sum(c) AS BIGINT) AS connections FROM r GROUP BY ALL)
"""

SERVER_VERSION_DAYS = MONTH_ROLLUP + """
SELECT date AS day, sv, count(DISTINCT gid) AS groups, CAST(sum(c) AS BIGINT) AS connections FROM r GROUP BY ALL
"""

COUNT_BUCKETS = FLAT_ENTRIES_CTE + """,
b AS (
  SELECT *, CAST(pow(2, least(floor(log2(count)), 62)) AS BIGINT) AS g FROM counted WHERE count > 0
),
exact AS (
  SELECT d, count, CASE WHEN g > count THEN g // 2 ELSE g END AS low FROM b
)
SELECT d, bucket, count(*) AS entries, CAST(coalesce(sum(count), 0) AS BIGINT) AS connections FROM (
  SELECT d, count, CASE WHEN low < 4611686018427387904 AND low * 2 <= count THEN low * 2 ELSE low END AS bucket FROM exact
  UNION ALL
  SELECT d, count, CASE WHEN count IS NULL THEN NULL WHEN count < 0 THEN -1 ELSE 0 END FROM counted
  WHERE count IS NULL OR count <= 0
) GROUP BY ALL
"""

DAY_RECONCILIATION = FLAT_ENTRIES_CTE + rollup_cte_sql(MONTH) + f"""
SELECT e.day, e.entry_connections, r.rollup_connections, r.rollup_rows FROM
  (SELECT CAST(rt AS DATE) AS day, CAST(coalesce(sum(count), 0) AS BIGINT) AS entry_connections
   FROM counted WHERE {MONTH} GROUP BY ALL) e
  FULL JOIN
  (SELECT make_date(year, month, day) AS day, CAST(sum(c) AS BIGINT) AS rollup_connections, count(*) AS rollup_rows
   FROM rollup GROUP BY ALL) r
  ON e.day = r.day
"""

LOADED_VS_FRESH = FLAT_ENTRIES_CTE + rollup_cte_sql("TRUE") + """,
hist AS (
  SELECT *, make_date(year, month, day) AS date,
         max(loaded_at) OVER (PARTITION BY year, month, day) AS last_loaded_at
  FROM rollup_history
),
loaded AS (SELECT date AS day, d, sum(c) AS loaded FROM hist WHERE loaded_at = last_loaded_at GROUP BY ALL),
fresh AS (
  SELECT make_date(year, month, day) AS day, d, sum(c) AS recomputed FROM rollup
  WHERE make_date(year, month, day) IN (SELECT day FROM loaded) GROUP BY ALL
)
SELECT coalesce(l.day, f.day) AS day, coalesce(l.d, f.d) AS d,
       CAST(coalesce(l.loaded, 0) AS BIGINT) AS loaded, CAST(coalesce(f.recomputed, 0) AS BIGINT) AS recomputed,
       CAST(coalesce(f.recomputed, 0) - coalesce(l.loaded, 0) AS BIGINT) AS diff
FROM loaded l FULL JOIN fresh f ON l.day = f.day AND l.d = f.d
"""

ACTIVE_STREAKS = ALL_ROLLUP + """,
days AS (SELECT DISTINCT gid, date FROM r WHERE gid IS NOT NULL),
isl AS (SELECT gid, date, date - CAST(row_number() OVER (PARTITION BY gid ORDER BY date) AS INTEGER) AS island FROM days)
SELECT gid, min(date) AS streak_start, max(date) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM isl GROUP BY gid, island
"""

VERSIONS_BEHIND_NEWEST = FLAT_ENTRIES_CTE + f""",
e AS (SELECT * FROM counted WHERE {MONTH} AND dv IS NOT NULL AND gid IS NOT NULL),
v AS (
  SELECT DISTINCT d, dv,
         list_append(list_transform(
           list_filter(regexp_extract_all(lower(dv), '([0-9]+|[a-z]+)', 1),
                       lambda x: regexp_matches(x, '^[0-9]') OR x IN {PRE_RELEASE_WORDS}),
           lambda x: CASE WHEN x IN {PRE_RELEASE_WORDS} THEN '!' || x
                          ELSE lpad(CAST(length(ltrim(x, '0')) AS VARCHAR), 6, '0') || ltrim(x, '0') END), '#') AS key
  FROM e
),
r AS (
  SELECT d, dv, dense_rank() OVER (PARTITION BY d ORDER BY key DESC) AS rank,
         arg_max(dv, struct_pack(k := key, v := dv)) OVER (PARTITION BY d) AS newest_dv
  FROM v
),
cur AS (SELECT gid, d, arg_max(dv, struct_pack(t := rt, v := dv)) AS dv FROM e GROUP BY gid, d)
SELECT cur.gid, cur.d, cur.dv AS current_dv, r.newest_dv, CAST(r.rank - 1 AS INTEGER) AS versions_behind
FROM cur JOIN r ON cur.d = r.d AND cur.dv = r.dv
"""

DRIVER_MOVES = MONTH_ROLLUP + """,
before AS (SELECT DISTINCT gid, d FROM rollup_history WHERE gid IS NOT NULL),
after AS (SELECT gid, d, sum(c) AS c FROM r WHERE gid IS NOT NULL GROUP BY ALL),
dropped AS (
  SELECT gid, d AS from_d FROM before
  WHERE gid IN (SELECT gid FROM after) AND NOT EXISTS (FROM after a WHERE a.gid = before.gid AND a.d = before.d)
),
taken AS (SELECT gid, d AS to_d, c FROM after WHERE NOT EXISTS (FROM before b WHERE b.gid = after.gid AND b.d = after.d))
SELECT from_d, to_d, count(*) AS groups, CAST(sum(c) AS BIGINT) AS connections,
       (SELECT count(*) FROM dropped x WHERE x.from_d = dropped.from_d) AS dropped
FROM dropped JOIN taken USING (gid) GROUP BY from_d, to_d
"""

SHAREABLE_USAGE = MONTH_ROLLUP + """,
cells3 AS (SELECT *, dense_rank() OVER (ORDER BY d, dv, sv) AS cell FROM (SELECT d, dv, sv, lower(gid) AS gid, c FROM r)),
size3 AS (SELECT cell, count(DISTINCT gid) AS groups FROM cells3 GROUP BY cell),
cells2 AS (SELECT c.*, dense_rank() OVER (ORDER BY d, dv) AS cell2 FROM cells3 c JOIN size3 USING (cell) WHERE groups < 5),
size2 AS (SELECT cell2, count(DISTINCT gid) AS groups FROM cells2 GROUP BY cell2)
SELECT 3 AS level, d, dv, sv, count(DISTINCT gid) AS groups, CAST(sum(c) AS BIGINT) AS connections
FROM cells3 JOIN size3 USING (cell) WHERE groups >= 5 GROUP BY d, dv, sv
UNION ALL
SELECT 2, d, dv, NULL, count(DISTINCT gid), CAST(sum(c) AS BIGINT) FROM cells2 JOIN size2 USING (cell2) WHERE groups >= 5 GROUP BY d, dv
UNION ALL
SELECT 1, d, NULL, NULL, count(DISTINCT gid), CAST(sum(c) AS BIGINT) FROM cells2 JOIN size2 USING (cell2) WHERE groups < 5
GROUP BY d HAVING count(DISTINCT gid) >= 5
"""
