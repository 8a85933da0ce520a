"""Reference SQL (DuckDB dialect) for the load jobs."""

from wirestats.plans.rollups_sql import (ENRICH_ROWS_CTE, ENRICHED_OUT, FLAT_ENTRIES_CTE, MONTH, ROLLUP_OUT,
                                         enriched_rollup_sql, rollup_cte_sql)

# Rows a load of [2024-03-10, 2024-03-12) leaves in an empty table.
WINDOW_LOAD_ROWS = (enriched_rollup_sql("rt >= TIMESTAMP '2024-03-10' AND rt < TIMESTAMP '2024-03-12'")
                    + f"SELECT {ENRICHED_OUT} FROM enriched")

# Rows of a backfill of 20240301 to 20240315.
BACKFILL_ROWS = (enriched_rollup_sql("rt >= TIMESTAMP '2024-03-01' AND rt < TIMESTAMP '2024-03-15'")
                 + f"SELECT {ENRICHED_OUT} FROM enriched")

# Rows appended after the loaded history's newest day, up to 2024-04-01.
INCREMENTAL_ROWS = (enriched_rollup_sql(
    "rt >= (SELECT CAST(CAST(max(ts) AS DATE) + 1 AS TIMESTAMP) FROM rollup_history) "
    "AND rt < TIMESTAMP '2024-04-01'") + f"SELECT {ENRICHED_OUT} FROM enriched")

# Per two-day window counted back from 2024-04-01: load counters.
WINDOW_LOAD_COUNTERS = enriched_rollup_sql(MONTH) + """,
windowed AS (
  SELECT *, CAST(floor((date_diff('day', make_date(year, month, day), DATE '2024-04-01') - 1) / 2) AS INTEGER) AS k
  FROM enriched
)
SELECT greatest(DATE '2024-03-01', CAST(DATE '2024-04-01' - 2 * k - 2 AS DATE)) AS window_start,
       CAST(DATE '2024-04-01' - 2 * k AS DATE) AS window_end,
       count(*) AS rows, CAST(sum(c) AS BIGINT) AS connections,
       count(*) FILTER (WHERE parse_status = 'error') AS errors,
       count(*) FILTER (WHERE parse_status = 'no_platform') AS no_platform
FROM windowed GROUP BY k
"""

NEWEST_LOADED = """
SELECT max(ts) AS max_ts, CAST(CAST(max(ts) AS DATE) + 1 AS DATE) AS next_day FROM rollup_history
"""

UNLOADED_DAY_VOLUMES = """
WITH bounds AS (SELECT CAST(CAST(max(ts) AS DATE) + 1 AS DATE) AS lo FROM rollup_history),
days AS (
  SELECT CAST(unnest(generate_series((SELECT lo FROM bounds), DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day
),
reps AS (
  SELECT DISTINCT report_id, CAST(rt AS DATE) AS day,
         len(list_filter(entries, lambda x: x IS NOT NULL)) AS n
  FROM handshake_reports WHERE rt IS NOT NULL
)
SELECT days.day, count(reps.report_id) AS reports, CAST(coalesce(sum(reps.n), 0) AS BIGINT) AS entries
FROM days LEFT JOIN reps ON days.day = reps.day GROUP BY days.day
"""

TWO_DAY_WINDOW_VOLUMES = """
WITH w AS (
  SELECT CAST(k AS INTEGER) AS seq,
         greatest(DATE '2024-03-01', CAST(DATE '2024-04-01' - CAST(2 * k + 2 AS INTEGER) AS DATE)) AS window_start,
         CAST(DATE '2024-04-01' - CAST(2 * k AS INTEGER) AS DATE) AS window_end
  FROM range(16) t(k)
),
reps AS (SELECT DISTINCT report_id, rt FROM handshake_reports WHERE rt IS NOT NULL)
SELECT seq, window_start, window_end,
       (SELECT count(*) FROM reps WHERE rt >= window_start AND rt < window_end) AS reports
FROM w
"""

MISSING_DAY_ROWS = FLAT_ENTRIES_CTE + """,
loaded AS (SELECT DISTINCT make_date(year, month, day) AS date FROM rollup_history),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM loaded),
alld AS (SELECT CAST(unnest(generate_series((SELECT lo FROM span), (SELECT hi FROM span), INTERVAL 1 DAY)) AS DATE) AS date),
missing AS (SELECT date FROM alld EXCEPT SELECT date FROM loaded)
""" + rollup_cte_sql("CAST(rt AS DATE) IN (SELECT date FROM missing)") + f"SELECT {ROLLUP_OUT} FROM rollup"

LATE_REPORT_DELTAS = FLAT_ENTRIES_CTE + """,
loaded AS (
  SELECT make_date(year, month, day) AS date, max(loaded_at) AS last_loaded_at
  FROM rollup_history GROUP BY ALL
),
late AS (
  SELECT c.* FROM counted c JOIN loaded l ON CAST(c.rt AS DATE) = l.date
  WHERE c.received_at > l.last_loaded_at
),
rollup AS (
  SELECT d, dv, gid, os, osa, p, sv,
         CAST(day(rt) AS INTEGER) AS day, CAST(month(rt) AS INTEGER) AS month,
         CAST(year(rt) AS INTEGER) AS year,
         max(rt) AS ts, CAST(coalesce(sum(count), 0) AS BIGINT) AS c
  FROM late GROUP BY d, dv, gid, os, osa, osv, p, sv, day(rt), month(rt), year(rt)
)
""" + f"SELECT {ROLLUP_OUT} FROM rollup"

HISTORY_WITH_PARSED_PLATFORMS = ("WITH rows AS (SELECT * FROM rollup_history)" + ENRICH_ROWS_CTE
                                 + f"SELECT {ROLLUP_OUT}, loaded_at, lver, lver_java, lver_scala, fr, "
                                   "fr_name, fr_version, parse_status FROM enriched")

LATEST_LOAD_ROWS = f"""
WITH h AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY year, month, day) AS last_loaded_at FROM rollup_history
)
SELECT {ROLLUP_OUT}, loaded_at FROM h WHERE loaded_at = last_loaded_at
"""

# History without superseded loads, late reports and unloaded days before 2024-04-01, enriched.
COMPLETE_DATASET = FLAT_ENTRIES_CTE + f""",
loaded AS (
  SELECT make_date(year, month, day) AS date, max(loaded_at) AS last_loaded_at
  FROM rollup_history GROUP BY ALL
),
unloaded AS (
  SELECT c.* FROM counted c LEFT JOIN loaded l ON CAST(c.rt AS DATE) = l.date
  WHERE c.rt < TIMESTAMP '2024-04-01' AND (l.date IS NULL OR c.received_at > l.last_loaded_at)
),
rollup AS (
  SELECT d, dv, gid, os, osa, p, sv,
         CAST(day(rt) AS INTEGER) AS day, CAST(month(rt) AS INTEGER) AS month,
         CAST(year(rt) AS INTEGER) AS year,
         max(rt) AS ts, CAST(coalesce(sum(count), 0) AS BIGINT) AS c
  FROM unloaded GROUP BY d, dv, gid, os, osa, osv, p, sv, day(rt), month(rt), year(rt)
),
latest AS ({LATEST_LOAD_ROWS}),
rows AS (SELECT {ROLLUP_OUT} FROM latest UNION ALL SELECT {ROLLUP_OUT} FROM rollup)
""" + ENRICH_ROWS_CTE + f"SELECT {ENRICHED_OUT} FROM enriched"

TABLE_CHANGES = f"""
SELECT {ROLLUP_OUT}, CAST(sum(copies) AS BIGINT) AS change FROM (
  SELECT {ROLLUP_OUT}, 1 AS copies FROM ({COMPLETE_DATASET})
  UNION ALL SELECT {ROLLUP_OUT}, -1 FROM rollup_history
) GROUP BY ALL HAVING sum(copies) <> 0
"""
