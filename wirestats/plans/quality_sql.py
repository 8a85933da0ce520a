"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from wirestats.plans.rollups_sql import FLAT_ENTRIES_CTE

REPORT_VALIDITY = """
WITH r AS (SELECT DISTINCT report_id, rt, gid, entries FROM handshake_reports)
SELECT report_id, reason IS NULL AS valid, reason FROM (
  SELECT report_id,
    CASE WHEN rt IS NULL THEN 'rt_null'
         WHEN gid IS NULL THEN 'gid_null'
         WHEN entries IS NULL OR len(entries) = 0 THEN 'no_entries'
         WHEN len(list_filter(entries, lambda x: x IS NULL)) > 0 THEN 'null_entry'
         WHEN len(list_filter(entries, lambda x: x IS NOT NULL AND x['raw']['driver']['name'] IS NULL)) > 0
              THEN 'driver_name_null'
         WHEN len(list_filter(entries, lambda x: x IS NOT NULL AND x['count'] IS NULL)) > 0 THEN 'count_null'
         WHEN len(list_filter(entries, lambda x: x IS NOT NULL AND x['count'] < 0)) > 0 THEN 'count_negative'
    END AS reason
  FROM r
)
"""

REPEATED_DELIVERIES = """
SELECT report_id, count(*) AS copies, max(rt) AS rt, max(received_at) AS received_at
FROM handshake_reports GROUP BY report_id HAVING count(*) >= 2
"""

DAILY_QUALITY = FLAT_ENTRIES_CTE + """,
per_day AS (
  SELECT CAST(rt AS DATE) AS day, count(DISTINCT report_id) AS reports,
         count(*) - count(DISTINCT report_id) AS extra_copies
  FROM handshake_reports GROUP BY ALL
),
rep AS (
  SELECT CAST(rt AS DATE) AS day,
         count(*) FILTER (WHERE entries IS NULL) AS null_entries,
         count(*) FILTER (WHERE len(entries) = 0) AS empty_entries,
         CAST(coalesce(sum(len(list_filter(entries, lambda x: x IS NULL))), 0) AS BIGINT) AS null_elements
  FROM reports GROUP BY ALL
),
el AS (
  SELECT CAST(rt AS DATE) AS day,
         count(*) FILTER (WHERE count IS NULL) AS null_counts,
         count(*) FILTER (WHERE d IS NULL OR d NOT IN (SELECT driver_name FROM driver_allowlist)) AS unknown_driver_entries,
         count(*) FILTER (WHERE p IS NULL) AS null_platform_entries
  FROM flat GROUP BY ALL
)
SELECT p.day, CAST(p.reports AS BIGINT) AS reports, CAST(p.extra_copies AS BIGINT) AS extra_copies,
       CAST(coalesce(rep.null_entries, 0) AS BIGINT) AS null_entries,
       CAST(coalesce(rep.empty_entries, 0) AS BIGINT) AS empty_entries,
       CAST(coalesce(rep.null_elements, 0) AS BIGINT) AS null_elements,
       CAST(coalesce(el.null_counts, 0) AS BIGINT) AS null_counts,
       CAST(coalesce(el.unknown_driver_entries, 0) AS BIGINT) AS unknown_driver_entries,
       CAST(coalesce(el.null_platform_entries, 0) AS BIGINT) AS null_platform_entries
FROM per_day p
LEFT JOIN rep ON p.day IS NOT DISTINCT FROM rep.day
LEFT JOIN el ON p.day IS NOT DISTINCT FROM el.day
"""

MALFORMED_GROUP_IDS = """
WITH ids AS (SELECT DISTINCT report_id, gid FROM handshake_reports WHERE gid IS NOT NULL),
bad AS (SELECT gid, count(*) AS reports FROM ids WHERE NOT regexp_full_match(gid, '[0-9a-f]{24}') GROUP BY gid)
SELECT gid, reports,
       regexp_full_match(lower(gid), '[0-9a-f]{24}') AND lower(gid) IN (SELECT gid FROM ids) AS fixable
FROM bad
"""

ARRIVAL_LAGS = """
WITH r AS (SELECT DISTINCT report_id, rt, received_at FROM handshake_reports WHERE rt IS NOT NULL)
SELECT CAST(rt AS DATE) AS day,
  CASE WHEN date_diff('microsecond', rt, received_at) < 3600000000 THEN 'under_1h'
       WHEN date_diff('microsecond', rt, received_at) < 86400000000 THEN '1h_to_1d'
       WHEN date_diff('microsecond', rt, received_at) < 604800000000 THEN '1d_to_7d'
       ELSE 'over_7d' END AS bucket,
  count(*) AS reports
FROM r GROUP BY ALL
"""

REJECTED_DRIVER_NAMES = FLAT_ENTRIES_CTE + """
SELECT d AS name, count(*) AS entries, CAST(coalesce(sum(count), 0) AS BIGINT) AS connections,
       count(DISTINCT gid) AS groups,
       (SELECT min(driver_name) FROM driver_allowlist a WHERE lower(trim(a.driver_name)) = lower(trim(f.d))) AS close_match
FROM flat f
WHERE d IS NOT NULL AND d NOT IN (SELECT driver_name FROM driver_allowlist)
GROUP BY d
"""
