"""Reference SQL (DuckDB dialect) for the JSON export jobs."""

from wirestats.plans.rollups_sql import MONTH

# Typed reports from every valid JSON object line.
PARSED_REPORT_LINES = r"""
WITH l AS (
  SELECT line_id, file_name, line_no, landed_at, body,
         json_valid(body) AND regexp_matches(body, '^\s*\{') AS accepted
  FROM report_json
),
ok AS (SELECT line_id, TRY_CAST(body AS JSON) AS j FROM l WHERE accepted),
items AS (
  SELECT line_id, j,
    CASE json_type(j, '$.entries') WHEN 'ARRAY' THEN json_extract(j, '$.entries[*]')
                                   WHEN 'OBJECT' THEN [json_extract(j, '$.entries')] END AS xs
  FROM ok
)
SELECT line_id,
  json_extract_string(j, '$._id."$oid"') AS report_id,
  CASE WHEN json_type(j, '$.rt."$date"') = 'VARCHAR'
       THEN CAST(TRY_CAST(json_extract_string(j, '$.rt."$date"') AS TIMESTAMPTZ) AS TIMESTAMP)
       ELSE make_timestamp(TRY_CAST(json_extract_string(j, '$.rt."$date"."$numberLong"') AS BIGINT) * 1000) END AS rt,
  coalesce(json_extract_string(j, '$.gid."$oid"'),
           CASE WHEN json_type(j, '$.gid') = 'VARCHAR' THEN json_extract_string(j, '$.gid') END) AS gid,
  json_extract_string(j, '$.mv') AS mv,
  list_transform(xs, lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN struct_pack(
    count := CASE WHEN json_type(x, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(x, '$.count') AS BIGINT)
                  ELSE TRY_CAST(json_extract_string(x, '$.count."$numberLong"') AS BIGINT) END,
    raw := CASE WHEN json_type(x, '$.raw') = 'OBJECT' THEN struct_pack(
      driver := CASE WHEN json_type(x, '$.raw.driver') = 'OBJECT' THEN struct_pack(
        name := json_extract_string(x, '$.raw.driver.name'),
        version := json_extract_string(x, '$.raw.driver.version')) END,
      os := CASE WHEN json_type(x, '$.raw.os') = 'OBJECT' THEN struct_pack(
        type := json_extract_string(x, '$.raw.os.type'),
        name := json_extract_string(x, '$.raw.os.name'),
        architecture := json_extract_string(x, '$.raw.os.architecture'),
        version := json_extract_string(x, '$.raw.os.version')) END,
      platform := json_extract_string(x, '$.raw.platform')) END) END) AS entries
FROM items
"""

# Daily rollup of the report month from each report's first exported line.
JSON_DAILY_CONNECTION_TOTALS = "WITH parsed AS (" + PARSED_REPORT_LINES + f"""),
firsts AS (
  SELECT * FROM parsed
  WHERE report_id IS NULL OR line_id = (SELECT min(line_id) FROM parsed q WHERE q.report_id = parsed.report_id)
),
exploded AS (SELECT rt, gid, mv AS sv, unnest(entries) AS e FROM firsts),
counted AS (
  SELECT rt, gid, sv, e['count'] AS count, e['raw']['driver']['name'] AS d, e['raw']['driver']['version'] AS dv,
         e['raw']['os']['name'] AS os, e['raw']['os']['architecture'] AS osa, e['raw']['os']['version'] AS osv,
         e['raw']['platform'] AS p
  FROM exploded
  WHERE e IS NOT NULL AND rt IS NOT NULL AND {MONTH}
    AND e['raw']['driver']['name'] IN (SELECT driver_name FROM driver_allowlist)
)
SELECT d, dv, gid, os, osa, p, sv,
       CAST(day(rt) AS INTEGER) AS day, CAST(month(rt) AS INTEGER) AS month, CAST(year(rt) AS INTEGER) AS year,
       max(rt) AS ts, CAST(coalesce(sum(count), 0) AS BIGINT) AS c
FROM counted GROUP BY d, dv, gid, os, osa, osv, p, sv, day(rt), month(rt), year(rt)
"""

LANDED_FILE_QUALITY = r"""
WITH l AS (
  SELECT *, regexp_matches(body, '^\s*$') AS blank,
         json_valid(body) AND regexp_matches(body, '^\s*\{') AS accepted
  FROM report_json
),
v AS (
  SELECT line_id, landed_at, file_name, line_no,
         json_extract_string(TRY_CAST(body AS JSON), '$._id."$oid"') AS oid
  FROM l WHERE accepted
),
r AS (
  SELECT line_id, row_number() OVER (PARTITION BY oid ORDER BY landed_at, file_name, line_no) > 1 AS reexported
  FROM v WHERE oid IS NOT NULL
)
SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE NOT blank AND NOT accepted) AS invalid,
       count(*) FILTER (WHERE r.reexported) AS reexported
FROM l LEFT JOIN r USING (line_id) GROUP BY file_name
"""

# Every report of both feeds once; the raw report table goes before the exported lines.
REPORTS_OF_BOTH_FEEDS = "WITH parsed AS (" + PARSED_REPORT_LINES + """),
firsts AS (
  SELECT * FROM parsed
  WHERE report_id IS NULL OR line_id = (SELECT min(line_id) FROM parsed q WHERE q.report_id = parsed.report_id)
)
SELECT DISTINCT 'reports' AS feed, report_id, CAST(NULL AS BIGINT) AS line_id, received_at, CAST(rt AS DATE) AS day,
       rt, gid, mv, entries
FROM handshake_reports
UNION ALL
SELECT 'json', f.report_id, f.line_id, l.landed_at, CAST(f.rt AS DATE), f.rt, f.gid, f.mv, f.entries
FROM firsts f JOIN report_json l USING (line_id)
WHERE f.report_id IS NULL OR f.report_id NOT IN (SELECT report_id FROM handshake_reports)
"""
