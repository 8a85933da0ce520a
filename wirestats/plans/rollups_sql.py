"""Reference SQL (DuckDB dialect) for the rollup jobs, used as independent
checks of the Spark plans.  Input tables are views named as the tables."""

# Every report once, with each non-NULL entry flattened; the report month.
FLAT_ENTRIES_CTE = """
WITH reports AS (
  SELECT DISTINCT report_id, rt, received_at, gid, mv, entries FROM handshake_reports
),
exploded AS (
  SELECT report_id, rt, received_at, gid, mv AS sv,
         unnest(entries) AS e, generate_subscripts(entries, 1) - 1 AS pos
  FROM reports
),
flat AS (
  SELECT report_id, CAST(pos AS INTEGER) AS pos, rt, received_at, gid, sv,
         e['count'] AS count,
         e['raw']['driver']['name'] AS d, e['raw']['driver']['version'] AS dv,
         e['raw']['os']['type'] AS ostype, e['raw']['os']['name'] AS os,
         e['raw']['os']['architecture'] AS osa, e['raw']['os']['version'] AS osv,
         e['raw']['platform'] AS p
  FROM exploded WHERE e IS NOT NULL
),
counted AS (
  SELECT * FROM flat
  WHERE rt IS NOT NULL AND d IN (SELECT driver_name FROM driver_allowlist)
)
"""

MONTH = "rt >= TIMESTAMP '2024-03-01' AND rt < TIMESTAMP '2024-04-01'"

# Daily connection totals per handshake key over the report month.
DAILY_CONNECTION_TOTALS = FLAT_ENTRIES_CTE + f"""
SELECT d, dv, gid, os, osa, p, sv,
       CAST(day(rt) AS INTEGER) AS day, CAST(month(rt) AS INTEGER) AS month,
       CAST(year(rt) AS INTEGER) AS year,
       max(rt) AS ts, CAST(coalesce(sum(count), 0) AS BIGINT) AS c
FROM counted WHERE {MONTH}
GROUP BY d, dv, gid, os, osa, osv, p, sv, day(rt), month(rt), year(rt)
"""

DAILY_CONNECTION_TOTALS_WITH_OS_VERSION = FLAT_ENTRIES_CTE + f"""
SELECT d, dv, gid, os, osa, osv, p, sv,
       CAST(day(rt) AS INTEGER) AS day, CAST(month(rt) AS INTEGER) AS month,
       CAST(year(rt) AS INTEGER) AS year,
       max(rt) AS ts, CAST(coalesce(sum(count), 0) AS BIGINT) AS c
FROM counted WHERE {MONTH}
GROUP BY d, dv, gid, os, osa, osv, p, sv, day(rt), month(rt), year(rt)
"""

FLAT_REPORT_ENTRIES = FLAT_ENTRIES_CTE + """
SELECT report_id, pos, rt, received_at, gid, sv, count, d, dv, ostype, os, osa, osv, p FROM flat
"""

# Visible keys shared by several rows of the month's rollup.
SHARED_VISIBLE_KEYS = FLAT_ENTRIES_CTE + f""",
rollup AS (
  SELECT d, dv, gid, os, osa, p, sv,
         CAST(day(rt) AS INTEGER) AS day, CAST(month(rt) AS INTEGER) AS month,
         CAST(year(rt) AS INTEGER) AS year, CAST(coalesce(sum(count), 0) AS BIGINT) AS c
  FROM counted WHERE {MONTH}
  GROUP BY d, dv, gid, os, osa, osv, p, sv, day(rt), month(rt), year(rt)
)
SELECT d, dv, gid, os, osa, p, sv, day, month, year,
       count(*) AS rows, CAST(sum(c) AS BIGINT) AS connections
FROM rollup GROUP BY ALL HAVING count(*) >= 2
"""


def rollup_cte_sql(condition: str) -> str:
    """A ``rollup`` CTE over counted entries matching ``condition``."""
    return f""",
rollup AS (
  SELECT d, dv, gid, os, osa, p, sv,
         CAST(day(rt) AS INTEGER) AS day, CAST(month(rt) AS INTEGER) AS month,
         CAST(year(rt) AS INTEGER) AS year,
         max(rt) AS ts, CAST(coalesce(sum(count), 0) AS BIGINT) AS c
  FROM counted WHERE {condition}
  GROUP BY d, dv, gid, os, osa, osv, p, sv, day(rt), month(rt), year(rt)
)
"""


# Parsed platform fields for the rows of a relation named ``rows``.
ENRICH_ROWS_CTE = r""",
ruled AS (
  SELECT x.*, a.rule FROM rows x LEFT JOIN driver_allowlist a ON x.d = a.driver_name
),
statused AS (
  SELECT *,
    CASE WHEN p IS NULL THEN 'no_platform'
         WHEN rule IS NULL THEN 'no_parser'
         WHEN rule = 'java' AND len(string_split(p, '/')) < 3 THEN 'error'
         WHEN rule = 'scala' AND len(string_split_regex(p, '[|/]')) < 5 THEN 'error'
         WHEN rule = 'ruby' AND contains(p, 'mongoid') AND len(string_split(p, ',')) < 2 THEN 'error'
         WHEN rule = 'perl' AND len(string_split(p, ' ')) < 2 THEN 'error'
         WHEN rule = 'csharp' AND NOT regexp_matches(p, '.?(?:[a-zA-Z]+ )+') THEN 'error'
         ELSE 'parsed' END AS parse_status
  FROM ruled
),
enriched AS (
  SELECT * EXCLUDE (rule, parse_status),
    CASE WHEN parse_status = 'parsed' THEN CASE rule
      WHEN 'python' THEN replace(regexp_replace(string_split(p, '|')[1], '\.(final|candidate)\.\p{Nd}', '', 'g'), ' ', '')
      WHEN 'node' THEN string_split(replace(p, 'Node.js v', ''), ',')[1]
      WHEN 'go' THEN replace(p, 'go', '')
      WHEN 'java' THEN string_split(p, '/')[3]
      WHEN 'ruby' THEN string_split(p, ',')[CASE WHEN contains(p, 'mongoid') THEN 2 ELSE 1 END]
      WHEN 'perl' THEN replace(string_split(p, ' ')[2], 'v', '')
    END END AS lver,
    CASE WHEN parse_status = 'parsed' AND rule = 'scala' THEN string_split_regex(p, '[|/]')[3] END AS lver_java,
    CASE WHEN parse_status = 'parsed' AND rule = 'scala' THEN string_split_regex(p, '[|/]')[5] END AS lver_scala,
    CASE WHEN parse_status = 'parsed' THEN CASE
      WHEN rule = 'python' AND len(string_split(p, '|')) > 1 THEN replace(string_split(p, '|')[2], ' ', '')
      WHEN rule = 'ruby' AND contains(p, 'mongoid') THEN string_split(p, ',')[1]
    END END AS fr,
    CASE WHEN parse_status = 'parsed' AND rule = 'csharp'
         THEN rtrim(regexp_extract(p, '.?(?:[a-zA-Z]+ )+'), ' ') END AS fr_name,
    CASE WHEN parse_status = 'parsed' AND rule = 'csharp'
         THEN string_split(regexp_replace(p, '.?(?:[a-zA-Z]+ )+', '', 'g'), ' ')[1] END AS fr_version,
    parse_status
  FROM statused
)
"""

ROLLUP_OUT = "d, dv, gid, os, osa, p, sv, day, month, year, ts, c"
ENRICHED_OUT = ROLLUP_OUT + ", lver, lver_java, lver_scala, fr, fr_name, fr_version, parse_status"


def enriched_rollup_sql(condition: str) -> str:
    return FLAT_ENTRIES_CTE + rollup_cte_sql(condition) + ", rows AS (SELECT * FROM rollup)" + ENRICH_ROWS_CTE


# Distinct (driver, platform) pairs counted over all dates, with parsed fields.
PLATFORM_PARSE_RESULTS = (FLAT_ENTRIES_CTE + ", rows AS (SELECT DISTINCT d, p FROM counted)" + ENRICH_ROWS_CTE
                          + "SELECT d, p, lver, lver_java, lver_scala, fr, fr_name, fr_version, parse_status "
                            "FROM enriched")

# The enriched rollup of the report month.
ENRICHED_MONTH_ROLLUP_CTE = enriched_rollup_sql(MONTH)
