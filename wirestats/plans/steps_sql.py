"""Reference SQL (DuckDB dialect) for the pipeline steps."""

from wirestats.plans.rollups_sql import (DAILY_CONNECTION_TOTALS, DAILY_CONNECTION_TOTALS_WITH_OS_VERSION,
                                         ENRICH_ROWS_CTE, FLAT_ENTRIES_CTE, MONTH, enriched_rollup_sql)

RAW_REPORTS = "SELECT report_id, rt, received_at, gid, mv, entries FROM handshake_reports"

LOADED_ROLLUP = "SELECT d, dv, gid, os, osa, p, sv, day, month, year, ts, c, loaded_at FROM rollup_history"

MONTH_REPORTS = f"SELECT report_id, rt, received_at, gid, mv, entries FROM handshake_reports WHERE {MONTH}"

HALF_MONTH_REPORTS = ("SELECT report_id, rt, received_at, gid, mv, entries FROM handshake_reports "
                      "WHERE rt >= TIMESTAMP '2024-03-01' AND rt < TIMESTAMP '2024-03-15'")

UNLOADED_REPORTS = """
SELECT report_id, rt, received_at, gid, mv, entries FROM handshake_reports
WHERE rt >= (SELECT CAST(CAST(max(ts) AS DATE) + 1 AS TIMESTAMP) FROM rollup_history)
  AND rt < TIMESTAMP '2024-04-01'
"""

MONTH_ARRAY_ELEMENTS = f"""
WITH r AS (SELECT DISTINCT report_id, rt, gid, mv, entries FROM handshake_reports WHERE {MONTH})
SELECT report_id, rt, gid, mv, CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS pos, unnest(entries) AS e
FROM r
"""

ACCEPTED_MONTH_ENTRIES = FLAT_ENTRIES_CTE + f"SELECT report_id, pos, d FROM counted WHERE {MONTH}"

MONTH_ENTRY_FIELDS = FLAT_ENTRIES_CTE + f"""
SELECT report_id, pos, count, rt AS ts, d, dv, gid, os, osa, osv, p, sv FROM counted WHERE {MONTH}
"""

MONTH_ENTRY_DATE_PARTS = FLAT_ENTRIES_CTE + f"""
SELECT report_id, pos, rt, CAST(day(rt) AS INTEGER) AS day, CAST(month(rt) AS INTEGER) AS month,
       CAST(year(rt) AS INTEGER) AS year
FROM counted WHERE {MONTH}
"""

GROUP_CONNECTION_TOTALS = ("SELECT * EXCLUDE (ts) FROM (" + DAILY_CONNECTION_TOTALS_WITH_OS_VERSION + ")")
GROUP_LAST_SEEN = ("SELECT * EXCLUDE (c) FROM (" + DAILY_CONNECTION_TOTALS_WITH_OS_VERSION + ")")
ROLLUP_WITHOUT_HIDDEN_KEY = DAILY_CONNECTION_TOTALS

ROLLUP_WITH_LOAD_WINDOWS = "SELECT * EXCLUDE (k), " + """
  greatest(DATE '2024-03-01', CAST(DATE '2024-04-01' - 2 * k - 2 AS DATE)) AS window_start,
  CAST(DATE '2024-04-01' - 2 * k AS DATE) AS window_end
""".strip() + " FROM (SELECT *, CAST(floor((date_diff('day', make_date(year, month, day), DATE '2024-04-01') - 1) / 2) AS INTEGER) AS k FROM (" + DAILY_CONNECTION_TOTALS + "))"

ENRICHED_MONTH_TABLE = enriched_rollup_sql(MONTH) + """
SELECT d, dv, gid, os, osa, p, sv, day, month, year, ts, c, lver, lver_java, lver_scala, fr, fr_name,
       fr_version, parse_status FROM enriched
"""

WINDOW_TABLE_AFTER_EMPTY_LOAD = enriched_rollup_sql(
    "rt >= TIMESTAMP '2024-03-10' AND rt < TIMESTAMP '2024-03-12'") + """
SELECT d, dv, gid, os, osa, p, sv, day, month, year, ts, c, lver, lver_java, lver_scala, fr, fr_name,
       fr_version, parse_status FROM enriched
"""


def _rule_sql(rule: str) -> str:
    return (FLAT_ENTRIES_CTE
            + ", rows AS (SELECT DISTINCT d, p FROM counted WHERE d IN "
              f"(SELECT driver_name FROM driver_allowlist WHERE rule = '{rule}'))"
            + ENRICH_ROWS_CTE
            + "SELECT d, p, lver, lver_java, lver_scala, fr, fr_name, fr_version, parse_status FROM enriched")


PYTHON_PLATFORMS = _rule_sql("python")
NODE_PLATFORMS = _rule_sql("node")
GO_PLATFORMS = _rule_sql("go")
JAVA_PLATFORMS = _rule_sql("java")
SCALA_PLATFORMS = _rule_sql("scala")
RUBY_PLATFORMS = _rule_sql("ruby")
PERL_PLATFORMS = _rule_sql("perl")
CSHARP_PLATFORMS = _rule_sql("csharp")

PLATFORM_STATUSES = (FLAT_ENTRIES_CTE + ", rows AS (SELECT DISTINCT d, p FROM counted)" + ENRICH_ROWS_CTE
                     + "SELECT d, p, parse_status FROM enriched")
