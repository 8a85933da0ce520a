import pytest

from tests.compare import assert_same, duck
from wirestats.plans import loads_sql, steps, steps_sql

CASES = [
    (steps.scan_reports, steps_sql.RAW_REPORTS),
    (steps.scan_rollup, steps_sql.LOADED_ROLLUP),
    (steps.write_rollup, steps_sql.ENRICHED_MONTH_TABLE),
    (steps.write_empty_window, steps_sql.WINDOW_TABLE_AFTER_EMPTY_LOAD),
    (steps.filter_time_range, steps_sql.MONTH_REPORTS),
    (steps.explode_entries, steps_sql.MONTH_ARRAY_ELEMENTS),
    (steps.filter_drivers, steps_sql.ACCEPTED_MONTH_ENTRIES),
    (steps.project_entry_fields, steps_sql.MONTH_ENTRY_FIELDS),
    (steps.project_rollup, steps_sql.ROLLUP_WITHOUT_HIDDEN_KEY),
    (steps.group_daily, steps_sql.DAILY_CONNECTION_TOTALS_WITH_OS_VERSION),
    (steps.sum_connections, steps_sql.GROUP_CONNECTION_TOTALS),
    (steps.last_seen, steps_sql.GROUP_LAST_SEEN),
    (steps.date_parts, steps_sql.MONTH_ENTRY_DATE_PARTS),
    (steps.pending_reports, steps_sql.UNLOADED_REPORTS),
    (steps.filter_date_strings, steps_sql.HALF_MONTH_REPORTS),
    (steps.bucket_windows, steps_sql.ROLLUP_WITH_LOAD_WINDOWS),
    (steps.enrich_python, steps_sql.PYTHON_PLATFORMS),
    (steps.enrich_node, steps_sql.NODE_PLATFORMS),
    (steps.enrich_go, steps_sql.GO_PLATFORMS),
    (steps.enrich_java, steps_sql.JAVA_PLATFORMS),
    (steps.enrich_scala, steps_sql.SCALA_PLATFORMS),
    (steps.enrich_ruby, steps_sql.RUBY_PLATFORMS),
    (steps.enrich_perl, steps_sql.PERL_PLATFORMS),
    (steps.enrich_csharp, steps_sql.CSHARP_PLATFORMS),
    (steps.parse_status, steps_sql.PLATFORM_STATUSES),
    (steps.backfill, loads_sql.BACKFILL_ROWS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), duck(sf_small, sql))


def test_parsers_cover_every_rule_on_mid_scale(spark, sf_mid):
    for job, sql in CASES[16:25]:
        assert_same(job(spark, sf_mid), duck(sf_mid, sql))
