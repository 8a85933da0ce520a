import pytest

from tests.compare import assert_same, duck
from wirestats.plans import quality, quality_sql, usage, usage_sql

CASES = [
    (usage.parse_status_summary, usage_sql.PARSE_STATUS_TOTALS),
    (usage.platform_string_catalog, usage_sql.PLATFORM_CATALOG),
    (usage.parse_error_samples, usage_sql.TOP_FAILING_PLATFORMS),
    (usage.driver_daily_totals, usage_sql.DRIVER_DAY_TOTALS),
    (usage.driver_version_share, usage_sql.DRIVER_VERSION_SHARES),
    (usage.os_share, usage_sql.OS_SHARES),
    (usage.server_version_matrix, usage_sql.SERVER_DRIVER_MATRIX),
    (usage.language_version_adoption, usage_sql.LANGUAGE_VERSIONS),
    (usage.framework_usage, usage_sql.FRAMEWORKS),
    (usage.active_groups_daily, usage_sql.ACTIVE_GROUPS_PER_DAY),
    (usage.groups_per_driver_version, usage_sql.GROUPS_PER_VERSION),
    (usage.top_groups_by_connections, usage_sql.TOP_100_GROUPS),
    (usage.connection_percentiles, usage_sql.GROUP_DAY_PERCENTILES),
    (usage.weekly_rollup, usage_sql.WEEKLY_TOTALS),
    (usage.monthly_rollup, usage_sql.MONTHLY_TOTALS),
    (usage.day_over_day_change, usage_sql.DAY_OVER_DAY),
    (usage.rolling_7day_connections, usage_sql.ROLLING_WEEK),
    (usage.cumulative_connections, usage_sql.RUNNING_TOTALS),
    (usage.driver_first_last_seen, usage_sql.VERSION_FIRST_LAST),
    (usage.new_groups_per_day, usage_sql.FIRST_SEEN_GROUPS),
    (usage.group_retention_weekly, usage_sql.WEEKLY_COHORTS),
    (usage.dormant_groups, usage_sql.DORMANT),
    (usage.rank_driver_versions, usage_sql.TOP_3_VERSIONS),
    (usage.group_version_changes, usage_sql.VERSION_SEQUENCES),
    (usage.multi_driver_groups, usage_sql.MULTI_DRIVER),
    (usage.group_daily_summary, usage_sql.GROUP_DAY_SUMMARY),
    (usage.driver_mix_per_group, usage_sql.GROUP_DRIVER_MIX),
    (usage.server_version_share_daily, usage_sql.SERVER_VERSION_DAYS),
    (usage.connection_count_histogram, usage_sql.COUNT_BUCKETS),
    (usage.rollup_reconciliation, usage_sql.DAY_RECONCILIATION),
    (usage.history_drift, usage_sql.LOADED_VS_FRESH),
    (usage.group_active_streaks, usage_sql.ACTIVE_STREAKS),
    (usage.driver_version_lag, usage_sql.VERSIONS_BEHIND_NEWEST),
    (usage.driver_migrations, usage_sql.DRIVER_MOVES),
    (usage.shareable_usage_table, usage_sql.SHAREABLE_USAGE),
    (quality.validate_reports, quality_sql.REPORT_VALIDITY),
    (quality.duplicate_reports, quality_sql.REPEATED_DELIVERIES),
    (quality.report_quality_daily, quality_sql.DAILY_QUALITY),
    (quality.gid_format_check, quality_sql.MALFORMED_GROUP_IDS),
    (quality.late_arrival_profile, quality_sql.ARRIVAL_LAGS),
    (quality.unknown_drivers, quality_sql.REJECTED_DRIVER_NAMES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid, sql))


@pytest.mark.parametrize("job,sql", CASES[::3], ids=[c[0].__name__ for c in CASES[::3]])
def test_report_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))
