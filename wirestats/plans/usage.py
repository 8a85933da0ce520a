"""Usage and trend reports.  Month reports cover the report month by default."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestats.functions.dates import as_date, date_lit
from wirestats.operators import changes as C
from wirestats.operators import enrich as E
from wirestats.operators import loads as L
from wirestats.operators import rollup as R
from wirestats.operators import templates as platform_texts
from wirestats.operators import usage as U
from wirestats.plans.inputs import Inputs
from wirestats.plans.period import REPORT_END, REPORT_START
from wirestats.session import stored


def parse_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rollup rows and connections per driver and parse status."""
    return U.parse_status_summary(Inputs(spark, tables_dir).enriched())


def platform_string_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct platform strings per accepted driver with volumes and status."""
    i = Inputs(spark, tables_dir)
    entries = i.entries(all_dates=True, fields=("d", "p", "count"))
    pairs = E.enrich(entries.where(F.col("p").isNotNull()).select("d", "p").distinct(), i.allowlist)
    return U.platform_string_catalog(entries, pairs)


def parse_error_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 failing platform strings of each driver with most connections."""
    return U.parse_error_samples(platform_string_catalog(spark, tables_dir))


def sample_platform_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform sample of up to 5 platform strings per driver without a rule."""
    i = Inputs(spark, tables_dir)
    return U.sample_platform_strings(i.entries(all_dates=True, copies=True, fields=("d", "p")), i.allowlist)


def platform_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The templates behind the platform strings of each driver without a parsing
    rule, with counts and an example, to write rules from."""
    i = Inputs(spark, tables_dir)
    unruled = i.allowlist.where(F.col("rule").isNull()).select(F.col("driver_name").alias("d"))
    strings = (i.entries(all_dates=True, fields=("d", "p", "count")).where(F.col("p").isNotNull()).join(unruled, "d", "left_semi")
               .groupBy("d", "p").agg(R.connections(F.col("count")).alias("connections")))
    return platform_texts.platform_templates(strings)


def driver_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections, entries, groups and reports per UTC day and driver."""
    return U.driver_daily_totals(Inputs(spark, tables_dir).entries(all_dates=True, fields=("d", "count")))


def driver_version_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections per driver and driver version over the month, with each version's share
    of its driver, to track version adoption."""
    return U.driver_version_share(Inputs(spark, tables_dir).rollup())


def os_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections and groups per reported OS name and architecture (not normalised), with
    the share of all connections."""
    return U.os_share(Inputs(spark, tables_dir).rollup())


def server_version_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections, groups and driver versions for each pair of server version and driver."""
    return U.server_version_matrix(Inputs(spark, tables_dir).rollup())


def language_version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections and groups per driver and parsed language runtime version (parsed rows
    only)."""
    return U.language_version_adoption(Inputs(spark, tables_dir).enriched())


def framework_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections and groups per driver and framework named in the platform text (async
    layer, object mapper, .NET runtime)."""
    return U.framework_usage(Inputs(spark, tables_dir).enriched())


def active_groups_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups active each day of the month, and how many of them made at least one
    connection."""
    return U.active_groups_daily(Inputs(spark, tables_dir).rollup())


def groups_per_driver_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct groups per driver version, and those with connections, to see how many
    customers an old version affects."""
    return U.groups_per_driver_version(Inputs(spark, tables_dir).rollup())


def top_groups_by_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 groups with the most connections in the month, with their number of drivers."""
    return U.top_groups_by_connections(Inputs(spark, tables_dir).rollup())


def connection_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50, p90, p99 and max of daily connections per group, per driver."""
    return U.exact_percentiles(U.group_day_values(Inputs(spark, tables_dir).rollup()))


def weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections, active groups and active days per Monday-start week and driver, over
    all report dates."""
    return U.weekly_rollup(Inputs(spark, tables_dir).rollup(all_dates=True))


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections, groups and days per month and driver from the loaded history, counting
    each day's latest load only."""
    return U.monthly_rollup(Inputs(spark, tables_dir).latest_history())


def day_over_day_change(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Per driver and every calendar day of the month: connections, the previous day's and
    the change."""
    i = Inputs(spark, tables_dir, start, end)
    return U.day_over_day_change(i.rollup(), date_lit(start), F.date_sub(date_lit(end), 1))


def rolling_7day_connections(spark: SparkSession, tables_dir: str, start=REPORT_START,
                             end=REPORT_END) -> DataFrame:
    """Per driver and active day of the month: connections and the total of the seven days
    ending that day."""
    i = Inputs(spark, tables_dir, as_date(start) - dt.timedelta(days=6), end)
    return U.rolling_7day_connections(i.rollup(), date_lit(start), date_lit(end))


def cumulative_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each driver's connections through the month, day by day."""
    return U.cumulative_connections(Inputs(spark, tables_dir).rollup())


def driver_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last report time of each driver version over all reports, with total
    connections."""
    return U.driver_first_last_seen(Inputs(spark, tables_dir).entries(all_dates=True))


def new_groups_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups seen for the first time each day, across the loaded history and the new
    reports."""
    i = Inputs(spark, tables_dir)
    return U.new_groups_per_day(i.history, i.entries(all_dates=True, copies=True, fields=("d",)))


def group_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts: of the groups first active in a week, how many are active in each
    later week."""
    return U.group_retention_weekly(Inputs(spark, tables_dir).entries(all_dates=True, copies=True))


def dormant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups with connections in the loaded history but none in the month's reports."""
    i = Inputs(spark, tables_dir)
    return U.dormant_groups(i.history, i.rollup())


def rank_driver_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and driver, the three leading driver versions by connections (dense ranks)."""
    return U.rank_driver_versions(Inputs(spark, tables_dir).rollup())


def group_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For groups using several versions of a driver in the month, the versions in order of
    first appearance."""
    return U.group_version_changes(Inputs(spark, tables_dir).entries())


def multi_driver_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups connecting with two or more drivers in the month, with the sorted driver
    list."""
    return U.multi_driver_groups(Inputs(spark, tables_dir).rollup())


def group_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and day of the month: connections, entries, reports and distinct drivers."""
    return U.group_daily_summary(Inputs(spark, tables_dir).entries())


def driver_mix_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, each driver's connections and share of the group's connections over the
    month."""
    return U.driver_mix_per_group(Inputs(spark, tables_dir).rollup())


def server_version_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and server version: active groups and connections, to follow server
    upgrades."""
    return U.server_version_share_daily(Inputs(spark, tables_dir).rollup())


def connection_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver, entries and connections by power-of-two bucket of the entry's count."""
    return U.connection_count_histogram(Inputs(spark, tables_dir).entries(all_dates=True))


def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the month, the raw entries' connection total next to the rollup's.

    Raises ``ReconciliationError`` if they differ on any day."""
    entries = Inputs(spark, tables_dir).entries()
    days = stored(U.rollup_reconciliation(entries, R.rollup_entries(entries)), "reconciliation")
    U.assert_reconciled(days)
    return days


def history_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded day and driver, the loaded total (latest load) next to a fresh total from
    the reports."""
    i = Inputs(spark, tables_dir)
    return U.history_drift(i.latest_history(), L.rollup_on_days(i.reports, i.allowlist, L.loaded_days(i.history)))


def shareable_usage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month's driver usage without group ids and without rows that stand for
    fewer than five groups."""
    return U.shareable_usage(Inputs(spark, tables_dir).rollup())


def driver_migrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers that groups abandoned since the loaded history, and those they
    took up instead in the report month."""
    i = Inputs(spark, tables_dir)
    month = i.entries(fields=("d", "count")).groupBy("gid", "d").agg(R.connections(F.col("count")).alias("c"))
    return C.driver_migrations(i.history, month)


def group_active_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive active days per group, over all report dates."""
    return U.group_active_streaks(Inputs(spark, tables_dir).rollup(all_dates=True, copies=True))




def driver_version_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many versions behind the newest seen version each group's driver
    runs, over the report month, to target upgrade outreach."""
    return U.driver_version_lag(Inputs(spark, tables_dir).entries())
