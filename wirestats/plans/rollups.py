"""Rollup jobs over the raw report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestats import schema as S
from wirestats.operators import enrich as E
from wirestats.operators import rollup as R
from wirestats.plans.period import REPORT_END, REPORT_START
from wirestats.session import stored
from wirestats.sources.tables import Tables


def daily_rollup(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Connections per UTC day, group, driver, driver version, OS, architecture,
    platform and server version over ``[start, end)``."""
    t = Tables(spark, tables_dir)
    return R.daily_rollup(t.reports, t.allowlist, start, end)


def daily_rollup_with_os_version(spark: SparkSession, tables_dir: str,
                                 start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The daily rollup keeping the OS version key as column ``osv``."""
    t = Tables(spark, tables_dir)
    return R.daily_rollup(t.reports, t.allowlist, start, end, keep_os_version=True)


def flatten_entries(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write one flat row per handshake entry of every report (each report
    once), all driver names and report times kept; return the table read back.

    ``target`` must not exist yet; without it the table goes with the process."""
    t = Tables(spark, tables_dir)
    return stored(R.flatten_entries(R.distinct_reports(t.reports)).select(*R.ENTRY_COLUMNS), "flat-entries", target)


def enrich_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed language version, framework and status of every distinct
    (driver, platform) pair counted by the rollup over all dates."""
    t = Tables(spark, tables_dir)
    pairs = R.counted_entries(t.reports, t.allowlist, dedupe=R.as_delivered).select("d", "p").distinct()
    return E.enrich(pairs, t.allowlist).select("d", "p", *S.ENRICH_COLUMNS)


def hidden_key_duplicates(spark: SparkSession, tables_dir: str,
                          start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Visible rollup keys held by two or more rows (they differ in OS version)."""
    rollup = daily_rollup(spark, tables_dir, start, end)
    keys = S.VISIBLE_KEYS + S.DATE_PARTS
    return (rollup.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("c").alias("connections"))
            .where(F.col("rows") >= 2))


def enriched_rollup(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The daily rollup with language version, framework and parse status."""
    t = Tables(spark, tables_dir)
    return E.enrich(R.daily_rollup(t.reports, t.allowlist, start, end), t.allowlist).select(*S.ENRICHED_COLUMNS)
