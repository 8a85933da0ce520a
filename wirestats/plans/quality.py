"""Data-quality reports on the raw report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirestats.operators import quality as Q
from wirestats.operators import rollup as R
from wirestats.plans.inputs import Inputs
from wirestats.session import stored


def validate_reports(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Each report valid, or quarantined with its first failing rule.

    Whole reports are written to ``target``, which must not exist yet: the valid
    ones to its folder ``valid=true``, the others with their reason to ``valid=false``."""
    reports = R.distinct_reports(Inputs(spark, tables_dir).reports)
    return (stored(Q.validate_reports(reports), "validated-reports", target, "valid")
            .select("report_id", "valid", "reason"))


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ids delivered more than once, with the number of copies."""
    return Q.duplicate_reports(Inputs(spark, tables_dir).reports)


def report_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of rt (and NULL rt): reports, extra copies, missing entries and counts,
    unknown drivers, missing platforms."""
    i = Inputs(spark, tables_dir)
    return Q.report_quality_daily(i.reports, i.allowlist)


def gid_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed group ids with report counts, and whether lower-casing maps them to a
    known group."""
    return Q.gid_format_check(Inputs(spark, tables_dir).reports)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report day, reports by arrival lag bucket, to choose how long loads should wait."""
    return Q.late_arrival_profile(Inputs(spark, tables_dir).reports)


def unknown_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected driver names with entries, connections, groups and a case- and space-
    insensitive allowlist match."""
    i = Inputs(spark, tables_dir)
    return Q.unknown_drivers(i.all_entries(), i.allowlist)
