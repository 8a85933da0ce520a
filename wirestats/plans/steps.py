"""Each step of the load pipeline as a runnable job over the input tables.

The rollup and load jobs chain these steps; running one alone shows its
output for inspection or for testing a change to that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestats import schema as S
from wirestats.functions.dates import parse_ymd
from wirestats.operators import enrich as E
from wirestats.operators import loads as L
from wirestats.operators import rollup as R
from wirestats.plans import period as P
from wirestats.session import scratch_dir
from wirestats.sources.loaded_table import LoadedTable
from wirestats.sources.tables import Tables


def scan_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw reports read with the fixed nested schema, copies included."""
    return Tables(spark, tables_dir).reports


def scan_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded rollup table read back with its fixed schema."""
    return Tables(spark, tables_dir).history.select(*S.HISTORY_COLUMNS)


def write_rollup(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END,
                 target: str | None = None) -> DataFrame:
    """Write the enriched rollup of ``[start, end)`` partitioned by day; read it back."""
    t = Tables(spark, tables_dir)
    table = LoadedTable(spark, target or scratch_dir(spark, "write_rollup"))
    table.replace_days(L.enriched_rows(t.reports, t.allowlist, start, end))
    return table.read_or_empty()


def write_empty_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a window, then a window without reports; the table is unchanged."""
    t = Tables(spark, tables_dir)
    table = LoadedTable(spark, scratch_dir(spark, "write_empty_window"))
    L.load_window(t.reports, t.allowlist, P.WINDOW_START, P.WINDOW_END, table)
    L.load_window(t.reports, t.allowlist, "2030-01-01", "2030-01-03", table)
    return table.read_or_empty()


def filter_time_range(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """Reports with ``start <= rt < end`` as delivered (copies kept)."""
    return R.filter_time_range(Tables(spark, tables_dir).reports, start, end)


def explode_entries(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """One row per array element of each report in range (each report once);
    NULL or empty arrays give none, a NULL element gives a NULL ``e``."""
    reports = R.distinct_reports(R.filter_time_range(Tables(spark, tables_dir).reports, start, end))
    return reports.select("report_id", "rt", "gid", "mv",
                          F.posexplode("entries").alias("pos", "e")).withColumn("pos", F.col("pos").cast("int"))


def filter_drivers(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """Entries in range whose driver name is on the allowlist, exactly."""
    t = Tables(spark, tables_dir)
    return R.counted_entries(t.reports, t.allowlist, start, end).select("report_id", "pos", "d")


def project_entry_fields(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """Counted entries flattened to count, ts, d, dv, gid, os, osa, osv, p, sv."""
    t = Tables(spark, tables_dir)
    e = R.counted_entries(t.reports, t.allowlist, start, end)
    return e.select("report_id", "pos", "count", F.col("rt").alias("ts"), "d", "dv", "gid", "os", "osa", "osv",
                    "p", "sv")


def date_parts(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """Counted entries with the UTC day of month, month and year of rt."""
    t = Tables(spark, tables_dir)
    e = R.with_date_parts(R.counted_entries(t.reports, t.allowlist, start, end))
    return e.select("report_id", "pos", "rt", "day", "month", "year")


def group_daily(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """The daily groups on all 11 keys, OS version included, with ts and c."""
    t = Tables(spark, tables_dir)
    return R.daily_rollup(t.reports, t.allowlist, start, end, keep_os_version=True)


def sum_connections(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """Total connections per daily group (0 when every count is NULL)."""
    return group_daily(spark, tables_dir, start, end).drop("ts")


def last_seen(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """Latest report time per daily group."""
    return group_daily(spark, tables_dir, start, end).drop("c")


def project_rollup(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """The grouped rows with the OS version dropped without regrouping."""
    return group_daily(spark, tables_dir, start, end).drop(S.HIDDEN_KEY)


def pending_reports(spark: SparkSession, tables_dir: str, as_of=P.REPORT_END) -> DataFrame:
    """Reports of the finished days after the newest loaded day, before ``as_of``."""
    t = Tables(spark, tables_dir)
    start, end = L.incremental_range(t.history, as_of)
    if start is not None and start >= end:
        return t.reports.limit(0)
    return R.filter_time_range(t.reports, start, end)


def filter_date_strings(spark: SparkSession, tables_dir: str, start_s: str = P.BACKFILL_START,
                        end_s: str = P.BACKFILL_END) -> DataFrame:
    """Reports between two YYYYMMDD days, the end day excluded."""
    start, end = parse_ymd(start_s), parse_ymd(end_s)
    return R.filter_time_range(Tables(spark, tables_dir).reports, start, end)


def bucket_windows(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """Rollup rows with the two-day load window (counted back from ``end``)
    that holds their day."""
    from wirestats.functions.dates import parts_date, window_bounds, window_index
    t = Tables(spark, tables_dir)
    rollup = R.daily_rollup(t.reports, t.allowlist, start, end)
    k = window_index(parts_date(F.col("year"), F.col("month"), F.col("day")), end, 2)
    w_start, w_end = window_bounds(F.col("k"), start, end, 2)
    return (rollup.withColumn("k", k)
            .withColumns({"window_start": w_start, "window_end": w_end}).drop("k"))


def _rule_pairs(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    names = t.allowlist.where(F.col("rule") == rule).select(F.col("driver_name").alias("d"))
    pairs = (R.counted_entries(t.reports, t.allowlist).select("d", "p").distinct()
             .join(names, on="d", how="left_semi"))
    return E.enrich(pairs, t.allowlist).select("d", "p", *S.ENRICH_COLUMNS)


def enrich_python(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields of the distinct platform strings of python-rule drivers."""
    return _rule_pairs(spark, tables_dir, "python")


def enrich_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields of the distinct platform strings of node-rule drivers."""
    return _rule_pairs(spark, tables_dir, "node")


def enrich_go(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields of the distinct platform strings of go-rule drivers."""
    return _rule_pairs(spark, tables_dir, "go")


def enrich_java(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields of the distinct platform strings of java-rule drivers."""
    return _rule_pairs(spark, tables_dir, "java")


def enrich_scala(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields of the distinct platform strings of scala-rule drivers."""
    return _rule_pairs(spark, tables_dir, "scala")


def enrich_ruby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields of the distinct platform strings of ruby-rule drivers."""
    return _rule_pairs(spark, tables_dir, "ruby")


def enrich_perl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields of the distinct platform strings of perl-rule drivers."""
    return _rule_pairs(spark, tables_dir, "perl")


def enrich_csharp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields of the distinct platform strings of csharp-rule drivers."""
    return _rule_pairs(spark, tables_dir, "csharp")


def parse_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse status of every distinct (driver, platform) pair counted."""
    t = Tables(spark, tables_dir)
    pairs = R.counted_entries(t.reports, t.allowlist).select("d", "p").distinct()
    return E.enrich(pairs, t.allowlist).select("d", "p", "parse_status")


def backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the first half of the report month into a fresh table."""
    from wirestats.plans.loads import backfill_range
    return backfill_range(spark, tables_dir)


