"""Jobs over landed JSON export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wirestats import schema as S
from wirestats.operators import json_quality as JQ
from wirestats.operators import rollup as R
from wirestats.plans.period import REPORT_END, REPORT_START
from wirestats.session import scratch_dir, stored
from wirestats.sources import json_reports as J
from wirestats.sources.report_store import quarantine, read_store, store_reports
from wirestats.sources.tables import Tables


def write_parsed(parsed: DataFrame, target: str) -> tuple[str, str]:
    """Write accepted reports and quarantined lines in one pass.

    Rows are split by the ``accepted`` partition column, so each line is
    parsed once; returns the folders of the reports and of the quarantine.
    ``target`` must not exist yet.
    """
    out = parsed.select("line_id", "file_name", "line_no", "body", "problem", *S.PARSED_REPORT_COLUMNS[1:],
                        "accepted")
    out = out.withColumn("body", F.when(~F.col("accepted"), F.col("body")))
    out.write.mode("errorifexists").partitionBy("accepted").parquet(target)
    return f"{target}/accepted=true", f"{target}/accepted=false"


def read_reports_folder(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.parquet(folder).select(*S.PARSED_REPORT_COLUMNS)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], "line_id bigint, report_id string, rt timestamp_ntz, gid string, "
                                             "mv string, entries " + S.ENTRIES.simpleString())
        raise


def ingest_report_json(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Parse landed lines into the typed reports table and a quarantine."""
    t = Tables(spark, tables_dir)
    reports_dir, _ = write_parsed(J.parse_lines(t.report_lines), target or scratch_dir(spark, "ingest"))
    return read_reports_folder(spark, reports_dir)


def rollup_from_json(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END,
                     target: str | None = None) -> DataFrame:
    """From landed lines to the daily rollup, each report counted once from
    its first line; unreadable lines are quarantined."""
    t = Tables(spark, tables_dir)
    folder = target or scratch_dir(spark, "rollup_from_json")
    reports_dir, _ = write_parsed(J.parse_lines(t.report_lines), f"{folder}/parsed")
    reports = J.as_report_table(J.first_exports(read_reports_folder(spark, reports_dir)))
    rollup = R.rollup_entries(R.keep_accepted(R.flatten_entries(R.filter_time_range(reports, start, end)),
                                              t.allowlist))
    rollup.write.mode("errorifexists").partitionBy(*S.PARTITION_COLUMNS).parquet(f"{folder}/rollup")
    return spark.read.schema(S.ROLLUP).parquet(f"{folder}/rollup").select(*S.ROLLUP_COLUMNS)


def store_reports_by_day(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add the raw reports of both feeds to one table partitioned by report
    date, each report once, and return it; unreadable lines are quarantined.

    ``target`` holds the folders ``reports`` and ``quarantine``."""
    t = Tables(spark, tables_dir)
    folder = target or scratch_dir(spark, "reports_by_day")
    unread = F.when(~F.col("accepted"), F.col("body"))
    parsed = stored(J.parse_lines(t.report_lines).withColumn("body", unread), "parsed-lines")
    store_reports(t.reports, parsed, f"{folder}/reports")
    quarantine(parsed, f"{folder}/quarantine")
    return read_store(spark, f"{folder}/reports")


def json_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, blank lines, invalid lines and re-exported reports per file."""
    return JQ.json_file_quality(stored(J.parse_lines(Tables(spark, tables_dir).report_lines), "parsed-lines"))


def json_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON key paths the fixed report schema lacks, with lines and occurrences."""
    return JQ.json_schema_drift(J.parse_lines(Tables(spark, tables_dir).report_lines))
