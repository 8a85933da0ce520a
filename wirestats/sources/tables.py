"""Readers for the input tables, each with a fixed schema.

A fixed read schema keeps the plan stable when files drift and lets the
Parquet reader prune nested fields: only the leaves a job touches are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from wirestats import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_reports(spark: SparkSession, path: str, schema=S.REPORT) -> DataFrame:
    """Raw handshake reports (nested entries), as delivered, copies included.

    If the table is partitioned by ``day``, the UTC date of ``rt``, that column
    comes too, and time filters open only the days they need.
    """
    return spark.read.schema(schema).parquet(path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of landed JSON export files."""
    return spark.read.schema(S.REPORT_LINE).parquet(path)


def read_allowlist(spark: SparkSession, path: str) -> DataFrame:
    """Accepted driver names and their platform rule family."""
    return spark.read.schema(S.ALLOWLIST).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """A loaded rollup table with load times (``loaded_at``) and the mark of late additions."""
    return spark.read.schema(S.HISTORY).parquet(path).select(*S.HISTORY.fieldNames())


def read_rollup_table(spark: SparkSession, path: str, schema=S.ENRICHED) -> DataFrame | None:
    """A loaded, date-partitioned rollup table, or None if it does not exist."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return df.select(*schema.fieldNames())


class Tables:
    """The input tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._allowlist = None

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    @property
    def reports(self) -> DataFrame:
        return read_reports(self.spark, self.path("handshake_reports"))

    def reports_with(self, *fields: str) -> DataFrame:
        """The reports with only these fields of their entries (see ``schema.ENTRY_FIELDS``)."""
        return read_reports(self.spark, self.path("handshake_reports"), S.reports_with(*fields))

    @property
    def report_lines(self) -> DataFrame:
        return read_report_lines(self.spark, self.path("report_json"))

    @property
    def allowlist(self) -> DataFrame:
        """The allowlist.  It is joined without a hint: Spark sizes the scan
        from its files and broadcasts it while that size is under
        ``spark.sql.autoBroadcastJoinThreshold``, falling back to a shuffle
        join above it, so no extra job is spent counting it."""
        if self._allowlist is None:
            self._allowlist = read_allowlist(self.spark, self.path("driver_allowlist"))
        return self._allowlist

    @property
    def history(self) -> DataFrame:
        return read_history(self.spark, self.path("rollup_history"))
