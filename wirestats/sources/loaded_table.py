"""The loaded rollup table: Parquet partitioned by year, month and day.

Writes are whole-day operations.  ``replace_days`` uses dynamic partition
overwrite, so only the days present in the new rows are replaced and all
other days keep their files; replacing the same days again gives the same
table, and an empty write changes nothing.  ``append`` adds rows without
replacing anything, and ``create`` writes a new table and refuses to touch
an existing path.

Before writing, rows are rebalanced on the partition columns so that each
day is written by a few tasks of the advisory size instead of by every task
of the preceding shuffle, which keeps the file count proportional to data.
Appended rows are spread by group too, so that a large day has several writers.

The table keeps a lasting log of its load runs in the folder ``_runs`` below
it, which readers of the table skip: one record per run, never rewritten.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wirestats import schema as S
from wirestats.sources.tables import read_rollup_table


class LoadedTable:
    def __init__(self, spark: SparkSession, path: str, schema=S.ENRICHED):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame | None:
        """The table, or None when it has never been written."""
        return read_rollup_table(self.spark, self.path, self.schema)

    def read_or_empty(self) -> DataFrame:
        df = self.read()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        return df

    def _prepared(self, rows: DataFrame, *spread: str) -> DataFrame:
        # Within each day, rows are ordered by driver and group so Parquet
        # min/max statistics let later filters on them skip row groups; the
        # writer sorts by the partition columns anyway.
        return (rows.select(*self.schema.fieldNames())
                .hint("rebalance", *S.PARTITION_COLUMNS, *spread)
                .sortWithinPartitions(*S.PARTITION_COLUMNS, "d", "gid"))

    def _writer(self, rows: DataFrame, *spread: str):
        return self._prepared(rows, *spread).write.partitionBy(*S.PARTITION_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        # Mostly rows of a single day, which one task alone would have to write.
        self._writer(rows, "gid").mode("append").parquet(self.path)

    def replace_days(self, rows: DataFrame) -> None:
        """Replace every day present in ``rows``; other days are untouched."""
        (self._writer(rows).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path))

    def empty_days(self, days: list) -> None:
        """Replace the rows of each day with none."""
        nothing = self.spark.createDataFrame([], self.schema).drop(*S.PARTITION_COLUMNS)
        for day in days:
            nothing.write.mode("overwrite").parquet(f"{self.path}/year={day.year}/month={day.month}/day={day.day}")

    def create(self, rows: DataFrame) -> None:
        """Write a new table; fails if something already exists at the path."""
        self._writer(rows).mode("errorifexists").parquet(self.path)

    def high_water_mark(self) -> dt.datetime | None:
        """Newest ``ts`` in the table (None for a missing or empty table).

        The names of the partitions tell the newest day, and only that day is
        opened; days that were emptied are passed over."""
        df = self.read()
        files = df.inputFiles() if df is not None else []
        days = {tuple(map(int, found.groups())) for found in map(_PARTITION.search, files) if found}
        for year, month, day in sorted(days, reverse=True):
            newest = df.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)).agg(F.max("ts")).first()[0]
            if newest is not None:
                return newest
        return None

    def record_run(self, run: str, start: dt.date | None, end: dt.date, counters: dict) -> None:
        """Add a record of the load run called ``run``.  The first record of a run
        stays, so repeating the run adds none."""
        facts = {"start_day": start, "end_day": end, **counters}
        values = [F.lit(None if facts.get(f.name) is None else str(facts[f.name])).cast(f.dataType).alias(f.name)
                  for f in S.LOAD_RUN if f.name != "run"]
        self.spark.range(0, 1, 1, 1).select(*values).write.mode("ignore").parquet(f"{self._log}/run={run}")

    def runs(self) -> DataFrame:
        """The records of all load runs."""
        try:
            return self.spark.read.schema(S.LOAD_RUN).parquet(self._log)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], S.LOAD_RUN)
            raise

    @property
    def _log(self) -> str:
        return f"{self.path}/_runs"


_PARTITION = re.compile(r"/year=(\d+)/month=(\d+)/day=(\d+)/")


def observed(rows: DataFrame, name: str = "load") -> tuple[DataFrame, Observation]:
    """Attach load counters that Spark fills in while the rows are written."""
    obs = Observation(name)
    status = F.col("parse_status") if "parse_status" in rows.columns else F.lit(None)
    df = rows.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("connections"),
        F.count_if(status == "error").alias("errors"),
        F.count_if(status == "no_platform").alias("no_platform"),
        F.max(F.col("ts").cast("date").cast("string")).alias("newest_day"),
    )
    return df, obs
