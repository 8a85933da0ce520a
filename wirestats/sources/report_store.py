"""All raw reports in one table partitioned by day, each report once.

``read_reports`` reads the table like any other report table, and time filters
then open only the days in range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wirestats import schema as S
from wirestats.functions.dates import utc_date
from wirestats.operators.rollup import distinct_reports
from wirestats.sources.json_reports import first_exports, quarantined_lines


def read_store(spark: SparkSession, path: str, schema=S.STORED_REPORT) -> DataFrame:
    """The stored rows; none if nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def store_reports(reports: DataFrame, parsed_lines: DataFrame, path: str) -> None:
    """Add the reports that the table at ``path`` lacks.

    A report that both feeds deliver is taken from ``reports``, and one that
    several lines hold from its first line.  Lines without a report id are
    reports of their own.  What is stored stays, so storing the same deliveries
    again changes nothing.
    """
    delivered = distinct_reports(reports).select(
        F.lit("reports").alias("feed"), F.lit(None).cast("long").alias("line_id"), "*")
    lines = (first_exports(parsed_lines.where("accepted")).join(reports.select("report_id"), "report_id", "left_anti")
             .withColumns({"feed": F.lit("json"), "received_at": F.col("landed_at")}).select(*delivered.columns))
    both = delivered.unionByName(lines).withColumn("day", utc_date(F.col("rt")))
    stored = read_store(reports.sparkSession, path).select(
        F.col("report_id").alias("stored_id"), F.when(F.col("report_id").isNull(), F.col("line_id")).alias("stored_line"))
    own_line = F.when(F.col("report_id").isNull(), F.col("line_id"))
    new = both.join(stored, F.col("report_id").eqNullSafe(F.col("stored_id"))
                    & own_line.eqNullSafe(F.col("stored_line")), "left_anti")
    new.hint("rebalance", "day").sortWithinPartitions("day", "rt").write.mode("append").partitionBy("day").parquet(path)


def quarantine(parsed_lines: DataFrame, path: str) -> None:
    """Add the unreadable lines that the table at ``path`` lacks."""
    lines = quarantined_lines(parsed_lines)
    held = read_store(lines.sparkSession, path, lines.schema)
    lines.join(held.select("line_id"), "line_id", "left_anti").write.mode("append").parquet(path)
