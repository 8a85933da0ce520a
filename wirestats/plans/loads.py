"""Load jobs: write the rollup into a date-partitioned table and maintain it.

Each job takes the folder of input tables.  A job that writes takes a
``target`` folder; when none is given it writes to a fresh folder under the
shared work folder, which goes when the process ends.  Jobs that maintain a
loaded table change the one at ``target`` in place; without it they work on a
copy of the loaded history, since input folders are read-only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestats import schema as S
from wirestats.functions.dates import as_date, midnight, utc_date
from wirestats.operators import loads as L
from wirestats.operators import rollup as R
from wirestats.operators.enrich import enrich
from wirestats.plans import period as P
from wirestats.session import scratch_dir
from wirestats.sources.loaded_table import LoadedTable
from wirestats.sources.rollup_documents import read_documents, write_documents
from wirestats.sources.tables import Tables


#: Size of the row groups in files that one task writes and several read.
ROW_GROUP_BYTES = 4 << 20


def _target(spark: SparkSession, target: str | None, name: str, schema=S.ENRICHED) -> LoadedTable:
    return LoadedTable(spark, target or scratch_dir(spark, name), schema)


def _history_table(spark: SparkSession, t: Tables, name: str, target: str | None) -> LoadedTable:
    """The loaded table at ``target``, or a copy of the loaded history."""
    if target:
        return LoadedTable(spark, target, S.HISTORY)
    table = LoadedTable(spark, scratch_dir(spark, name), S.HISTORY)
    table.create(t.history)
    return table


def load_window(spark: SparkSession, tables_dir: str, start=P.WINDOW_START, end=P.WINDOW_END,
                target: str | None = None) -> DataFrame:
    """Roll up, enrich and write one window; return the table read back."""
    t = Tables(spark, tables_dir)
    table = _target(spark, target, "load_window")
    L.load_window(t.reports, t.allowlist, start, end, table)
    return table.read_or_empty()


def backfill_range(spark: SparkSession, tables_dir: str, start_s: str = P.BACKFILL_START,
                   end_s: str = P.BACKFILL_END, target: str | None = None) -> DataFrame:
    """Load ``YYYYMMDD`` days ``[start_s, end_s)`` replacing loaded days; return
    the range's rows read back from the target."""
    t = Tables(spark, tables_dir)
    table = _target(spark, target, "backfill")
    start, end = L.backfill_range(t.reports, t.allowlist, start_s, end_s, table)
    if start >= end:
        return spark.createDataFrame([], S.ENRICHED)
    return L.rows_in_days(table.read_or_empty(), start, end)


def incremental_load(spark: SparkSession, tables_dir: str, as_of=P.REPORT_END,
                     target: str | None = None) -> DataFrame:
    """Append the finished days after the newest day of the loaded history and
    of the target; return the appended rows, none if nothing is new."""
    t = Tables(spark, tables_dir)
    table = _target(spark, target, "incremental")
    loaded = t.history.select("ts").unionByName(table.read_or_empty().select("ts"))
    start, end = L.incremental_load(t.reports, t.allowlist, loaded, table, as_of)
    if start is not None and start >= end:
        return spark.createDataFrame([], S.ENRICHED)
    return L.rows_in_days(table.read_or_empty(), start, end)


def reports_by_day(reports: DataFrame) -> DataFrame:
    """Each report once, stored in folders by ``day``, the UTC date of ``rt``.

    A load of one day reads one folder, often a single file.  Its row groups are
    small, so that several tasks can read it."""
    spark, path = reports.sparkSession, scratch_dir(reports.sparkSession, "reports-by-day")
    rows = R.distinct_reports(reports).withColumn("day", utc_date(F.col("rt"))).hint("rebalance", "day")
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def load_run_log(spark: SparkSession, tables_dir: str, first=P.FIRST_RUN, last=P.REPORT_END,
                 target: str | None = None) -> DataFrame:
    """Run the scheduled daily load once for every day from ``first`` to ``last``,
    each with the reports received before that day, and return the log of runs:
    what each loaded, and how many reports of its days arrived too late for it.

    Reports are written once by day, so that a run opens only the days it loads.
    The loaded table starts as the loaded history, or as what ``target`` holds;
    days that its log has are not run again.
    """
    t = Tables(spark, tables_dir)
    table = LoadedTable(spark, target or scratch_dir(spark, "load_run_log"), S.HISTORY_ENRICHED)
    if table.read() is None:
        table.create(enrich(t.history, t.allowlist))
    by_day = reports_by_day(t.reports)
    done = {row.run for row in table.runs().select("run").collect()}
    for k in range((as_date(last) - as_date(first)).days + 1):
        run_day = as_date(first) + dt.timedelta(days=k)
        if run_day.isoformat() not in done:
            received = by_day.where(F.col("received_at") < midnight(run_day))
            L.incremental_load(received, t.allowlist, table, table, run_day, dedupe=R.as_delivered)
    runs = table.runs().where(F.col("run") == F.col("end_day").cast("string"))
    return L.missed_reports(runs, by_day).select(
        F.col("end_day").alias("run_day"), "start_day", "rows", "connections", "errors", "no_platform", "missed")


def export_rollup_documents(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END,
                            target: str | None = None) -> DataFrame:
    """Write the enriched rollup of ``[start, end)`` as JSON documents to text
    files in the new folder ``target``; return the lines read back."""
    t = Tables(spark, tables_dir)
    path = target or scratch_dir(spark, "rollup-documents")
    write_documents(L.enriched_rows(t.reports, t.allowlist, start, end), path)
    return spark.read.text(path).withColumnRenamed("value", "doc")


def import_rollup_documents(spark: SparkSession, tables_dir: str, documents: str, target: str | None = None) -> DataFrame:
    """Load the JSON documents in the text files at ``documents`` into a new
    rollup table, from which incremental loads go on; return the table."""
    table = _target(spark, target, "imported-documents")
    table.create(read_documents(spark, documents, Tables(spark, tables_dir).allowlist))
    return table.read_or_empty()


def rollup_change_feed(spark: SparkSession, tables_dir: str, as_of=P.REPORT_END) -> DataFrame:
    """Rows to add to and remove from copies of the loaded history so that they
    equal the complete dataset as of a day."""
    t = Tables(spark, tables_dir)
    return L.table_changes(t.history, L.full_dataset(t.reports, t.allowlist, t.history, as_of))


def load_audit(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """Rows, connections, parse errors and rows without platform per two-day
    load window of ``[start, end)``."""
    t = Tables(spark, tables_dir)
    return L.load_audit(L.enriched_rows(t.reports, t.allowlist, start, end), start, end)


def overwrite_days(spark: SparkSession, tables_dir: str, start=P.OVERWRITE_START,
                   end=P.OVERWRITE_END, target: str | None = None) -> DataFrame:
    """Replace, by whole days, the loaded days recomputed from ``[start, end)``;
    return the table after the merge."""
    t = Tables(spark, tables_dir)
    table = _history_table(spark, t, "overwrite_days", target)
    table.replace_days(L.stamp(R.daily_rollup(t.reports, t.allowlist, start, end)))
    return table.read_or_empty().select(*S.HISTORY_COLUMNS)


def append_window(spark: SparkSession, tables_dir: str, start=P.APPEND_START, end=P.APPEND_END,
                  target: str | None = None) -> DataFrame:
    """Append one window's rollup without replacing anything; return the table."""
    t = Tables(spark, tables_dir)
    table = _history_table(spark, t, "append_window", target)
    table.append(L.stamp(R.daily_rollup(t.reports, t.allowlist, start, end)))
    return table.read_or_empty().select(*S.HISTORY_COLUMNS)


def _append_and_return(table: LoadedTable, rows: DataFrame, late: bool = False) -> DataFrame:
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    table.append(L.stamp(rows, run_time, late))
    stamp = F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz")
    return table.read_or_empty().where(F.col("loaded_at") == stamp).select(*S.ROLLUP_COLUMNS)


def fill_missing_days(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the days inside the loaded period that have no rows; return them."""
    t = Tables(spark, tables_dir)
    table = _history_table(spark, t, "fill_missing_days", target)
    return _append_and_return(table, L.rollup_on_days(t.reports, t.allowlist, L.missing_days(table.read_or_empty())))


def repair_late_days(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add rows of the reports that arrived after their day was loaded; return
    them.  A clean-up keeps them beside the day's full load."""
    t = Tables(spark, tables_dir)
    table = _history_table(spark, t, "repair_late_days", target)
    rows = R.daily_rollup(L.late_reports(t.reports, table.read_or_empty()), t.allowlist)
    return _append_and_return(table, rows, late=True)


def reenrich_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the loaded history with parsed platform fields added."""
    t = Tables(spark, tables_dir)
    table = _target(spark, target, "reenrich_history", S.HISTORY_ENRICHED)
    table.create(enrich(t.history, t.allowlist))
    return table.read_or_empty().drop("late")


def dedupe_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep each day's rows from its latest full load and later additions only,
    rewriting only the days that hold rows of superseded loads."""
    t = Tables(spark, tables_dir)
    table = _history_table(spark, t, "dedupe_history", target)
    L.dedupe_loaded_table(table)
    return table.read_or_empty().select(*S.HISTORY_COLUMNS)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest loaded report time and the first day the next load starts from."""
    t = Tables(spark, tables_dir)
    return (t.history.agg(F.max("ts").alias("max_ts"))
            .select("max_ts", F.date_add(utc_date(F.col("max_ts")), 1).alias("next_day")))


def pending_days(spark: SparkSession, tables_dir: str, as_of=P.REPORT_END) -> DataFrame:
    """Finished days not yet loaded, with report and entry volumes."""
    t = Tables(spark, tables_dir)
    start, end = L.incremental_range(t.history, as_of)
    return L.pending_days(t.reports, start, end)


def window_plan(spark: SparkSession, tables_dir: str, start=P.REPORT_START, end=P.REPORT_END) -> DataFrame:
    """Two-day load windows counted back from ``end``, with report volumes."""
    t = Tables(spark, tables_dir)
    return L.window_plan(t.reports, start, end)


def build_full_dataset(spark: SparkSession, tables_dir: str, as_of=P.REPORT_END,
                       target: str | None = None) -> DataFrame:
    """Write the complete analytical table: loaded history without superseded
    loads, late reports, never-loaded days and new days, all enriched.

    Days are replaced whole, so a rerun neither doubles nor loses rows."""
    t = Tables(spark, tables_dir)
    table = _target(spark, target, "full_dataset")
    table.replace_days(L.full_dataset(t.reports, t.allowlist, t.history, as_of))
    return table.read_or_empty()
