"""Loading the daily rollup into a date-partitioned table.

All loads work in whole UTC days.  Ranges are half-open ``[start, end)``.
The heavy part of every load is one rollup job whose result is written
straight to the table; only bounded scalars (a high-water mark, the bounds
of a day list) reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestats import schema as S
from wirestats.functions.dates import (as_date, date_lit, parse_ymd, parts_date, utc_date, utc_today,
                                      window_bounds, window_index)
from wirestats.functions.joins import broadcast_if_small
from wirestats.operators import rollup as R
from wirestats.operators.enrich import enrich
from wirestats.session import cut_lineage
from wirestats.sources.loaded_table import LoadedTable, observed

log = logging.getLogger(__name__)


def enriched_rows(reports: DataFrame, allowlist: DataFrame, start, end,
                  dedupe=R.distinct_reports) -> DataFrame:
    """The rows a load writes for ``[start, end)``: rollup plus enrichment."""
    rollup = R.daily_rollup(reports, allowlist, start, end, dedupe=dedupe)
    return enrich(rollup, allowlist).select(*S.ENRICHED_COLUMNS)


def load_window(reports: DataFrame, allowlist: DataFrame, start, end, table: LoadedTable,
                replace: bool = True, dedupe=R.distinct_reports) -> dict:
    """Roll up, enrich and write one window.

    With ``replace`` (the default) the window's days are replaced, so a
    reload leaves the table unchanged; otherwise rows are appended and a
    second load doubles them.  A window without reports writes nothing.
    Returns the counters observed during the write, which also go to the
    table's log of runs.
    """
    start, end = as_date(start), as_date(end)
    if start >= end:
        return {"rows": 0, "connections": 0, "errors": 0, "no_platform": 0}
    rows, obs = observed(enriched_rows(reports, allowlist, start, end, dedupe))
    if replace:
        table.replace_days(rows)
    else:
        table.append(rows)
    metrics = dict(obs.get)
    log.info("loaded [%s, %s): %s", start, end, metrics)
    table.record_run(f"window-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}", start, end, metrics)
    return metrics


def backfill_range(reports: DataFrame, allowlist: DataFrame, start_s: str, end_s: str,
                   table: LoadedTable, dedupe=R.distinct_reports) -> tuple[dt.date, dt.date]:
    """Load the days ``start_s`` (inclusive) to ``end_s`` (exclusive), given
    as ``YYYYMMDD`` text, replacing those days in the table.

    Both strings are validated before anything is written.  Every bound is a
    UTC midnight and the day is a group key, so no rollup row spans two
    windows: one pass over the whole range gives exactly the rows that
    two-day windows would, and a rerun after a stop completes the range.
    """
    start, end = parse_ymd(start_s), parse_ymd(end_s)
    if start < end and load_window(reports, allowlist, start, end, table, replace=True, dedupe=dedupe)["rows"]:
        # Days that lost their reports have no new rows to replace the old ones.
        counted = (R.counted_entries(reports, allowlist, start, end, dedupe=R.as_delivered)
                   .select(utc_date(F.col("rt")).alias("date")).distinct())
        held = rows_in_days(table.read_or_empty(), start, end).select(*S.PARTITION_COLUMNS).distinct()
        gone = held.withColumn("date", parts_date(*(F.col(c) for c in ("year", "month", "day")))).join(counted, "date", "left_anti")
        table.empty_days([row.date for row in gone.collect()])
    return start, end


def incremental_range(loaded: DataFrame | LoadedTable | None, as_of=None) -> tuple[dt.date | None, dt.date]:
    """``(start, end)`` of the next incremental load.

    ``start`` is the day after the newest loaded ``ts`` (None for a missing
    or empty table, meaning no lower bound); ``end`` is ``as_of``, by default
    the current UTC date, so an unfinished day is never loaded.  Of a
    ``LoadedTable`` only the newest day is read.
    """
    end = as_date(as_of) if as_of is not None else utc_today()
    if isinstance(loaded, LoadedTable):
        newest = loaded.high_water_mark()
    else:
        newest = None if loaded is None else loaded.agg(F.max("ts")).first()[0]
    start = None if newest is None else newest.date() + dt.timedelta(days=1)
    return start, end


def incremental_load(reports: DataFrame, allowlist: DataFrame, loaded: DataFrame | LoadedTable | None,
                     target: LoadedTable, as_of=None, dedupe=R.distinct_reports) -> tuple[dt.date | None, dt.date]:
    """Append every finished day after the newest loaded day to ``target``.

    ``loaded`` is the table read for the high-water mark (normally
    ``target`` itself).  Late reports for loaded days are not picked up
    here; a backfill of those days repairs them.  The target's log keeps one
    record for each ``as_of``, also of runs that find nothing to load.
    """
    start, end = incremental_range(loaded, as_of)
    counters = {"rows": 0, "connections": 0, "errors": 0, "no_platform": 0}
    if start is None or start < end:
        rows, obs = observed(enriched_rows(reports, allowlist, start, end, dedupe))
        target.append(stamp(rows) if "loaded_at" in target.schema.fieldNames() else rows)
        counters = dict(obs.get)
    log.info("incremental load [%s, %s): %s", start, end, counters)
    target.record_run(end.isoformat(), start, end, counters)
    return start, end


def missed_reports(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Add to each load run how many reports of the days it loaded arrived only
    when it had begun, at the midnight that starts its ``end_day``.

    Reports are counted per day and day of arrival first, so what is compared
    with the runs grows with the calendar, not with the reports.
    """
    arrivals = (reports.select("report_id", utc_date(F.col("rt")).alias("date"), utc_date(F.col("received_at")).alias("arrived"))
                .where(F.col("date").isNotNull()).distinct()
                .groupBy("date", "arrived").agg(F.count(F.lit(1)).alias("reports")))
    late = ((F.col("arrived") >= F.col("end_day")) & (F.col("date") <= F.col("newest_day"))
            & (F.col("start_day").isNull() | (F.col("date") >= F.col("start_day"))))
    found = runs.join(arrivals, late).groupBy("run").agg(F.sum("reports").alias("missed"))
    return runs.join(found, "run", "left").select(*runs.columns, F.coalesce("missed", F.lit(0)).cast("bigint").alias("missed"))


def rows_in_days(df: DataFrame, start, end) -> DataFrame:
    """Rows of a loaded table whose (year, month, day) lies in ``[start, end)``."""
    d = parts_date(F.col("year"), F.col("month"), F.col("day"))
    cond = d < date_lit(end)
    if start is not None:
        cond = cond & (d >= date_lit(start))
    return df.where(cond)


def stamp(rows: DataFrame, loaded_at: dt.datetime | None = None, late: bool = False) -> DataFrame:
    """Add ``loaded_at``, the time of the load run (UTC wall clock), and whether
    the rows only add late reports to days that were loaded before."""
    when = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return rows.withColumns({"loaded_at": F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz"), "late": F.lit(late)})


def loaded_days(history: DataFrame) -> DataFrame:
    """Distinct dates of a loaded table with the times of each date's latest
    load of any kind and of its latest full load."""
    return (history.groupBy(*S.PARTITION_COLUMNS)
            .agg(F.max("loaded_at").alias("last_loaded_at"),
                 F.max(F.when(~_is_late(), F.col("loaded_at"))).alias("full_loaded_at"))
            .withColumn("date", parts_date(F.col("year"), F.col("month"), F.col("day"))))


def _is_late():
    return F.coalesce(F.col("late"), F.lit(False))


def _with_validity(history: DataFrame) -> DataFrame:
    """Add ``valid``: whether a row is of its day's latest full load or of a
    late addition after it.

    The load times are one row per loaded day, so they are joined by broadcast
    after a size check; the history itself is never shuffled.
    """
    full = F.col("full_loaded_at")
    valid = F.when(_is_late(), full.isNull() | (F.col("loaded_at") > full)).otherwise(F.col("loaded_at") == full)
    times = broadcast_if_small(loaded_days(history).select(*S.PARTITION_COLUMNS, "full_loaded_at"))
    return history.join(times, on=S.PARTITION_COLUMNS, how="inner").select(*history.columns, valid.alias("valid"))


def latest_load_rows(history: DataFrame) -> DataFrame:
    """Rows of each day's latest full load and of the late additions after it."""
    return _with_validity(history).where("valid").drop("valid")


def superseded_days(history: DataFrame) -> DataFrame:
    """Days that hold rows of loads that a later full load replaced."""
    return _with_validity(history).where("NOT valid").select(*S.PARTITION_COLUMNS).distinct()


def missing_days(history: DataFrame) -> DataFrame:
    """Dates between the first and last loaded date that have no rows."""
    days = loaded_days(history).select("date")
    span = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    every = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return every.join(days, on="date", how="left_anti")


def rollup_on_days(reports: DataFrame, allowlist: DataFrame, days: DataFrame) -> DataFrame:
    """Daily rollup of the reports whose UTC date is one of ``days``.

    The day list is bounded by the loaded period, so it is collected as two
    bounds for the Parquet filter and joined by broadcast for membership.
    """
    bounds = days.agg(F.min("date"), F.max("date")).first()
    if bounds[0] is None:
        return reports.sparkSession.createDataFrame([], S.ROLLUP)
    lo, hi = bounds[0], bounds[1] + dt.timedelta(days=1)
    # Joined on an expression, rows keep their place in the files, which tells copies apart.
    wanted = broadcast_if_small(days.select(F.col("date").alias("wanted")))
    selected = R.filter_time_range(reports, lo, hi).join(wanted, utc_date(F.col("rt")) == F.col("wanted"), "left_semi")
    return R.daily_rollup(selected, allowlist)


def late_reports(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Reports for a loaded day that arrived after that day's last load."""
    days = broadcast_if_small(loaded_days(history).select("date", "last_loaded_at"))
    return (reports.join(days, utc_date(F.col("rt")) == F.col("date"))
            .where(F.col("received_at") > F.col("last_loaded_at"))
            .drop("date", "last_loaded_at"))


def merge_days(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The loaded table after replacing, by whole days, the days of ``new_rows``."""
    new_days = broadcast_if_small(new_rows.select(*S.PARTITION_COLUMNS).distinct())
    kept = history.join(new_days, on=S.PARTITION_COLUMNS, how="left_anti")
    return kept.select(*history.columns).unionByName(new_rows.select(*history.columns))


def window_count(start, end, length_days: int = 2) -> int:
    days = (as_date(end) - as_date(start)).days
    return 0 if days <= 0 else -(-days // length_days)


def load_audit(enriched: DataFrame, start, end, length_days: int = 2) -> DataFrame:
    """Per load window (counted back from ``end``): rows, connections,
    parse errors and rows without a platform; windows without rows absent."""
    day = parts_date(F.col("year"), F.col("month"), F.col("day"))
    k = window_index(day, end, length_days)
    w_start, w_end = window_bounds(F.col("k"), start, end, length_days)
    return (enriched.withColumn("k", k)
            .groupBy("k")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("connections"),
                 F.count_if(F.col("parse_status") == "error").alias("errors"),
                 F.count_if(F.col("parse_status") == "no_platform").alias("no_platform"))
            .select(w_start.alias("window_start"), w_end.alias("window_end"),
                    "rows", "connections", "errors", "no_platform"))


def dedupe_loaded_table(table: LoadedTable) -> None:
    """Rewrite only the days holding rows of superseded load runs, keeping
    each such day's rows from its latest run.  Applying it twice changes
    nothing.  The kept rows are first materialised in the shared checkpoint
    folder, so overwriting the days never reads the files it replaces."""
    df = table.read()
    if df is None:
        return
    affected = broadcast_if_small(superseded_days(df))
    keep = latest_load_rows(df.join(affected, on=S.PARTITION_COLUMNS, how="left_semi"))
    table.replace_days(cut_lineage(keep))


def day_list(spark, start, end) -> DataFrame:
    """One row per date in ``[start, end)``."""
    n = max((as_date(end) - as_date(start)).days, 0)
    return spark.range(n).select(F.date_add(date_lit(start), F.col("id").cast("int")).alias("day"))


def report_volumes(reports: DataFrame) -> DataFrame:
    """Each report once with its UTC date and number of non-NULL entries.

    Only scalar columns are kept before the distinct, so the dedupe is a
    hash aggregate over small rows rather than a sort of nested arrays.
    """
    n = F.coalesce(F.size(F.filter("entries", lambda e: e.isNotNull())), F.lit(0))
    return (reports.where(F.col("rt").isNotNull())
            .select("report_id", "rt", utc_date(F.col("rt")).alias("date"), n.alias("n_entries"))
            .distinct())


def pending_days(reports: DataFrame, start, end) -> DataFrame:
    """Days ``start <= D < end`` with distinct reports and their non-NULL
    entries; every day appears, also without reports."""
    spark = reports.sparkSession
    if start is None:
        first = reports.agg(F.min("rt")).first()[0]
        if first is None:
            return spark.createDataFrame([], "day date, reports bigint, entries bigint")
        start = first.date()
    if as_date(start) >= as_date(end):
        return spark.createDataFrame([], "day date, reports bigint, entries bigint")
    volumes = (report_volumes(R.filter_time_range(reports, start, end))
               .groupBy(F.col("date").alias("day"))
               .agg(F.count(F.lit(1)).alias("reports"), F.sum("n_entries").cast("bigint").alias("entries")))
    return (day_list(spark, start, end).join(volumes, on="day", how="left")
            .select("day", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
                    F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries")))


def window_plan(reports: DataFrame, start, end, length_days: int = 2) -> DataFrame:
    """Windows ``[end-n(k+1), end-nk)`` for k = 0, 1, ... (the oldest clipped
    at ``start``), each with its number of distinct reports."""
    spark = reports.sparkSession
    n = window_count(start, end, length_days)
    windows = spark.range(n).select(F.col("id").cast("int").alias("seq"))
    counts = (report_volumes(R.filter_time_range(reports, start, end))
              .select("report_id", window_index(F.col("date"), end, length_days).alias("seq"))
              .groupBy("seq").agg(F.count(F.lit(1)).alias("reports")))
    w_start, w_end = window_bounds(F.col("seq"), start, end, length_days)
    return (windows.join(counts, on="seq", how="left")
            .select("seq", w_start.alias("window_start"), w_end.alias("window_end"),
                    F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports")))


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns one rollup table into another: every row that they hold a
    different number of times, with ``change``, the copies to add (above 0) or to
    remove (below 0).  NULLs are equal; columns beyond the rollup's are ignored.

    Equal rows cancel out before the shuffle where one task reads both, and the
    aggregate keeps one counter per distinct row."""
    sides = [side.select(*S.ROLLUP_COLUMNS, F.lit(sign).cast("bigint").alias("copies")) for side, sign in ((old, -1), (new, 1))]
    return (sides[0].unionByName(sides[1]).groupBy(*S.ROLLUP_COLUMNS).agg(F.sum("copies").alias("change"))
            .where("change != 0"))


def full_dataset(reports: DataFrame, allowlist: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Every connection before ``as_of`` exactly once, enriched.

    Loaded days keep the rows that are valid and gain rows of the reports that
    arrived after their last load; days never loaded come from the reports.
    """
    days = broadcast_if_small(loaded_days(history).select("date", "last_loaded_at"))
    unloaded = (R.filter_time_range(reports, end=as_of).join(days, utc_date(F.col("rt")) == F.col("date"), "left")
                .where(F.col("last_loaded_at").isNull() | (F.col("received_at") > F.col("last_loaded_at")))
                .drop("date", "last_loaded_at"))
    added = R.daily_rollup(unloaded, allowlist).select(*S.ROLLUP_COLUMNS)
    rows = latest_load_rows(history).select(*S.ROLLUP_COLUMNS).unionByName(added)
    return enrich(rows, allowlist).select(*S.ENRICHED_COLUMNS)
