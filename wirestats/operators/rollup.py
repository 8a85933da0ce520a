"""From nested reports to the daily connection rollup.

The rollup keeps reports in a half-open UTC time range, counts each report
once, unnests its handshake entries, keeps entries of accepted drivers and
totals the connections per day and handshake key.

Plan shape: repeated ids are found from the id column alone, then scan ->
filter -> drop known copies -> generate -> broadcast semi join -> partial
aggregate -> exchange(group keys) -> final aggregate.  Aggregates are partial
first, so a report delivered many times, or a group holding a large share
of all reports, is collapsed inside each map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType
from pyspark.sql.utils import AnalysisException

from wirestats import schema as S
from wirestats.functions.dates import date_lit, in_range, midnight, utc_date
from wirestats.functions.joins import broadcast_if_small
from wirestats.session import stored

ENTRY_COLUMNS = ["report_id", "pos", "rt", "received_at", "gid", "sv", "count",
                 "d", "dv", "ostype", "os", "osa", "osv", "p"]


def filter_time_range(reports: DataFrame, start=None, end=None, column: str = "rt") -> DataFrame:
    """Keep ``start <= rt < end`` (either bound optional); NULL rt is dropped."""
    ts = F.col(column)
    cond = ts.isNotNull()
    if start is not None and end is not None:
        cond = in_range(ts, start, end)
    elif start is not None:
        cond = ts >= midnight(start)
    elif end is not None:
        cond = ts < midnight(end)
    if "day" in reports.columns and reports.schema["day"].dataType == DateType():
        # The table is partitioned by the date of rt: open only the days in range.
        if start is not None:
            cond = cond & (F.col("day") >= date_lit(start))
        if end is not None:
            cond = cond & (F.col("day") < date_lit(end))
    return reports.where(cond)


REPORT_FIELDS = ["report_id", "rt", "received_at", "gid", "mv", "entries"]


def distinct_reports(reports: DataFrame, max_repeated: int = 1_000_000) -> DataFrame:
    """One row per report_id, also where rows that share it differ; every row
    without an id is a report of its own.

    Only ids and places in the files are shuffled to find the repeated ids and
    the copy of each that stays.  Up to ``max_repeated`` of them go to all
    tasks, which then drop the other copies while they scan, so whole reports
    never move.  More of them are joined by a shuffle.  Of reports that don't
    come straight from files, the least row of each id stays.
    """
    rows = reports.select(*_fields(reports))
    try:
        placed = reports.select(*rows.columns, F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place"))
    except AnalysisException as exc:
        if not exc.getCondition().startswith("UNRESOLVED_COLUMN"):
            raise
        # The rows don't come from files.
        own = F.when(F.col("report_id").isNull(), F.monotonically_increasing_id())
        return (rows.select("report_id", own.alias("own"), F.struct(*rows.columns).alias("report"))
                .groupBy("report_id", "own").agg(F.min("report").alias("report")).select("report.*"))
    repeated = stored(placed.groupBy("report_id").agg(F.count(F.lit(1)).alias("copies"), F.min("place").alias("kept"))
                      .where("copies > 1").select("report_id", "kept"), "repeated-reports")
    return (placed.join(broadcast_if_small(repeated, max_repeated), "report_id", "left")
            .where(F.col("kept").isNull() | (F.col("kept") == F.col("place")))
            .select(*rows.columns))


def as_delivered(reports: DataFrame) -> DataFrame:
    """All copies of all reports, for results that copies can't change."""
    return reports


def _fields(reports: DataFrame) -> list[str]:
    return [c for c in REPORT_FIELDS if c in reports.columns]


def flatten_entries(reports: DataFrame) -> DataFrame:
    """One flat row per non-NULL element of ``entries``, with its position.

    NULL or empty arrays give no rows.  A NULL struct gives NULL fields.
    ``received_at`` and the fields of an entry are carried when the input has them.
    """
    arrival = ["received_at"] if "received_at" in reports.columns else []
    exploded = reports.select(
        "report_id", "rt", *arrival, "gid", F.col("mv").alias("sv"),
        F.posexplode("entries").alias("pos", "e"),
    ).where(F.col("e").isNotNull())
    held = exploded.schema["e"].dataType
    return exploded.select(
        "report_id", F.col("pos").cast("int").alias("pos"), "rt", *arrival, "gid", "sv",
        *(F.col(f"e.{path}").alias(name) for name, path in S.ENTRY_FIELDS.items() if _holds(held, path.split("."))))


def _holds(struct: StructType, path: list[str]) -> bool:
    return path[0] in struct.fieldNames() and (len(path) == 1 or _holds(struct[path[0]].dataType, path[1:]))


def accepted_names(allowlist: DataFrame) -> DataFrame:
    """Accepted names as column ``d``.  The allowlist is small and fixed, so
    the semi join is planned as a broadcast join by its size (see Tables)."""
    return allowlist.select(F.col("driver_name").alias("d"))


def keep_accepted(entries: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Entries whose driver name equals an allowlist name exactly."""
    return entries.join(accepted_names(allowlist), on="d", how="left_semi")


def drop_accepted(entries: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Entries with a non-NULL driver name that the allowlist rejects."""
    return entries.where(F.col("d").isNotNull()).join(accepted_names(allowlist), on="d", how="left_anti")


def counted_entries(reports: DataFrame, allowlist: DataFrame, start=None, end=None,
                    dedupe=distinct_reports) -> DataFrame:
    """Entries the rollup counts: rt in range (non-NULL), each report once,
    non-NULL elements of accepted drivers.  ``dedupe`` picks how repeated
    reports are removed (``distinct_reports``, or ``as_delivered`` to keep them)."""
    in_window = filter_time_range(reports, start, end).drop("received_at")
    return keep_accepted(flatten_entries(dedupe(in_window)), allowlist)


def with_date_parts(entries: DataFrame) -> DataFrame:
    rt = F.col("rt")
    return entries.withColumns({
        "day": F.dayofmonth(rt), "month": F.month(rt), "year": F.year(rt),
    })


def connections(count: Column) -> Column:
    """Sum of non-NULL counts, negatives included, 0 if all are NULL."""
    return F.coalesce(F.sum(count), F.lit(0).cast("bigint"))


def rollup_entries(entries: DataFrame, keep_os_version: bool = False) -> DataFrame:
    """Group counted entries on the handshake key and UTC date.

    NULL keys form their own groups.  ``ts`` is the latest report time of
    the group and ``c`` its total connections.  The OS version is grouped on
    and, unless ``keep_os_version``, dropped afterwards without regrouping,
    so several output rows may share all visible columns.
    """
    grouped = (with_date_parts(entries)
               .groupBy(*S.GROUP_KEYS)
               .agg(F.max("rt").alias("ts"), connections(F.col("count")).alias("c")))
    cols = list(S.ROLLUP_COLUMNS)
    if keep_os_version:
        cols.insert(cols.index("osa") + 1, S.HIDDEN_KEY)
    return grouped.select(*cols)


def daily_rollup(reports: DataFrame, allowlist: DataFrame, start=None, end=None,
                 keep_os_version: bool = False, dedupe=distinct_reports) -> DataFrame:
    """Daily connection totals per handshake key over ``[start, end)``.

    Without bounds every report with a non-NULL ``rt`` is rolled up.
    """
    return rollup_entries(counted_entries(reports, allowlist, start, end, dedupe), keep_os_version)


def entry_date(entries: DataFrame) -> DataFrame:
    return entries.withColumn("date", utc_date(F.col("rt")))
