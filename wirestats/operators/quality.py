"""Data-quality checks on the raw reports.

Copies of a report are identical rows, so per-report facts are computed on
scalar columns and deduplicated with ``distinct`` (a hash aggregate with a
map-side partial step) instead of sorting whole nested reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestats.functions.dates import epoch_minutes, utc_date
from wirestats.functions.joins import broadcast_if_small
from wirestats.operators.rollup import drop_accepted
from wirestats.session import stored

WELL_FORMED_GID = r"\A[0-9a-f]{24}\z"

# Validity reasons in the order they are checked.
REASONS = ("rt_null", "gid_null", "no_entries", "null_entry", "driver_name_null", "count_null", "count_negative")


def validate_reports(reports: DataFrame) -> DataFrame:
    """Reports with ``valid`` and, if they are not, the first failing ``reason``."""
    e = F.col("entries")
    non_null = F.filter(e, lambda x: x.isNotNull())
    reason = (F.when(F.col("rt").isNull(), "rt_null")
              .when(F.col("gid").isNull(), "gid_null")
              .when(e.isNull() | (F.size(e) == 0), "no_entries")
              .when(F.exists(e, lambda x: x.isNull()), "null_entry")
              .when(F.exists(non_null, lambda x: x["raw"]["driver"]["name"].isNull()), "driver_name_null")
              .when(F.exists(non_null, lambda x: x["count"].isNull()), "count_null")
              .when(F.exists(non_null, lambda x: x["count"] < 0), "count_negative"))
    return reports.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def duplicate_reports(reports: DataFrame) -> DataFrame:
    return (reports.groupBy("report_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.max("rt").alias("rt"),
                 F.max("received_at").alias("received_at"))
            .where(F.col("copies") >= 2))


def report_quality_daily(reports: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Per UTC date of rt (NULL rt as a NULL day): copies and gaps."""
    day = utc_date(F.col("rt")).alias("day")
    e = F.col("entries")
    per_row = reports.select(
        "report_id", day,
        e.isNull().alias("null_entries"),
        (F.size(e) == 0).alias("empty_entries"),
        F.coalesce(F.size(F.filter(e, lambda x: x.isNull())), F.lit(0)).alias("null_elements"))
    copies = (per_row.groupBy("day")
              .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("report_id").alias("reports")))
    reports_once = per_row.distinct()
    report_facts = reports_once.groupBy("day").agg(
        F.count_if("null_entries").alias("null_entries"),
        F.count_if(F.coalesce("empty_entries", F.lit(False))).alias("empty_entries"),
        F.sum("null_elements").cast("bigint").alias("null_elements"))
    elements = (reports.select("report_id", day, F.posexplode("entries").alias("pos", "x"))
                .where(F.col("x").isNotNull())
                .select("report_id", "day", "pos",
                        F.col("x.count").isNull().alias("null_count"),
                        F.col("x.raw.driver.name").alias("d"),
                        F.col("x.raw.platform").isNull().alias("null_platform"))
                .distinct())
    accepted = broadcast_if_small(allowlist.select(F.col("driver_name").alias("d"), F.lit(True).alias("ok")))
    element_facts = (elements.join(accepted, on="d", how="left")
                     .groupBy("day").agg(
                         F.count_if("null_count").alias("null_counts"),
                         F.count_if(F.col("ok").isNull()).alias("unknown_driver_entries"),
                         F.count_if("null_platform").alias("null_platform_entries")))
    zero = F.lit(0).cast("bigint")
    cols = ["reports", "extra_copies", "null_entries", "empty_entries", "null_elements",
            "null_counts", "unknown_driver_entries", "null_platform_entries"]
    parts = [
        copies.select("day", "reports", (F.col("row_count") - F.col("reports")).alias("extra_copies")),
        report_facts,
        element_facts,
    ]
    unioned = None
    for part in parts:
        filled = part.select("day", *[(F.col(c) if c in part.columns else zero).cast("bigint").alias(c) for c in cols])
        unioned = filled if unioned is None else unioned.unionByName(filled)
    return unioned.groupBy("day").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def gid_format_check(reports: DataFrame) -> DataFrame:
    """Malformed group ids, their report counts and whether lower-casing
    gives a well-formed id that other reports use."""
    ids = reports.where(F.col("gid").isNotNull()).select("report_id", "gid").distinct()
    bad = (ids.where(~F.col("gid").rlike(WELL_FORMED_GID))
           .groupBy("gid").agg(F.count(F.lit(1)).alias("reports")))
    known = ids.select(F.col("gid").alias("known")).distinct()
    fixed = F.lower(F.col("gid"))
    return (bad.join(known, (fixed == F.col("known")) & fixed.rlike(WELL_FORMED_GID), "left")
            .select("gid", "reports", F.col("known").isNotNull().alias("fixable")))


LAG_BUCKETS = (("under_1h", 3600), ("1h_to_1d", 86400), ("1d_to_7d", 7 * 86400))


def late_arrival_profile(reports: DataFrame) -> DataFrame:
    # NTZ minus NTZ is an exact day-time interval; unlike timestamp_diff it
    # never consults the session time zone.
    lag = F.col("received_at") - F.col("rt")
    bucket = F.lit("over_7d")
    for name, seconds in reversed(LAG_BUCKETS):
        bucket = F.when(lag < F.make_dt_interval(secs=F.lit(seconds)), name).otherwise(bucket)
    return (reports.where(F.col("rt").isNotNull())
            .select("report_id", utc_date(F.col("rt")).alias("day"), bucket.alias("bucket")).distinct()
            .groupBy("day", "bucket").agg(F.count(F.lit(1)).alias("reports")))


def unknown_drivers(entries: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Rejected driver names with volumes and a case/space-insensitive match."""
    rejected = drop_accepted(entries, allowlist)
    stats = (rejected.groupBy(F.col("d").alias("name"))
             .agg(F.count(F.lit(1)).alias("entries"),
                  F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("connections"),
                  F.count_distinct("gid").alias("groups")))
    norm = allowlist.groupBy(F.lower(F.trim(F.col("driver_name"))).alias("key")).agg(
        F.min("driver_name").alias("close_match"))
    return (stats.join(broadcast_if_small(norm), F.lower(F.trim(F.col("name"))) == F.col("key"), "left")
            .select("name", "entries", "connections", "groups", "close_match"))


def group_clock_offsets(reports: DataFrame, least_minutes: int = 60, least_reports: int = 20) -> DataFrame:
    """Groups whose clock is ``least_minutes`` or more ahead of true time, or
    behind it (negative), with at least ``least_reports`` reports.

    A clock that runs ahead makes reports seem to arrive early.  A group's
    median delay between ``rt`` and ``received_at`` is compared with the median
    of all groups, so late reports sway neither.  Each report counts once;
    medians come from sketches that merge, so a large group is no burden.
    """
    delay = epoch_minutes(F.col("received_at")) - epoch_minutes(F.col("rt"))
    groups = stored(reports.where(F.col("gid").isNotNull() & F.col("rt").isNotNull() & F.col("received_at").isNotNull())
                    .select("report_id", "gid", delay.alias("delay")).distinct()
                    .groupBy("gid").agg(F.count(F.lit(1)).alias("reports"), F.percentile_approx("delay", 0.5).alias("delay"))
                    .where(F.col("reports") >= least_reports), "group-delays")
    usual = groups.agg(F.percentile_approx("delay", 0.5)).first()[0]
    offset = F.lit(usual).cast("double") - F.col("delay")
    return groups.select("gid", "reports", offset.alias("offset_minutes")).where(F.abs("offset_minutes") >= least_minutes)
