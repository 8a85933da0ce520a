"""Changes of what groups run: server versions in report order, drivers between periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirestats.functions.dates import utc_date


def server_version_changes(reports: DataFrame) -> DataFrame:
    """Each report whose server version differs from the group's previous
    report (ordered by rt, then report_id).

    The ordering window runs per (group, UTC day, hour), so one very active
    group is spread over as many tasks as it has active hours.  The first
    report of an hour is compared with the last version of the group's
    previous active hour, taken from a per-hour aggregate (one row per group
    and hour, a table bounded by time, not by reports).
    """
    r = (reports.where(F.col("rt").isNotNull() & F.col("gid").isNotNull() & F.col("mv").isNotNull())
         .select("report_id", "rt", "gid", "mv").distinct()
         .withColumn("day", utc_date(F.col("rt")))
         .withColumn("hour", F.hour(F.col("rt"))))
    order = F.struct("rt", "report_id")
    bucket = ["gid", "day", "hour"]
    last_of_hour = (r.groupBy(*bucket).agg(F.max_by("mv", order).alias("last_mv"))
                    .withColumn("carried_mv",
                                F.lag("last_mv").over(Window.partitionBy("gid").orderBy("day", "hour")))
                    .select(*bucket, "carried_mv"))
    w = Window.partitionBy(*bucket).orderBy("rt", "report_id")
    within = r.withColumn("prev_in_hour", F.lag("mv").over(w))
    prev = F.coalesce(F.col("prev_in_hour"), F.col("carried_mv"))
    return (within.join(last_of_hour, on=bucket, how="left")
            .withColumn("from_sv", prev)
            .where(F.col("from_sv").isNotNull() & (F.col("from_sv") != F.col("mv")))
            .select("gid", "report_id", "from_sv", F.col("mv").alias("to_sv"), F.col("rt").alias("changed_at")))


def driver_migrations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Which drivers groups abandon and which they take up instead.

    ``before`` and ``after`` have ``gid``, ``d`` and connections ``c``, in any
    number of rows.  A group that is in both drops the drivers that only
    ``before`` has and takes up those that only ``after`` has.  One row per pair
    of a dropped and a new driver: the groups with both, their connections with
    the new driver, and how many groups in all drop the old one.

    A group is reduced to its short lists of drivers before they are paired, so
    nothing larger than one row per group and driver is shuffled.
    """
    used = (before.select("gid", "d", F.lit(None).cast("bigint").alias("c"), F.lit(True).alias("old"))
            .unionByName(after.select("gid", "d", "c", F.lit(False).alias("old")))
            .where(F.col("gid").isNotNull() & F.col("d").isNotNull())
            .groupBy("gid", "d").agg(F.bool_or("old").alias("was"), F.bool_or(~F.col("old")).alias("is"), F.sum("c").alias("c")))
    dropped, new = F.col("was") & ~F.col("is"), F.col("is") & ~F.col("was")
    groups = (used.groupBy("gid")
              .agg(F.bool_or("was").alias("was"), F.bool_or("is").alias("is"),
                   F.collect_list(F.when(dropped, F.col("d"))).alias("dropped"),
                   F.collect_list(F.when(new, F.struct(F.col("d").alias("to_d"), "c"))).alias("new"))
              .where("was AND is AND size(dropped) > 0"))
    # An entry without a new driver counts each group that drops the old one once.
    every = F.concat(F.array(F.lit(None).cast("struct<to_d:string,c:bigint>")), "new")
    pairs = (groups.select(F.explode("dropped").alias("from_d"), every.alias("new"))
             .select("from_d", F.explode("new").alias("new"))
             .groupBy("from_d", F.col("new.to_d").alias("to_d"))
             .agg(F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum("new.c"), F.lit(0)).alias("connections")))
    total = F.max(F.when(F.col("to_d").isNull(), F.col("groups"))).over(Window.partitionBy("from_d"))
    return pairs.withColumn("dropped", total).where(F.col("to_d").isNotNull()).select("from_d", "to_d", "groups", "connections", "dropped")
