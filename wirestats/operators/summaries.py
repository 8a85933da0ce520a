"""Daily usage summaries of bounded size, and answers for any period from them.

A summary holds two sketches: one of the groups that were active on the day,
from which unions and intersections of days can be counted, and one of the
connections that each group made, from which quantiles can be read.  Both merge
without loss, so a period is answered from a row per day however many groups
there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wirestats.functions.dates import date_lit, utc_date
from wirestats.functions.joins import broadcast_if_small
from wirestats.operators import rollup as R

#: 2**14 hashed ids at most: counts are within 2.4 % in 997 of 1,000 cases.
GROUPS_LOG_SIZE = 14
#: Quantiles are within 0.5 % of the wanted rank in 99 of 100 cases.
USAGE_SIZE = 800
SUMMARY = "day date, groups binary, usage binary"


def summarise_days(entries: DataFrame) -> DataFrame:
    """One summary per UTC date of counted ``entries``.

    Groups without an id take part in the usage, as one group, but aren't counted."""
    usage = entries.groupBy(utc_date(F.col("rt")).alias("day"), "gid").agg(R.connections(F.col("count")).alias("c"))
    return usage.groupBy("day").agg(F.theta_sketch_agg("gid", GROUPS_LOG_SIZE).alias("groups"),
                                    F.kll_sketch_agg_bigint("c", USAGE_SIZE).alias("usage"))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; none if there are none yet."""
    try:
        return spark.read.schema(SUMMARY).parquet(path).select("day", "groups", "usage")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], SUMMARY)
        raise


def add_summaries(reports: DataFrame, allowlist: DataFrame, path: str) -> None:
    """Summarise the dates of ``reports`` that the table at ``path`` lacks.

    Each date is a partition of its own; those already there are neither read
    nor rewritten.  To renew one after late reports, remove its partition first."""
    held = broadcast_if_small(read_summaries(reports.sparkSession, path).select(F.col("day").alias("held")))
    new = reports.join(held, utc_date(F.col("rt")) == F.col("held"), "left_anti")
    summaries = summarise_days(R.counted_entries(new, allowlist))
    summaries.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def period_usage(summaries: DataFrame, first, periods: int, days: int = 7) -> DataFrame:
    """For each of ``periods`` stretches of ``days`` from ``first`` on: its active
    groups, those also active in the stretch before, and the median and 90th
    percentile of what a group connects in a day.  Stretches without a summary
    are absent."""
    number = F.floor(F.datediff("day", date_lit(first)) / F.lit(days)).cast("int")
    merged = (summaries.withColumn("number", number).where(F.col("number").between(-1, periods - 1)).groupBy("number")
              .agg(F.theta_union_agg("groups", GROUPS_LOG_SIZE).alias("groups"), F.kll_merge_agg_bigint("usage", USAGE_SIZE).alias("usage")))
    before = merged.select((F.col("number") + 1).alias("number"), F.col("groups").alias("earlier"))
    both = F.theta_sketch_estimate(F.theta_intersection("groups", "earlier"))
    return merged.where("number >= 0").join(before, "number", "left").select(
        F.date_add(date_lit(first), F.col("number") * days).alias("week_start"),
        F.theta_sketch_estimate("groups").cast("double").alias("groups"), F.coalesce(both, F.lit(0)).cast("double").alias("returning"),
        F.kll_sketch_get_quantile_bigint("usage", F.lit(0.5)).alias("p50"), F.kll_sketch_get_quantile_bigint("usage", F.lit(0.9)).alias("p90"))
