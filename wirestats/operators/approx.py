"""Approximate and sketch-based aggregates for long periods and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestats.operators.usage import with_date

# HyperLogLog++ relative standard deviation; 1% keeps every estimate well
# inside a 5% error band.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error is at most 1/ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def approx_active_groups(rollup: DataFrame) -> DataFrame:
    return (with_date(rollup).groupBy("day")
            .agg(F.approx_count_distinct("gid", DISTINCT_RSD).cast("double").alias("groups_approx")))


def approx_distinct_platforms(entries: DataFrame) -> DataFrame:
    return (entries.where(F.col("p").isNotNull()).groupBy("d")
            .agg(F.approx_count_distinct("p", DISTINCT_RSD).cast("double").alias("platforms_approx")))


def approx_quantiles(values: DataFrame, key: str = "d", value: str = "v") -> DataFrame:
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (values.groupBy(key)
            .agg(F.count(F.lit(1)).alias("group_days"), q.alias("q"))
            .select(key, "group_days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitter_groups(rollup: DataFrame, share: float = 0.01) -> DataFrame:
    """Groups holding at least ``share`` of all connections.

    Per-group totals are a single partially aggregated pass (each task keeps
    one running total per group it sees), and the total is derived from those
    totals, so the estimate is exact and costs no more than a sketch would
    at group-level cardinality.
    """
    per = rollup.where(F.col("gid").isNotNull()).groupBy("gid").agg(F.sum("c").alias("g"))
    total = per.agg(F.sum("g")).first()[0] or 0
    return (per.where(F.col("g") >= F.lit(float(total) * share))
            .select("gid", F.col("g").cast("double").alias("est_connections")))
