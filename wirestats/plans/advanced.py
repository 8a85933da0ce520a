"""Approximate aggregates, similarity, segmentation, anomalies and models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestats.functions.dates import as_date
from wirestats.operators import approx as A
from wirestats.operators import changes as C
from wirestats.operators import classify as K
from wirestats.operators import enrich as E
from wirestats.operators import forecast as FC
from wirestats.operators import segments as SG
from wirestats.operators import similarity as SIM
from wirestats.operators import summaries as SUM
from wirestats.operators import usage as U
from wirestats.operators.rollup import filter_time_range
from wirestats.plans.inputs import Inputs
from wirestats.plans.period import FIRST_WEEK, REPORT_END, REPORT_START
from wirestats.session import scratch_dir, stored


def server_version_changes(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Each change of server version reported by a group, in report-time order."""
    i = Inputs(spark, tables_dir)
    return C.server_version_changes(filter_time_range(i.reports, start, end))


def approx_active_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct active groups per day of the month."""
    return A.approx_active_groups(Inputs(spark, tables_dir).rollup(copies=True))


def approx_top_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups holding at least 1% of the month's connections, with their totals."""
    return A.heavy_hitter_groups(Inputs(spark, tables_dir).rollup())


def approx_connection_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of daily connections per group, per driver."""
    return A.approx_quantiles(U.group_day_values(Inputs(spark, tables_dir).rollup()))


def approx_distinct_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct platform strings per driver over all dates."""
    return A.approx_distinct_platforms(Inputs(spark, tables_dir).entries(all_dates=True, copies=True))


def period_usage_from_summaries(spark: SparkSession, tables_dir: str, first=FIRST_WEEK, weeks: int = 4,
                                target: str | None = None) -> DataFrame:
    """Active groups, returning groups and typical daily usage of each week from
    ``first`` on, read from one small stored summary per day.

    Days that the table of summaries at ``target`` lacks are added to it first."""
    i = Inputs(spark, tables_dir)
    path = target or scratch_dir(spark, "daily-summaries")
    SUM.add_summaries(i.reports_with("d", "count"), i.allowlist, path)
    return SUM.period_usage(SUM.read_summaries(spark, path), first, weeks)


def similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group pairs whose (driver, version, platform) sets have Jaccard >= 0.8,
    found exactly with a prefix-filtered set-similarity join."""
    return SIM.similar_groups(Inputs(spark, tables_dir).rollup())


def cluster_groups_by_driver_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight k-means segments of groups by their share of connections per driver."""
    i = Inputs(spark, tables_dir)
    drivers = sorted(r[0] for r in i.allowlist.select("driver_name").collect())
    return SG.kmeans_fixed_point(SG.driver_mix_vectors(i.rollup(), drivers), len(drivers))


def connection_anomalies(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Driver-days far (|z| >= 3) from the previous seven days' connections."""
    i = Inputs(spark, tables_dir, as_date(start) - dt.timedelta(days=7), end)
    return U.connection_anomalies(i.rollup(), start, end)


def forecast_daily_connections(spark: SparkSession, tables_dir: str, as_of=REPORT_END) -> DataFrame:
    """Forecasts per driver for the two weeks from ``as_of`` on, from all days before it."""
    i = Inputs(spark, tables_dir)
    return FC.forecast_daily(FC.daily_series(i.latest_history(), i.rollup(all_dates=True)), as_of)


def predict_platform_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language family predicted for the platform strings of drivers without a rule."""
    i = Inputs(spark, tables_dir)
    pairs = stored(i.entries(all_dates=True, copies=True).where(F.col("p").isNotNull()).select("d", "p").distinct(),
                   "platforms")
    enriched = E.enrich(pairs, i.allowlist)
    model = K.fit(K.training_pairs(enriched, i.allowlist))
    unruled = enriched.where(F.col("parse_status") == "no_parser").select("d", "p")
    return K.predict(model, unruled)
