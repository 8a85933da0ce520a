"""Daily summaries against exact counts, and group clocks with planted offsets."""

import datetime as dt

from pyspark.sql import functions as F

from tests.test_edge_cases import entry, report
from wirestats import schema as S
from wirestats.functions.dates import date_lit
from wirestats.operators import quality
from wirestats.operators import summaries as SUM
from wirestats.plans import advanced, rollups
from wirestats.session import fresh_dir


def test_weeks_from_summaries_are_close_to_exact(spark, sf_mid):
    target = fresh_dir(spark, "test-summaries")
    found = {row.week_start: row for row in advanced.period_usage_from_summaries(spark, sf_mid, target=target).collect()}
    usage = {}
    rollup = rollups.daily_rollup(spark, sf_mid, "2020-01-01", "2030-01-01")
    for row in rollup.groupBy("gid", F.make_date("year", "month", "day").alias("day")).agg(F.sum("c").alias("c")).collect():
        usage.setdefault((row.day - dt.date(2024, 3, 4)).days // 7, []).append((row.gid, row.c))
    assert len(found) == 4
    for start, row in found.items():
        week = (start - dt.date(2024, 3, 4)).days // 7
        groups, before = ({gid for gid, _ in usage.get(k, []) if gid} for k in (week, week - 1))
        assert abs(row.groups - len(groups)) <= 0.05 * len(groups)
        assert abs(row.returning - len(groups & before)) <= 0.05 * len(groups | before)
        values = [c for _, c in usage[week]]
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            assert value in values
            assert sum(c <= value for c in values) >= (q - 0.02) * len(values) and sum(c < value for c in values) <= (q + 0.02) * len(values)


def test_new_dates_leave_older_summaries_alone(spark):
    allowlist = spark.createDataFrame([("nodejs", "node")], S.ALLOWLIST)
    rows = [report(f"r{day}-{k}", dt.datetime(2024, 3, day, 5), [entry(k)], gid=f"g{k}") for day in (4, 5) for k in range(50)]
    target = fresh_dir(spark, "test-new-dates")
    SUM.add_summaries(spark.createDataFrame(rows[:50], S.REPORT), allowlist, target)
    files = SUM.read_summaries(spark, target).select("_metadata.file_path").distinct().collect()
    # The 4th comes again with other reports, which its summary doesn't take in.
    SUM.add_summaries(spark.createDataFrame(rows[25:] + [report("x", dt.datetime(2024, 3, 4), [entry(1)], gid="new")], S.REPORT), allowlist, target)
    after = SUM.read_summaries(spark, target)
    assert after.count() == 2 and after.where(F.col("day") == date_lit("2024-03-04")).select("_metadata.file_path").distinct().collect() == files
    week = SUM.period_usage(after, "2024-03-04", 3).collect()
    assert [(str(row.week_start), row.groups, row.returning) for row in week] == [("2024-03-04", 50.0, 0.0)]


def test_wrong_clocks_are_found_with_their_offset(spark):
    # Made-up groups whose clocks run ahead (positive) or behind by so many minutes.
    clocks = {"right": 0, "ahead": 300, "behind": -1560, "slightly": 30, "few": 600, "others": 0, "more": 5}
    rows = []
    for group, minutes in clocks.items():
        for k in range(10 if group == "few" else 31):
            true = dt.datetime(2024, 3, 9, 20) + dt.timedelta(minutes=97 * k)
            late = dt.timedelta(days=5) if k % 4 == 0 else dt.timedelta(minutes=10 + k % 3)
            rows.append(report(f"{group}{k}", true + dt.timedelta(minutes=minutes), None, gid=group, received=true + late))
    table = spark.createDataFrame(rows + rows[:9] + [report("n", None, None, gid="right")], S.REPORT)
    found = {row.gid: row for row in quality.group_clock_offsets(table).collect()}
    assert set(found) == {"ahead", "behind"} and found["ahead"].reports == 31
    assert abs(found["ahead"].offset_minutes - 300) < 10 and abs(found["behind"].offset_minutes + 1560) < 10
    assert quality.group_clock_offsets(table.where("false")).count() == 0
