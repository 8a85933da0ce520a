import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wirestats import schema as S
from wirestats.operators import loads as L
from wirestats.plans import loads, loads_sql, rollups, rollups_sql
from wirestats.session import fresh_dir
from wirestats.sources.loaded_table import LoadedTable
from wirestats.sources.tables import Tables


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_enrich_platform_matches_sql(spark, sf_mid):
    assert_same(rollups.enrich_platform(spark, sf_mid), duck(sf_mid, rollups_sql.PLATFORM_PARSE_RESULTS))


def test_load_window_matches_sql_and_reload_is_stable(spark, sf_mid):
    target = fresh_dir(spark, "test-window")
    first = loads.load_window(spark, sf_mid, target=target)
    assert_same(first, duck(sf_mid, loads_sql.WINDOW_LOAD_ROWS))
    before = _multiset(first)
    again = loads.load_window(spark, sf_mid, target=target)
    assert _multiset(again) == before


def test_load_window_keeps_other_days_and_ignores_empty_windows(spark, sf_small):
    target = fresh_dir(spark, "test-other-days")
    loads.load_window(spark, sf_small, "2024-03-01", "2024-03-05", target=target)
    before = _multiset(LoadedTable(spark, target).read())
    t = Tables(spark, sf_small)
    table = LoadedTable(spark, target)
    L.load_window(t.reports, t.allowlist, "2024-03-03", "2024-03-05", table)
    L.load_window(t.reports, t.allowlist, "2030-01-01", "2030-01-03", table)
    L.load_window(t.reports, t.allowlist, "2024-03-05", "2024-03-05", table)
    assert _multiset(table.read()) == before


def test_append_doubles(spark, sf_small):
    t = Tables(spark, sf_small)
    table = LoadedTable(spark, fresh_dir(spark, "test-append"))
    L.load_window(t.reports, t.allowlist, "2024-03-10", "2024-03-12", table, replace=False)
    n = table.read().count()
    L.load_window(t.reports, t.allowlist, "2024-03-10", "2024-03-12", table, replace=False)
    assert table.read().count() == 2 * n


def test_backfill_matches_sql_and_windows(spark, sf_mid):
    target = fresh_dir(spark, "test-backfill")
    got = loads.backfill_range(spark, sf_mid, target=target)
    assert_same(got, duck(sf_mid, loads_sql.BACKFILL_ROWS))
    # Loading two-day windows counted back from the end gives the same rows.
    t = Tables(spark, sf_mid)
    windowed = LoadedTable(spark, fresh_dir(spark, "test-backfill-windows"))
    end = dt.date(2024, 3, 15)
    while end > dt.date(2024, 3, 1):
        start = max(dt.date(2024, 3, 1), end - dt.timedelta(days=2))
        L.load_window(t.reports, t.allowlist, start, end, windowed)
        end = start
    assert _multiset(windowed.read()) == _multiset(got)


def test_backfill_rejects_bad_dates_before_writing(spark, sf_small):
    target = fresh_dir(spark, "test-bad-dates")
    for bad in ["2024031", "2024-03-01", "20241301", "abcdefgh"]:
        with pytest.raises(ValueError):
            loads.backfill_range(spark, sf_small, bad, "20240315", target=target)
    assert LoadedTable(spark, target).read() is None
    assert loads.backfill_range(spark, sf_small, "20240315", "20240301", target=target).count() == 0


def test_incremental_matches_sql_and_rerun_adds_nothing(spark, sf_mid):
    target = fresh_dir(spark, "test-incremental")
    got = loads.incremental_load(spark, sf_mid, target=target)
    assert_same(got, duck(sf_mid, loads_sql.INCREMENTAL_ROWS))
    t = Tables(spark, sf_mid)
    table = LoadedTable(spark, target)
    n = table.read().count()
    L.incremental_load(t.reports, t.allowlist, table.read(), table, "2024-04-01")
    assert table.read().count() == n


def test_incremental_first_load_into_missing_table(spark, sf_small):
    t = Tables(spark, sf_small)
    table = LoadedTable(spark, fresh_dir(spark, "test-first-load"))
    start, end = L.incremental_load(t.reports, t.allowlist, table.read(), table, "2024-03-05")
    assert start is None
    got = table.read()
    assert got.count() > 0
    assert got.agg(F.max("ts")).first()[0] < dt.datetime(2024, 3, 5)


def test_load_audit_matches_sql(spark, sf_mid):
    assert_same(loads.load_audit(spark, sf_mid), duck(sf_mid, loads_sql.WINDOW_LOAD_COUNTERS))


def test_high_water_mark_and_pending_days(spark, sf_mid):
    assert_same(loads.high_water_mark(spark, sf_mid), duck(sf_mid, loads_sql.NEWEST_LOADED))
    assert_same(loads.pending_days(spark, sf_mid), duck(sf_mid, loads_sql.UNLOADED_DAY_VOLUMES))


def test_high_water_mark_of_empty_table(spark):
    empty = spark.createDataFrame([], S.HISTORY)
    row = empty.agg(F.max("ts").alias("max_ts")).first()
    assert row["max_ts"] is None


def test_window_plan_matches_sql(spark, sf_mid):
    assert_same(loads.window_plan(spark, sf_mid), duck(sf_mid, loads_sql.TWO_DAY_WINDOW_VOLUMES))
    t = Tables(spark, sf_mid)
    plan = L.window_plan(t.reports, "2024-01-01", "2024-01-08").orderBy("seq").collect()
    assert [str(r["window_start"]) for r in plan] == ["2024-01-06", "2024-01-04", "2024-01-02", "2024-01-01"]
    assert L.window_plan(t.reports, "2024-01-08", "2024-01-01").count() == 0


def test_fill_and_repair_match_sql(spark, sf_mid):
    assert_same(loads.fill_missing_days(spark, sf_mid), duck(sf_mid, loads_sql.MISSING_DAY_ROWS))
    assert_same(loads.repair_late_days(spark, sf_mid), duck(sf_mid, loads_sql.LATE_REPORT_DELTAS))


def test_reenrich_and_dedupe_history_match_sql(spark, sf_mid):
    assert_same(loads.reenrich_history(spark, sf_mid), duck(sf_mid, loads_sql.HISTORY_WITH_PARSED_PLATFORMS))
    assert_same(loads.dedupe_history(spark, sf_mid), duck(sf_mid, loads_sql.LATEST_LOAD_ROWS))


def test_dedupe_history_twice_changes_nothing(spark, sf_small):
    t = Tables(spark, sf_small)
    table = LoadedTable(spark, fresh_dir(spark, "test-dedupe"), S.HISTORY)
    table.create(t.history)
    L.dedupe_loaded_table(table)
    once = _multiset(table.read())
    L.dedupe_loaded_table(table)
    assert _multiset(table.read()) == once


def test_overwrite_days_replaces_whole_days(spark, sf_small):
    t = Tables(spark, sf_small)
    merged = loads.overwrite_days(spark, sf_small)
    new = L.stamp(rollups.daily_rollup(spark, sf_small, "2024-02-22", "2024-03-03"))
    expected = L.merge_days(t.history, new)
    drop_time = [c for c in S.HISTORY_COLUMNS if c != "loaded_at"]
    assert _multiset(merged.select(*drop_time)) == _multiset(expected.select(*drop_time))
    new_days = {(r.year, r.month, r.day) for r in new.select("year", "month", "day").distinct().collect()}
    history_rows = merged.where(F.col("loaded_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    assert not any((r.year, r.month, r.day) in new_days for r in history_rows.select("year", "month", "day").collect())


def test_append_window_keeps_history(spark, sf_small):
    t = Tables(spark, sf_small)
    got = loads.append_window(spark, sf_small)
    new = rollups.daily_rollup(spark, sf_small, "2024-02-28", "2024-03-02")
    assert got.count() == t.history.count() + new.count()


def test_incremental_job_rerun_adds_nothing(spark, sf_small, tmp_path):
    target = str(tmp_path / "loaded")
    first = loads.incremental_load(spark, sf_small, target=target).count()
    assert first > 0 and loads.incremental_load(spark, sf_small, target=target).count() == 0
    assert spark.read.parquet(target).count() == first


def test_backfill_empties_days_that_lost_their_reports(spark, sf_small, tmp_path):
    from wirestats.operators import loads as operators
    from wirestats.sources.loaded_table import LoadedTable
    from wirestats.sources.tables import Tables
    tables, table = Tables(spark, sf_small), LoadedTable(spark, str(tmp_path / "loaded"))
    operators.backfill_range(tables.reports, tables.allowlist, "20240301", "20240305", table)
    assert table.read().where("day = 2").count() > 0
    others = table.read().where("day != 2").count()
    left = tables.reports.where("cast(rt as date) != date'2024-03-02'")
    operators.backfill_range(left, tables.allowlist, "20240301", "20240305", table)
    assert table.read().where("day = 2").count() == 0 and table.read().count() == others


def test_clean_up_keeps_late_additions(spark, sf_small):
    target = fresh_dir(spark, "test-late")
    LoadedTable(spark, target, S.HISTORY).create(Tables(spark, sf_small).history)

    def connections(df):
        return df.agg(F.sum("c")).first()[0]

    cleaned = connections(loads.dedupe_history(spark, sf_small, target=target))
    late = connections(loads.repair_late_days(spark, sf_small, target=target))
    assert late > 0
    assert connections(loads.dedupe_history(spark, sf_small, target=target)) == cleaned + late
    # The reports are in the table now, so a second repair finds none.
    assert loads.repair_late_days(spark, sf_small, target=target).count() == 0


def test_full_load_replaces_earlier_late_additions(spark):
    def load(hour, c, late):
        return dict(d="a", year=2024, month=3, day=1, c=c, loaded_at=dt.datetime(2024, 3, 2, hour), late=late)

    def kept(*rows):
        return sorted(r.c for r in L.latest_load_rows(spark.createDataFrame(list(rows), S.HISTORY)).collect())

    assert kept(load(1, 1, None), load(2, 2, True), load(3, 4, True)) == [1, 2, 4]
    assert kept(load(1, 1, None), load(2, 2, True), load(3, 4, False), load(4, 8, True)) == [4, 8]
    assert kept(load(2, 2, True)) == [2]


def test_full_dataset_matches_sql_and_reruns(spark, sf_mid):
    target = fresh_dir(spark, "test-full")
    expected = duck(sf_mid, loads_sql.COMPLETE_DATASET)
    assert_same(loads.build_full_dataset(spark, sf_mid, target=target), expected)
    assert_same(loads.build_full_dataset(spark, sf_mid, target=target), expected)


def test_change_feed_matches_sql(spark, sf_mid):
    assert_same(loads.rollup_change_feed(spark, sf_mid), duck(sf_mid, loads_sql.TABLE_CHANGES))


def test_changes_turn_one_table_into_the_other(spark, sf_small):
    history = Tables(spark, sf_small).history.select(*S.ROLLUP_COLUMNS)
    old, new = history.where("day < 20"), history.where("day > 10").unionByName(history.where("day = 12"))
    changes = L.table_changes(old, new)
    added = changes.where("change > 0").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("change").cast("int")))).select(*S.ROLLUP_COLUMNS)
    removed = changes.where("change < 0").withColumn("k", F.explode(F.sequence(F.lit(1), -F.col("change").cast("int")))).select(*S.ROLLUP_COLUMNS)
    assert _multiset(old.exceptAll(removed).unionByName(added)) == _multiset(new)
    assert L.table_changes(new, new).count() == 0
