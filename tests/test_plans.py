"""The physical plans keep the shape the jobs are designed for."""

from wirestats.operators import loads as L
from wirestats.operators import rollup as R
from wirestats.plans import json_jobs, loads, rollups, usage
from wirestats.session import fresh_dir
from wirestats.sources.tables import Tables, read_reports


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_rollup_plan(spark, sf_small, capsys):
    plan = _plan(rollups.daily_rollup(spark, sf_small), capsys)
    # The time filter reaches the Parquet scan.
    assert "PushedFilters: [IsNotNull(rt), GreaterThanOrEqual(rt,2024-03-01T00:00), LessThan(rt,2024-04-01T00:00)" in plan
    # Whole reports are never shuffled, only entries into the rollup groups;
    # the allowlist is broadcast, and no row passes through Python.
    assert plan.count("Arguments: hashpartitioning(") == 1
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert plan.count("HashAggregate (") == 2
    assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_enriched_rollup_is_map_side(spark, sf_small, capsys):
    plan = _plan(rollups.enriched_rollup(spark, sf_small), capsys)
    assert plan.count("Arguments: hashpartitioning(") == 1
    assert plan.count("BroadcastHashJoin ") >= 2
    assert "EvalPython" not in plan


def test_entry_flattening_reads_only_needed_columns(spark, sf_small, capsys):
    plan = _plan(rollups.daily_rollup(spark, sf_small), capsys)
    # received_at is not needed by the rollup and is not read.
    assert "ReadSchema: struct<report_id:string,rt:timestamp_ntz,gid:string,mv:string,entries:" in plan


def test_high_water_mark_reads_only_ts(spark, sf_small, capsys):
    plan = _plan(loads.high_water_mark(spark, sf_small), capsys)
    assert "ReadSchema: struct<ts:timestamp_ntz>" in plan


def test_stored_reports_are_pruned_by_day(spark, sf_small, capsys):
    target = fresh_dir(spark, "test-store")
    json_jobs.store_reports_by_day(spark, sf_small, target=target)
    stored = read_reports(spark, f"{target}/reports")
    days = R.filter_time_range(stored, "2024-03-10", "2024-03-12")
    plan = _plan(days, capsys)
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-03-10" in plan.split("PartitionFilters")[1].split("]")[0]
    flat = R.filter_time_range(Tables(spark, sf_small).reports, "2024-03-10", "2024-03-12").select("report_id").distinct()
    assert flat.join(days, "report_id", "left_anti").count() == 0


def test_whole_reports_stay_in_place_when_days_are_picked(spark, sf_small, capsys):
    t = Tables(spark, sf_small)
    jobs = [L.rollup_on_days(t.reports, t.allowlist, L.missing_days(t.history)),
            L.rollup_on_days(t.reports, t.allowlist, L.loaded_days(t.history)),
            R.daily_rollup(L.late_reports(t.reports, t.history), t.allowlist),
            L.full_dataset(t.reports, t.allowlist, t.history, "2024-04-01")]
    for job in jobs:
        # Rows without a place in files would be numbered and shuffled whole.
        assert "monotonically_increasing_id" not in _plan(job, capsys)


def test_jobs_read_only_the_entry_fields_they_use(spark, sf_small, capsys):
    plan = _plan(usage.driver_daily_totals(spark, sf_small), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "entries" in line]
    assert schemas and all("entries:array<struct<count:bigint,raw:struct<driver:struct<name:string>>>>" in line for line in schemas)
