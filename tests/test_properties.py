"""Properties the load design relies on."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wirestats.operators import loads as L
from wirestats.operators import rollup as R
from wirestats.session import fresh_dir
from wirestats.sources.loaded_table import LoadedTable
from wirestats.sources.tables import Tables


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_backfill_rerun_after_partial_load_completes_the_range(spark, sf_small):
    t = Tables(spark, sf_small)
    whole = LoadedTable(spark, fresh_dir(spark, "whole"))
    L.backfill_range(t.reports, t.allowlist, "20240301", "20240315", whole)
    stopped = LoadedTable(spark, fresh_dir(spark, "stopped"))
    # A run that stopped after its newest windows, then a full rerun.
    L.load_window(t.reports, t.allowlist, "2024-03-11", "2024-03-15", stopped)
    L.backfill_range(t.reports, t.allowlist, "20240301", "20240315", stopped)
    assert _multiset(stopped.read()) == _multiset(whole.read())


def test_rollup_does_not_depend_on_partitioning(spark, sf_small):
    t = Tables(spark, sf_small)
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(_multiset(R.daily_rollup(t.reports.repartition(int(parts)), t.allowlist,
                                                "2024-03-01", "2024-04-01")))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(split=st.integers(min_value=1, max_value=9))
def test_splitting_a_range_at_any_midnight_changes_nothing(spark, sf_small, split):
    t = Tables(spark, sf_small)
    start, end = dt.date(2024, 3, 1), dt.date(2024, 3, 11)
    middle = start + dt.timedelta(days=split)
    once = R.daily_rollup(t.reports, t.allowlist, start, end)
    parts = R.daily_rollup(t.reports, t.allowlist, start, middle).unionByName(
        R.daily_rollup(t.reports, t.allowlist, middle, end))
    assert _multiset(parts) == _multiset(once)


def test_dropping_known_copies_equals_row_dedupe(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rows = R.daily_rollup(t.reports, t.allowlist, dedupe=lambda df: df.distinct())
    by_place = R.daily_rollup(t.reports, t.allowlist)
    assert _multiset(by_place) == _multiset(rows)
    fallback = R.daily_rollup(t.reports, t.allowlist,
                              dedupe=lambda df: R.distinct_reports(df, max_repeated=0))
    assert _multiset(fallback) == _multiset(rows)


def test_reports_are_counted_once_by_one_rule(spark, tmp_path):
    rows = [("a", 1), ("a", 2), ("a", 2), ("b", 3), (None, 4), (None, 4)]  # made-up reports
    made = spark.createDataFrame(rows, "report_id string, gid long")
    made.write.parquet(str(tmp_path / "reports"))
    read = spark.read.parquet(str(tmp_path / "reports"))
    few, many, unfiled = (sorted(row.report_id or "" for row in found.collect()) for found in (
        R.distinct_reports(read), R.distinct_reports(read, max_repeated=0), R.distinct_reports(made)))
    assert few == many == unfiled == ["", "", "a", "b"]
    assert R.distinct_reports(read).exceptAll(R.distinct_reports(read, max_repeated=0)).count() == 0
