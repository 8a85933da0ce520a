"""Hand-built reports for the rollup's and loads' edge cases."""

import datetime as dt

import pytest

from wirestats import schema as S
from wirestats.operators import loads as L
from wirestats.operators import rollup as R
from wirestats.session import fresh_dir
from wirestats.sources.loaded_table import LoadedTable

D = dt.datetime


def entry(count, name="nodejs", version="3.0", os=("Linux", "linux", "x64", "5.4"), platform="Node.js v12, LE"):
    return (count, ((name, version), os, platform))


def report(rid, rt, entries, gid="g" * 24, mv="4.0", received=None):
    return (rid, rt, received or rt or D(2024, 3, 1), gid, mv, entries)


@pytest.fixture(scope="module")
def allowlist(spark):
    return spark.createDataFrame([("nodejs", "node"), ("mgo", None)], S.ALLOWLIST)


def rollup(spark, allowlist, rows, start="2024-03-01", end="2024-04-01"):
    return R.daily_rollup(spark.createDataFrame(rows, S.REPORT), allowlist, start, end).collect()


def test_range_bounds_are_half_open(spark, allowlist):
    rows = [report("a", D(2024, 3, 1), [entry(1)]), report("b", D(2024, 4, 1), [entry(2)]),
            report("c", None, [entry(4)]), report("d", D(2024, 3, 31, 23, 59, 59, 999999), [entry(8)])]
    assert sorted(r.c for r in rollup(spark, allowlist, rows)) == [1, 8]


def test_null_empty_and_null_element_entries_add_nothing(spark, allowlist):
    rows = [report("a", D(2024, 3, 2), None), report("b", D(2024, 3, 2), []),
            report("c", D(2024, 3, 2), [None])]
    assert rollup(spark, allowlist, rows) == []


def test_only_allowed_driver_names_count(spark, allowlist):
    rows = [report("a", D(2024, 3, 2), [entry(1), entry(5, name="NodeJS"), entry(7, name="nodejs "),
                                        entry(9, name=None)])]
    assert [(r.d, r.c) for r in rollup(spark, allowlist, rows)] == [("nodejs", 1)]


def test_null_os_struct_keeps_row(spark, allowlist):
    rows = [report("a", D(2024, 3, 2), [(3, (("nodejs", "3.0"), None, "x"))])]
    got = rollup(spark, allowlist, rows)
    assert [(r.os, r.osa, r.c) for r in got] == [(None, None, 3)]


def test_hidden_os_version_key_gives_rows_with_equal_visible_keys(spark, allowlist):
    rows = [report("a", D(2024, 3, 2), [entry(1, os=("Linux", "linux", "x64", "5.4")),
                                        entry(2, os=("Linux", "linux", "x64", "5.10"))])]
    got = rollup(spark, allowlist, rows)
    assert sorted(r.c for r in got) == [1, 2]
    assert len({tuple(r)[:10] for r in got}) == 1


def test_day_month_and_year_boundaries_split_rows(spark, allowlist):
    rows = [report("a", D(2023, 12, 31, 23, 59), [entry(1)]), report("b", D(2024, 1, 1, 0, 0), [entry(2)]),
            report("c", D(2024, 1, 31, 23, 59), [entry(4)]), report("d", D(2024, 2, 1), [entry(8)])]
    got = rollup(spark, allowlist, rows, "2023-12-01", "2024-03-01")
    assert sorted((r.year, r.month, r.day, r.c) for r in got) == [
        (2023, 12, 31, 1), (2024, 1, 1, 2), (2024, 1, 31, 4), (2024, 2, 1, 8)]


def test_ts_is_latest_report_time_whatever_the_order(spark, allowlist):
    rows = [report("b", D(2024, 3, 2, 18), [entry(1)]), report("a", D(2024, 3, 2, 9), [entry(1)]),
            report("c", D(2024, 3, 2, 12), [entry(1)])]
    got = rollup(spark, allowlist, rows)
    assert [(r.ts, r.c) for r in got] == [(D(2024, 3, 2, 18), 3)]


def test_all_null_counts_give_zero_and_negatives_count(spark, allowlist):
    rows = [report("a", D(2024, 3, 2), [entry(None), entry(None)]),
            report("b", D(2024, 3, 3), [entry(-1), entry(None), entry(4)])]
    assert sorted((r.day, r.c) for r in rollup(spark, allowlist, rows)) == [(2, 0), (3, 3)]


def test_copies_count_once_even_far_apart(spark, allowlist):
    rows = [report("a", D(2024, 3, 2), [entry(5)])] * 50 + [report("b", D(2024, 3, 2), [entry(1)])]
    assert [r.c for r in rollup(spark, allowlist, rows)] == [6]


def test_text_is_never_trimmed_or_folded(spark, allowlist):
    rows = [report("a", D(2024, 3, 2), [entry(1, version=" 3.0"), entry(2, version="3.0")], gid="G" * 24)]
    got = rollup(spark, allowlist, rows)
    assert sorted((r.dv, r.gid) for r in got) == [(" 3.0", "G" * 24), ("3.0", "G" * 24)]


def test_incremental_load_skips_the_as_of_day_and_late_reports(spark, allowlist):
    rows = [report("a", D(2024, 3, 2), [entry(1)]), report("b", D(2024, 3, 3), [entry(2)]),
            report("c", D(2024, 3, 4, 0, 0), [entry(4)])]
    reports = spark.createDataFrame(rows, S.REPORT)
    table = LoadedTable(spark, fresh_dir(spark, "edge-incremental"))
    L.incremental_load(reports, allowlist, table.read(), table, "2024-03-04")
    assert sorted(r.c for r in table.read().collect()) == [1, 2]
    # A late report for a loaded day is not picked up by the next incremental run...
    late = spark.createDataFrame(rows + [report("d", D(2024, 3, 2, 5), [entry(8)], received=D(2024, 3, 9))],
                                 S.REPORT)
    L.incremental_load(late, allowlist, table.read(), table, "2024-03-04")
    assert sorted(r.c for r in table.read().collect()) == [1, 2]
    # ...but a backfill of that day repairs it.
    L.backfill_range(late, allowlist, "20240302", "20240303", table)
    assert sorted(r.c for r in table.read().collect()) == [2, 9]


def test_missing_and_null_platform_are_one_group(spark, allowlist):
    from wirestats.operators.enrich import enrich
    rows = [report("a", D(2024, 3, 2), [entry(1, platform=None), entry(2, platform=None)])]
    got = enrich(R.daily_rollup(spark.createDataFrame(rows, S.REPORT), allowlist), allowlist).collect()
    assert [(r.c, r.parse_status) for r in got] == [(3, "no_platform")]
