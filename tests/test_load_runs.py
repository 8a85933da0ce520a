"""The log of load runs, on hand-made reports and on the tables."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.test_edge_cases import entry, report
from wirestats import schema as S
from wirestats.operators import loads as L
from wirestats.plans import loads
from wirestats.session import fresh_dir, settings
from wirestats.sources.loaded_table import LoadedTable
from wirestats.sources.tables import Tables


def day(number, hour=12):
    return dt.datetime(2024, 3, number, hour)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up reports of 1 to 6 March, none of them dated the 3rd, some late."""
    folder = tmp_path_factory.mktemp("runs")
    reports = [report("a", day(1), [entry(1)], received=day(1, 13)), report("a", day(1), [entry(1)], received=day(1, 13)),
               report("b", day(1), [entry(2)], received=day(2, 0)),  # received at the midnight that starts the run of the 2nd
               report("c", day(1), None, received=day(5)), report("d", day(2), [entry(4, platform=None)], received=day(2, 13)),
               report("e", day(4), [entry(8)], received=day(4, 13)), report("f", day(3), [entry(16)], received=day(6)),
               report("g", None, [entry(32)], received=day(2)), report("h", day(5), [entry(64)], received=day(9))]
    spark.createDataFrame(reports, S.REPORT).write.parquet(f"{folder}/handshake_reports.parquet")
    spark.createDataFrame([("nodejs", "node")], S.ALLOWLIST).write.parquet(f"{folder}/driver_allowlist.parquet")
    spark.createDataFrame([], S.HISTORY).write.parquet(f"{folder}/rollup_history.parquet")
    return str(folder)


def test_each_run_is_recorded_with_what_it_missed(spark, tables):
    target = fresh_dir(spark, "test-runs")
    rows = sorted(loads.load_run_log(spark, tables, "2024-03-02", "2024-03-06", target=target).collect())
    first, second, fourth = (dt.date(2024, 3, k) for k in (2, 3, 5))
    assert [tuple(row) for row in rows] == [
        (first, None, 1, 1, 0, 0, 2),  # b and c came later
        (second, dt.date(2024, 3, 2), 1, 4, 0, 1, 0),
        (dt.date(2024, 3, 4), second, 0, 0, 0, 0, 0),  # nothing was dated the 3rd
        (fourth, second, 1, 8, 0, 0, 1),  # f is dated the 3rd, which this run covers
        (dt.date(2024, 3, 6), fourth, 0, 0, 0, 0, 0)]
    # Another replay of the same days runs and records nothing.
    size = LoadedTable(spark, target).read().count()
    assert sorted(loads.load_run_log(spark, tables, "2024-03-02", "2024-03-06", target=target).collect()) == rows
    assert LoadedTable(spark, target).read().count() == size == 3


def test_a_large_day_is_read_and_written_by_several_tasks(spark, monkeypatch):
    folder = fresh_dir(spark, "test-large-day")
    made_up = [report(f"r{k}", day(1), [entry(k)], gid=f"g{k}") for k in range(2000)]
    spark.createDataFrame(made_up, S.REPORT).write.parquet(folder)
    reports = spark.read.schema(S.REPORT).parquet(folder)
    monkeypatch.setattr(loads, "ROW_GROUP_BYTES", 1024)
    stored = loads.reports_by_day(reports)
    files = [pq.ParquetFile(path.removeprefix("file://").removeprefix("file:")) for path in stored.inputFiles()]
    assert stored.count() == 2000 and all(file.num_row_groups > 1 for file in files if file.metadata.num_rows > 500)
    table = LoadedTable(spark, fresh_dir(spark, "test-large-day"))
    allowlist = spark.createDataFrame([("nodejs", "node")], S.ALLOWLIST)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}):
        table.append(L.enriched_rows(reports, allowlist, "2024-03-01", "2024-03-02"))
    assert table.read().count() == 2000 and len(table.read().inputFiles()) > 1


def test_every_load_leaves_a_record(spark, sf_small):
    t, table = Tables(spark, sf_small), LoadedTable(spark, fresh_dir(spark, "test-records"))
    assert table.runs().count() == 0
    counters = L.load_window(t.reports, t.allowlist, "2024-03-01", "2024-03-03", table)
    L.incremental_load(t.reports, t.allowlist, table, table, "2024-03-05")
    L.incremental_load(t.reports, t.allowlist, table, table, "2024-03-05")
    runs = table.runs().orderBy("end_day").collect()
    assert [(str(run.start_day), str(run.end_day)) for run in runs] == [("2024-03-01", "2024-03-03"), ("2024-03-03", "2024-03-05")]
    assert runs[0].rows == counters["rows"] > 0 and sum(run.rows for run in runs) == table.read().count()


def test_high_water_mark_opens_the_newest_day_only(spark, sf_small, monkeypatch):
    t, table = Tables(spark, sf_small), LoadedTable(spark, fresh_dir(spark, "test-newest"))
    assert table.high_water_mark() is None
    L.load_window(t.reports, t.allowlist, "2024-03-01", "2024-03-04", table)
    newest = table.read().selectExpr("max(ts)").first()[0]
    for row in table.read().where("day < 3").select("year", "month", "day").distinct().collect():
        for path in table.read().where(f"day = {row.day}").select("_metadata.file_path").distinct().collect():
            with open(path[0].removeprefix("file://").removeprefix("file:"), "wb") as file:  # older days can't be read any more
                file.write(b"broken for the test")
    assert table.high_water_mark() == newest
    table.empty_days([dt.date(2024, 3, 3)])
    with pytest.raises(Exception, match="(?i)parquet"):  # now the day before it counts
        table.high_water_mark()
