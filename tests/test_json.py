import json
import os
from collections import Counter

from tests.compare import assert_same, duck
from wirestats.operators.json_quality import KNOWN_PATHS, key_paths
from wirestats.plans import json_jobs, json_jobs_sql
from wirestats.session import fresh_dir
from wirestats.sources import json_reports as J
from wirestats.sources.tables import Tables


def test_ingest_matches_sql(spark, sf_mid):
    assert_same(json_jobs.ingest_report_json(spark, sf_mid), duck(sf_mid, json_jobs_sql.PARSED_REPORT_LINES))


def test_rollup_from_json_matches_sql(spark, sf_mid):
    assert_same(json_jobs.rollup_from_json(spark, sf_mid), duck(sf_mid, json_jobs_sql.JSON_DAILY_CONNECTION_TOTALS))


def test_file_quality_matches_sql(spark, sf_mid):
    assert_same(json_jobs.json_file_quality(spark, sf_mid), duck(sf_mid, json_jobs_sql.LANDED_FILE_QUALITY))


def test_quarantine_holds_every_rejected_line(spark, sf_mid):
    from wirestats.sources.tables import Tables
    t = Tables(spark, sf_mid)
    target = fresh_dir(spark, "test-quarantine")
    reports_dir, quarantine_dir = json_jobs.write_parsed(J.parse_lines(t.report_lines), target)
    accepted = spark.read.parquet(reports_dir).count()
    quarantined = spark.read.parquet(quarantine_dir)
    assert accepted + quarantined.count() == t.report_lines.count()
    assert quarantined.where("body is null or file_name is null or line_no is null").count() == 0


def test_odd_json_shapes(spark):
    # Made-up export lines covering each shape the parser accepts or rejects.
    lines = [
        (1, '{"_id":{"$oid":"a"},"rt":{"$date":"2024-03-01T10:00:00.123Z"},"gid":{"$oid":"g"},"mv":"4.0",'
            '"entries":[{"count":3,"raw":{"driver":{"name":"nodejs","version":"1"},"os":null,"platform":"x"}},null]}'),
        (2, '{"_id":{"$oid":"b"},"rt":{"$date":{"$numberLong":"1709287200000"}},"gid":"plain",'
            '"entries":{"count":{"$numberLong":"7"},"raw":{"driver":{"name":"mgo"}}}}'),
        (3, '{"_id":{"$oid":"c"},"rt":null,"entries":[{"count":"5","raw":{"application":{"name":"app"}}}]}'),
        (4, '{"_id":{"$oid":"d"},"entries":[]}'),
        (5, '{"_id":{"$oid":"e"}, "entries": [{"count": 2.5}]'),
        (6, '   '),
        (7, ''),
        (8, '[1, 2]'),
    ]
    df = spark.createDataFrame([(i, "f", i, None, b) for i, b in lines],
                               "line_id bigint, file_name string, line_no int, landed_at timestamp_ntz, body string")
    parsed = J.parse_lines(df)
    got = {r["line_id"]: r for r in J.accepted_reports(parsed).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    one = got[1]
    assert str(one["rt"]) == "2024-03-01 10:00:00.123000" and one["gid"] == "g"
    assert one["entries"][0]["count"] == 3 and one["entries"][0]["raw"]["os"] is None
    assert one["entries"][1] is None
    two = got[2]
    assert str(two["rt"]) == "2024-03-01 10:00:00" and two["gid"] == "plain" and two["mv"] is None
    assert len(two["entries"]) == 1 and two["entries"][0]["count"] == 7
    assert two["entries"][0]["raw"]["driver"]["version"] is None
    three = got[3]
    assert three["rt"] is None and three["gid"] is None and three["entries"][0]["count"] is None
    assert got[4]["entries"] == []
    problems = {r["line_id"]: r["problem"] for r in J.quarantined_lines(parsed).collect()}
    assert problems == {5: "invalid", 6: "blank", 7: "blank", 8: "invalid"}


def test_schema_drift_matches_brute_force(spark, sf_mid):
    import pyarrow.parquet as pq
    bodies = pq.read_table(os.path.join(sf_mid, "report_json.parquet"), columns=["body"]).column(0).to_pylist()
    lines, occ = Counter(), Counter()
    for body in bodies:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not body.lstrip(" \t\r\n").startswith("{"):
            continue
        found = Counter(p for p in key_paths(body) if p not in KNOWN_PATHS)
        for p, n in found.items():
            lines[p] += 1
            occ[p] += n
    got = {r["path"]: (r["lines"], r["occurrences"]) for r in json_jobs.json_schema_drift(spark, sf_mid).collect()}
    assert got == {p: (lines[p], occ[p]) for p in lines}
    assert "entries[].raw.application" in got


def test_key_paths_of_lone_entries_object():
    assert key_paths('{"entries": {"raw": {"x": 1}}, "a": [{"b": null}]}') == [
        "entries", "entries[].raw", "entries[].raw.x", "a", "a[].b"]


def test_only_whole_lines_are_accepted(spark):
    # Made-up export lines, some deliberately broken.
    import datetime as dt
    from wirestats.sources.json_reports import parse_lines
    bodies = ['{"_id":{"$oid":"a"},"rt":{"$date":"2024-03-05"}}', '{"_id":{"$oid":"a"}} trailing', '{"a":1} {"b":2}', '{"a":1},{"b":2}',
              '{"a":1},0', '{"a":1}]', '{"rt":{"$date":{"$numberLong":"9223372036854775807"}}}', "", "[1]"]
    lines = spark.createDataFrame([(k, "f", k, None, body) for k, body in enumerate(bodies)],
                                  "line_id long, file_name string, line_no long, landed_at timestamp_ntz, body string")
    rows = parse_lines(lines).orderBy("line_id").collect()
    assert [row.accepted for row in rows] == [True, False, False, False, False, False, True, False, False]
    assert rows[0].rt == dt.datetime(2024, 3, 5) and rows[6].rt is None


def test_stored_reports_match_sql_and_reruns(spark, sf_small, odd_dir):
    for tables in (sf_small, odd_dir):
        target = fresh_dir(spark, "test-store")
        expected = duck(tables, json_jobs_sql.REPORTS_OF_BOTH_FEEDS)
        unreadable = J.quarantined_lines(J.parse_lines(Tables(spark, tables).report_lines)).count()
        for _ in range(2):
            assert_same(json_jobs.store_reports_by_day(spark, tables, target=target), expected)
            assert spark.read.parquet(f"{target}/quarantine").count() == unreadable
